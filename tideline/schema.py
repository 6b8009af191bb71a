"""Fixed schemas, enumerations and names that readers, writers and reports agree on."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one ticket message, in the order producers serialize them.
TICKET_FIELDS = ("ticket_id", "client_id", "created_at", "request", "request_type", "priority")

# Applied on read; every field is text and nullable, nothing is inferred.
TICKET_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in TICKET_FIELDS])

# Keys a raw payload must carry to be conformed into a ticket (created_at may be defaulted).
REQUIRED_TICKET_KEYS = ("ticket_id", "client_id", "request", "request_type", "priority")

# Allowed request types and priorities, in documentation order.
REQUEST_TYPES = ("billing", "technical", "account", "general")
PRIORITIES = ("low", "medium", "high", "critical")

# Priorities that make a ticket urgent.
URGENT_PRIORITIES = ("high", "critical")

# Support team per request type; any other value, NULL included, goes to DEFAULT_TEAM.
TEAM_BY_REQUEST_TYPE = {
    "billing": "Billing Team",
    "technical": "Technical Support",
    "account": "Account Management",
}
DEFAULT_TEAM = "General Support"

# Default topic of the ticket log.
DEFAULT_TOPIC = "client_tickets"

# Columns of a log record, as a log source (Kafka or a file-backed log) delivers them.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Output directories of the batch report job.
REPORT_OUTPUTS = (
    "tickets_with_assignment",
    "metrics",
    "tickets_by_type",
    "tickets_by_priority",
    "high_priority_tickets",
)
REPORT_FORMATS = ("parquet", "json")

# Order lifecycle; a later status wins a tie on updated_at.
ORDER_STATUS_RANK = ("placed", "shipped", "delivered", "cancelled")

# Status changes of tickets, as the help desk exports them.
TICKET_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("ticket_id", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
    ]
)

SENSOR_READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType(), True),
        T.StructField("device_id", T.LongType(), True),
        T.StructField("metric", T.StringType(), True),
        T.StructField("reading", T.DoubleType(), True),
        T.StructField("unit", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)
READING_COLUMNS = tuple(f.name for f in SENSOR_READING_SCHEMA.fields)
