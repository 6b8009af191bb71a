"""Ticket jobs over a directory of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``ticket_log.parquet``, a file-backed copy of the
``client_tickets`` topic. The jobs read it with the fixed log schema, decode it
once per plan and leave the physical plan to Catalyst and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import quality, ticket_history
from tideline.operators import tickets as ops
from tideline.operators.ticket_types import fit_ticket_types, suggest_ticket_types
from tideline.session import table_path, work_dir
from tideline.sources.log import read_log_files
from tideline.sources.sinks import read_output, read_split, staged, write_output, write_split
from tideline.sources.tables import read_table

# Creation time used for payloads without created_at when no time is given.
DEFAULT_AS_OF = "1970-01-01T00:00:00"


def ticket_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file-backed ticket log of ``tables_dir``."""
    return read_log_files(spark, table_path(tables_dir, "ticket_log"))


def decoded_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six ticket fields per log record."""
    return ops.decode_tickets(ticket_log(spark, tables_dir))


def routed_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded tickets with their support team."""
    return ops.route_tickets(decoded_tickets(spark, tables_dir))


def _written(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str, single_file: bool) -> DataFrame:
    """Write a report to ``out_dir/name`` (overwriting it) and return what was written."""
    path = f"{out_dir or work_dir(spark, 'reports')}/{name}"
    write_output(df, path, "parquet", single_file=single_file)
    return read_output(spark, path, df.schema)


def ticket_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The global metrics row, written to ``metrics`` as a single file."""
    return _written(spark, ops.ticket_metrics(decoded_tickets(spark, tables_dir)), out_dir, "metrics", True)


def ticket_metrics_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics row plus the other priorities and tickets per request type."""
    return ops.ticket_metrics_extended(decoded_tickets(spark, tables_dir))


def tickets_by_type(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per request type in count order, written to ``tickets_by_type`` as a single file."""
    return _written(spark, ops.tickets_by_type(decoded_tickets(spark, tables_dir)), out_dir, "tickets_by_type", True)


def tickets_by_priority(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per priority in count order, written to ``tickets_by_priority`` as a single file."""
    return _written(spark, ops.tickets_by_priority(decoded_tickets(spark, tables_dir)), out_dir,
                    "tickets_by_priority", True)


def high_priority_tickets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Routed urgent tickets, written to ``high_priority_tickets`` in parallel."""
    return _written(spark, ops.urgent_tickets(routed_tickets(spark, tables_dir)), out_dir,
                    "high_priority_tickets", False)


def type_team_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per request type with the team that takes them."""
    return ops.type_team_counts(decoded_tickets(spark, tables_dir))


def team_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per team and priority beside each team's total."""
    return ops.team_workload(routed_tickets(spark, tables_dir))


def top_clients(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` clients with most tickets, ranked."""
    return ops.top_clients(decoded_tickets(spark, tables_dir), k)


def ticket_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per UTC creation hour and request type."""
    return ops.ticket_volume_hourly(decoded_tickets(spark, tables_dir))


def _decoded_with_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decode_tickets(ticket_log(spark, tables_dir), keep=("partition", "offset", "timestamp"))


def ingest_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count, mean, min and max delay between creation and arrival in the log."""
    return ops.ingest_delay_stats(_decoded_with_position(spark, tables_dir))


def ingest_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile arrival delays."""
    return ops.ingest_delay_quantiles(_decoded_with_position(spark, tables_dir))


def late_ticket_report(spark: SparkSession, tables_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Records that reached the log more than ``threshold_seconds`` after creation."""
    return ops.late_tickets(_decoded_with_position(spark, tables_dir), threshold_seconds)


def log_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition: records, offset range, missing offsets and time range."""
    return ops.log_offset_audit(ticket_log(spark, tables_dir))


def duplicate_tickets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket ids in two or more records, with copies and distinct versions."""
    return ops.duplicate_tickets_report(_decoded_with_position(spark, tables_dir))


def ticket_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by type and priority with subtotals and a grand total."""
    return ops.ticket_rollup(decoded_tickets(spark, tables_dir))


def client_ticket_bursts(spark: SparkSession, tables_dir: str, gap_seconds: float = 1800.0,
                         min_tickets: int = 3) -> DataFrame:
    """Sessions of one client's tickets close together in creation time."""
    return ops.client_ticket_bursts(decoded_tickets(spark, tables_dir), gap_seconds, min_tickets)


def approx_unique_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct clients per creation day."""
    return ops.approx_unique_clients(decoded_tickets(spark, tables_dir))


def approx_top_clients(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Clients with at least ``support`` of all tickets that name a client."""
    return ops.approx_top_clients(decoded_tickets(spark, tables_dir), support)


def urgent_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily records and the share that is urgent."""
    return ops.urgent_share_daily(_decoded_with_position(spark, tables_dir))


def decode_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log record as six ticket fields."""
    return decoded_tickets(spark, tables_dir)


def latest_tickets(spark: SparkSession, tables_dir: str, n: int = 10_000) -> DataFrame:
    """The ``n`` newest log records, decoded, newest first."""
    return ops.latest_records(ticket_log(spark, tables_dir), n)


def validate_tickets(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Check every record's enumerations; accepted and rejected rows go to separate folders.

    Returns every checked row, read back from the two folders.
    """
    path = out_path or work_dir(spark, "validated_tickets")
    validated = quality.validate_tickets(ticket_log(spark, tables_dir))
    write_split(validated, path)
    return read_split(spark, path, validated.schema)


def quarantine_tickets(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Set aside records that are not tickets, apart from the conformed ones; returns the quarantine.

    Both kinds are written in one pass over the log, to ``is_ticket=true`` and ``is_ticket=false``.
    """
    path = out_path or work_dir(spark, "quarantine")
    sorted_out = quality.sort_out_tickets(ticket_log(spark, tables_dir), as_of)
    write_split(sorted_out, path, "is_ticket")
    return read_split(spark, path, sorted_out.schema, accepted=False).select(*quality.QUARANTINE_COLUMNS)


def conform_tickets(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Records that are ticket objects with every required key, with a default creation time."""
    return quality.conform_tickets(ticket_log(spark, tables_dir), as_of)


def check_field_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records breaking a documented field rule, with the rules they break. The log is decoded once, to a table."""
    decoded = ops.decode_tickets(ticket_log(spark, tables_dir), keep=("partition", "offset"))
    return quality.check_field_rules(staged(decoded, "decoded_tickets"))


def dedupe_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per ticket id, the first the log received; id-less records pass."""
    return quality.dedupe_tickets(ticket_log(spark, tables_dir))


def priority_escalations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket ids re-sent with a higher priority than they first had."""
    return ops.priority_escalations(_decoded_with_position(spark, tables_dir))


def ticket_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets opened and still open per day and team, for staffing. The log is decoded once, to a table."""
    tickets = staged(ticket_history.opened_tickets(ticket_log(spark, tables_dir)), "opened_tickets")
    return ticket_history.ticket_backlog_daily(tickets, read_table(spark, tables_dir, "ticket_changes"))


def team_resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each team takes to resolve tickets of each priority, and how many come back."""
    return ticket_history.team_resolution_times(ticket_history.opened_tickets(ticket_log(spark, tables_dir)),
                                                read_table(spark, tables_dir, "ticket_changes"))


def suggest_ticket_type(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A request type and team, learned from the texts of other tickets, for those without a known type.

    The accuracy on tickets kept out of the learning is written to ``type_accuracy``.
    """
    decoded = ops.decode_tickets(ticket_log(spark, tables_dir), keep=("partition", "offset"))
    tickets = staged(decoded.select("partition", "offset", "ticket_id", "request_type", "request"), "ticket_texts")
    model = fit_ticket_types(tickets)
    accuracy = spark.range(1).select(F.lit(model.accuracy).cast("double").alias("accuracy"))
    write_output(accuracy, f"{out_dir or work_dir(spark, 'suggested_types')}/type_accuracy", single_file=True)
    return suggest_ticket_types(tickets, model)


def ticket_type_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per creation day and type with the trailing 7-day average."""
    return ops.ticket_type_trend(decoded_tickets(spark, tables_dir))


def scan_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the log, with the fixed log schema."""
    return ticket_log(spark, tables_dir)


def ticket_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of records in the log: the guard the export job checks before writing."""
    return ticket_log(spark, tables_dir).agg(F.count(F.lit(1)).alias("tickets"))


def assign_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded tickets with the support team each is routed to."""
    return routed_tickets(spark, tables_dir)


def encode_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded tickets turned back into keyless JSON log values."""
    from tideline.operators.messages import encode_tickets as encode

    return encode(decoded_tickets(spark, tables_dir))
