"""Publish tickets to the log: a Kafka topic, or a file-backed log of the same record shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.messages import encode_tickets
from tideline.schema import DEFAULT_TOPIC, LOG_SCHEMA
from tideline.sources.log import read_log_files


def publish_to_kafka(tickets: DataFrame, bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Append one keyless JSON message per row to a Kafka topic; a failed send fails the job."""
    (encode_tickets(tickets).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def _next_offset(spark: SparkSession, log_path: str) -> int:
    try:
        existing = read_log_files(spark, log_path)
        top = existing.agg(F.max("offset")).first()[0]
    except Exception as exc:  # a log that does not exist yet starts at offset 0
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        top = None
    return 0 if top is None else int(top) + 1


def publish_to_file_log(spark: SparkSession, tickets: DataFrame, log_path: str, topic: str = DEFAULT_TOPIC,
                        partitions: int = 3) -> None:
    """Append one record per row to a file-backed log.

    Each write task feeds one log partition; offsets start after the log's
    current maximum and increase within a task, with gaps between tasks, as a
    broker's offsets may have. The write either commits whole or fails.
    """
    start = _next_offset(spark, log_path)
    records = encode_tickets(tickets).select(
        "key", "value", F.lit(topic).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("partition"),
        (F.lit(start) + F.monotonically_increasing_id()).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    records.select(*[f.name for f in LOG_SCHEMA.fields]).write.mode("append").parquet(log_path)
