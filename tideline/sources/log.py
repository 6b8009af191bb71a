"""Readers of the ticket log: a Kafka topic or a file-backed log of the same record shape.

A log record has the columns of ``tideline.schema.LOG_SCHEMA``. The file-backed
log stores such records as Parquet, so the same decoder serves both, and tests
and batch reprocessing need no broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.schema import DEFAULT_TOPIC, LOG_SCHEMA


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """All records of a file-backed log, with the fixed log schema (never inferred).

    The file listing is taken once, when the DataFrame is created, so every
    action on it sees the same snapshot.
    """
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_kafka_log(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
                   starting_offsets: str = "earliest", ending_offsets: str = "latest",
                   min_partitions: int | None = None, options: dict | None = None) -> DataFrame:
    """A bounded read of a Kafka topic from ``starting_offsets`` to ``ending_offsets``.

    ``minPartitions`` splits large topic partitions over more tasks. Needs the
    ``spark-sql-kafka-0-10`` connector matching the Spark version.
    """
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("endingOffsets", ending_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*[f.name for f in LOG_SCHEMA.fields])


def exact_glob(path: str) -> str:
    """A glob pattern matching exactly ``path``.

    A file stream source needs a directory or a glob; with its last character
    in a character class, one pattern serves a folder of log files and a
    single file alike.
    """
    path = path.rstrip("/")
    last = path[-1]
    return path if last in "]*?}" else f"{path[:-1]}[{last}]"


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-backed log as a stream; new files are picked up in modification-time order.

    ``maxFilesPerTrigger`` caps how many log files one micro-batch takes.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(path))


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                      options: dict | None = None) -> DataFrame:
    """A Kafka topic as a stream; ``maxOffsetsPerTrigger`` caps the records of one micro-batch."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*[f.name for f in LOG_SCHEMA.fields])
