"""Readers of the warehouse tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tideline.schema import SENSOR_READING_SCHEMA, TICKET_CHANGE_SCHEMA
from tideline.sources.log import exact_glob
from tideline.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``tables_dir``; Parquet carries its own schema, so nothing is inferred."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; an empty one before its first write."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(path))


def read_readings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sensor readings arriving as Parquet files, as a stream with the fixed reading schema."""
    return _file_stream(spark, path, SENSOR_READING_SCHEMA, max_files_per_trigger)


def read_changes_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ticket status changes arriving as Parquet files, as a stream with their fixed schema."""
    return _file_stream(spark, path, TICKET_CHANGE_SCHEMA, max_files_per_trigger)
