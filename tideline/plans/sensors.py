"""Factory sensor jobs over a directory of tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds ``sensor_readings.parquet`` and the ``devices`` registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators import sensors as ops
from tideline.schema import READING_COLUMNS
from tideline.session import work_dir
from tideline.sources.sinks import read_split, write_split
from tideline.sources.tables import read_table

# Default time at which the silence check is made.
SILENT_AS_OF = "2026-10-31T00:00:00Z"


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def _devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "devices")


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.usable_readings(ops.dedupe_readings(_readings(spark, tables_dir)), _devices(spark, tables_dir))


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading id: the copy received first."""
    return ops.dedupe_readings(_readings(spark, tables_dir))


def site_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs of usable readings per site and metric."""
    return ops.site_daily_metrics(_usable(spark, tables_dir))


def site_energy_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electrical energy used per site and day, with the devices and hours it was measured for."""
    return ops.site_energy_daily(_usable(spark, tables_dir))


def sensor_sliding_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of usable readings per device over 15-minute windows sliding every 5 minutes."""
    return ops.sensor_sliding_avg(_usable(spark, tables_dir))


def silent_devices(spark: SparkSession, tables_dir: str, as_of: str = SILENT_AS_OF,
                   silence_seconds: float = 86_400.0) -> DataFrame:
    """In-service devices without a reading in the day before ``as_of``."""
    return ops.silent_devices(_readings(spark, tables_dir), _devices(spark, tables_dir), as_of, silence_seconds)


def device_sessions(spark: SparkSession, tables_dir: str, gap_seconds: float = 600.0) -> DataFrame:
    """Active periods of each device, split by silences of ``gap_seconds`` or more."""
    return ops.device_sessions(ops.dedupe_readings(_readings(spark, tables_dir), ("device_id", "event_time")), gap_seconds)


def reading_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable readings more than four standard deviations from their device's daily mean."""
    return ops.reading_spikes(_usable(spark, tables_dir))


def sensor_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily 5th, 50th and 95th percentiles per metric."""
    return ops.sensor_quantiles(_usable(spark, tables_dir))


def approx_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting devices per hour."""
    return ops.approx_active_devices(_readings(spark, tables_dir))


def device_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: rows, distinct readings, usable readings and their statistics."""
    return ops.device_daily_stats(_readings(spark, tables_dir), _usable(spark, tables_dir))


def validate_readings(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Check every reading; accepted and quarantined readings, with their reasons, go to separate folders.

    Returns each checked row's id, device, arrival time, reasons and verdict, read back.
    """
    path = out_path or work_dir(spark, "validated_readings")
    checked = ops.validate_readings(_readings(spark, tables_dir), _devices(spark, tables_dir)).select(
        *READING_COLUMNS, "reasons", "is_valid")
    write_split(checked, path)
    return read_split(spark, path, checked.schema).select("reading_id", "device_id", "received_at", "reasons", "is_valid")


def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of devices missing from the registry, per device."""
    return ops.orphan_readings(_readings(spark, tables_dir), _devices(spark, tables_dir))


def late_reading_audit(spark: SparkSession, tables_dir: str, threshold_seconds: float = 600.0) -> DataFrame:
    """Per site and day, late readings and the largest arrival delay."""
    return ops.late_reading_audit(ops.dedupe_readings(_readings(spark, tables_dir)), _devices(spark, tables_dir),
                                  threshold_seconds)


def enrich_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its device's registry attributes."""
    return ops.enrich_readings(_readings(spark, tables_dir), _devices(spark, tables_dir))


def device_uptime_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day, the five-minute slots with a reading and their share of the day."""
    return ops.device_uptime_daily(_readings(spark, tables_dir))


def iot_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The IoT metrics fact computed from the readings, not yet written."""
    return ops.iot_metrics(ops.dedupe_readings(_readings(spark, tables_dir), ("event_time", "device_id", "metric", "reading")))


def rebuild_iot_metrics(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Recompute ``fact_iot_metrics`` from the archived readings, replace its content, read it back."""
    path = out_path or work_dir(spark, "fact_iot_metrics")
    fact = iot_metrics(spark, tables_dir)
    fact.write.mode("overwrite").parquet(path)
    return spark.read.schema(fact.schema).parquet(path)
