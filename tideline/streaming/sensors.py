"""Streaming sensor jobs: the raw lake archive, live IoT metrics, both from one stream, and range alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tideline.functions.time import utc_date
from tideline.operators import sensors as ops
from tideline.operators.joins import join_dimension
from tideline.schema import READING_COLUMNS, SENSOR_READING_SCHEMA
from tideline.streaming.common import BATCH_COLUMN, read_latest_batch, with_steady_watermark, with_trigger, write_batch

METRIC_KEYS = ("window_start", "device_id", "metric")
IOT_METRICS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    T.StructField("device_id", T.LongType(), True),
    T.StructField("metric", T.StringType(), True),
    T.StructField("readings", T.LongType(), True),
    T.StructField("sum_reading", T.DoubleType(), True),
    T.StructField("avg_reading", T.DoubleType(), True),
])
LAKE_SCHEMA = T.StructType(SENSOR_READING_SCHEMA.fields + [T.StructField("event_date", T.DateType(), True)])


def lake_rows(readings: DataFrame) -> DataFrame:
    """Raw readings, unchanged, plus their UTC event date (the lake partition)."""
    return readings.select(*READING_COLUMNS, utc_date("event_time").alias("event_date"))


def start_lake_archive(readings_stream: DataFrame, lake_path: str, checkpoint: str,
                       processing_time: str | None = "5 minutes", available_now: bool = False) -> StreamingQuery:
    """Append the raw stream to a Parquet lake partitioned by event_date.

    The file sink commits each micro-batch once in its log; readers of the lake
    path see committed batches only, and a restart adds no duplicates.
    """
    writer = (lake_rows(readings_stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("event_date"))
    return with_trigger(writer, processing_time, available_now).start(lake_path)


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The lake's rows, as many as were committed, with event_date as a date."""
    return spark.read.schema(LAKE_SCHEMA).parquet(lake_path).select(*[f.name for f in LAKE_SCHEMA.fields])


def first_copy(readings: DataFrame) -> DataFrame:
    """Per reading_id in a batch, the copy received first, reading columns unchanged."""
    return ops.dedupe_readings(readings)


def metric_parts(readings: DataFrame) -> DataFrame:
    """Count and sum of readings with a value per five-minute window, device and metric."""
    value = F.when(ops.has_value(), F.col("reading"))
    return (readings.groupBy(F.window("event_time", "5 minutes").alias("w"), "device_id",
                             ops.normalized_metric().alias("metric"))
            .agg(F.count(value).alias("readings"), F.sum(value).alias("sum_reading"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "device_id", "metric", "readings", "sum_reading"))


def _trusted_time() -> Column:
    """When a reading happened, as far as the time mark is concerned: never after it arrived."""
    return F.unix_micros(F.least("event_time", "received_at"))


class MetricsFact:
    """``fact_iot_metrics`` under ``base``, kept current batch by batch.

    ``fact_iot_metrics/batch_id=N`` holds the windows that batch N finished, each once and for good.
    ``open/batch_id=N`` holds the windows still open after it, with their values so far, and
    ``progress/batch_id=N`` the largest trusted event time up to then. A batch reads only what the one before
    left open, so its cost follows the open windows and not the history; a replayed batch
    replaces its own folders. A window is finished once its end is ``watermark_seconds`` behind the
    largest event time; readings that come for it later are left out.
    """

    def __init__(self, spark: SparkSession, base: str, watermark_seconds: float = 600.0):
        self.spark = spark
        self.base = base.rstrip("/")
        self.watermark_us = int(watermark_seconds * 1_000_000)

    def mark(self, batch_id: int) -> int | None:
        """The time mark (epoch micros) that the batches before ``batch_id`` leave, or None."""
        if batch_id == 0:
            return None
        latest = self.spark.read.schema("max_event_us long").parquet(f"{self.base}/progress/{BATCH_COLUMN}={batch_id - 1}").first()[0]
        return None if latest is None else latest - self.watermark_us

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Count ``readings``, the new ones of a batch."""
        before = self.mark(batch_id)
        latest = readings.agg(F.max(_trusted_time())).first()[0]
        marks = [m for m in (before, None if latest is None else latest - self.watermark_us) if m is not None]
        mark = max(marks, default=None)
        parts = metric_parts(readings)
        if before is not None:
            parts = parts.where(F.unix_micros("window_end") > F.lit(before))
        if batch_id > 0:
            left = self.spark.read.schema(IOT_METRICS_SCHEMA).parquet(f"{self.base}/open/{BATCH_COLUMN}={batch_id - 1}")
            parts = parts.unionByName(left.drop("avg_reading"))
        windows = (parts.groupBy(*METRIC_KEYS, "window_end")
                   .agg(F.sum("readings").cast("bigint").alias("readings"), F.sum("sum_reading").alias("sum_reading"))
                   .select("window_start", "window_end", "device_id", "metric", "readings", "sum_reading",
                           F.when(F.col("readings") > 0, F.col("sum_reading") / F.col("readings")).alias("avg_reading"))).persist()
        try:
            finished = F.lit(False) if mark is None else F.unix_micros("window_end") <= F.lit(mark)
            write_batch(windows.where(finished), f"{self.base}/fact_iot_metrics", batch_id)
            write_batch(windows.where(~finished), f"{self.base}/open", batch_id)
        finally:
            windows.unpersist()
        progress = self.spark.createDataFrame([(None if mark is None else mark + self.watermark_us,)], "max_event_us long")
        write_batch(progress.coalesce(1), f"{self.base}/progress", batch_id)

    def finished(self) -> DataFrame:
        """The finished windows."""
        path = f"{self.base}/fact_iot_metrics"
        return self.spark.read.schema(IOT_METRICS_SCHEMA).parquet(path).select(*IOT_METRICS_SCHEMA.names)

    def read(self) -> DataFrame:
        """Finished windows, and those still open with their values so far; no rows before the first batch."""
        still_open = read_latest_batch(self.spark, f"{self.base}/open", IOT_METRICS_SCHEMA)
        if still_open is None:
            return self.spark.createDataFrame([], IOT_METRICS_SCHEMA)
        return self.finished().unionByName(still_open)


def first_seen_readings(readings_stream: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Running state per (reading_id, event_time): the copy received first, and the timestamps
    of the first and the latest micro-batch that brought a copy.

    In update mode a batch outputs the readings it touched; those whose first
    and latest batch coincide are new. State is dropped once the watermark on
    event_time passes, so a copy arriving after that counts again.
    """
    marked = with_steady_watermark(readings_stream, "event_time", "received_at", watermark)
    return (marked.withColumn("_batch_time", F.current_timestamp())
            .groupBy("reading_id", "event_time")
            .agg(F.min(F.struct("received_at", "device_id", "metric", "reading", "unit")).alias("_copy"),
                 F.min("_batch_time").alias("_first_batch"), F.max("_batch_time").alias("_last_batch")))


def start_sensor_metrics(readings_stream: DataFrame, fact: MetricsFact, checkpoint: str,
                         processing_time: str | None = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Keep ``fact`` current from the reading stream, each reading counted once, by the copy received first."""
    def add_new(touched: DataFrame, batch_id: int) -> None:
        new = (touched.where(F.col("_first_batch") == F.col("_last_batch"))
               .select("reading_id", "event_time", *[F.col(f"_copy.{c}").alias(c)
                                                     for c in ("received_at", "device_id", "metric", "reading", "unit")])).persist()
        try:
            fact.add(new, batch_id)
        finally:
            new.unpersist()

    stream = first_seen_readings(readings_stream, f"{fact.watermark_us} microseconds")
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(add_new)
    return with_trigger(writer, processing_time, available_now).start()


class FanOut:
    """Write the raw lake and ``fact_iot_metrics`` from the same micro-batch of readings.

    ``lake/event_date=D/batch_id=N`` under ``base`` holds the raw rows; the fact lies beside it, as
    ``MetricsFact`` describes. All that a batch writes is replaced whole when it is replayed.

    A batch's readings count in the metrics unless their event time is behind the time mark that
    earlier batches left, or their reading_id already occurs in the lake among earlier batches' rows
    that are not behind that mark. The lake itself is the dedupe state: the
    lookup reads only the date partitions of the batch's new readings, and
    within them only rows not behind the mark.
    """

    def __init__(self, spark: SparkSession, base: str, watermark_seconds: float = 600.0):
        self.spark = spark
        self.base = base.rstrip("/")
        self.fact = MetricsFact(spark, self.base, watermark_seconds)

    @property
    def lake(self) -> str:
        return f"{self.base}/lake"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*READING_COLUMNS).persist()
        cached = [batch]
        try:
            mark = self.fact.mark(batch_id)
            (lake_rows(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_date", BATCH_COLUMN).parquet(self.lake))
            fresh = first_copy(batch)
            if mark is not None:
                fresh = fresh.where(F.unix_micros("event_time") >= F.lit(mark)).persist()
                cached.append(fresh)
                dates = [r[0] for r in fresh.select(utc_date("event_time")).distinct().collect()]
                if dates:
                    schema = T.StructType(LAKE_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
                    seen = (self.spark.read.schema(schema).option("basePath", self.lake)
                            .parquet(*[f"{self.lake}/event_date={d.isoformat()}" for d in dates])
                            .where((F.col(BATCH_COLUMN) < F.lit(batch_id))
                                   & (F.col("event_time") >= F.timestamp_micros(F.lit(mark))))
                            .select("reading_id"))
                    fresh = fresh.join(seen, "reading_id", "left_anti")
            self.fact.add(fresh, batch_id)
        finally:
            for df in cached:
                df.unpersist()

    def metrics(self) -> DataFrame:
        """The metrics of all committed batches, windows still open included."""
        return self.fact.read()

    def lake_rows(self) -> DataFrame:
        return read_lake(self.spark, self.lake)


def start_fan_out(readings_stream: DataFrame, fan_out: FanOut, checkpoint: str,
                  processing_time: str | None = "5 minutes", available_now: bool = False) -> StreamingQuery:
    """Read the stream once and feed each micro-batch to both outputs of ``fan_out``."""
    writer = readings_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fan_out)
    return with_trigger(writer, processing_time, available_now).start()


def start_alerts(readings_stream: DataFrame, devices: DataFrame, sink_path: str, checkpoint: str,
                 processing_time: str | None = "30 seconds", available_now: bool = False) -> StreamingQuery:
    """Append a row per out-of-range reading of a registered device to a file sink (exactly once)."""
    alerts = ops.out_of_range_alerts(readings_stream, devices)
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time, available_now).start(sink_path)


def silence_alerts(readings_stream: DataFrame, devices: DataFrame, silence: str = "24 hours",
                   watermark: str = "10 minutes") -> DataFrame:
    """One row per stretch of activity of a registered device followed by ``silence`` without a reading.

    A session window with ``silence`` as its gap closes when the watermark
    passes the device's last reading plus ``silence``; in append mode the
    session is emitted then, once, as the alert. The watermark follows every
    reading, known device or not. Devices retired by the time the silence is
    flagged raise no alert. State is one open session per device.
    """
    registry = devices.select("device_id", "site_code", "retired_at")
    marked = with_steady_watermark(readings_stream, "event_time", "received_at", watermark)
    sessions = (join_dimension(marked, registry, "device_id", "inner")
                .groupBy("device_id", F.session_window("event_time", silence).alias("_s"))
                .agg(F.first("site_code").alias("site_code"), F.first("retired_at").alias("_retired"),
                     F.max("event_time").alias("last_event_time"), F.count(F.lit(1)).alias("readings")))
    return (sessions.where(F.col("_retired").isNull() | (F.col("_retired") > F.col("_s.end")))
            .select("device_id", "site_code", F.col("_s.start").alias("active_since"), "last_event_time",
                    F.col("_s.end").alias("silent_at"), "readings"))


def start_silence_alerts(readings_stream: DataFrame, devices: DataFrame, sink_path: str, checkpoint: str,
                         silence: str = "24 hours", watermark: str = "10 minutes",
                         processing_time: str | None = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Append each silence alert to a file sink once, when the watermark closes it."""
    writer = (silence_alerts(readings_stream, devices, silence, watermark).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    return with_trigger(writer, processing_time, available_now).start(sink_path)
