"""Sensor readings: dedupe, registry checks, daily and windowed statistics, sessions.

"Usable" readings are deduplicated readings of registered devices whose value is
neither NULL nor NaN and lies within the device's registered range (a NULL
bound is not checked).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, duration_micros, seconds_between, utc_date, utc_hour
from tideline.operators.joins import join_dimension
from tideline.operators.sessions import sessionize
from tideline.schema import READING_COLUMNS

_PAYLOAD = ("device_id", "metric", "reading", "unit", "event_time")


def normalized_metric(col: Column | str = "metric") -> Column:
    """Metric name with outer blanks removed and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def has_value(col: str = "reading") -> Column:
    """True when the reading is neither NULL nor NaN."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def in_range(col: str = "reading", low: str = "min_valid", high: str = "max_valid") -> Column:
    """Within [low, high]; a NULL bound is not checked."""
    return ((F.col(low).isNull() | (F.col(col) >= F.col(low)))
            & (F.col(high).isNull() | (F.col(col) <= F.col(high))))


def dedupe_readings(readings: DataFrame, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """One row per reading_id: the copy with the earliest received_at, with ``columns`` of it.

    An aggregate rather than a window: copies are reduced in each task before
    the shuffle, so a burst of re-sends never lands whole on one task. Only ``columns`` are
    sorted and shuffled; copies received at one time are taken to be alike.
    """
    carried = [c for c in _PAYLOAD if c in columns]
    first = readings.groupBy("reading_id").agg(F.min(F.struct("received_at", *carried)).alias("_r"))
    return first.select(*[F.col(c) if c == "reading_id" else F.col(f"_r.{c}").alias(c) for c in columns])


def registry(devices: DataFrame) -> DataFrame:
    """The registry columns the usability checks need."""
    return devices.select("device_id", "site_code", "min_valid", "max_valid")


def usable_readings(deduped: DataFrame, devices: DataFrame) -> DataFrame:
    """Deduplicated readings of registered devices with a value inside the device's range, plus site_code."""
    joined = join_dimension(deduped, registry(devices), "device_id", "inner")
    return joined.where(has_value() & in_range())


def site_daily_metrics(usable: DataFrame) -> DataFrame:
    """Count, mean, min and max of usable readings per site, UTC day and normalized metric."""
    return (usable.groupBy("site_code", utc_date("event_time").alias("event_date"), normalized_metric().alias("metric"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("reading").alias("avg_reading"),
                 F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading")))


def sensor_sliding_avg(usable: DataFrame, length: str = "15 minutes", slide: str = "5 minutes", block: str = "4 hours") -> DataFrame:
    """Count and mean per device over epoch-aligned sliding windows of event time.

    Readings are dealt out by device and ``block`` of time before they are copied to their windows, so nearly all
    are shuffled once, not once per window, and a busy device is spread over many tasks. A block has the windows
    that start in it; readings near its end go to the next one too.
    """
    at, (long, step, wide) = F.col("at"), map(duration_micros, (length, slide, block))
    earliest = at - long + 1

    def start(time: Column, width: Column) -> Column:
        return time - F.pmod(time, width)

    dealt = (usable.select("device_id", "reading", F.unix_micros("event_time").alias("at"))
             .withColumn("block", F.explode(F.sequence(start(earliest, wide), start(at, wide), wide))).repartition("device_id", "block"))
    # exploded, as Spark would shuffle the copies that a sliding F.window makes
    return (dealt.withColumn("start", F.explode(F.sequence(start(at, step), earliest, -step)))
            .where(start(F.col("start"), wide) == F.col("block")).groupBy("device_id", "block", "start")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("reading").alias("avg_reading"))
            .select("device_id", F.timestamp_micros("start").alias("window_start"), "readings", "avg_reading"))


def silent_devices(readings: DataFrame, devices: DataFrame, as_of: str, silence_seconds: float = 86_400.0) -> DataFrame:
    """Devices in service at ``as_of`` with no reading in the ``silence_seconds`` before it.

    The latest event per device is an aggregate with per-task partial maxima,
    so a chatty device costs one row per task.
    """
    as_of_ts = F.to_timestamp(F.lit(as_of))
    last = (readings.where(F.col("event_time") <= as_of_ts)
            .groupBy("device_id").agg(F.max("event_time").alias("last_event_time")))
    candidates = devices.where(F.col("retired_at").isNull() | (F.col("retired_at") > as_of_ts)).select("device_id", "site_code")
    return (candidates.join(last, "device_id", "left")
            .where(F.col("last_event_time").isNull()
                   | (F.col("last_event_time") < as_of_ts - F.make_dt_interval(secs=F.lit(float(silence_seconds)))))
            .select("device_id", "site_code", "last_event_time"))


def device_sessions(deduped: DataFrame, gap_seconds: float = 600.0, bucket_seconds: float | None = None) -> DataFrame:
    """Sessions of each device's readings, split where a silence reaches ``gap_seconds``."""
    return (sessionize(deduped, "device_id", "event_time", gap_seconds, bucket_seconds)
            .select("device_id", "session_start", "session_end", F.col("size").alias("readings")))


def reading_spikes(usable: DataFrame, k: float = 4.0) -> DataFrame:
    """Usable readings more than ``k`` population standard deviations from their device's daily mean.

    Daily statistics are an aggregate joined back on (device, day): one row per
    device and day on the small side, so no window holds a whole device-day.

    A day's extremes tell whether it has a spike. Readings of most other days are left out before they are shuffled for
    that join: days are hashed to 2^20 groups, and only the numbers of groups with spikes are broadcast.
    """
    days = usable.withColumn("_day", utc_date("event_time")).where(F.col("_day").isNotNull())
    farthest = F.greatest(F.max("reading") - F.avg("reading"), F.avg("reading") - F.min("reading"))
    # the mean comes last: without it the aggregate is still the same, so both uses share one shuffle
    spiky = (days.groupBy("device_id", "_day")
             .agg(F.stddev_pop("reading").alias("day_std"), farthest.alias("_farthest"), F.avg("reading").alias("day_mean"))
             .where((F.col("day_std") > 0) & (F.col("_farthest") > F.lit(k) * F.col("day_std"))))
    group = F.hash("device_id", "_day").bitwiseAND((1 << 20) - 1).alias("_group")
    near = days.select("*", group).join(F.broadcast(spiky.select(group).distinct()), "_group", "left_semi")
    return (near.join(spiky, ["device_id", "_day"])
            .where(F.abs(F.col("reading") - F.col("day_mean")) > F.lit(k) * F.col("day_std"))
            .select("reading_id", "device_id", "event_time", "reading", "day_mean", "day_std",
                    ((F.col("reading") - F.col("day_mean")) / F.col("day_std")).alias("z")))


def sensor_quantiles(usable: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per metric and day, from mergeable summaries."""
    q = F.percentile_approx("reading", [0.05, 0.5, 0.95], accuracy)
    return (usable.groupBy(normalized_metric().alias("metric"), utc_date("event_time").alias("event_date"))
            .agg(q.alias("_q"))
            .select("metric", "event_date", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p05", "p50", "p95"))]))


def approx_active_devices(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct devices per UTC hour, from HLL sketches merged across tasks."""
    return (readings.groupBy(utc_hour("event_time").alias("hour_start"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_config_k)).alias("devices_est")))


def device_daily_stats(readings: DataFrame, usable: DataFrame) -> DataFrame:
    """Per device and day: raw rows, distinct reading ids, usable readings and their statistics."""
    raw = (readings.groupBy("device_id", utc_date("event_time").alias("event_date"))
           .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("reading_id").alias("distinct_readings"),
                F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")))
    good = (usable.groupBy("device_id", utc_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("usable"), F.min("reading").alias("min_reading"),
                 F.max("reading").alias("max_reading"), F.avg("reading").alias("avg_reading")))
    return (raw.join(good, ["device_id", "event_date"], "left")
            .select("device_id", "event_date", "rows", "distinct_readings",
                    F.coalesce("usable", F.lit(0)).alias("usable"),
                    "min_reading", "max_reading", "avg_reading", "first_event", "last_event"))


def iot_metrics(deduped: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Count, sum and mean of readings with a value per device, metric and epoch-aligned window."""
    value = F.when(has_value(), F.col("reading"))
    return (deduped.groupBy(F.window("event_time", length).alias("w"), "device_id", normalized_metric().alias("metric"))
            .agg(F.count(value).alias("readings"), F.sum(value).alias("sum_reading"), F.avg(value).alias("avg_reading"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "device_id", "metric", "readings", "sum_reading", "avg_reading"))


def validate_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Every reading row with the rules it breaks, in rule order, and ``is_valid``."""
    reg = devices.select("device_id", F.lit(True).alias("_known"), F.col("unit").alias("_unit"),
                         "min_valid", "max_valid", "retired_at")
    j = join_dimension(readings, reg, "device_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    reasons = F.array_compact(F.array(
        F.when(~known, F.lit("unknown_device")),
        F.when(~has_value(), F.lit("missing_reading")),
        F.when(known & has_value() & ~in_range(), F.lit("out_of_range")),
        F.when(known & (F.col("event_time") >= F.col("retired_at")), F.lit("retired_device")),
        F.when(F.col("event_time") > F.col("received_at"), F.lit("future_event")),
        F.when(known & (F.col("unit") != F.col("_unit")), F.lit("unit_mismatch")),
    ))
    return (j.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0))


def orphan_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Per device id missing from the registry: rows and event-time range."""
    unknown = join_dimension(readings, devices.select("device_id"), "device_id", "left_anti")
    return (unknown.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event")))


def late_reading_audit(deduped: DataFrame, devices: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    """Per site and day: readings, readings later than the threshold, and the largest delay."""
    j = join_dimension(deduped, devices.select("device_id", "site_code"), "device_id", "left")
    delay = seconds_between("received_at", "event_time")
    return (j.groupBy("site_code", utc_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(delay > F.lit(float(threshold_seconds))).alias("late_readings"),
                 F.max(delay).alias("max_delay_s")))


def enrich_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings with the registry's site, metric, unit and protocol; unknown devices keep NULLs."""
    reg = devices.select("device_id", "site_code", F.col("metric").alias("registered_metric"),
                         F.col("unit").alias("registered_unit"), "protocol")
    return join_dimension(readings, reg, "device_id", "left").select(
        *READING_COLUMNS, "site_code", "registered_metric", "registered_unit", "protocol")


def out_of_range_alerts(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings of registered devices whose value lies outside a non-NULL registered bound."""
    reg = devices.select("device_id", "min_valid", "max_valid")
    j = join_dimension(readings, reg, "device_id", "inner")
    return (j.where(has_value() & ((F.col("reading") < F.col("min_valid")) | (F.col("reading") > F.col("max_valid"))))
            .select("reading_id", "device_id", "event_time", "reading", "min_valid", "max_valid"))


def device_uptime_daily(readings: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Per device and UTC day: slots of ``slot_minutes`` with at least one reading row, and their share of the day.

    Slots are counted with two aggregates — (device, day, slot), then (device,
    day) — each combined per task, so a chatty device adds at most one row per
    slot per task.
    """
    slot = F.floor(F.unix_micros("event_time") / F.lit(slot_minutes * 60_000_000))
    slots = (readings.where(F.col("event_time").isNotNull())
             .select("device_id", utc_date("event_time").alias("event_date"), slot.alias("_slot")).distinct()
             .groupBy("device_id", "event_date").agg(F.count(F.lit(1)).alias("slots_reporting")))
    return slots.withColumn("coverage", F.col("slots_reporting") / F.lit(float(24 * 60 // slot_minutes)))


def site_energy_daily(usable: DataFrame) -> DataFrame:
    """Energy used per site and UTC day, from power readings in kW.

    A value holds until the device's next reading, but for a day at most; its last one holds for no time. Of
    several readings at one time the one with the highest id counts. Values are held within each device's hours
    first, so that a busy device is spread over many tasks; then from the last reading of an hour to the next hour
    that has one, cut at midnight.
    """
    power = (usable.where(normalized_metric() == F.lit("power")).groupBy("site_code", "device_id", "event_time")
             .agg(F.max_by("reading", "reading_id").alias("kw")))
    power = power.select("*", F.unix_micros("event_time").alias("at"), utc_hour("event_time").alias("hour"))
    held = (F.lead("at").over(Window.partitionBy("device_id", "hour").orderBy("at")) - F.col("at")) / F.lit(float(MICROS_PER_HOUR))
    hourly = (power.withColumn("held", held).groupBy("site_code", "device_id", "hour")
              .agg(F.sum("held").alias("held"), F.sum(F.col("held") * F.col("kw")).alias("kwh"), F.min("at").alias("first"),
                   F.max("at").alias("last"), F.max_by("kw", "at").alias("kw")))
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("hour"))
    hourly = hourly.withColumn("until", F.least(following, F.when(following.isNotNull(), F.col("last") + F.lit(MICROS_PER_DAY))))
    midnight = (F.floor(F.col("last") / F.lit(MICROS_PER_DAY)) + 1) * F.lit(MICROS_PER_DAY)

    def piece(day: Column, start: Column, end: Column) -> Column:
        hours = F.greatest(end - start, F.lit(0)) / F.lit(float(MICROS_PER_HOUR))
        return F.struct(utc_date(day).alias("day"), hours.alias("held"), (hours * F.col("kw")).alias("kwh"))

    within = F.struct(utc_date("hour").alias("day"), F.col("held").alias("held"), F.col("kwh").alias("kwh"))
    pieces = F.array(within, piece(F.col("hour"), F.col("last"), F.least("until", midnight)), piece(F.timestamp_micros(midnight), midnight, F.col("until")))
    # without a next reading "until" is NULL, and so are the hours held
    pieces = F.when(F.col("until").isNull(), F.array(within)).otherwise(pieces)
    daily = hourly.select("site_code", "device_id", F.inline(pieces)).groupBy("site_code", "device_id", "day").agg(
        F.sum("held").alias("held"), F.sum("kwh").alias("kwh"))
    return (daily.where(F.col("held") > 0).groupBy("site_code", "day")
            .agg(F.count(F.lit(1)).alias("devices"), F.sum("held").alias("covered_hours"), F.sum("kwh").alias("energy_kwh")))
