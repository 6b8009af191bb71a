"""Streaming jobs over several micro-batches and across restarts equal their batch counterparts."""

import os
import random
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.rowcompare import compare_rows
from tideline.operators import sensors as sensor_ops
from tideline.plans.tickets import ticket_log
from tideline.streaming import sensors as sensor_streams


def split_table(src: str, dest_dir: str, order_column: str, parts: int, take=None):
    """Write ``src`` as ``parts`` files ordered by ``order_column``, with rising modification times."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, [(order_column, "ascending")]))
    os.makedirs(dest_dir, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        paths.append(os.path.join(dest_dir, f"part-{i:03d}.parquet"))
    chosen = range(parts) if take is None else take
    now = time.time()
    for i in chosen:
        pq.write_table(table.slice(i * size, size), paths[i])
        os.utime(paths[i], (now + i, now + i))
    return paths


@pytest.fixture()
def tmp(spark):
    return tempfile.mkdtemp(prefix="tideline-stream-")


def test_fan_out_replayed_batch_replaces_its_writes(spark, sf001, tmp):
    src = os.path.join(sf001, "sensor_readings.parquet")
    readings = spark.read.parquet(src)
    fan_out = sensor_streams.FanOut(spark, f"{tmp}/out")
    first, second = readings.randomSplit([0.5, 0.5], seed=7)
    fan_out(first, 0)
    fan_out(second, 1)
    fan_out(second, 1)
    lake = fan_out.lake_rows().drop("event_date")
    assert compare_rows([tuple(r) for r in lake.collect()], [tuple(r) for r in readings.collect()]) is None
    metrics = fan_out.metrics()
    exact = sensor_ops.iot_metrics(sensor_ops.dedupe_readings(readings))
    assert metrics.agg(F.sum("readings")).first()[0] <= exact.agg(F.sum("readings")).first()[0] * 1.01
    assert metrics.count() <= exact.count()


def test_compaction_writes_only_dates_that_grew(spark, sf001, tmp):
    from tideline.plans.lake import compact_lake

    def files():
        return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(f"{tmp}/compacted") for f in fs if f.endswith(".parquet")}

    raw = sensor_streams.lake_rows(spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet")))
    raw.repartition(8).write.partitionBy("event_date").parquet(f"{tmp}/lake")
    target = 16 * 1024
    compact_lake(spark, f"{tmp}/lake", f"{tmp}/compacted", target)
    first = files()
    sizes = sorted(first.values())
    assert len(sizes) > 40 and sizes[-1] < 1.5 * target
    compact_lake(spark, f"{tmp}/lake", f"{tmp}/compacted", target)
    assert files() == first
    late = raw.where("event_date = '2026-10-05'").limit(3)
    late.write.mode("append").partitionBy("event_date").parquet(f"{tmp}/lake")
    compacted = compact_lake(spark, f"{tmp}/lake", f"{tmp}/compacted", target)
    assert {f.split("event_date=")[1][:10] for f in files().keys() ^ first.keys()} == {"2026-10-05"}
    assert compacted.count() == raw.count() + 3


def test_fan_out_counts_a_resend_in_a_later_batch_once(spark, tmp):
    import datetime as dt

    from tideline.schema import SENSOR_READING_SCHEMA

    # Made-up readings: reading 1 re-sent in the next batch, reading 3 far behind the mark.
    t0 = dt.datetime(2026, 10, 5, 12, 0)
    rows0 = [(1, 7, "temperature", 20.0, "degC", t0, t0), (2, 7, "temperature", 22.0, "degC", t0 + dt.timedelta(minutes=20), t0)]
    rows1 = [(1, 7, "temperature", 20.0, "degC", t0, t0 + dt.timedelta(minutes=21)),
             (3, 7, "temperature", 30.0, "degC", t0 - dt.timedelta(hours=3), t0 + dt.timedelta(minutes=21)),
             (4, 7, " Temperature", 24.0, "degC", t0 + dt.timedelta(minutes=21), t0 + dt.timedelta(minutes=21))]
    fan_out = sensor_streams.FanOut(spark, f"{tmp}/out")
    fan_out(spark.createDataFrame(rows0, SENSOR_READING_SCHEMA), 0)
    fan_out(spark.createDataFrame(rows1, SENSOR_READING_SCHEMA), 1)
    fan_out(spark.createDataFrame(rows1, SENSOR_READING_SCHEMA), 1)
    got = {(r.window_start, r.metric): (r.readings, r.sum_reading) for r in fan_out.metrics().collect()}
    assert got == {(t0, "temperature"): (1, 20.0), (t0 + dt.timedelta(minutes=20), "temperature"): (2, 46.0)}
    assert fan_out.lake_rows().count() == 5
