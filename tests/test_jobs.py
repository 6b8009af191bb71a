"""The batch export job, publishing, warehouse writes, approximate queries and plan shape."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.rowcompare import compare_rows, duck
from tests.test_tickets_edge import EDGE_MESSAGES, make_log
from tideline.operators import orders as order_ops
from tideline.operators import sensors as sensor_ops
from tideline.operators import tickets as ops
from tideline.operators.messages import generate_tickets
from tideline.plans import orders, reports, sensors, tickets
from tideline.plans.ticket_sql import DECODED_TICKETS_CTE
from tideline.sources.publish import publish_to_file_log


@pytest.fixture()
def tmp():
    return tempfile.mkdtemp(prefix="tideline-job-")


def test_export_writes_five_agreeing_outputs_in_both_formats(spark, tmp):
    log = make_log(spark, EDGE_MESSAGES)
    schemas = {name: df.schema for name, df in reports.ticket_reports(ops.route_tickets(ops.decode_tickets(log))).items()}
    outputs = {}
    for fmt in ("parquet", "json"):
        assert reports.run_export(spark, log, f"{tmp}/{fmt}", fmt)
        outputs[fmt] = {k: sorted(map(repr, v.collect())) for k, v in reports.read_reports(spark, f"{tmp}/{fmt}", schemas, fmt).items()}
    assert outputs["parquet"] == outputs["json"]
    out = reports.read_reports(spark, f"{tmp}/parquet", schemas)
    total = out["metrics"].first().total_tickets
    assert total == out["tickets_with_assignment"].count() == 8
    assert out["tickets_by_type"].agg(F.sum("count")).first()[0] == total
    assert out["high_priority_tickets"].count() == out["tickets_by_priority"].where("priority IN ('high','critical')").agg(F.sum("count")).first()[0]
    assert len(os.listdir(f"{tmp}/parquet/metrics")) <= 4


def test_empty_log_leaves_earlier_outputs_and_bad_format_is_rejected(spark, tmp):
    log = make_log(spark, EDGE_MESSAGES)
    assert reports.run_export(spark, log, tmp)
    before = sorted(os.listdir(f"{tmp}/metrics"))
    assert not reports.run_export(spark, log.limit(0), tmp)
    assert sorted(os.listdir(f"{tmp}/metrics")) == before
    with pytest.raises(ValueError):
        reports.run_export(spark, log, f"{tmp}/csv", "csv")
    assert not os.path.exists(f"{tmp}/csv")


def test_publish_round_trips_through_the_decoder(spark, tmp):
    # Made-up tickets with non-ASCII text, quotes and NULL fields.
    rows = [("t1", "CLIENT_1000", None, 'Ça ne marche pas "vraiment" 🙏', "billing", "low"),
            (None, None, None, None, None, None), ("t1", "CLIENT_1000", None, "dup", "billing", "low")]
    tickets_df = spark.createDataFrame(rows, "ticket_id string, client_id string, created_at string, request string, request_type string, priority string")
    publish_to_file_log(spark, tickets_df, f"{tmp}/log", "my_topic")
    publish_to_file_log(spark, tickets_df, f"{tmp}/log", "my_topic")
    back = spark.read.parquet(f"{tmp}/log")
    assert back.where(F.col("key").isNotNull()).count() == 0
    assert {r.topic for r in back.collect()} == {"my_topic"}
    assert back.select("partition", "offset").distinct().count() == 6
    decoded = ops.decode_tickets(back)
    assert compare_rows([tuple(r) for r in decoded.collect()], rows + rows) is None
    first = back.select(F.col("value").cast("string")).first()[0]
    assert first.index('"ticket_id"') < first.index('"client_id"') < first.index('"priority"')


def test_generated_tickets_do_not_depend_on_partitioning(spark):
    a = sorted(tuple(r) for r in generate_tickets(spark, 500, seed=3, partitions=1).collect())
    b = sorted(tuple(r) for r in generate_tickets(spark, 500, seed=3, partitions=7).collect())
    assert a == b
    df = generate_tickets(spark, 500, seed=3)
    assert df.where(~F.col("client_id").rlike(r"^CLIENT_[1-9][0-9]{3}$")).count() == 0
    assert df.select("ticket_id").distinct().count() == 500


def test_merge_is_idempotent_and_equals_current_state(spark, sf001, tmp):
    headers = spark.read.parquet(os.path.join(sf001, "order_headers.parquet"))
    cut = F.to_timestamp(F.lit("2026-10-15T00:00:00Z"))
    target = order_ops.current_orders(headers.where(F.col("updated_at") < cut))
    delta = headers.where(F.col("updated_at") >= cut)
    once = order_ops.merge_current_state(target, delta)
    twice = order_ops.merge_current_state(once, delta)
    full = order_ops.current_orders(headers)
    as_rows = lambda df: [tuple(r) for r in df.collect()]
    assert compare_rows(as_rows(once), as_rows(full)) is None
    assert compare_rows(as_rows(twice), as_rows(full)) is None


def test_fact_sales_rerun_changes_nothing_and_touches_only_present_dates(spark, sf001, tmp):
    first = orders.fact_sales(spark, sf001, f"{tmp}/fact")
    rows = [tuple(r) for r in first.collect()]
    orders.fact_sales(spark, sf001, f"{tmp}/fact")
    again = [tuple(r) for r in orders.read_fact_sales(spark, f"{tmp}/fact", first.schema).collect()]
    assert compare_rows(again, rows) is None
    one_day = orders.fact_sales_rows(spark, sf001).where(F.col("sale_date") == F.lit("2026-10-05").cast("date"))
    orders.write_fact_sales(one_day.withColumn("lines", F.lit(0).cast("bigint")), f"{tmp}/fact")
    after = orders.read_fact_sales(spark, f"{tmp}/fact", first.schema)
    assert after.count() == len(rows)
    assert after.where("lines = 0").select("sale_date").distinct().count() == 1


def test_approximate_distinct_counts_are_within_bounds(spark, sf001):
    con = duck(sf001)
    est = {r.day: r.unique_clients_est for r in tickets.approx_unique_clients(spark, sf001).collect()}
    exact = dict(con.sql(DECODED_TICKETS_CTE + """
        SELECT CAST(event_time AS DATE), count(DISTINCT client_id) FROM _dec
        WHERE event_time IS NOT NULL AND client_id IS NOT NULL GROUP BY 1""").fetchall())
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert est[day] == n if n < 100 else abs(est[day] - n) <= 0.05 * n
    dev = {r.hour_start: r.devices_est for r in sensors.approx_active_devices(spark, sf001).collect()}
    dev_exact = dict(con.sql("""SELECT date_trunc('hour', timezone('UTC', event_time)), count(DISTINCT device_id)
                                FROM sensor_readings GROUP BY 1""").fetchall())
    assert set(dev) == set(dev_exact)
    for hour, n in dev_exact.items():
        assert dev[hour] == n if n < 100 else abs(dev[hour] - n) <= 0.05 * n


def test_heavy_hitters_meet_their_bounds(spark, sf001):
    con = duck(sf001)
    counts = dict(con.sql(DECODED_TICKETS_CTE + "SELECT client_id, count(*) FROM _dec WHERE client_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.client_id: r.est_tickets for r in tickets.approx_top_clients(spark, sf001).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def _rank_ok(values, q, sorted_values):
    import bisect

    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, q)
    hi = bisect.bisect_right(sorted_values, q)
    return lo < hi and any(abs(r - values * n) <= 0.01 * n + 1 for r in range(lo, hi + 1))


def test_quantiles_are_observed_values_within_rank_error(spark, sf001):
    usable = sensor_ops.usable_readings(sensor_ops.dedupe_readings(spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet"))),
                                        spark.read.parquet(os.path.join(sf001, "devices.parquet")))
    from tideline.functions.time import utc_date

    groups = {}
    for r in usable.select(sensor_ops.normalized_metric().alias("m"), utc_date("event_time").alias("d"), "reading").collect():
        groups.setdefault((r.m, r.d), []).append(r.reading)
    got = sensors.sensor_quantiles(spark, sf001).collect()
    assert {(r.metric, r.event_date) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r.metric, r.event_date)])
        for target, q in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(target, q, values)


def test_sessions_match_a_plain_scan_for_any_bucket(spark):
    import datetime as dt

    from tideline.operators.sessions import sessionize

    # Made-up event times: gaps just under, at and over the limit, ties, and a hot key.
    base = dt.datetime(2026, 10, 1)
    offsets = {"hot": [0, 10, 20, 30, 30, 45, 75, 76, 200, 229.999, 260, 3600, 3601],
               "cold": [5, 40, 41], "single": [999]}
    rows = [(k, base + dt.timedelta(minutes=m)) for k, ms in offsets.items() for m in ms] + [(None, base), ("x", None)]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    expected = []
    for k, ms in offsets.items():
        times = sorted(base + dt.timedelta(minutes=m) for m in ms)
        start = prev = times[0]
        size = 1
        for t in times[1:]:
            if t - prev >= dt.timedelta(minutes=30):
                expected.append((k, start, prev, size))
                start, size = t, 0
            size += 1
            prev = t
        expected.append((k, start, prev, size))
    for bucket in (60.0, 1800.0, 7200.0, 86400.0):
        got = sorted(tuple(r) for r in sessionize(df, "k", "t", 1800.0, bucket).collect())
        assert got == sorted(expected), bucket


def test_plans_have_no_python_udfs_and_push_filters(spark, sf001):
    plans = [tickets.client_ticket_bursts(spark, sf001), sensors.reading_spikes(spark, sf001),
             orders.top_products_daily(spark, sf001), tickets.check_field_rules(spark, sf001)]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        counts = orders.order_status_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema: struct<order_id:bigint,site_code:string,status:string,updated_at:timestamp>" in counts
        by_type = ops.tickets_by_type(tickets.decoded_tickets(spark, sf001))._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema: struct<value:binary>" in by_type
        cancelled = spark.read.parquet(os.path.join(sf001, "order_headers.parquet")).where(F.col("status") == "cancelled")
        assert "PushedFilters: [IsNotNull(status), EqualTo(status,cancelled)]" in cancelled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_latest_records_equal_a_plain_sort_for_any_n(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "ticket_log.parquet"))
    order = [F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc()]
    for n in (1, 7, 150, 5000, 20000):
        got = [(r.partition, r.offset) for r in ops.latest_records(log, n).collect()]
        expected = [(r.partition, r.offset) for r in log.orderBy(*order).limit(n).collect()]
        assert got == expected, n


def test_encoded_values_decode_to_the_same_tickets(spark, sf001):
    encoded = tickets.encode_tickets(spark, sf001)
    assert encoded.columns == ["key", "value"]
    back = [tuple(r) for r in ops.decode_tickets(encoded).collect()]
    original = [tuple(r) for r in tickets.decoded_tickets(spark, sf001).collect()]
    assert compare_rows(back, original) is None


def test_delay_quantiles_are_observed_values_within_rank_error(spark, sf001):
    from tideline.functions.time import utc_date

    decoded = ops.with_delay(ops.decode_tickets(tickets.ticket_log(spark, sf001), keep=("timestamp",)))
    groups = {}
    for r in decoded.select(utc_date("timestamp").alias("d"), "delay_s").collect():
        groups.setdefault(r.d, []).append(r.delay_s)
    got = tickets.ingest_delay_quantiles(spark, sf001).collect()
    assert {r.day for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.day])
        for target, q in ((0.5, r.p50_delay_s), (0.9, r.p90_delay_s), (0.99, r.p99_delay_s)):
            assert _rank_ok(target, q, values)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_heavy_operators_read_once_and_shuffle_little(spark, sf001):
    cases = {
        # (job, most hash shuffles, scans of the big table)
        "client_ticket_bursts": (tickets.client_ticket_bursts(spark, sf001), 2, 1),
        "dedupe_tickets": (tickets.dedupe_tickets(spark, sf001), 1, 1),
        "duplicate_tickets_report": (tickets.duplicate_tickets_report(spark, sf001), 2, 1),
        "ticket_metrics": (ops.ticket_metrics(tickets.decoded_tickets(spark, sf001)), 2, 1),
        "device_sessions": (sensors.device_sessions(spark, sf001), 3, 1),
    }
    for name, (df, shuffles, scans) in cases.items():
        plan = _plan(df)
        assert plan.count("Exchange hashpartitioning") <= shuffles, name
        assert plan.count("FileScan parquet") <= scans, name


def test_sliding_windows_hold_all_readings_and_shuffle_them_once(spark):
    times = ["1969-12-31 23:58:00", "2026-03-01 03:45:00", "2026-03-01 03:59:59.999999", "2026-03-01 04:00:00", "2026-03-01 04:10:00", None]
    rows = [(device, t, reading) for device in (1, None) for t in times for reading in (1.0, 4.0, None)]
    usable = spark.createDataFrame([*rows, rows[0]], "device_id long, t string, reading double").withColumn("event_time", F.col("t").cast("timestamp"))
    for length, slide in (("15 minutes", "5 minutes"), ("7 minutes", "3 minutes"), ("1 hour", "1 hour")):
        got = sensor_ops.sensor_sliding_avg(usable, length, slide)
        plan = _plan(got)
        assert plan.count("Exchange") == 1 and "Expand" not in plan
        expected = usable.groupBy("device_id", F.window("event_time", length, slide)["start"]).agg(F.count("*"), F.avg("reading"))
        assert compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()]) is None


def test_spikes_are_found_without_shuffling_days_that_have_none(spark):
    # device 1 has a spike on each side and one id twice, 2 none, 3 equal readings, 4 an infinite one, the last no id
    odd = {1: [90.0, -90.0, None], 2: [4.0], 3: [], 4: [float("inf")], None: [90.0]}
    rows = [(i % 60, device, "2026-03-01 10:00:00", float(i % 3 if device != 3 else 7)) for device in odd for i in range(61)]
    rows += [(100 + i, device, "2026-03-01 23:59:59", x) for device, values in odd.items() for i, x in enumerate(values)]
    rows += [(200, 1, "2026-03-02 00:00:00", 90.0), (201, 1, None, 90.0)]
    usable = spark.createDataFrame(rows, "reading_id long, device_id long, t string, reading double").withColumn("event_time", F.col("t").cast("timestamp"))
    got = sensor_ops.reading_spikes(usable)
    plan = _plan(got)
    assert "LeftSemi" in plan[plan.index("SortMergeJoin"):]
    day = Window.partitionBy("device_id", F.to_date("event_time"))
    expected = (usable.where("device_id is not null and event_time is not null")
                .select("reading_id", "device_id", "event_time", "reading", F.avg("reading").over(day).alias("mean"), F.stddev_pop("reading").over(day).alias("std"))
                .where("std > 0 and abs(reading - mean) > 4 * std").withColumn("z", F.expr("(reading - mean) / std")))
    found = [tuple(r) for r in got.collect()]
    assert sorted(r[0] for r in found) == [100, 101]
    assert compare_rows(found, [tuple(r) for r in expected.collect()]) is None


def test_dates_and_generated_times_ignore_the_session_time_zone(spark, sf001):
    before = sorted(tuple(r) for r in generate_tickets(spark, 50, seed=2, start="2026-03-29T00:59:59").collect())
    days = sorted(tuple(r) for r in tickets.urgent_share_daily(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(tuple(r) for r in generate_tickets(spark, 50, seed=2, start="2026-03-29T00:59:59").collect())
        days_after = sorted(tuple(r) for r in tickets.urgent_share_daily(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert days == days_after
    assert before[0][2].startswith("2026-03-29T0")


def test_fact_freshness_stamps_load_time_and_source_freshness(spark, sf001):
    import datetime as dt

    from tideline.plans.order_sql import FACT_SALES_SQL

    stamped = orders.fact_freshness(spark, sf001, loaded_at="2026-11-01T02:00:00Z")
    rows = stamped.collect()
    newest = spark.read.parquet(os.path.join(sf001, "order_headers.parquet")).agg(F.max("updated_at")).first()[0]
    assert {r.data_loaded_at for r in rows} == {dt.datetime(2026, 11, 1, 2, 0)}
    assert {r.data_is_fresh_as_of for r in rows} == {newest}
    expected = duck(sf001).sql(FACT_SALES_SQL).fetchall()
    assert compare_rows([tuple(r)[:7] for r in rows], expected) is None


def test_published_log_decodes_to_the_source_tickets(spark, sf001, tmp):
    published = reports.publish_log(spark, sf001, f"{tmp}/log")
    assert published.columns == ["key", "value", "topic"]
    back = [tuple(r) for r in ops.decode_tickets(published).collect()]
    assert compare_rows(back, [tuple(r) for r in tickets.decoded_tickets(spark, sf001).collect()]) is None


def test_summary_queries_write_single_ordered_files(spark, sf001, tmp):
    by_type = tickets.tickets_by_type(spark, sf001, tmp)
    files = [f for f in os.listdir(f"{tmp}/tickets_by_type") if f.endswith(".parquet")]
    assert len(files) == 1
    rows = [tuple(r) for r in by_type.collect()]
    assert rows == [tuple(r) for r in ops.tickets_by_type(tickets.decoded_tickets(spark, sf001)).collect()]
    tickets.ticket_metrics(spark, sf001, tmp)
    assert len([f for f in os.listdir(f"{tmp}/metrics") if f.endswith(".parquet")]) == 1
