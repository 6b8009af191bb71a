"""The order table and the nightly sales load: untouched dates keep their files, repeated loads change nothing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.rowcompare import compare_rows
from tideline.jobs import main
from tideline.operators import orders as ops
from tideline.plans.sales_load import load_sales, merge_orders, read_order_table, read_sales

HEADERS = "order_id long, client_id string, site_code string, ordered_at timestamp, status string, updated_at timestamp"


@pytest.fixture()
def tmp():
    return tempfile.mkdtemp(prefix="tideline-sales-")


def files(path):
    """Partition folders with the names of their data files."""
    return {d: {f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")} for d in os.listdir(path) if "=" in d}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_merge_leaves_other_dates_alone_and_repeats_as_a_no_op(spark, sf001, tmp):
    headers = spark.read.parquet(os.path.join(sf001, "order_headers.parquet"))
    late = F.col("updated_at") >= F.to_timestamp(F.lit("2026-10-25T00:00:00Z"))
    path = f"{tmp}/orders"
    merge_orders(spark, headers.where(~late), path)
    later = headers.where(late)
    delta = spark.createDataFrame(later.orderBy("order_id", "updated_at", "status").take(3), later.schema)
    before = files(path)
    touched = {f"order_date={d}" for d in merge_orders(spark, delta, path)}
    after = files(path)
    assert 1 <= len(touched) <= 6
    assert {d for d in after if before.get(d) != after[d]} == touched
    assert compare_rows(rows(read_order_table(spark, path)), rows(ops.current_orders(headers.where(~late).unionByName(delta)))) is None
    assert merge_orders(spark, delta, path) == [] and files(path) == after


def test_nightly_load_refreshes_touched_dates_only(spark, tmp):
    """Made-up orders: one moves to another day, one is cancelled and leaves its day without sales, one is untouched."""
    def day(d, hour=12):
        return dt.datetime(2026, 10, d, hour, tzinfo=dt.timezone.utc)

    first = [(1, "c", "S1", day(1), "placed", day(1)), (2, "c", "S1", day(2), "placed", day(2)), (3, "c", None, day(3), "placed", day(3)), (4, "c", "S1", day(4), "placed", day(4))]
    second = [(1, "c", "S1", day(5), "placed", day(6)), (2, "c", "S1", day(2), "cancelled", day(7)), (4, "c", "S1", day(4), "placed", day(1))]
    lines = spark.createDataFrame([(o, 1, 9, 2, 10, 50) for o in (1, 2, 3, 4)], "order_id long, line_no int, product_id long, quantity int, unit_price int, discount_pct int")
    lines = lines.withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)")).withColumn("discount_pct", F.col("discount_pct").cast("decimal(5,2)"))
    products = spark.createDataFrame([(9, "thing", " Tools")], "product_id long, product_name string, category string")

    def load(headers, at):
        return load_sales(spark, spark.createDataFrame(headers, HEADERS), lines, products, f"{tmp}/orders", f"{tmp}/fact", at)

    assert sorted(load(first, day(4, 20))) == [dt.date(2026, 10, d) for d in (1, 2, 3, 4)]
    before = files(f"{tmp}/fact")
    assert sorted(load(second, day(8))) == [dt.date(2026, 10, d) for d in (1, 2, 5)]
    after = files(f"{tmp}/fact")
    assert {d for d in before if before[d] != after[d]} == {"sale_date=2026-10-01", "sale_date=2026-10-02"}
    got = {r[0].day: tuple(r)[1:] for r in read_sales(spark, f"{tmp}/fact").select(
        "sale_date", "site_code", "category", "lines", F.col("net_revenue").cast("int"), F.dayofmonth("data_loaded_at"), F.dayofmonth("data_is_fresh_as_of")).collect()}
    assert got == {3: (None, "tools", 1, 10, 4, 4), 4: ("S1", "tools", 1, 10, 4, 4), 5: ("S1", "tools", 1, 10, 8, 7)}
    assert load(second, day(9)) == [] and files(f"{tmp}/fact") == after


def test_a_large_date_gets_several_writers(spark, tmp):
    headers = spark.range(200_000).select(
        F.col("id").alias("order_id"), F.sha2(F.col("id").cast("string"), 256).alias("client_id"), F.lit("S").alias("site_code"),
        F.to_timestamp(F.lit("2026-10-01T01:00:00Z")).alias("ordered_at"), F.lit("placed").alias("status"), F.to_timestamp(F.lit("2026-10-01T01:00:00Z")).alias("updated_at"))
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1m")
    try:
        merge_orders(spark, headers, f"{tmp}/orders")
    finally:
        spark.conf.set(setting, before)
    assert len(files(f"{tmp}/orders")["order_date=2026-10-01"]) > 3


def test_order_launchers(spark, sf001, tmp):
    table = lambda name: os.path.join(sf001, f"{name}.parquet")
    assert main(["merge-orders", "--headers", table("order_headers"), "--out", f"{tmp}/merged"]) == 0
    assert main(["load-sales", "--headers", table("order_headers"), "--lines", table("order_lines"), "--products", table("products"),
                 "--order-table", f"{tmp}/orders", "--out", f"{tmp}/fact"]) == 0
    assert read_order_table(spark, f"{tmp}/merged").count() == read_order_table(spark, f"{tmp}/orders").count() > 0
    with pytest.raises(SystemExit):
        main(["load-sales", "--headers", table("order_headers"), "--out", f"{tmp}/fact"])
