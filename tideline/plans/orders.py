"""Order and sales jobs over a directory of tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds the nightly extracts ``order_headers`` and ``order_lines``
and the ``products`` catalogue (and, for the joint reports, ``ticket_log`` and
``sensor_readings`` with ``devices``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import orders as ops
from tideline.operators import sensors
from tideline.operators.tickets import decode_tickets
from tideline.plans.sales_load import load_sales, merge_orders, read_order_table, read_sales
from tideline.session import table_path, work_dir
from tideline.sources.log import read_log_files
from tideline.sources.sinks import overwrite_partitions
from tideline.sources.tables import read_table

# Default cut-off between the loaded target and the nightly delta.
MERGE_CUTOFF = "2026-10-20T00:00:00Z"
# Default times of the two loads around it.
SALES_LOADS = ("2026-10-20T02:30:00Z", "2026-11-15T02:30:00Z")

FACT_SALES_COLUMNS = ("sale_date", "site_code", "category", "orders", "lines", "units", "net_revenue")


def _headers(spark, tables_dir):
    return read_table(spark, tables_dir, "order_headers")


def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted sales lines with net revenue, from the extracts and the catalogue."""
    return ops.sales_lines(_headers(spark, tables_dir), read_table(spark, tables_dir, "order_lines"),
                           read_table(spark, tables_dir, "products"))


def fact_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact computed from the extracts, not yet written."""
    return ops.fact_sales(sales_lines(spark, tables_dir))


def write_fact_sales(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by sale_date, replacing only the dates present in ``fact``."""
    overwrite_partitions(fact.select(*FACT_SALES_COLUMNS), path, "sale_date")


def read_fact_sales(spark: SparkSession, path: str, schema) -> DataFrame:
    """The written sales fact, columns in their usual order."""
    return spark.read.schema(schema).parquet(path).select(*FACT_SALES_COLUMNS)


def fact_sales(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Nightly sales fact: compute, overwrite its sale_date partitions, return the written rows."""
    path = out_path or work_dir(spark, "fact_sales")
    fact = fact_sales_rows(spark, tables_dir)
    schema = fact.schema
    write_fact_sales(fact, path)
    return read_fact_sales(spark, path, schema)


def fact_freshness(spark: SparkSession, tables_dir: str, loaded_at: str | None = None) -> DataFrame:
    """The sales fact stamped with its load time and the newest source change it has seen."""
    headers = _headers(spark, tables_dir)
    loaded = F.to_timestamp(F.lit(loaded_at)) if loaded_at else F.lit(dt.datetime.now(dt.timezone.utc))
    fresh = headers.select(F.max("updated_at")).scalar()
    return fact_sales_rows(spark, tables_dir).select(
        *FACT_SALES_COLUMNS, loaded.cast("timestamp").alias("data_loaded_at"), fresh.alias("data_is_fresh_as_of"))


def same_date_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A day's sales beside the same day's usable factory readings, per site."""
    usable = sensors.usable_readings(sensors.dedupe_readings(read_table(spark, tables_dir, "sensor_readings")),
                                     read_table(spark, tables_dir, "devices"))
    return ops.same_date_join(fact_sales_rows(spark, tables_dir), usable)


def merge_order_delta(spark: SparkSession, tables_dir: str, cutoff: str = MERGE_CUTOFF,
                      target_path: str | None = None) -> DataFrame:
    """Load the current state as of ``cutoff``, merge the later versions into it, return the table."""
    path = target_path or work_dir(spark, "orders_current")
    headers = _headers(spark, tables_dir)
    cut = F.to_timestamp(F.lit(cutoff))
    merge_orders(spark, headers.where(F.col("updated_at") < cut), path)
    merge_orders(spark, headers.where(F.col("updated_at") >= cut), path)
    return read_order_table(spark, path)


def nightly_sales_load(spark: SparkSession, tables_dir: str, cutoff: str = MERGE_CUTOFF, loads: tuple[str, str] = SALES_LOADS,
                       base: str | None = None) -> DataFrame:
    """Two nightly loads of the sales fact: the orders as of ``cutoff``, then what changed since.

    ``loads`` are the times of the loads. The second one refreshes only the sale dates that a changed order belongs to.
    Returns the fact with the load and the freshness of each date.
    """
    base = base or work_dir(spark, "nightly_sales")
    headers = _headers(spark, tables_dir)
    late = F.col("updated_at") >= F.to_timestamp(F.lit(cutoff))
    for delta, loaded_at in zip((headers.where(~late), headers.where(late)), loads):
        load_sales(spark, delta, read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "products"),
                   f"{base}/orders", f"{base}/fact_sales", dt.datetime.fromisoformat(loaded_at))
    return read_sales(spark, f"{base}/fact_sales")


def sales_factory_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each site's daily revenue moves with its factory readings of the same day."""
    usable = sensors.usable_readings(sensors.dedupe_readings(read_table(spark, tables_dir, "sensor_readings")),
                                     read_table(spark, tables_dir, "devices"))
    return ops.sales_factory_correlation(fact_sales_rows(spark, tables_dir), sensors.site_daily_metrics(usable))


def reconcile_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines per sale date by what became of them in the sales fact."""
    return ops.reconcile_sales_lines(read_table(spark, tables_dir, "order_lines"),
                                     ops.current_orders(_headers(spark, tables_dir), ("order_id", "ordered_at", "status")))


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 status history of every order."""
    return ops.order_status_history(_headers(spark, tables_dir))


def site_order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders still only placed at the end of each day, per site."""
    return ops.order_backlog_daily(_headers(spark, tables_dir))


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order lines naming an unknown order or product."""
    return ops.orphan_order_lines(read_table(spark, tables_dir, "order_lines"), _headers(spark, tables_dir),
                                  read_table(spark, tables_dir, "products"))


def top_products_daily(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k products with most net revenue on each sale date."""
    return ops.top_products_daily(sales_lines(spark, tables_dir), k)


def running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily net revenue per site with its running total."""
    return ops.running_revenue(fact_sales_rows(spark, tables_dir))


def order_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per site and current status."""
    return ops.order_status_counts(ops.current_orders(_headers(spark, tables_dir), ("order_id", "site_code", "status")))


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue and lines by site and category with subtotals and a grand total."""
    return ops.revenue_rollup(fact_sales_rows(spark, tables_dir))


def client_support_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, tickets and urgent tickets beside orders and net revenue."""
    tickets = decode_tickets(read_log_files(spark, table_path(tables_dir, "ticket_log")))
    current = ops.current_orders(_headers(spark, tables_dir), ops.SALES_ORDER_COLUMNS)
    sales = ops.sales_lines(_headers(spark, tables_dir), read_table(spark, tables_dir, "order_lines"),
                            read_table(spark, tables_dir, "products"), current)
    return ops.client_support_value(tickets, current, sales)
