"""The nightly warehouse load: the table of current order states, and the sales fact kept in step with it.

Both tables are partitioned by date. A load rewrites only the dates that its delta touches; the files of
other dates stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.time import utc_date
from tideline.operators import orders as ops
from tideline.sources.sinks import overwrite_dates, staged
from tideline.sources.tables import read_or_empty

ORDER_TABLE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("client_id", T.StringType()), T.StructField("site_code", T.StringType()),
    T.StructField("ordered_at", T.TimestampType()), T.StructField("status", T.StringType()), T.StructField("updated_at", T.TimestampType()),
    T.StructField("order_date", T.DateType())])

FACT_SCHEMA = T.StructType([
    T.StructField("sale_date", T.DateType()), T.StructField("site_code", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("orders", T.LongType()), T.StructField("lines", T.LongType()), T.StructField("units", T.LongType()),
    T.StructField("net_revenue", T.DecimalType(38, 2)), T.StructField("data_loaded_at", T.TimestampType()),
    T.StructField("data_is_fresh_as_of", T.TimestampType())])


def read_order_table(spark: SparkSession, path: str) -> DataFrame:
    """The current state of every order loaded so far."""
    return read_or_empty(spark, path, ORDER_TABLE_SCHEMA).select(*ops.ORDER_COLUMNS)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The sales fact with the load that wrote each date and how fresh its source was."""
    return read_or_empty(spark, path, FACT_SCHEMA)


def _is_one_of(column: str, dates: list[dt.date | None]) -> Column:
    known = F.coalesce(F.col(column).isin([d for d in dates if d is not None]), F.lit(False))
    return known | F.col(column).isNull() if None in dates else known


def superseding_orders(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Current states in ``delta`` that are new to the order table or later than its own, with the date the order had there."""
    state = F.struct("updated_at", ops.status_rank())
    known = stored.select("order_id", state.alias("known_state"), F.col("order_date").alias("former_date"), F.lit(True).alias("known"))
    incoming = ops.current_orders(delta).withColumn("order_date", utc_date("ordered_at"))
    return (incoming.join(known, "order_id", "left").where(F.col("known").isNull() | (state > F.col("known_state")))
            .select(*ORDER_TABLE_SCHEMA.names, "former_date", "known"))


class OrderMerge:
    """A delta of order versions, merged with the order table at ``path`` but not yet written there.

    ``dates`` are those that hold an order which the delta changes, before or after it; ``orders`` is what these
    dates will hold. Only ids, states and dates of the other orders are read. A delta that supersedes nothing
    has no dates.
    """

    def __init__(self, spark: SparkSession, path: str, delta: DataFrame):
        self.path = path
        self.stored = read_or_empty(spark, path, ORDER_TABLE_SCHEMA)
        changed = staged(superseding_orders(self.stored, delta), "changed_orders")
        both = F.when(F.col("known"), F.array("order_date", "former_date")).otherwise(F.array("order_date"))
        self.dates = [r[0] for r in changed.select(F.explode(both)).distinct().collect()]  # one entry a date
        kept = self.stored.where(_is_one_of("order_date", self.dates)).join(changed.select("order_id"), "order_id", "left_anti")
        self.orders = staged(kept.unionByName(changed.select(*ORDER_TABLE_SCHEMA.names)), "merged_orders") if self.dates else None

    def write(self) -> None:
        """Replace the touched dates of the order table."""
        if self.dates:
            overwrite_dates(self.orders, self.path, "order_date", self.dates)


def merge_orders(spark: SparkSession, delta: DataFrame, orders_path: str) -> list[dt.date | None]:
    """Upsert order versions into the table of current states; returns the dates rewritten. Merging a delta again changes nothing."""
    merge = OrderMerge(spark, orders_path, delta)
    merge.write()
    return merge.dates


def load_sales(spark: SparkSession, delta: DataFrame, lines: DataFrame, products: DataFrame, orders_path: str, fact_path: str,
               loaded_at: dt.datetime) -> list[dt.date | None]:
    """Take in a night's order versions: merge them, and compute the sales fact anew for the dates they touch.

    These dates get ``loaded_at`` and the latest order change seen so far; one that has no sales left disappears. The order
    table is written last, so a load that fails can simply be run again: until then, its delta still counts as new.
    Returns the dates refreshed; none if the delta holds nothing new.
    """
    merge = OrderMerge(spark, orders_path, delta)
    if merge.dates:
        newest = merge.stored.select("updated_at").unionByName(delta.select("updated_at")).agg(F.max("updated_at")).scalar()
        sales = ops.sales_lines(None, lines, products, merge.orders.select(*ops.SALES_ORDER_COLUMNS))
        fact = ops.fact_sales(sales).select("*", F.lit(loaded_at).cast("timestamp").alias("data_loaded_at"), newest.alias("data_is_fresh_as_of"))
        overwrite_dates(staged(fact, "sales"), fact_path, "sale_date", merge.dates)
        merge.write()
    return merge.dates
