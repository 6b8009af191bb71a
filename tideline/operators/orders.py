"""Order extracts: current state, status history, merge of deltas, and the sales fact.

The current state of an order is its version with the latest ``updated_at``; on
a tie the later lifecycle status wins (placed < shipped < delivered < cancelled).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.tickets import is_urgent
from tideline.functions.time import utc_date
from tideline.operators.joins import join_dimension
from tideline.schema import ORDER_STATUS_RANK

ORDER_COLUMNS = ("order_id", "client_id", "site_code", "ordered_at", "status", "updated_at")


def status_rank(col: str = "status") -> Column:
    """Position of a status in the lifecycle, 1-based; 0 for an unknown status."""
    return F.array_position(F.array(*[F.lit(s) for s in ORDER_STATUS_RANK]), F.col(col))


def current_orders(headers: DataFrame, columns=ORDER_COLUMNS) -> DataFrame:
    """One row per order_id: its current version, with ``columns`` of it.

    The latest version is picked with an aggregate of (updated_at, status rank,
    row), combined per task before the shuffle, rather than a sort per order.
    Naming only the columns needed keeps the others out of the scan.
    """
    carried = [c for c in columns if c not in ("order_id", "updated_at", "status")]
    latest = headers.groupBy("order_id").agg(
        F.max(F.struct("updated_at", status_rank().alias("_rank"), "status", *carried)).alias("_v"))
    return latest.select(*[F.col(c) if c == "order_id" else F.col(f"_v.{c}").alias(c) for c in columns])


def merge_current_state(target: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert order versions into a current-state table.

    An order in the delta replaces its target row when a delta version
    supersedes it under the current-state rule, and is inserted when the target
    lacks it; other target rows are kept. Merging the same delta twice gives the
    same table.
    """
    return current_orders(target.select(*ORDER_COLUMNS).unionByName(delta.select(*ORDER_COLUMNS)))


def order_status_history(headers: DataFrame) -> DataFrame:
    """Type-2 history: each distinct version with its validity interval; the last one is current."""
    versions = headers.dropDuplicates(["order_id", "status", "updated_at"])
    order = Window.partitionBy("order_id").orderBy("updated_at", status_rank())
    return versions.select(
        "order_id", "status", "client_id", "site_code",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(order).alias("valid_to"),
        F.lead(F.lit(1)).over(order).isNull().alias("is_current"))


def order_status_counts(current: DataFrame) -> DataFrame:
    """Orders per (site, status) of their current state; NULL site is a group."""
    return current.groupBy("site_code", "status").agg(F.count(F.lit(1)).alias("orders"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact duplicates removed; a line is identified by (order_id, line_no)."""
    return lines.dropDuplicates(["order_id", "line_no"])


def net_line_revenue() -> Column:
    """quantity x unit_price x (1 - discount_pct / 100), in exact decimal arithmetic."""
    return F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount_pct") / F.lit(100))


SALES_ORDER_COLUMNS = ("order_id", "client_id", "site_code", "ordered_at", "status")


def sales_lines(headers: DataFrame | None, lines: DataFrame, products: DataFrame,
                current: DataFrame | None = None) -> DataFrame:
    """Lines that count in sales, with sale date, site, client, product and net revenue.

    Lines of orders that are cancelled in their current state, of unknown
    orders, or without a unit price are left out; unknown products are kept
    with a NULL category and ``known_product`` false. ``current`` may pass the
    current order states (with ``SALES_ORDER_COLUMNS``) when the caller needs
    them too, so they are computed once; ``headers`` isn't read then.
    """
    current = current_orders(headers, SALES_ORDER_COLUMNS) if current is None else current
    orders = current.where(F.col("status") != F.lit("cancelled")).drop("status")
    priced = distinct_lines(lines).where(F.col("unit_price").isNotNull())
    joined = priced.join(orders, "order_id", "inner")
    catalogue = products.select("product_id", "product_name", F.lower(F.trim("category")).alias("category"),
                                F.lit(True).alias("known_product"))
    with_product = join_dimension(joined, catalogue, "product_id", "left")
    return with_product.select(
        "order_id", "line_no", "product_id", "product_name", "category",
        F.coalesce("known_product", F.lit(False)).alias("known_product"),
        "client_id", "site_code", utc_date("ordered_at").alias("sale_date"),
        "quantity", net_line_revenue().alias("net_revenue"))


def money(col: Column) -> Column:
    """A decimal sum rounded half-up to cents, as decimal(38,2)."""
    return F.round(col, 2).cast("decimal(38,2)")


def fact_sales(sales: DataFrame) -> DataFrame:
    """Per (sale_date, site_code, category): orders, lines, units and net revenue."""
    return (sales.groupBy("sale_date", "site_code", "category")
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units"), money(F.sum("net_revenue")).alias("net_revenue")))


def top_products_daily(sales: DataFrame, k: int = 5) -> DataFrame:
    """Per sale date the ``k`` known products with the highest net revenue, ranked."""
    per_product = (sales.where(F.col("known_product"))
                   .groupBy("sale_date", "product_id")
                   .agg(F.first("product_name").alias("product_name"), F.sum("net_revenue").alias("_revenue")))
    order = Window.partitionBy("sale_date").orderBy(F.col("_revenue").desc(), F.col("product_id").asc())
    return (per_product.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("sale_date", "rank", "product_id", "product_name", money(F.col("_revenue")).alias("net_revenue")))


def running_revenue(fact: DataFrame) -> DataFrame:
    """Daily net revenue per site and its running total over the site's days."""
    daily = fact.groupBy("site_code", "sale_date").agg(F.sum("net_revenue").alias("day_revenue"))
    so_far = Window.partitionBy("site_code").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("site_code", "sale_date", F.col("day_revenue").cast("decimal(38,2)").alias("day_revenue"),
                        F.sum("day_revenue").over(so_far).cast("decimal(38,2)").alias("cumulative_revenue"))


def revenue_rollup(fact: DataFrame) -> DataFrame:
    """Lines and net revenue per (site, category), per site, per category and in total."""
    return (fact.cube("site_code", "category")
            .agg(F.grouping_id("site_code", "category").cast("int").alias("level"),
                 F.sum("lines").cast("bigint").alias("lines"), F.sum("net_revenue").cast("decimal(38,2)").alias("net_revenue")))


def orphan_order_lines(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines naming an order absent from the extracts or a product absent from the catalogue."""
    known_orders = headers.select("order_id").distinct().withColumn("_order", F.lit(True))
    known_products = products.select("product_id", F.lit(True).alias("_product"))
    j = join_dimension(distinct_lines(lines).join(known_orders, "order_id", "left"), known_products, "product_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("_order").isNull(), F.lit("unknown_order")),
        F.when(F.col("_product").isNull(), F.lit("unknown_product"))))
    return j.select("order_id", "line_no", "product_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


def same_date_join(fact: DataFrame, usable_readings: DataFrame) -> DataFrame:
    """A day's sales beside the same day's factory readings, per site; NULL sites never match."""
    sales = (fact.groupBy(F.col("sale_date").alias("day"), "site_code")
             .agg(F.sum("orders").cast("bigint").alias("orders"), F.sum("net_revenue").cast("decimal(38,2)").alias("net_revenue")))
    factory = (usable_readings.groupBy(utc_date("event_time").alias("day"), "site_code")
               .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("device_id").alias("devices_reporting")))
    return sales.join(factory, ["day", "site_code"], "inner").select(
        "day", "site_code", "orders", "net_revenue", "readings", "devices_reporting")


def sales_factory_correlation(fact: DataFrame, site_metrics: DataFrame) -> DataFrame:
    """Per site and metric, how daily net revenue moves with the mean reading of the same day.

    ``correlation`` (Pearson) covers the days that both sides have; it is NULL for a single day, and where one side
    never changes.
    """
    sales = fact.groupBy(F.col("sale_date").alias("event_date"), "site_code").agg(F.sum("net_revenue").alias("revenue"))
    days = sales.join(site_metrics.select("event_date", "site_code", "metric", "avg_reading"), ["event_date", "site_code"])
    varies = [F.min(c) < F.max(c) for c in ("revenue", "avg_reading")]
    revenue = F.col("revenue").cast("double")
    moves = F.try_divide(F.covar_pop(revenue, "avg_reading"), F.stddev_pop(revenue) * F.stddev_pop("avg_reading"))
    return days.groupBy("site_code", "metric").agg(
        F.count(F.lit(1)).alias("days"), F.when(varies[0] & varies[1], F.greatest(F.lit(-1.0), F.least(F.lit(1.0), moves))).alias("correlation"))


def reconcile_sales_lines(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Every distinct order line accounted for, per sale date: counted in the sales fact, or the first reason why not.

    ``current`` holds the current order states. Lines of unknown orders have no sale date; lines without a price add no revenue.
    """
    orders = current.select("order_id", "status", utc_date("ordered_at").alias("sale_date"))
    outcome = (F.when(F.col("status").isNull(), F.lit("unknown_order")).when(F.col("status") == F.lit("cancelled"), F.lit("cancelled"))
               .when(F.col("unit_price").isNull(), F.lit("no_price")).otherwise(F.lit("counted")))
    return (distinct_lines(lines).join(orders, "order_id", "left").groupBy("sale_date", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                 money(F.coalesce(F.sum(net_line_revenue()), F.lit(0))).alias("net_revenue")))


def client_support_value(tickets: DataFrame, current: DataFrame, sales: DataFrame) -> DataFrame:
    """Per client: tickets, urgent tickets, orders and their net revenue; 0 where a side is absent.

    ``current`` holds the current order states. Orders are the non-cancelled
    ones with a client; an order whose lines do not count in sales still
    counts, with no revenue. Both sides are aggregated per client before the
    full outer join, so the join holds one row per client on each side.
    """
    support = (tickets.where(F.col("client_id").isNotNull()).groupBy("client_id")
               .agg(F.count(F.lit(1)).alias("tickets"), F.count_if(is_urgent("priority")).alias("urgent_tickets")))
    orders = (current.where((F.col("status") != F.lit("cancelled")) & F.col("client_id").isNotNull())
              .select("order_id", "client_id"))
    revenue = sales.groupBy("order_id").agg(F.sum("net_revenue").alias("_order_revenue"))
    purchases = (orders.join(revenue, "order_id", "left").groupBy("client_id")
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("_order_revenue").alias("_revenue")))
    return (support.join(purchases, "client_id", "full_outer")
            .select("client_id", F.coalesce("tickets", F.lit(0)).alias("tickets"),
                    F.coalesce("urgent_tickets", F.lit(0)).alias("urgent_tickets"),
                    F.coalesce("orders", F.lit(0)).alias("orders"),
                    money(F.coalesce(F.col("_revenue"), F.lit(0))).alias("net_revenue")))


def order_backlog_daily(headers: DataFrame, status: str = "placed") -> DataFrame:
    """Per site and UTC day, the orders whose state at the end of that day was ``status``.

    The state at the end of day D is the version current just before D+1
    00:00 UTC in the type-2 history. A version in ``status`` adds one on the day it begins and takes
    one off on the day it ends; running sums per site give the backlog, so an order that never
    leaves the status costs one row however long it stays. Goes up to the last day any extract was taken.
    """
    last_day = headers.select(F.max(utc_date("updated_at"))).scalar()
    versions = order_status_history(headers).where((F.col("status") == F.lit(status)) & F.col("valid_from").isNotNull())
    changes = F.array(F.struct(utc_date("valid_from").alias("day"), F.lit(1).alias("change")),
                      F.struct(utc_date("valid_to").alias("day"), F.lit(-1).alias("change")))
    daily = (versions.select("site_code", F.inline(changes)).where(F.col("day").isNotNull())
             .groupBy("site_code", "day").agg(F.sum("change").alias("change")))
    by_day = Window.partitionBy("site_code").orderBy("day")
    levels = daily.select("site_code", F.sum("change").over(by_day).alias("backlog_orders"), F.col("day").alias("_from"),
                          F.date_sub(F.lead("day").over(by_day), 1).alias("_to")).where(F.col("backlog_orders") > 0)
    return levels.select("site_code", F.explode(F.sequence("_from", F.coalesce("_to", last_day))).alias("day"), "backlog_orders")
