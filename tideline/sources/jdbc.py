"""Extract tables from a relational database and load results into a warehouse over JDBC.

Reads are split into ``num_partitions`` parallel range queries on a numeric
column between its minimum and maximum; the load replaces the target table in
one write. Any connection or write error fails the job. The database driver
must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Minimum and maximum of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return (int(row["lo"] or 0), int(row["hi"] or 0))


def read_table_parallel(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                        properties: dict | None = None) -> DataFrame:
    """The whole table, read by ``num_partitions`` range queries on the numeric ``column``."""
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, column, props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_partitions), properties=props)


def overwrite_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                    batch_size: int = 10_000) -> None:
    """Replace ``table`` with ``df`` (truncating it when it exists, keeping its definition)."""
    (df.write.mode("overwrite").option("truncate", "true").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=dict(properties or {})))


def jdbc_fact_sales(spark: SparkSession, source_url: str, warehouse_url: str, fact_table: str = "fact_sales",
                    num_partitions: int = 8, source_properties: dict | None = None,
                    warehouse_properties: dict | None = None) -> DataFrame:
    """Extract order_headers, order_lines and products, build the sales fact, load it; return it read back."""
    from tideline.operators.orders import fact_sales, sales_lines

    headers = read_table_parallel(spark, source_url, "order_headers", "order_id", num_partitions, source_properties)
    lines = read_table_parallel(spark, source_url, "order_lines", "order_id", num_partitions, source_properties)
    products = read_table_parallel(spark, source_url, "products", "product_id", 1, source_properties)
    fact = fact_sales(sales_lines(headers, lines, products))
    overwrite_table(fact, warehouse_url, fact_table, warehouse_properties)
    return spark.read.jdbc(warehouse_url, fact_table, properties=dict(warehouse_properties or {}))
