"""tideline: support-ticket and factory-warehouse analytics on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``), batch
jobs over a directory of tables (``plans``) and Structured Streaming jobs
(``streaming``). Every operator is built from Spark's own DataFrame API, so
Catalyst prunes columns, pushes filters to the Parquet scan and plans the
shuffles; nothing is collected to the driver.
"""

__version__ = "0.1.0"
