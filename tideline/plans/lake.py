"""Compaction of the raw sensor lake: many small micro-batch files into few large ones per date."""

from __future__ import annotations

import math
import os

from pyspark.errors import PySparkAttributeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.schema import READING_COLUMNS
from tideline.sources.tables import read_or_empty
from tideline.streaming.sensors import LAKE_SCHEMA, read_lake

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def total_bytes(spark: SparkSession, lake: DataFrame, path: str) -> int:
    """Bytes stored under ``path``, from the file system's own summary (no data is read).

    A session without file-system access (Spark Connect) adds up the lake's files, which must then be local.
    """
    try:
        context = spark.sparkContext
    except PySparkAttributeError:
        return sum(os.path.getsize(f.removeprefix("file:")) for f in lake.inputFiles())
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return int(hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()).getContentSummary(hadoop_path).getLength())


def compact_lake(spark: SparkSession, lake_path: str, out_path: str,
                 target_file_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Keep ``out_path`` a copy of the lake at ``lake_path`` with files near ``target_file_bytes``; returns its rows.

    Only dates whose number of rows differs from the copy are written, as the raw lake only ever grows: a second run
    rewrites nothing, and while the lake is being fed, a run costs what came in. Each date gets ceil(date bytes /
    target) files, each written by a task of its own. A date is published by one rename of its
    folder, so readers never see half of it. Rows, duplicates included, and partitions are unchanged.

    The row counts come from file footers; that list, one entry per date, is all that is brought to the driver
    and broadcast back.
    """
    lake = read_lake(spark, lake_path)
    counts = [{r["event_date"]: r["n"] for r in table.groupBy("event_date").agg(F.count(F.lit(1)).alias("n")).collect()}
              for table in (lake, read_or_empty(spark, out_path, LAKE_SCHEMA))]
    grown = {date: n for date, n in counts[0].items() if counts[1].get(date) != n}
    if grown:
        row_bytes = total_bytes(spark, lake, lake_path) / sum(counts[0].values())
        plan, first = [], 0
        for date, n in grown.items():
            files = max(1, math.ceil(n * row_bytes / target_file_bytes))
            plan.append((date, first, files))
            first += files
        dealt = lake.join(F.broadcast(spark.createDataFrame(plan, "date date, first int, files int")), F.col("event_date").eqNullSafe(F.col("date")))
        file = F.col("first") + F.pmod(F.xxhash64(*READING_COLUMNS), F.col("files")).cast("int")
        (dealt.withColumn("file", file).repartitionById(first, "file").select(*LAKE_SCHEMA.names)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(out_path))
    return read_or_empty(spark, out_path, LAKE_SCHEMA)
