"""Gap-based sessions per key that stay parallel when one key holds much of the data.

A session is a maximal run of a key's sorted times in which each time is less
than ``gap`` after the previous one. A plain window over the key would send a
hot key's rows to one task, so the input is read once and cut into segments
inside (key, time bucket) windows: a segment starts at a bucket's first row or
where a row follows its predecessor by ``gap`` or more. The segments — at most
the key's sessions plus its buckets, however many rows it has — are then
merged across bucket edges into sessions with a small window per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import interval_micros


def sessionize(df: DataFrame, key: str, time_col: str, gap_seconds: float,
               bucket_seconds: float | None = None) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end``, ``size``.

    Rows with a NULL key or time are ignored. Rows with equal times belong to the
    same session. ``bucket_seconds`` (default: the gap) bounds the rows one
    window task holds to a key's rows within one bucket, and a key's segments
    to its sessions plus its non-empty buckets; it does not change the result.
    """
    gap = F.lit(interval_micros(gap_seconds))
    bucket = F.lit(interval_micros(bucket_seconds or gap_seconds))
    rows = (df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
            .select(F.col(key).alias("_k"), F.unix_micros(F.col(time_col)).alias("_t"))
            .withColumn("_b", F.floor(F.col("_t") / bucket)))

    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t")
    prev = F.lag("_t").over(in_bucket)
    cut = F.when(prev.isNotNull() & (F.col("_t") - prev >= gap), F.col("_t"))
    segments = (rows.withColumn("_cut", cut)
                .withColumn("_seg", F.coalesce(F.max("_cut").over(in_bucket), F.first("_t").over(in_bucket)))
                .groupBy("_k", "_b", "_seg")
                .agg(F.max("_t").alias("_end"), F.count(F.lit(1)).alias("_n")))

    by_key = Window.partitionBy("_k").orderBy("_seg")
    prev_end = F.lag("_end").over(by_key)
    opens = F.when(prev_end.isNull() | (F.col("_seg") - prev_end >= gap), F.col("_seg"))
    sessions = (segments.withColumn("_open", opens)
                .withColumn("_session", F.max("_open").over(by_key))
                .groupBy("_k", "_session")
                .agg(F.max("_end").alias("_last"), F.sum("_n").alias("size")))
    return sessions.select(F.col("_k").alias(key),
                           F.timestamp_micros("_session").alias("session_start"),
                           F.timestamp_micros("_last").alias("session_end"),
                           F.col("size").cast("bigint").alias("size"))
