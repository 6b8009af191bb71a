"""Exact search for the vectors with the largest inner products, in buckets of like length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tideline.llm.common import column, materialize

HITS = "query_id long, vec_id long, score long"
EXACT = float(1 << 53)
STEEP = 0.5  # from this cosine on, single coordinates rule out most vectors


def quantize(vectors: DataFrame, scale: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id, vector, norm`` with components ``floor(scale * x)`` as packed 64-bit integers.

    Leaves out vectors that are NULL or have a NULL, NaN or infinite component. Empty vectors have norm 0.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                x = np.array(x if x is not None and None not in x else [np.nan], dtype=np.float64)
                if np.isfinite(x).all():
                    x = np.floor(scale * x)
                    rows.append((vec_id, x.astype("<i8").tobytes(), float(np.sqrt(x @ x))))
            columns = zip(*rows) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.float64()))],
                                             ["vec_id", "vector", "norm"])

    source = vectors.select(column(id_column).cast("long").alias("vec_id"), column(vector_column).alias("vector"))
    return source.mapInArrow(convert, "vec_id long, vector binary, norm double")


def _matrix(vectors: list[bytes], width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    width = max([width, *(len(v) // 8 for v in vectors)])
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in vectors), dtype="<i8").reshape(len(vectors), width)


class Bucket:
    """Candidates of like length, longest first."""

    def __init__(self, ids: list[int], vectors: list[bytes], norms: list[float]):
        order = np.lexsort((np.array([i if i is not None else 0 for i in ids]), -np.array(norms)))
        self.ids = np.array(ids, dtype=np.int64)[order]
        self.norms = np.array(norms)[order]
        self.whole = _matrix(vectors)[order]
        self.plain = self.whole.astype(np.float64)

    def products(self, rows: np.ndarray | slice, query: np.ndarray, norm: float) -> np.ndarray:
        """Exact inner products; in floating point where no sum can lose a digit."""
        width = min(self.whole.shape[1], len(query))
        if norm * self.norms[0] < EXACT:
            return (self.plain[rows, :width] @ query[:width].astype(np.float64)).astype(np.int64)
        return self.whole[rows, :width] @ query[:width]

    def search(self, query_id: int, query: np.ndarray, norm: float, least: int | None, k: int) -> list[tuple[int, int, int]]:
        """The ``k`` best candidates that reach ``least``, a score that ``k`` others are known to reach.

        ``least`` gives the cosine that the longest candidate needs. A high one is tested on the query's
        largest coordinates, as a vector this close to the query can't be far from it in any of them; a low
        one only cuts off the shorter candidates. What is left is multiplied out.
        """
        rows: np.ndarray | slice = slice(None)
        if least is not None and least > 0 and norm > 0:
            cosine = least / (norm * self.norms[0]) * (1 - 1e-9) if self.norms[0] else 2.0
            if cosine > 1:
                return []
            end = int(np.searchsorted(-self.norms, -least / norm * (1 - 1e-9), side="right"))
            rows = slice(0, end)
            if cosine >= STEEP:
                left = np.arange(end)
                for c in np.argsort(-np.abs(query[:self.whole.shape[1]]))[:3]:
                    unit = query[c] / norm
                    reach = np.sqrt((1 - cosine ** 2) * (1 - unit ** 2)) + 1e-9
                    low = unit * cosine - reach if unit > -cosine else -1 - 1e-9
                    high = unit * cosine + reach if unit < cosine else 1 + 1e-9
                    share = self.plain[left, c] / self.norms[left]
                    left = left[(share >= low) & (share <= high)]
                rows = left
        scores, ids = self.products(rows, query, norm), self.ids[rows]
        other = ids != query_id
        scores, ids = scores[other], ids[other]
        if len(scores) > k:
            worst = np.partition(scores, len(scores) - k)[len(scores) - k]
            near = scores >= worst
            scores, ids = scores[near], ids[near]
        best = np.lexsort((ids, -scores))[:k]
        return [(query_id, int(ids[i]), int(scores[i])) for i in best]


def search_buckets(candidates: DataFrame, queries: DataFrame, k: int, queries_at_once: int) -> DataFrame:
    """The ``k`` best of each bucket for each query dealt to it: ``query_id, vec_id, score``.

    ``candidates`` has ``bucket, vec_id, vector, norm``; ``queries`` also ``least``. A task holds one bucket
    at a time and lets about ``queries_at_once`` queries stream past; a bucket that more of them search goes to several tasks.
    """
    blocks = queries.groupBy("bucket").agg(F.ceil(F.count("*") / queries_at_once).cast("int").alias("blocks"))
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    both = candidates.join(blocks, "bucket").select("bucket", each, F.lit(0).alias("kind"), "vec_id", "vector", "norm", F.lit(None).cast("long").alias("least"))
    both = both.unionByName(queries.join(blocks, "bucket").select(
        "bucket", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), F.lit(1).alias("kind"), "vec_id", "vector", "norm", "least"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, bucket = None, [], None
        for batch in batches:
            hits = []
            for at, block, kind, vec_id, vector, norm, least in zip(*[c.to_pylist() for c in batch.columns]):
                if (at, block) != current:
                    current, held, bucket = (at, block), [], None
                if kind == 0:
                    held.append((vec_id, vector, norm))
                elif held or bucket:
                    if bucket is None:
                        bucket, held = Bucket(*map(list, zip(*held))), []
                    hits += bucket.search(vec_id, np.frombuffer(vector, dtype="<i8"), norm, least, k)
            columns = zip(*hits) if hits else [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return both.repartition("bucket", "block").sortWithinPartitions("bucket", "block", "kind").mapInArrow(search, HITS)


def top_products(vectors: DataFrame, is_query, k: int, scale: int = 256, bucket_size: int = 8192, queries_at_once: int = 2048,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each vector with ``is_query`` (a condition on ``vec_id``), the ``k`` others with the largest inner products.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller id. Components are
    ``floor(scale * x)``, and scores are exact as long as they fit in 64 bits. Vectors with a missing id, or
    that are NULL or not finite, take no part; shorter ones count as if they ended in zeros; rows that repeat an
    id are candidates each, but never of a query with their id, which is the first of them by its bytes.

    Vectors of like length (within 5%) form a class, cut into buckets of about ``bucket_size``, numbered from
    the longest. All queries search the first bucket; the scores found there then decide which
    further buckets a query must visit.
    """
    every = materialize(quantize(vectors.where(column(id_column).isNotNull()), scale, id_column, vector_column), "vectors")
    band = F.when(F.col("norm") > 0, F.floor(F.log("norm") / F.log(F.lit(1.05)))).otherwise(F.lit(-1)).cast("int")
    every = every.withColumn("band", band)
    # one row for each 5% of length: some hundred at most
    bands = every.groupBy("band").agg(F.count("*").alias("n"), F.max("norm").alias("longest")).orderBy(F.desc("band")).collect()
    spark, first, table = vectors.sparkSession, 0, []
    for r in bands:
        wide = -(-r["n"] // bucket_size)
        table.append((r["band"], first, wide, r["longest"]))
        first += wide
    bounds = spark.createDataFrame(table, "band int, first_bucket int, wide int, longest double")
    salt = F.pmod(F.xxhash64("vec_id"), F.col("wide")).cast("int")
    candidates = every.join(F.broadcast(bounds), "band").withColumn("bucket", F.col("first_bucket") + salt)
    queries = every.where(is_query).groupBy("vec_id").agg(F.min(F.struct("vector", "norm")).alias("own")).select("vec_id", "own.*")
    queries = materialize(queries.withColumn("bucket", F.lit(0)), "queries")
    none = F.lit(None).cast("long")
    start = search_buckets(candidates.where("bucket = 0"), queries.select("*", none.alias("least")), k, queries_at_once)
    start = materialize(start, "first-bucket")
    least = start.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    # buckets lie in the order of length, so those that can hold a better one come first
    visits = queries.drop("bucket").join(least, F.col("vec_id") == F.col("query_id"), "left").drop("query_id")
    reach = [F.when(F.col("least").isNull() | (F.col("least") <= F.col("norm") * longest * (1 + 1e-9)), F.lit(begin + wide)).otherwise(F.lit(0))
             for _, begin, wide, longest in table]
    last = F.greatest(*reach, F.lit(0)) if reach else F.lit(0)
    visits = visits.withColumn("last", last).where("last > 1").withColumn("bucket", F.explode(F.sequence(F.lit(1), F.col("last") - 1)))
    hits = start.unionByName(search_buckets(candidates.where("bucket > 0"), visits, k, queries_at_once))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
