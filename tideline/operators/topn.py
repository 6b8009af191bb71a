"""Exact top-n of a large table without funnelling every task's n best rows into one task.

A global ``orderBy(...).limit(n)`` keeps n rows per task and merges them all in
one task: with many tasks that is many times n rows. Here the leading sort
column is first cut with an approximate quantile (a mergeable sketch built per
task), and the exact top-n runs only over rows at or above the cut. Each round
shrinks the candidates by about the sketch's accuracy; only scalars reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_n(df: DataFrame, lead: str, order: Sequence[Column], n: int, accuracy: int = 10_000,
          slack: int = 4) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``, whose first key is ``lead`` descending.

    While more than ``slack * n`` candidates remain, rows below an approximate
    cut on ``lead`` are dropped; the cut always keeps at least ``n`` rows
    (checked by a count), so the result is exact. Ties at the cut are kept.
    """
    candidates = df
    count = candidates.count()
    while count > slack * n:
        keep = min(1.0, (2 * n) / count + 2.0 / accuracy)
        cut = candidates.select(F.percentile_approx(F.col(lead), F.lit(1.0 - keep), accuracy)).first()[0]
        if cut is None:
            break
        narrowed = candidates.where(F.col(lead) >= F.lit(cut))
        narrowed_count = narrowed.count()
        if narrowed_count < n or narrowed_count >= count:
            break
        candidates, count = narrowed, narrowed_count
    return candidates.orderBy(*order).limit(n)
