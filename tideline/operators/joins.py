"""Joins against dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``fact`` to a dimension that holds only the columns it needs.

    The planner decides by bytes, at run time too, whether the dimension is small enough to go to
    every task; otherwise it joins by key and splits skewed keys.
    """
    return fact.join(dim, on, how)
