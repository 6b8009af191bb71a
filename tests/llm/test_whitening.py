"""Whitening against a direct solution; all vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<double>, component int"


def table(spark, vectors, parts=5):
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], SCHEMA).repartition(parts)


def direct(vectors):
    """Whole-number vectors, their exact deviations, and whitened coordinates up to sign."""
    x = np.floor(1024 * np.array(vectors, dtype=float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    away = x - sums / n
    values, axes = np.linalg.eigh(away.T @ away / n)
    values, axes = values[::-1], axes[:, ::-1]
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    return exact, away @ axes / np.sqrt(values), values / values.sum()


def test_whitened_vectors_equal_a_direct_solution(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(0.05, 0.4, 12)).tolist()
    vectors[40:120] = [vectors[40]] * 80  # one group of copies
    odd = [None, [None] + [0.1] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows = {}
    for r in whitening.whiten(table(spark, vectors + odd), components=5).collect():
        rows.setdefault(r["vec_id"], {})[r["component"]] = r
    exact, whitened, share = direct(vectors)
    assert sorted(rows) == list(range(300)) and all(sorted(r) == [1, 2, 3, 4, 5] for r in rows.values())
    got = np.array([[rows[i][c]["whitened"] for c in range(1, 6)] for i in range(300)])
    got *= np.sign((got * whitened[:, :5]).sum(axis=0))
    assert np.allclose(got, whitened[:, :5], atol=1e-9)
    assert [int(rows[i][1]["deviation"]) for i in range(300)] == exact
    assert np.allclose([rows[0][c]["explained"] for c in range(1, 6)], share[:5], rtol=1e-9)
    assert {r["n"] for v in rows.values() for r in v.values()} == {300} and rows[0][1]["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.5, 0.25]], [[0.5, 0.25]] * 7, [[0.1], [0.2, 0.3, 0.4], [0.5, 0.1]]])
def test_degenerate_tables(spark, vectors):
    """No vectors, one, equal ones, and ones of different length."""
    rows = whitening.whiten(table(spark, vectors, 3)).collect()
    width = max((len(v) for v in vectors if v), default=0)
    assert len(rows) == width * sum(v is not None for v in vectors)
    assert all(np.isfinite(r["whitened"]) and r["identity_error"] < 1e-6 for r in rows)


def test_spectra_take_in_copies_and_merge():
    rng = np.random.default_rng(1)
    x = np.floor(100 * rng.normal(size=(200, 9)))
    x[50:] = x[rng.integers(0, 50, 150)]
    x[:, 3], x[:, 4] = 7, x[:, 5]  # a constant and two equal dimensions
    parts = [whitening.Spectrum(9) for _ in range(3)]
    for row, part in zip(x, np.arange(200) % 3):
        parts[part].add(row)
    whole = whitening.Spectrum(9)
    for part in parts:
        whole.merge(whitening.Spectrum.unpacked(*part.packed()))
    away = x - x.mean(axis=0)
    assert whole.n == 200 and np.allclose(whole.mean, x.mean(axis=0))
    assert np.allclose(whole.basis * whole.spread @ whole.basis.T, away.T @ away, atol=1e-6)
    assert np.allclose(whole.basis.T @ whole.basis, np.eye(whole.basis.shape[1]), atol=1e-12)


def test_deviations_beyond_64_bits():
    whole = np.array([[1 << 40, 5], [3, 1 << 41]])
    n, sums = 1 << 20, [12345, 999]
    assert list(map(int, whitening.deviations(whole, n, sums))) == [sum((n * int(a) - s) ** 2 for a, s in zip(r, sums)) for r in whole]


def test_query_columns(spark, odd_dir):
    result = queries.whitened_vectors(spark, odd_dir)
    assert dict(result.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double",
                                   "explained": "double", "identity_error": "double"}
    usable = spark.read.parquet(f"{odd_dir}/embeddings.parquet").where(
        "embedding is not null and forall(embedding, x -> x is not null and not isnan(x))").count()
    seen = result.groupBy("component").agg(F.count("*").alias("n"), F.avg("whitened").alias("mean"), F.max("identity_error").alias("error")).collect()
    assert len(seen) == 8 and all(r["n"] == usable and abs(r["mean"]) < 1e-9 and r["error"] < 1e-4 for r in seen)
