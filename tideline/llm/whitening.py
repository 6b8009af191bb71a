"""Whitening of embeddings: projections on the components of their covariance, scaled to variance 1."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import column, materialize

NEGLIGIBLE = 8 * np.finfo(np.float64).eps
SPECTRUM = "n long, sums binary, mean binary, basis binary, spread binary"
MERGED_AT_ONCE = 16


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x))``, each as a pole nearby (its index) and the way from there.

    ``poles`` rise strictly and ``weights`` are positive, so one root lies behind each pole. Each step fits
    one pole on either side to the function, and halves the interval instead if that would leave it.
    """
    size = len(poles)
    left = np.arange(size)
    last = size - 1
    gaps = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    near = (middle >= 0) | (left == last)
    origin = np.where(near, left, np.minimum(left + 1, last))
    low, high = np.where(near, 0.0, -gaps / 2), np.where(near, gaps / 2, 0.0)
    if middle[last] < 0:
        low[last], high[last] = gaps[last] / 2, gaps[last]
    away = poles - poles[origin][:, None]
    before = away[left, left]
    after = np.append(away[left[:last], left[1:]], np.inf)
    one, under = np.ones(size), np.tri(size)
    step = (low + high) / 2
    for _ in range(60):
        parts = weights / (away - step[:, None])
        value = 1 + parts @ one
        found = np.abs(value) <= 1e-10 * (1 + np.abs(parts) @ one)
        if found.all():
            break
        low, high = np.where(value < 0, step, low), np.where(value < 0, high, step)
        np.square(parts, out=parts)
        slope, rise = parts @ (1 / weights), (parts * under) @ (1 / weights)
        a, b = before - step, after - step
        b[last] = 0.0
        p, q = (a + b) * value - a * b * slope, a * b * value
        c = value - a * rise - b * (slope - rise)
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            guess = step + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
            guess[last] = step[last] + a[last] * value[last] / (value[last] - a[last] * slope[last])
        step = np.where(found, step, np.where((guess > low) & (guess < high), guess, (low + high) / 2))
    return origin, step


class Spectrum:
    """Number, mean and scatter (the sum of centred products) of vectors, the scatter as eigenvalues and eigenvectors.

    ``basis`` has a column for each direction seen so far, ``spread`` its eigenvalue.
    """

    def __init__(self, width: int):
        self.n = 0
        self.mean = np.zeros(width)
        self.basis = np.zeros((width, 0))
        self.spread = np.zeros(0)

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector: the scatter changes by the product of its distance from the mean with itself."""
        change = vector - self.mean
        self.n += 1
        self.mean = self.mean + change / self.n
        if self.n > 1:
            self.update(change, (self.n - 1) / self.n)

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of ``other``, one update for each of its directions and one for the distance of the means."""
        if not other.n:
            return
        change, n = other.mean - self.mean, self.n
        self.n += other.n
        self.mean = self.mean + change * (other.n / self.n)
        for direction, spread in zip(other.basis.T, other.spread):
            self.update(direction, float(spread))
        if n:
            self.update(change, n * other.n / self.n)

    def update(self, change: np.ndarray, weight: float) -> None:
        """Add ``weight`` times the product of ``change`` with itself to the scatter.

        Directions that hardly take part are set aside first (deflation): those with a negligible share of the
        change, and one of each two equal eigenvalues, after a turn of both that leaves it no share.
        """
        share = self.basis.T @ change
        rest = change - self.basis @ share
        more = self.basis.T @ rest
        rest, share = rest - self.basis @ more, share + more
        length, new = float(np.sqrt(change @ change)), float(np.sqrt(rest @ rest))
        if weight * length <= 0:
            return
        if new > 1e-10 * length and len(self.spread) < len(self.mean):
            self.basis = np.column_stack([self.basis, rest / new])
            self.spread, share = np.append(self.spread, 0.0), np.append(share, new)
        limit = NEGLIGIBLE * max(self.spread.max(), weight * length * length)
        active = np.flatnonzero(weight * length * np.abs(share) > limit)
        active = active[np.argsort(self.spread[active], kind="stable")]
        if (np.diff(self.spread[active]) <= limit).any():
            for i, j in zip(active, active[1:]):
                if self.spread[j] - self.spread[i] <= limit:
                    size = np.hypot(share[i], share[j])
                    c, s = share[j] / size, share[i] / size
                    self.basis[:, [i, j]] = self.basis[:, [i, j]] @ np.array([[c, s], [-s, c]])
                    share[i], share[j] = 0.0, size
            active = active[share[active] != 0]
        if not len(active):
            return
        poles, share = self.spread[active], share[active]
        origin, step = secular_roots(poles, weight * share * share)
        # The shares for which these roots are exact. Vectors made from them are orthogonal, however exact the roots are.
        distance = (poles[origin] - poles[:, None]) + step
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1.0)
        share = np.copysign(np.sqrt(np.abs(np.prod(distance / between, axis=1))), share)
        vectors = share[:, None] / distance
        vectors /= np.sqrt((vectors * vectors).sum(axis=0))
        self.basis[:, active] = self.basis[:, active] @ vectors
        self.spread[active] = poles[origin] + step

    def packed(self) -> tuple[int, bytes, bytes, bytes]:
        return self.n, self.mean.tobytes(), np.ascontiguousarray(self.basis).tobytes(), self.spread.tobytes()

    @classmethod
    def unpacked(cls, n: int, mean: bytes, basis: bytes, spread: bytes) -> Spectrum:
        own = cls(len(mean) // 8)
        own.n, own.mean, own.spread = n, np.frombuffer(mean), np.frombuffer(spread).copy()
        own.basis = np.frombuffer(basis).reshape(len(own.mean), len(own.spread)).copy()
        return own


def whole_vectors(vectors: pa.Array, width: int, scale: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``vectors`` that take part, and their components as ``floor(scale * x) + shift``.

    Left out are NULL vectors and those with a NULL, NaN or infinite component. Shorter ones end in zeros.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    flat = pc.cast(vectors.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    takes_part = vectors.is_valid().to_numpy(zero_copy_only=False)
    takes_part[row[~np.isfinite(flat)]] = False
    whole = np.zeros((len(lengths), width))
    whole[row, place] = flat
    return np.flatnonzero(takes_part), np.floor(scale * whole[takes_part]).astype(np.int64) + shift


def deviations(whole: np.ndarray, n: int, sums: list[int]) -> list[Decimal]:
    """Exact ``sum((n * x - sums) ** 2)`` of each row."""
    furthest = max((abs(n * int(x) - s) for end in (whole.min(axis=0), whole.max(axis=0)) for x, s in zip(end, sums)), default=0)
    if max(furthest * furthest * len(sums), n * int(np.abs(whole).max(initial=0))) < 1 << 63:
        away = n * whole - np.array(sums, dtype=np.int64)
        return [Decimal(x) for x in (away * away).sum(axis=1).tolist()]
    return [Decimal(sum((n * x - s) ** 2 for x, s in zip(row, sums))) for row in whole.tolist()]


def fit_spectrum(vectors: DataFrame, width: int, scale: int, shift: int) -> tuple[int, list[int], np.ndarray]:
    """Number and exact component sums of ``vector``, and a basis close to the components of its covariance.

    Each task updates a spectrum vector by vector. The spectra, one small row for each task, are then merged
    ``MERGED_AT_ONCE`` at a time until one is left.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sums = Spectrum(width), np.zeros(width, dtype=np.int64)
        for batch in batches:
            whole = whole_vectors(batch.column(0), width, scale, shift)[1]
            sums += whole.sum(axis=0)
            for vector in whole.astype(np.float64):
                own.add(vector)
        yield packed_batch([(own.packed(), sums.tobytes())])

    def packed_batch(rows: list) -> pa.RecordBatch:
        columns = zip(*[(n, sums, mean, basis, spread) for (n, mean, basis, spread), sums in rows])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.binary()] * 4])],
                                          ["n", "sums", "mean", "basis", "spread"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sums = None, np.zeros(width, dtype=np.int64)
        for batch in batches:
            for part in batch.select(["n", "sums", "mean", "basis", "spread"]).to_pylist():
                sums += np.frombuffer(part.pop("sums"), dtype=np.int64)
                other = Spectrum.unpacked(**part)
                if own is None or not own.n:
                    own = other
                else:
                    own.merge(other)
        if own is not None:
            yield packed_batch([(own.packed(), sums.tobytes())])

    spectra = materialize(vectors.mapInArrow(fit, SPECTRUM), "spectra")
    while (left := spectra.count()) > 1:
        groups = -(-left // MERGED_AT_ONCE)
        spectra = materialize(spectra.repartition(groups).mapInArrow(merge, SPECTRUM), "spectra")
    result = spectra.first()
    if result is None:
        return 0, [0] * width, np.zeros((width, 0))
    own = Spectrum.unpacked(result["n"], result["mean"], result["basis"], result["spread"])
    # directions without any variance complete the basis
    basis = np.linalg.qr(np.column_stack([own.basis, np.eye(width)]))[0]
    return own.n, np.frombuffer(result["sums"], dtype=np.int64).tolist(), basis


def projected_products(vectors: DataFrame, center: np.ndarray, basis: np.ndarray, scale: int, shift: int) -> np.ndarray:
    """The summed products of all pairs of coordinates of ``vector - center`` in ``basis``."""
    width, size = basis.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            own = (whole_vectors(batch.column(0), width, scale, shift)[1] - center) @ basis
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    summed = vectors.mapInArrow(multiply, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(size * size)
    for cell, value in summed.collect():  # as many numbers as a vector has squared
        total[cell] = value
    return total.reshape(size, size)


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, shift: int = 100_000,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project vectors on the ``components`` main components of their covariance, each scaled to variance 1.

    Returns for each vector and component (from 1, by falling variance): ``vec_id, component, n``, the exact
    ``deviation`` of ``n`` times the vector from the sum of all (squared, in all dimensions), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the covariance of
    ``whitened`` is from the identity, measured on all vectors). Components of a vector count as
    ``floor(scale * x) + shift``.

    NULL vectors and those with a NULL or infinite component take no part; shorter ones end in zeros; repeated
    rows and NULL ids count like others. Along a component without variance ``whitened`` is 0. An
    empty table gives an empty result.

    The tasks' spectra only have to find the right space: the last step (Rayleigh-Ritz) solves the
    covariance in their basis, summed over all vectors about the exact mean, to full precision.
    """
    source = vectors.select(column(vector_column).alias("vector"))
    width = max(source.agg(F.max(F.size("vector"))).first()[0] or 0, 0)
    n, sums, basis = fit_spectrum(source, width, scale, shift)
    center = np.array([s / max(n, 1) for s in sums])
    variance, turn = np.linalg.eigh(projected_products(source, center, basis, scale, shift) / max(n, 1))
    kept = np.argsort(-variance, kind="stable")[:components]
    total = max(float(variance.sum()), 0.0)
    varies = variance[kept] > total * 1e-13
    axes = basis @ turn[:, kept] * np.where(varies, 1 / np.sqrt(np.where(varies, variance[kept], 1)), 0)
    share = (np.where(varies, variance[kept], 0) / (total or 1)).tolist()
    found = projected_products(source, center, axes, scale, shift) / max(n, 1)
    error = float(np.abs(found - np.diag(varies.astype(float))).max(initial=0))
    count = len(kept)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = whole_vectors(batch.column(1), width, scale, shift)
            if not len(rows) or not count:
                continue
            away = pa.array(deviations(whole, n, sums), pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(rows)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                 away.take(each), pa.array(((whole - center) @ axes).ravel())], ["vec_id", "component", "deviation", "whitened"])

    rows = vectors.select(column(id_column).cast("long").alias("vec_id"), column(vector_column).alias("vector"))
    projected = rows.mapInArrow(project, "vec_id long, component int, deviation decimal(38,0), whitened double")
    explained = F.element_at(F.array(*[F.lit(x) for x in share or [0.0]]), F.col("component"))
    return projected.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                            explained.alias("explained"), F.lit(error).alias("identity_error"))
