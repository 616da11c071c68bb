"""Whitened embeddings: the leading principal components, each scaled to unit variance.

Tasks add up the covariance of the vectors; only that matrix, whose size depends on the
number of dimensions alone, reaches the driver. There its spectrum is cut into slices:
the pivots of an LDLᵀ factorisation of the shifted matrix tell how many eigenvalues lie
above the shift, which isolates the k-th largest one. Rayleigh quotient iteration then
finds its eigenvector, and two more counts prove that it is the k-th.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors become whole numbers, so that their sums are exact: floor(SCALE * component) + OFFSET.
SCALE, OFFSET = 1024, 100_000
# Shifts tried at once when a slice of the spectrum is narrowed.
SHIFTS = 32
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            a[k + 1:, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of LDLᵀ of the shifted matrix."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot, above = np.full(len(shifts), np.inf), np.zeros(len(shifts), np.int64)
    for entry, off in zip(diagonal, np.concatenate([[0.0], beside]), strict=True):
        pivot = entry - shifts - off * off / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Eigenvalues that can't be told from zero are left out. Equal ones get orthogonal vectors.
    """
    if not matrix.any():
        return np.empty(0), np.empty((len(matrix), 0))
    diagonal, beside = tridiagonal(matrix)
    size = float(np.abs(matrix).sum(1).max())
    unsure = 4 * len(matrix) * np.finfo(float).eps * size
    values, vectors = [], np.empty((len(matrix), 0))
    random = np.random.default_rng(0)
    for number in range(1, min(most, len(matrix)) + 1):
        low, high = -unsure, size + unsure
        while True:
            shifts = np.linspace(low, high, SHIFTS)
            last = int(np.flatnonzero(count_above(diagonal, beside, shifts) >= number).max(initial=0))
            low, high = shifts[last], shifts[min(last + 1, SHIFTS - 1)]
            value, vector = _rayleigh(matrix, vectors, (low + high) / 2, random.standard_normal(len(matrix)))
            below, above = count_above(diagonal, beside, np.array([value - unsure, value + unsure]))
            if above < number <= below or high - low <= unsure / SHIFTS:
                break
        if value <= unsure:
            break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, found: np.ndarray, shift: float, start: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near `shift` and its unit vector, orthogonal to those already found."""
    eye, step = np.eye(len(matrix)), np.finfo(float).eps * np.abs(matrix).max()
    vector, value = start, shift
    for turn in range(12):
        try:
            vector = np.linalg.solve(matrix - value * eye, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + step) * eye, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        vector = vector / np.linalg.norm(vector)
        before, quotient = value, float(vector @ matrix @ vector)
        # The first solutions stay at the middle of the slice, so that they turn to the eigenvalue in it.
        value = quotient if turn else shift
        if turn > 1 and abs(value - before) <= step:
            break
    return value, vector


def _whole_vectors(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("x")
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _covariance(rows: DataFrame, n: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of `measure`, which gives centred vectors for the whole-numbered ones."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                centred = measure(_whole_vectors(batch))
                part = centred.T @ centred
                total = part if total is None else total + part
        if total is not None:
            yield matrix_rows(range(len(total)), list(total))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, row in enumerate(batch.column("row").to_pylist()):
                values = np.asarray(batch.column("products")[at].values)
                totals[row] = totals[row] + values if row in totals else values
        if totals:
            yield matrix_rows(totals, list(totals.values()))

    def matrix_rows(numbers, values: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(numbers), pa.int64()),
                                           pa.array(values, pa.list_(pa.float64()))], names=["row", "products"])

    schema = "row long, products array<double>"
    summed = rows.select("x").mapInArrow(products, schema).repartition("row").mapInArrow(add, schema)
    return np.array([r["products"] for r in sorted(summed.collect(), key=lambda r: r["row"])]) / n


def whiten_vectors(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row for each usable row of (vec_id, embedding) and each of the leading components.

    `whitened` is the vector's deviation from the mean along the component, over the
    component's standard deviation; `explained` is the component's share of the
    variance; `deviation` is the squared distance from the mean times n squared, exact,
    or null where a long can't hold it; `identity_error` tells how far the covariance of
    the whitened vectors is from the identity.

    Left out are vectors that are null or empty or that hold null or non-finite
    components or such of 2^52 or more, and those of another length than most (of
    equally frequent lengths, the greatest counts). Repeated rows count as often as
    they occur. There are fewer components if the vectors span fewer dimensions, so
    equal vectors, a single one and an empty table give no rows. Other columns are
    ignored.
    """
    c = F.col("embedding").cast("array<double>")
    usable = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float(1 << 52))) & (F.size(c) > 0)
    rows = vectors.where(F.coalesce(usable, F.lit(False))) \
        .select("vec_id", F.transform(c, lambda v: F.try_add(F.floor(v * SCALE), F.lit(OFFSET))).alias("x"))
    sums = rows.select(F.size("x").alias("size"), F.posexplode("x")).groupBy("size", "pos") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()
    if not sums:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    n, length = max((r["n"], r["size"]) for r in sums)
    totals = [int(r["total"]) for r in sorted(sums, key=lambda r: r["pos"]) if r["size"] == length]
    rows = rows.where(F.size("x") == length)
    # The mean as a whole number and a rest of less than n / n, which keeps differences from it precise.
    mean, rest = (np.array([f(t, n) for t in totals]) for f in (int.__floordiv__, int.__mod__))

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - mean) - rest / n

    covariance = _covariance(rows, n, centred)
    values, axes = leading_eigenpairs(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    explained, axes = values / np.trace(covariance), axes / np.sqrt(values)
    error = float(np.abs(_covariance(rows, n, lambda x: centred(x) @ axes) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = _whole_vectors(batch), len(values)
            gap = n * (x - mean) - rest
            fits = (n * np.abs((x - mean).astype(float)) + n) ** 2 @ np.ones(length) < float(1 << 63)
            deviation = pa.array((gap * gap).sum(1), mask=~fits)
            again = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(again), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(again), n)), deviation.take(again), pa.array((centred(x) @ axes).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(again), error))],
                names=[field.split()[0] for field in WHITENED.split(", ")])

    return rows.mapInArrow(project, WHITENED)
