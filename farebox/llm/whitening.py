"""Whiten embeddings along the leading axes of their covariance.

Spark adds up the covariance matrix; what remains is a matrix as large as one
vector is long, whatever the number of vectors. Its leading eigenvalues are
found by slicing the spectrum: the signs in a factorisation L D L' of the matrix
less a shift tell how many eigenvalues lie below that shift. Shifts are halved
until each eigenvalue has an interval of its own, a Rayleigh quotient iteration
then closes in on it, and counts on both sides prove which one it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.storage import materialize

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000  # entries become whole numbers above 0
LARGEST = 1 << 20  # sums of larger entries might not fit into 64 bits
FLAT = 1e-12  # share of the whole variance below which an axis counts as constant


def whole_number_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``x``, the entries of ``column`` scaled to whole numbers.

    Vectors that are null or empty, hold entries that are null, not finite or
    beyond ``LARGEST``, or have another length than most, are left out. An
    earlier column ``x`` is replaced.
    """
    entries = F.col(column)
    usable = vectors.where(entries.isNotNull() & (F.size(column) > 0)).where(
        F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    )
    lengths = usable.groupBy(F.size(column).alias("length")).count().sort(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size(column) == (lengths.length if lengths else 0))
    return usable.withColumn("x", F.transform(column, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _add_up(df: DataFrame, column: str, part, kind: str) -> np.ndarray:
    """Sum of ``part`` over batches of vectors; it returns as many numbers for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = part(_matrix(batch.column(0)))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    parts = df.select(column).mapInArrow(run, f"sums array<{kind}>").select(F.posexplode("sums").alias("place", "value"))
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).collect()  # a row for each entry of the matrix
    return np.array([row.value for row in sorted(sums, key=lambda row: row.place)])


def covariance(df: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums and their covariance, centred before multiplying."""
    kind = df.schema[column].dataType.elementType.simpleString()
    totals = _add_up(df, column, lambda x: np.append(x.sum(axis=0), len(x)).astype(x.dtype), kind)
    if not len(totals):
        return 0, np.zeros(0), np.zeros((0, 0))
    n, sums = int(totals[-1]), totals[:-1]

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return (centred.T @ centred).ravel()

    return n, sums, _add_up(df, column, products, "double").reshape(len(sums), -1) / n


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are less than ``shift``.

    Each step takes out the largest diagonal entry or, where that is small, the
    two rows of the largest entry, which bring one eigenvalue of either sign.
    """
    rest, below = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        row, column = np.unravel_index(size.argmax(), size.shape)
        if not size[row, column]:
            break
        best = int(size.diagonal().argmax())
        one = size[best, best] >= 0.64 * size[row, column]
        taken = [best] if one else [row, column]
        below += rest[best, best] < 0 if one else 1
        others = np.delete(np.arange(len(rest)), taken)
        side = rest[np.ix_(others, taken)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(taken, taken)], side.T)
        rest = (rest + rest.T) / 2
    return int(below)


def leading_axes(matrix: np.ndarray, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Axes along which nothing varies are left out. The largest entry of every
    eigenvector is positive. Equal eigenvalues get any axes at right angles.
    """
    size, variance = len(matrix), float(np.trace(matrix))
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    close = 1e-13 * top  # eigenvalues nearer than this are taken for equal
    values: list[float] = []
    axes = np.zeros((size, 0))
    rng = np.random.default_rng(1)

    def above(shift: float) -> int:
        return size - eigenvalues_below(matrix, shift)

    for number in range(1, min(components, size) + 1):
        if not variance or above(FLAT * variance) < number:
            break
        low, high = FLAT * variance, 1.001 * top
        n_low, n_high = above(low), above(high)
        while True:
            while n_low - n_high > 1 and high - low > close:
                middle = (low + high) / 2
                if (n := above(middle)) >= number:
                    low, n_low = middle, n
                else:
                    high, n_high = middle, n
            value, axis = _refine(matrix, (low + high) / 2, axes, rng.standard_normal(size), top)
            margin = 1e-12 * top
            if above(value + margin) < number <= above(value - margin) or high - low <= close:
                break
            # The iteration left for a neighbour: start nearer.
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value)
        axes = np.column_stack([axes, axis * np.sign(axis[np.abs(axis).argmax()])])
    return np.array(values), axes


def _refine(matrix: np.ndarray, value: float, found: np.ndarray, axis: np.ndarray, top: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``value``, at right angles to the axes ``found``."""
    for step in range(30):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            axis = np.linalg.solve(shifted, axis)
        except np.linalg.LinAlgError:  # the value is exact; a hair beside it the axis comes out
            axis = np.linalg.solve(shifted + 1e-15 * top * np.eye(len(matrix)), axis)
        for _ in range(2):
            axis = axis - found @ (found.T @ axis)
            axis /= np.linalg.norm(axis)
        if step >= 2:  # the first steps keep the shift, to settle on the eigenvalue next to it
            value = float(axis @ matrix @ axis)
            if np.linalg.norm(matrix @ axis - value * axis) <= 4e-16 * len(matrix) * top:
                break
    return value, axis


@dataclass(frozen=True)
class Whitening:
    """Where a set of vectors lies and how it varies; all sizes depend on their length only."""

    n: int
    sums: np.ndarray
    variances: np.ndarray  # along the axes, falling
    axes: np.ndarray
    variance: float  # of all entries together


def fit_whitening(vectors: DataFrame, column: str = "x", components: int = COMPONENTS) -> Whitening:
    """Fit to all ``vectors``, of one length and without nulls."""
    n, sums, matrix = covariance(vectors, column)
    return Whitening(n, sums, *leading_axes(matrix, components), float(np.trace(matrix)))


def whiten(vectors: DataFrame, fit: Whitening, key: str = "vec_id", column: str = "x") -> DataFrame:
    """Per vector: ``key``, deviation and ``whitened``, its coordinates scaled to variance 1.

    The deviation is the exact squared distance from the mean, times n squared;
    null where it doesn't fit into 64 bits. ``column`` holds whole numbers.
    """
    scaled = fit.axes / np.sqrt(fit.variances)
    limit = 1 << 63

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            gap = fit.n * _matrix(batch.column(1)) - fit.sums
            if float(np.abs(gap).max()) ** 2 * gap.shape[1] < limit:
                deviation = (gap * gap).sum(axis=1).tolist()
            else:
                deviation = [d if d < limit else None for d in (gap.astype(object) ** 2).sum(axis=1)]
            whitened = (gap / fit.n) @ scaled
            ends = np.arange(len(gap) + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(ends, whitened.ravel())],
                [key, "deviation", "whitened"],
            )

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInArrow(run, f"`{key}` {kind}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their leading axes, a row per vector and component.

    Vectors that ``whole_number_vectors`` leaves out have no rows; if all the
    others are equal, there are none at all.
    """
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    vectors = whole_number_vectors(vectors).select("vec_id", "x")
    fit = fit_whitening(vectors)
    whitened = materialize(whiten(vectors, fit), "whitened")
    error = 0.0
    if len(fit.variances):
        error = float(np.abs(covariance(whitened, "whitened")[2] - np.eye(len(fit.variances))).max())
    explained = F.array(*(F.lit(float(v / fit.variance)) for v in fit.variances)).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(explained, F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error"),
    )
