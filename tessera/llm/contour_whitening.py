"""Whitening of embedding vectors with components found by contour integration.

Vectors are put on a grid of whole numbers, so that sums and products over any
number of them are exact, whatever the order. Spark adds up the products of the
centred vectors; their covariance, a table of dimensions by dimensions, is all
that the eigenvalue solver sees.

The solver (FEAST) cuts the upper spectrum into intervals. Solutions of the
covariance shifted by a few complex numbers on a circle around an interval add
up to a projection on its eigenvectors, from which Rayleigh-Ritz takes the
components. The number of eigenvalues in an interval is known from the inertia
of the shifted matrix, so none is missed.

Vectors that are null or have null, non-finite or extremely large entries are
left out, and so are those of another length than most (of equally frequent
lengths, the longest counts). Components without variance can't be scaled and
are left out too. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

LARGEST = float(1 << 40)
NODES = 8        # of the quadrature on each half circle
PER_INTERVAL = 8
PRECISION = 1e-14


# --- eigenvalues of the covariance ------------------------------------------------------

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the symmetric ``matrix``'s eigenvalues (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            rest = a[k + 1:, k:]
            rest -= 2 * np.outer(v, v @ rest)
            rest = a[k:, k + 1:]
            rest -= 2 * np.outer(rest @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: positive pivots of the shifted matrix (its inertia)."""
    tiny = np.finfo(float).tiny ** 0.5
    above, pivot = 0, 1.0
    for d, s in zip(diagonal.tolist(), [0.0, *side.tolist()]):
        pivot = d - shift - s * s / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def spectrum_intervals(diagonal: np.ndarray, side: np.ndarray, wanted: int, least: float) -> list[tuple[float, float, int]]:
    """``(low, high, eigenvalues inside)`` from the top until ``wanted`` eigenvalues above ``least`` are covered.

    Ends lie in gaps of the spectrum as far as there are any.
    """
    reach = np.abs(np.append(side, 0)) + np.abs(np.insert(side, 0, 0))
    top = float((diagonal + reach).max()) * (1 + 1e-9) + least
    wanted = min(wanted, count_above(diagonal, side, least))

    def gap(low: float, high: float) -> float:
        """A point between ``low`` and ``high`` with no eigenvalue close by, if there is one."""
        width = high - low
        for part in (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8):
            at = low + part * width
            if count_above(diagonal, side, at - width / 50) == count_above(diagonal, side, at + width / 50):
                return at
        return low + width / 2

    low, high = least, top  # close in on the last wanted eigenvalue from below
    while high - low > 1e-3 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(diagonal, side, middle) >= wanted else (low, middle)
    bottom = max(least, gap(low * 0.98, low)) if low > least else least
    done, open_ = [], [(bottom, top)]
    while open_:
        low, high = open_.pop()
        inside = count_above(diagonal, side, low) - count_above(diagonal, side, high)
        if inside > PER_INTERVAL and high - low > 1e-6 * top:
            middle = gap(low, high)
            open_ += [(low, middle), (middle, high)]
        elif inside:
            done.append((low, high, inside))
    return done


def interval_components(matrix: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """Unit eigenvectors, as columns, of the ``inside`` eigenvalues of ``matrix`` in an interval."""
    n, scale = len(matrix), np.linalg.norm(matrix)
    x, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (x + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    size, good = min(n, 2 * inside + 4), False
    basis = np.random.default_rng(7).standard_normal((n, size))
    while True:
        for _ in range(12):
            projected = np.zeros_like(basis)
            for t, w in zip(turn, weights):
                solved = np.linalg.solve((centre + radius * t) * np.eye(n) - matrix, basis.astype(complex))
                projected += (w * radius / 2 * t * solved).real
            basis, _ = np.linalg.qr(projected if size < n else basis)
            values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ mix
            found = (values > low) & (values <= high)
            error = np.linalg.norm(matrix @ basis[:, found] - basis[:, found] * values[found], axis=0)
            if good:
                return basis[:, found]
            good = found.sum() == inside and error.max() <= PRECISION * n * scale  # one more round takes it to the last digits
            if size == n:  # the whole space: what is found is all there is
                return basis[:, np.argsort(np.abs(values - centre))[:inside]]
        # Too many eigenvalues lie just outside: widen the space.
        size = min(n, 2 * size)
        basis = np.hstack([basis, np.random.default_rng(size).standard_normal((n, size - basis.shape[1]))])


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` largest eigenvalues that are not zero, falling, and their eigenvectors as columns."""
    least = 1e-12 * float(np.trace(matrix))
    if not least > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    parts = [interval_components(matrix, *i) for i in spectrum_intervals(*tridiagonal(matrix), wanted, least)]
    basis, _ = np.linalg.qr(np.hstack(parts))
    values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted], (basis @ mix)[:, ::-1][:, :wanted]


# --- vectors ----------------------------------------------------------------------------

def on_grid(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * entry) + offset`` of each entry; null if the vector can't be used."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("bigint") + offset))


def as_matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def exact_products(y: np.ndarray) -> np.ndarray:
    """``y`` transposed times ``y`` for whole numbers, without rounding."""
    if len(y) and float(np.abs(y).max()) ** 2 * len(y) >= 1 << 53:
        y = y.astype(object)
        return y.T @ y
    y = y.astype(np.float64)
    return (y.T @ y).astype(np.int64).astype(object)


def summed_products(vectors: DataFrame, dimensions: int, products: Callable[[np.ndarray], np.ndarray],
                    size: int, exact: bool) -> np.ndarray:
    """Sum over all batches of vectors of a symmetric ``size`` by ``size`` matrix of each: whole numbers if ``exact``."""
    kind = pa.decimal128(38, 0) if exact else pa.float64()
    arrow = pa.schema([("i", pa.int32()), ("j", pa.int32()), ("total", kind)])
    i, j = np.triu_indices(size)

    def run(batches):
        total = sum(products(as_matrix(batch.column(0), dimensions)) for batch in batches)
        if not isinstance(total, int):
            values = total[i, j].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(
                map(Decimal, values) if exact else values, kind)], schema=arrow)

    parts = vectors.mapInArrow(run, f"i int, j int, total {'decimal(38,0)' if exact else 'double'}")
    out = np.zeros((size, size), dtype=object if exact else float)
    for a, b, total in parts.groupBy("i", "j").agg(F.sum("total")).collect():
        out[a, b] = out[b, a] = int(total) if exact else total
    return out


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation of vectors on a grid."""

    scale: int
    offset: int
    count: int             # vectors fitted
    sums: list[int]        # of each dimension
    values: np.ndarray     # eigenvalues of the covariance, falling
    vectors: np.ndarray    # their unit eigenvectors, as columns
    explained: list[float]  # shares of the variance

    @property
    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        """Grid vectors less their mean. Whole numbers are taken off first, so nothing is rounded away."""
        near = np.array([round(s / self.count) for s in self.sums])
        rest = np.array([(s - self.count * m) / self.count for s, m in zip(self.sums, near.tolist())])
        return lambda x: (x - near) - rest

    @property
    def projection(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)


def grid_vectors(df: DataFrame, vector: str, dimensions: int, scale: int, offset: int, *columns: str) -> DataFrame:
    """The usable vectors as ``x``, after other columns that are asked for."""
    return df.select(*columns, on_grid(F.col(vector), scale, offset).alias("x")).where(F.size("x") == dimensions)


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = 32, scale: int = 64,
                  offset: int = 1_000_000) -> Whitening:
    """Fit up to ``components`` components to all usable vectors."""
    sizes = df.select(F.size(on_grid(F.col(vector), scale, offset)).alias("size")).where("size > 0").groupBy("size").count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return Whitening(scale, offset, 0, [], np.empty(0), np.empty((0, 0)), [])
    size, n = most
    vectors = grid_vectors(df, vector, size, scale, offset)
    totals = (vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s"))
              .orderBy("pos").collect())
    sums = [int(t["s"]) for t in totals]
    near = np.array([round(s / n) for s in sums])
    products = summed_products(vectors, size, lambda x: exact_products(x - near), size, exact=True)
    rest = np.array([s - n * m for s, m in zip(sums, near.tolist())], dtype=object)
    covariance = ((n * products - np.outer(rest, rest)) / (n * n)).astype(float)
    values, directions = leading_components(covariance, components)
    return Whitening(scale, offset, n, sums, values, directions, (values / (np.trace(covariance) or 1.0)).tolist())


def identity_error(df: DataFrame, fitted: Whitening, vector: str = "embedding") -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity."""
    k, centred, projection = len(fitted.values), fitted.centred, fitted.projection
    if not k:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ projection
        return white.T @ white

    vectors = grid_vectors(df, vector, len(fitted.sums), fitted.scale, fitted.offset)
    covariance = summed_products(vectors, len(fitted.sums), products, k, exact=False) / fitted.count
    return float(np.abs(covariance - np.eye(k)).max())


def whiten(df: DataFrame, fitted: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, deviation, whitened`` of each usable vector.

    ``deviation`` is the exact squared distance from the mean, times the
    squared number of fitted vectors; null where it exceeds 64 bits.
    """
    n, size, k = fitted.count, len(fitted.sums), len(fitted.values)
    schema = StructType([StructField(key, df.schema[key].dataType), StructField("deviation", LongType()),
                         StructField("whitened", ArrayType(DoubleType()))])
    if not size:
        return df.sparkSession.createDataFrame([], schema)
    arrow, centred, projection = to_arrow_schema(schema), fitted.centred, fitted.projection
    near = np.array([round(s / n) for s in fitted.sums])
    rest = np.array([s - n * m for s, m in zip(fitted.sums, near.tolist())])

    def deviations(y: np.ndarray) -> pa.Array:
        if float(np.abs(y).max()) * n + n < 2 ** 31 / size ** 0.5:
            return pa.array(((n * y - rest) ** 2).sum(axis=1))
        squares = ((n * y.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
        return pa.array([s if s < 1 << 63 else None for s in squares.tolist()], pa.int64())

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = as_matrix(batch.column(1), size)
                white = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * k, (centred(x) @ projection).ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0), deviations(x - near), white.cast(arrow.field(2).type)], schema=arrow)

    return grid_vectors(df, vector, size, fitted.scale, fitted.offset, key).mapInArrow(run, schema)
