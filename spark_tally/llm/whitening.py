"""Whiten embeddings: project them on the leading components of their covariance, each scaled to variance one.

The covariance matrix is never built.  A block Jacobi-Davidson search finds its leading eigenvectors from
products of the matrix with a few vectors at a time, and each product is one distributed pass over the
centred embeddings.  Each round

1. takes the best approximations within a small subspace (Rayleigh-Ritz), and locks those whose
   residual has reached double precision;
2. solves the correction equation of every other one, projected away from all approximations, by a few steps
   of MINRES, which share their passes;
3. widens the subspace by the corrections and the residuals.

Only vectors as long as an embedding reach the driver, a few dozen at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.llm.tables import stored
from spark_tally.session import read_table

COMPONENTS = 16
SCALE = 64
SHIFT = 1_000_000
INNER_STEPS = 6
ROUNDS = 200
PRECISION = 1e-14

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, rhs: np.ndarray, steps: int, least: float = 1e-3) -> np.ndarray:
    """Approximate solutions of several symmetric systems at once, a column each.

    ``product`` applies every column's own operator to that column.  All columns take the same steps, so
    each step needs one product, and a solution's residual never grows.
    """

    def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->j", a, b)

    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    x, r = np.zeros_like(rhs), rhs.copy()
    goal = least**2 * dots(rhs, rhs)
    directions = [(r, product(r))]
    for step in range(steps):
        p, s = directions[-1]
        size = ratio(dots(r, s), dots(s, s))
        x, r = x + size * p, r - size * s
        if step == steps - 1 or (dots(r, r) <= goal).all():
            break
        p, s = s, product(s)
        for old, image in directions[-2:][::-1]:
            share = ratio(dots(s, image), dots(image, image))
            p, s = p - share * old, s - share * image
        directions = [directions[-1], (p, s)]
    return x


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the span of ``basis``; columns that add nothing go."""
    kept = []
    for column in new.T:
        length = np.linalg.norm(column)
        for _ in range(3):
            for others in (basis, np.array(kept).T if kept else basis[:, :0]):
                column = column - others @ (others.T @ column)
        rest = np.linalg.norm(column)
        if rest > 1e-10 * length > 0:
            column = column / rest
            column = column - basis @ (basis.T @ column)
            kept.append(column / np.linalg.norm(column))
    return np.array(kept).T if kept else new[:, :0]


def leading_eigenpairs(
    product: Product, size: int, count: int, inner_steps: int = INNER_STEPS, precision: float = PRECISION
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix of ``size`` rows, falling, and their unit eigenvectors.

    The matrix must have no negative eigenvalue.  ``product`` multiplies it with a block of columns.  Every residual
    is at most ``precision`` times the largest eigenvalue; if that is not reached, an error is raised.
    """
    count = min(count, size)
    start = np.random.default_rng(0).normal(size=(size, min(size, count + 4)))
    basis = orthonormal(start, start[:, :0])
    images = product(basis)
    for _ in range(ROUNDS):
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(-values)
        if basis.shape[1] > max(4 * count, 40):  # start again from the best part of the subspace
            order = order[: 2 * count]
        values, basis, images = values[order], basis @ turns[:, order], images @ turns[:, order]
        residuals = images[:, :count] - basis[:, :count] * values[:count]
        open_ = np.linalg.norm(residuals, axis=0) > precision * max(values[0], 0.0)
        if not open_.any():
            return values[:count], basis[:, :count]
        near = basis[:, :count]  # the locked ones and all current approximations

        def away(block: np.ndarray) -> np.ndarray:
            return block - near @ (near.T @ block)

        def shifted(block: np.ndarray, shifts: np.ndarray = values[:count][open_]) -> np.ndarray:
            block = away(block)
            return away(product(block) - block * shifts)

        corrections = minres(shifted, away(-residuals[:, open_]), inner_steps)
        added = orthonormal(np.c_[corrections, residuals[:, open_]][:, : 2 * count], basis)
        if not added.shape[1]:  # the subspace is the whole space up to rounding: refresh its images
            images = product(basis)
            continue
        basis, images = np.c_[basis, added], np.c_[images, product(added)]
    raise ArithmeticError(f"eigenvectors did not reach a residual of {precision} in {ROUNDS} rounds")


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


class Centred:
    """Passes over a table of distinct whole-number vectors ``x``, centred exactly before any rounding."""

    def __init__(self, vectors: DataFrame, size: int):
        self.vectors, self.size = vectors, size
        totals = self._added_up(lambda x: np.c_[np.full(size, len(x)), x.sum(0)], "long")
        self.n = int(totals[0, 0])
        self.sums = totals[:, 1]
        self.whole = self.sums // max(self.n, 1)  # taken off first, as whole numbers
        self.part = (self.sums - self.n * self.whole) / max(self.n, 1)

    def _added_up(self, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
        """Sum over all batches of a matrix with a row per dimension."""
        size = self.size

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    part = of_batch(_matrix(batch.column(0), size))
                    total = part if total is None else total + part
            if total is not None:
                columns = [pa.array(range(size), pa.int32()), *map(pa.array, np.ascontiguousarray(total.T))]
                yield pa.RecordBatch.from_arrays(columns, names=["dimension", *(f"c{i}" for i in range(total.shape[1]))])

        width = of_batch(np.zeros((1, size), np.int64)).shape[1]
        names = [f"c{i}" for i in range(width)]
        parts = self.vectors.select("x").mapInArrow(partial, ", ".join(["dimension int", *(f"{c} {kind}" for c in names)]))
        rows = parts.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in names]).toPandas().sort_values("dimension")
        total = np.zeros((size, width), np.int64 if kind == "long" else float)
        total[rows["dimension"].to_numpy()] = rows[names].to_numpy()
        return total

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        """The covariance matrix, with divisor n, times a block of columns: one pass over the vectors."""
        whole, part = self.whole, self.part

        def partial(x: np.ndarray) -> np.ndarray:
            centred = (x - whole) - part
            return centred.T @ (centred @ block)

        return self._added_up(partial, "double") / self.n

    def variance(self) -> float:
        """Trace of the covariance matrix."""
        whole, part = self.whole, self.part
        return float(self._added_up(lambda x: (((x - whole) - part) ** 2).sum(0)[:, None], "double").sum()) / self.n


def whole_vectors(embeddings: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """Return (vec_id, x): floor(scale * c) + shift of each entry c, without vectors that are null or not finite."""
    infinite = F.lit(float("inf"))
    usable = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < infinite)
    )
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long") + shift)
    return embeddings.where(usable).select("vec_id", x.alias("x"))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Return (vec_id, component, n, deviation, whitened, explained, identity_error), a row per vector and component.

    ``embeddings`` has vec_id and embedding.  Entries become whole numbers first, so that equal vectors are told
    exactly.  Each distinct vector counts once for the mean, the covariance and its components; ``n`` is their
    number.  All rows are whitened: repeated vectors and ids get equal figures.  ``deviation`` is the sum over
    dimensions of (n * x - sum of x)**2, exact, and null if it does not fit a long; ``explained`` is the component's
    share of all variance, and ``identity_error`` the largest difference between the covariance of the whitened
    distinct vectors and the identity matrix.

    Null vectors and those with null or non-finite entries are left out, as are those whose length is not the
    commonest one (of equally common lengths, the greater counts).  There are fewer components if the vectors vary
    in fewer directions, so vectors that are all equal, or an empty table, give no rows.
    """
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    rows = whole_vectors(embeddings)
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    size = lengths["size"]
    rows = rows.where(F.size("x") == size)
    vectors = Centred(stored(rows.select("x").distinct(), "vectors"), size)
    variance = vectors.variance()
    if not variance:
        return embeddings.sparkSession.createDataFrame([], schema)
    values, axes = leading_eigenpairs(vectors.covariance_times, size, components)
    varying = values > 1e-12 * variance
    values, axes = values[varying], axes[:, varying]
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ vectors.covariance_times(scaled) - np.eye(len(values))).max())
    n, sums, whole, part = vectors.n, vectors.sums, vectors.whole, vectors.part
    explained, count = values / variance, len(values)

    def project(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            x = _matrix(batch.column(1), size)
            if not len(x):
                continue
            far = float(np.abs((x - whole) - part).max()) * n
            if size * far**2 < 2.0**62:
                deviation = pa.array(((n * (x - whole) - (sums - n * whole)) ** 2).sum(1))
            else:
                exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
                deviation = pa.array([d if d < 2**63 else None for d in exact], pa.int64())
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(each), n)),
                "deviation": deviation.take(pa.array(each)),
                "whitened": pa.array((((x - whole) - part) @ scaled).ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
                "identity_error": pa.array(np.full(len(each), error)),
            })

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, schema)


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their sixteen leading components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
