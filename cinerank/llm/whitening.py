"""Embedding whitening: the leading principal components of a table of vectors, scaled to unit variance.

The covariance V is never built. A product V B, for a few columns B, is one Spark job: every
task centres its vectors x - m and adds up (x - m) ((x - m) . B), and Spark sums the results.

The components come from the Jacobi-Davidson method. A search space gives estimates (e, u) by
Rayleigh-Ritz; for each estimate with a residual r = V u - e u the correction equation

    (1 - QQ') (V - e) (1 - QQ') t = -r

is solved roughly by MINRES, where Q holds u and the components found before, and t joins the
search space. A component is locked once its residual is at the rounding error of V. All
estimates are corrected side by side, so a step of MINRES is one product. Products are linear:
only the part of B outside the directions multiplied before costs a Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.vectors import PACKED_ROWS, as_matrix, binary_rows, exact_dots, integer_vectors, scaled
from cinerank.sources.storage import stored

COMPONENTS = 4
# Estimates corrected side by side, steps of MINRES for each correction, and columns a search space may have.
SIDE_BY_SIDE = 16
INNER_STEPS = 8
SEARCH_COLUMNS = 96
# Directions whose products are remembered.
REMEMBERED = 1024
# A residual counts as rounding error below this share of the largest eigenvalue.
PRECISION = 2e-14
LONG = 2**63 - 1


@dataclass(frozen=True)
class Whitening:
    """Components as columns, their eigenvalues, and the exact count and sums of the vectors they were fitted to."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def packed(vectors: DataFrame) -> DataFrame:
    """Vectors packed into large binary rows, with the length of the longest in each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), PACKED_ROWS):
                column = batch.column(0).slice(first, PACKED_ROWS)
                width = max(len(x) for x in column.to_pylist()) // 8
                yield pa.RecordBatch.from_pydict({"n": pa.array([len(column)], pa.int64()), "width": pa.array([width], pa.int64()),
                                                  "block": pa.array([as_matrix(column, width).tobytes()])})

    return vectors.mapInArrow(run, "n long, width long, block binary")


def summed(blocks: DataFrame, width: int, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all packed vectors of what ``compute`` makes of a matrix of them, flattened."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n, own, block in zip(*(column.to_pylist() for column in batch.columns)):
                rows = np.frombuffer(block, np.int64).reshape(n, own)
                part = compute(np.pad(rows, ((0, 0), (0, width - own))) if own < width else rows)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    sums = blocks.select("n", "width", "block").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("place")["value"].to_numpy()


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive matrix
    that is known by its products alone; see the module's description."""
    known, images = np.zeros((width, 0)), np.zeros((width, 0))

    def multiply(b: np.ndarray) -> np.ndarray:
        nonlocal known, images
        new = outside(b, known)
        if new.shape[1]:
            fresh = product(new)
            if known.shape[1] + new.shape[1] > REMEMBERED:
                return images @ (known.T @ b) + fresh @ (new.T @ b)
            known, images = np.hstack([known, new]), np.hstack([images, fresh])
        return images @ (known.T @ b)

    many = min(width, max(SIDE_BY_SIDE, 2 * wanted))
    search = np.linalg.qr(np.random.default_rng(0).standard_normal((width, many)))[0]
    locked = 0
    for _ in range(1000):
        image = multiply(search)
        inner = search.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        search, image, values = search @ turn[:, ::-1], image @ turn[:, ::-1], values[::-1]
        residuals = image - search * values
        small = np.linalg.norm(residuals, axis=0) <= PRECISION * np.sqrt(width) * max(values[0], 0.0)
        locked = int(np.argmin(np.append(small, False)))
        if locked >= wanted:
            return values[:wanted], search[:, :wanted]
        open_ = slice(locked, min(locked + many, len(values)))
        corrections = minres(multiply, search[:, :locked], search[:, open_], values[open_], -residuals[:, open_])
        kept = search[:, :many + locked] if search.shape[1] + many > SEARCH_COLUMNS + locked else search
        search = np.hstack([kept, outside(corrections, kept)])
    raise ArithmeticError("the components did not reach double precision")


def outside(b: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal columns for the part of ``b`` that ``known``, also orthonormal, does not span."""
    rest = b / np.maximum(np.linalg.norm(b, axis=0), 1e-300)
    for _ in range(2):
        rest = rest - known @ (known.T @ rest)
    left, size, _ = np.linalg.svd(rest, full_matrices=False)
    new = left[:, size > 1e-13][:, :known.shape[0] - known.shape[1]]
    for _ in range(2):
        new = np.linalg.qr(new - known @ (known.T @ new))[0]
    return new


def minres(multiply: Callable[[np.ndarray], np.ndarray], locked: np.ndarray, u: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A few steps of MINRES for the correction equation of every estimate, one per column."""
    def project(v: np.ndarray) -> np.ndarray:
        v = v - locked @ (locked.T @ v)
        return v - u * np.einsum("ij,ij->j", u, v)

    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(x > 1e-300, x, 1.0)

    right = project(right)
    beta = np.linalg.norm(right, axis=0)
    smallest = 1e-14 * beta
    v, before = right / safe(beta), np.zeros_like(right)
    solution, d1, d2 = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left_over, last_beta = beta.copy(), np.zeros_like(beta)
    c1, s1, c2, s2 = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    going = beta > 0
    for _ in range(INNER_STEPS):
        image = project(multiply(v) - v * shifts)
        alpha = np.einsum("ij,ij->j", v, image)
        following = image - v * alpha - before * last_beta
        beta = np.linalg.norm(following, axis=0)
        # The new column of the tridiagonal matrix under the last two rotations, then its own rotation.
        far, near = s2 * last_beta, c2 * last_beta
        middle, diagonal = c1 * near + s1 * alpha, c1 * alpha - s1 * near
        length = np.hypot(diagonal, beta)
        c2, s2, c1, s1 = c1, s1, np.where(length > 0, diagonal / safe(length), 1.0), beta / safe(length)
        direction = (v - d1 * middle - d2 * far) / safe(length)
        going &= length > 0
        solution = solution + np.where(going, c1 * left_over, 0.0) * direction
        left_over = -s1 * left_over
        d2, d1 = d1, direction
        going &= (beta > smallest) & (np.abs(left_over) > smallest)
        if not going.any():
            break
        before, v, last_beta = v, following / safe(beta), beta
    return project(solution)


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fits components to the distinct vectors of ``df``, each scaled to integers.

    Directions without variance cannot be whitened, so there are fewer components where the
    vectors span fewer dimensions, and none for a table with fewer than two distinct vectors.
    """
    distinct = integer_vectors(df.select(F.lit(0).alias("id"), vector), "id", vector).select("x").distinct()
    blocks = stored(packed(distinct), "distinct-vectors")
    size = blocks.agg(F.sum("n").alias("n"), F.max("width").alias("width")).first()
    n, width = size["n"] or 0, size["width"] or 0
    if n < 2 or not width:
        return Whitening(n, np.zeros(width, np.int64), np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    sums = summed(blocks, width, lambda x: x.sum(axis=0), "long")
    mean = sums / n

    def product(b: np.ndarray) -> np.ndarray:
        def add(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ b)

        return summed(blocks, width, add, "double").reshape(b.shape) / n

    values, found = leading_eigenpairs(product, width, min(components, width))
    spread = values > 1e-12 * width * values[0]
    values, found = values[spread], found[:, spread]

    def covariance(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        white = centred @ found / np.sqrt(values)
        return np.append(white.T @ white, (centred * centred).sum())

    *entries, total = summed(blocks, width, covariance, "double") / n
    error = np.abs(np.reshape(entries, (len(values), -1)) - np.eye(len(values))).max()
    return Whitening(n, sums, found, values, values / total, float(error))


def whiten(df: DataFrame, fitted: Whitening, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component: its id, the component's number from 1, ``whitened``, and ``deviation``,
    the exact sum of (n x - sums)^2 over all dimensions, null where a long cannot hold it.

    Rows without a usable vector are left out; repeated rows and rows without an id stay.
    """
    width, many = fitted.components.shape
    scale, mean = fitted.components / np.sqrt(fitted.eigenvalues), fitted.sums / max(fitted.n, 1)
    squares = sum(int(s) ** 2 for s in fitted.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, offsets, components = scaled(batch.column(1))
            x = as_matrix(binary_rows(offsets, components), width)
            # |n x - s|^2 = n (n |x|^2 - 2 x.s) + |s|^2
            deviations = fitted.n * (fitted.n * exact_dots(x, x) - 2 * exact_dots(x, fitted.sums)) + squares
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).filter(pa.array(usable)).take(pa.array(np.repeat(np.arange(len(x)), many))),
                "component": np.tile(np.arange(1, many + 1, dtype=np.int32), len(x)),
                "deviation": pa.array([d if d <= LONG else None for d in deviations for _ in range(many)], pa.int64()),
                "whitened": ((x - mean) @ scale).ravel(),
            })

    schema = T.StructType([T.StructField("id", df.schema[id_column].dataType), T.StructField("component", T.IntegerType()),
                           T.StructField("deviation", T.LongType()), T.StructField("whitened", T.DoubleType())])
    return df.select(id_column, vector).mapInArrow(run, schema).withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four leading whitened components of every vector in ``embeddings``, with the fit's own figures."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    fitted = fit_whitening(vectors)
    share = F.get(F.array(*[F.lit(float(e)) for e in fitted.explained]).cast("array<double>"), F.col("component") - 1)
    return whiten(vectors, fitted).select("vec_id", "component", F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                                          share.alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
