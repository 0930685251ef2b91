"""Whiten embeddings: uncorrelated components of variance 1, strongest first.

Sums and products of the vectors are added up where the vectors lie, so only one
matrix, of a vector's length squared, reaches the driver.  Its eigenvectors are
found by spectral divide and conquer.  The orthogonal polar factor of the matrix,
shifted by its mean eigenvalue, has the eigenvalues 1 and -1.  That gives the
projector on all eigenvectors above the shift, and thus two smaller matrices, which
are split in the same way.  The polar factors come from the dynamically weighted
Halley iteration (QDWH), which needs QR factorisations and products only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordgap.sources.tables import read_table

COMPONENTS = 32
_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by the QDWH iteration."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    # A lower bound of the smallest singular value; a loose one costs a step or two.
    low = _EPS / size
    while abs(1 - low) > 4 * _EPS:
        square = low * low
        root = math.cbrt(4 * (1 - square) / square**2)
        head = math.sqrt(1 + root)
        a = head + math.sqrt(max(8 - 4 * root + 8 * (2 - square) / (square * head), 0)) / 2
        b = (a - 1)**2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * square) / (1 + c * square))
    return x


def _split(matrix: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int] | None:
    """A basis whose first columns span the eigenvectors above a shift, and their number.

    None if all eigenvalues are equal up to rounding.
    """
    size = len(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / math.sqrt(size)
    if spread <= 4 * _EPS * abs(mean):
        return None
    # The eigenvalues reach further than spread / size to both sides of their mean.
    for k in range(size + 1):
        shift = mean + spread * k / (size * (size + 1))
        sign = polar_factor(matrix - shift * np.eye(size))
        if np.linalg.norm(sign @ sign - np.eye(size)) < 1e-8:  # else the shift is an eigenvalue
            break
    projector = (sign + np.eye(size)) / 2
    above = round(np.trace(projector))
    if not 0 < above < size:
        return None
    basis, _ = np.linalg.qr(projector @ rng.standard_normal((size, above)))
    basis, _ = np.linalg.qr(projector @ basis, mode="complete")
    return basis, above


def principal_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((len(matrix), 0))
    waiting = [np.eye(len(matrix))]
    while waiting:
        space = waiting.pop()
        inner = space.T @ matrix @ space
        inner = (inner + inner.T) / 2
        parts = _split(inner, rng) if len(inner) > 1 else None
        if parts is None:
            vectors = np.hstack([vectors, space])
        else:
            basis, above = parts
            waiting += [space @ basis[:, above:], space @ basis[:, :above]]
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


class Whitening(NamedTuple):
    """What :func:`fit_whitening` learns; ``directions`` has one row per component."""

    count: int
    sums: list
    directions: np.ndarray
    explained: np.ndarray


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _totals(vectors: DataFrame, column: str, part, kind: str) -> dict[int, object]:
    """Sums over all rows of the numbers that ``part`` makes of a matrix of vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_rows(batch.column(column)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                             names=["cell", "total"])

    cells = vectors.select(column).mapInArrow(add, f"cell long, total {kind}")
    return {row.cell: row.total for row in cells.groupBy("cell").agg(F.sum("total").alias("total")).collect()}


def covariance(vectors: DataFrame, column: str, count: int, means: np.ndarray) -> np.ndarray:
    """Covariance of ``count`` vectors, centred before they are multiplied."""
    size = len(means)
    upper = np.triu_indices(size)

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - means
        return (centred.T @ centred)[upper]

    found = _totals(vectors, column, products, "double")
    matrix = np.zeros((size, size))
    matrix[upper] = [found[cell] / count for cell in range(len(upper[0]))]
    return np.triu(matrix) + np.triu(matrix, 1).T


def fit_whitening(vectors: DataFrame, column: str = "vector",
                  components: int = COMPONENTS) -> Whitening | None:
    """Learn a whitening of the lists of numbers in ``column``, which have one length.

    Components without variance beyond rounding can't be whitened and are left
    out.  None if no component has variance, as for an empty table or equal rows.
    """
    kind = vectors.schema[column].dataType.elementType.simpleString()
    totals = _totals(vectors, column, lambda rows: np.r_[rows.sum(0), len(rows)], kind)
    if not totals:
        return None
    *sums, count = [totals[cell] for cell in range(len(totals))]
    count = int(count)
    matrix = covariance(vectors, column, count, np.array([float(total) / count for total in sums]))
    values, directions = principal_components(matrix)
    kept = values[:components] > len(values) * _EPS * max(abs(values[0]), abs(values[-1]))
    if not kept.any():
        return None
    values, directions = values[:components][kept], directions[:, :components][:, kept]
    return Whitening(count, sums, (directions / np.sqrt(values)).T, values / np.trace(matrix))


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector", into: str = "whitened") -> DataFrame:
    """Add the whitened components of ``column`` as the list ``into``."""
    means = np.array([float(total) / model.count for total in model.sums])
    directions = model.directions

    @F.pandas_udf("array<double>")
    def project(lists):
        rows = np.stack(lists.to_numpy()) - means
        return type(lists)(list(rows @ directions.T))

    return vectors.withColumn(into, project(column))


def finite_vectors(table: DataFrame, column: str) -> DataFrame:
    """Rows whose list is not null or empty and holds finite numbers only.

    Vectors can only be compared with those of their own length, so rows of another
    length than most have are left out as well; of lengths equally common, the
    greatest stays.
    """
    usable = table.where(F.coalesce(F.forall(
        column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != math.inf)), F.lit(False))
        & (F.size(column) > 0))
    sizes = usable.groupBy(F.size(column).alias("size")).count()
    size = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(F.size(column) == (size.size if size else 0))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 32 whitened components of each vector of ``embeddings``, on a grid of 1/64.

    One row per vector and component, with the component's share of the variance.
    ``deviation`` is the squared distance of a vector from the mean times the
    squared number of vectors, an exact whole number.  ``identity_error`` says how
    far the covariance of the result is from the identity matrix.
    """
    table = finite_vectors(read_table(spark, tables_dir, "embeddings"), "embedding")
    vectors = table.select("vec_id", F.transform(
        "embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000).alias("vector"))
    model = fit_whitening(vectors)
    result = "vec_id, component int, n long, deviation long, whitened double, explained double, " \
             "identity_error double"
    if model is None:
        return spark.createDataFrame([], result.replace("vec_id", "vec_id long", 1))
    whitened = whiten(vectors, model)
    size = len(model.directions)
    error = np.abs(covariance(whitened, "whitened", model.count, np.zeros(size)) - np.eye(size)).max()
    count = F.lit(model.count).cast("long")
    deviation = F.aggregate(
        F.zip_with("vector", F.lit(model.sums), lambda x, total: count * x - total),
        F.lit(0).cast("long"), lambda total, d: total + d * d)
    return whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), count.alias("n"), "deviation",
        F.col("col").alias("whitened"),
        F.element_at(F.lit(model.explained.tolist()), F.col("pos") + 1).alias("explained"),
        F.lit(float(error)).alias("identity_error"))
