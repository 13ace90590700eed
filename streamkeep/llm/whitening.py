"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Whitened vectors have mean zero, variance one in every component and no correlation between components. The components are
the right singular vectors of the matrix X of all centred vectors, by falling singular value.

Starting from a random direction v, products u = Xv and v' = Xᵀu alternate. Each new vector is made orthogonal to all before it
on its side, and the lengths left over form a small matrix with two diagonals. The singular vectors
of that matrix, which one machine finds at once, turn the directions v into the components.

Vectors on the side of u are as long as the table, so they never leave the tasks: each is a mix of the columns of X,
and tasks compute their own rows of it from the weights of that mix. One step is one pass over the table, which returns a few
sums per task for Spark to add up. There are as many steps as a vector has entries, so equal singular values are told apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from streamkeep.llm.tables import store

#: Components with a smaller share of the greatest deviation hold rounding errors only.
LEAST_DEVIATION = 1e-9
#: Bytes of vectors that one task goes through in a pass, about.
TASK_BYTES = 1 << 26


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learns: ``n`` vectors with the sums ``total`` of their entries, and components in rows.

    ``deviations`` are standard deviations along the components, and ``variance`` is that of all entries together.
    """

    n: int
    total: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    variance: float

    @property
    def explained(self) -> np.ndarray:
        """Share of the whole variance that lies along each component."""
        return self.deviations ** 2 / self.variance


def _whole(vector: str) -> Column:
    """True if a vector has entries and none of them is null, infinite or not a number."""
    limit = F.lit(float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda e: F.coalesce(
        F.abs(e.cast("double")) < limit, F.lit(False))), F.lit(False))


def usable(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows of ``df`` whose vector is whole and as long as most whole ones are; of lengths equally common, the greatest counts."""
    whole = df.where(_whole(vector))
    common = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(vector) == common["length"]) if common else whole


def _rows(column: pa.Array, kind: str = "float64") -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _centred(column: pa.Array, n: int, total: np.ndarray) -> np.ndarray:
    """Rows less the mean. Whole numbers are subtracted before they are divided, so that large ones lose no digits."""
    rows = _rows(column, total.dtype)
    return (rows * n - total) / n if total.dtype.kind == "i" else rows - total / n


def _add_up(vectors: DataFrame, measure, kind: str = "double") -> np.ndarray:
    """Sum of what ``measure`` returns for each batch of vectors: an array, always of the same size."""

    def partly(batches):
        found = [measure(b.column(0)) for b in batches if b.num_rows]
        sums = [np.sum(found, axis=0)] if found else []
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.list_(pa.int64() if kind == "bigint" else pa.float64()))], ["sums"])

    parts = vectors.mapInArrow(partly, f"sums array<{kind}>").select(F.posexplode("sums").alias("at", "part"))
    return np.array([r[1] for r in sorted(parts.groupBy("at").agg(F.sum("part")).collect())])


def _orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 if others else 0):  # once more for what rounding leaves
        vector = vector - np.array(others).T @ (np.array(others) @ vector)
    return vector


def fit(vectors: DataFrame, vector: str = "embedding", seed: int = 7) -> Whitening | None:
    """Learn to whiten ``vectors``, all of them usable; None if there are none.

    Whole numbers are centred without rounding, unless ``n`` times the greatest of them exceeds 62 bits.
    """
    ends = [F.abs(end(vector).cast("double")) for end in (F.array_min, F.array_max)]
    n, greatest, d = vectors.agg(F.count(vector), F.max(F.greatest(*ends)), F.max(F.size(vector))).first()
    if n == 0:
        return None
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, n * d * 8 // TASK_BYTES)
    table = store(vectors.select(vector).coalesce(tasks), "vectors")
    whole = table.schema[0].dataType.elementType.typeName() in ("byte", "short", "integer", "long") and n * greatest < 1 << 62
    kind = "int64" if whole else "float64"
    total = _add_up(table, lambda c: _rows(c, kind).sum(axis=0), "bigint" if whole else "double")
    variance = _add_up(table, lambda c: (_centred(c, n, total) ** 2).sum(axis=0)).sum() / n
    least = LEAST_DEVIATION * float(np.sqrt(n * variance))
    random = np.random.default_rng(seed)

    def direction(others):
        fresh = _orthogonal(random.standard_normal(d), others)
        return fresh / np.linalg.norm(fresh)

    right, left, images = [direction([])], [], []  # each v; each u, as weights of the columns of X; each product of u with X
    diagonal, above = np.zeros(d), np.zeros(d)
    for k in range(d):
        weights = right[k] - (above[k - 1] * left[k - 1] if k else 0)
        earlier = np.array(left).reshape(k, d).T

        def measure(column, weights=weights, earlier=earlier):
            x = _centred(column, n, total)
            u = x @ weights
            return np.r_[u @ u, u @ x, u @ (x @ earlier)]

        sums = _add_up(table, measure)
        image, overlap = sums[1:d + 1], sums[d + 1:]
        # What the new u shares with earlier ones comes off its weights and its product, which are linear in u.
        for mix, product, shared in zip(left, images, overlap):
            weights, image = weights - shared * mix, image - shared * product
        diagonal[k] = np.sqrt(max(0.0, sums[0] - overlap @ overlap))
        if diagonal[k] <= least:  # v leads to no new u
            diagonal[k], weights, image = 0, np.zeros(d), np.zeros(d)
        left.append(weights / (diagonal[k] or 1))
        images.append(image / (diagonal[k] or 1))
        if k + 1 < d:
            rest = _orthogonal(images[k] - diagonal[k] * right[k], right)
            above[k] = np.linalg.norm(rest)
            if above[k] <= least:  # the directions so far are complete in themselves
                above[k] = 0
            right.append(rest / above[k] if above[k] else direction(right))
    _, values, mixes = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))
    real = values > least
    return Whitening(n, total, (mixes @ np.array(right))[real], values[real] / np.sqrt(n), float(variance))


def whiten(vectors: DataFrame, fitted: Whitening, vector: str = "embedding", most: int = 32) -> DataFrame:
    """``vectors`` with a column ``whitened``: one number for each of the first ``most`` components, or as many as there are.

    All vectors must be usable. An earlier column of that name is replaced; the other columns stay.
    """
    vectors = vectors.drop("whitened")
    axes = (fitted.components[:most] / fitted.deviations[:most, None]).T
    n, total, at = fitted.n, fitted.total, vectors.columns.index(vector)

    def project(batches):
        for batch in (b for b in batches if b.num_rows):
            found = _centred(batch.column(at), n, total) @ axes
            ends = pa.array(np.arange(len(found) + 1) * axes.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], [*batch.schema.names, "whitened"])

    return vectors.mapInArrow(project, StructType([*vectors.schema, StructField("whitened", ArrayType(DoubleType()))]))


def identity_error(whitened: DataFrame, vector: str = "whitened") -> float:
    """Greatest difference between the covariance of whitened vectors and the identity matrix; 0 without vectors or components."""
    def measure(column):
        x = _rows(column)
        return np.r_[len(x), x.sum(axis=0), (x.T @ x).ravel()]

    sums = _add_up(whitened.select(vector).where(F.size(vector) > 0), measure)
    if not len(sums):
        return 0.0
    m = int(np.sqrt(len(sums)))  # 1 + m + m * m sums
    mean = sums[1:m + 1] / sums[0]
    return float(np.abs(sums[m + 1:].reshape(m, m) / sums[0] - np.outer(mean, mean) - np.eye(m)).max())
