"""Whitening of embeddings: coordinates along the main axes, uncorrelated and of variance 1."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import settle

LARGEST = 2**26  # size of a component; sums of up to 2**40 rows stay exact
COMMON = 1_000  # vectors that more than one row in this many share are joined by broadcast


@dataclass
class Whitening:
    """What the fit list says: its length, sums, axes as columns, and their eigenvalues."""

    count: int
    sums: list[int]
    axes: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    def offsets(self, vectors: np.ndarray) -> np.ndarray:
        """Distances from the mean, rounded once."""
        mean = [divmod(s, self.count) for s in self.sums]
        return (vectors - np.array([q for q, _ in mean])) - np.array([r / self.count for _, r in mean])

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.offsets(vectors) @ self.axes / np.sqrt(self.values)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distances from the mean times ``count`` squared, exact; None beyond 64 bits."""
        rough = (self.offsets(vectors) ** 2).sum(axis=1) * float(self.count) ** 2
        gaps = lambda x, kind: x.astype(kind) * self.count - np.array(self.sums, kind)
        if rough.max(initial=0) < 2**62 and max(map(abs, self.sums), default=0) < 2**62:
            return (gaps(vectors, np.int64) ** 2).sum(axis=1).tolist()
        return [d if d < 2**63 else None for d in (gaps(vectors, object) ** 2).sum(axis=1)]


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(distinct: DataFrame, dims: int) -> list[int]:
    """The weighted sum of each dimension, exact."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * dims
        for batch in batches:
            for at in range(0, batch.num_rows, 2**13):
                part = batch.slice(at, 2**13)
                x, w = _vectors(part.column("vector")), part.column("weight").to_numpy()
                high, low = (w >> 20) @ x, (w & (2**20 - 1)) @ x  # neither leaves 64 bits
                total = [t + (int(h) << 20) + int(s) for t, h, s in zip(total, high, low)]
        yield pa.record_batch([pa.array(range(dims), pa.int32()), pa.array(map(str, total), pa.string())], ["i", "total"])

    parts = distinct.select("vector", "weight").mapInArrow(add, "i int, total string")
    found = parts.groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    return [int(r.total) for r in sorted(found)]


def _products(rows: DataFrame, dims: int, columns) -> np.ndarray:
    """The weighted sum of ``x.T @ x`` over all rows; ``columns`` gives x and the weights of a batch."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if batch.num_rows:
                x, w = columns(batch)
                total += (x * w[:, None]).T @ x
        yield pa.record_batch([pa.array(range(dims), pa.int32()), pa.array(list(total))], ["i", "line"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, line in zip(batch.column("i").to_pylist(), _vectors(batch.column("line"))):
                total[i] = total.get(i, 0) + line
        yield pa.record_batch([pa.array(total, pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))], ["i", "line"])

    kind = "i int, line array<double>"
    lines = rows.mapInArrow(multiply, kind).repartition("i").mapInArrow(add, kind).collect()
    return np.array([r.line for r in sorted(lines)])


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """The main axes of (vector, weight) rows of one length; None if there are no rows."""
    about = distinct.agg(F.sum("weight"), F.max(F.size("vector"))).first()
    if not about[0]:
        return None
    count, dims = about
    model = Whitening(count, _sums(distinct, dims), np.zeros((dims, 0)), np.zeros(0), np.zeros(0))
    centred = lambda batch: (model.offsets(_vectors(batch.column("vector"))), batch.column("weight").to_numpy())
    covariance = _products(distinct.select("vector", "weight"), dims, centred) / count
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    values, axes = values[::-1], axes[:, ::-1]
    kept = np.flatnonzero(values > values[0] * dims * 1e-13)[:components]
    axes = axes[:, kept] * np.sign(axes[np.abs(axes[:, kept]).argmax(axis=0), kept])
    return Whitening(count, model.sums, axes, values[kept], values[kept] / np.trace(covariance))


OUTPUT = "whitened array<double>, explained array<double>, n long, deviation long, identity_error double"


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = 8, weight: str = "count") -> DataFrame:
    """Each row's id, its coordinates on the first ``components`` axes, and how well they fit.

    ``vector_col`` holds arrays of longs (see ``fixed_point``), so that sums
    are exact.  Equal vectors are grouped first: the covariance is taken over
    the groups, each weighing as many rows as it has, or 1 with ``weight='one'``,
    and each group is transformed once and joined back to its rows.

    ``explained`` is each axis's share of the variance, ``n`` the summed
    weight, ``deviation`` the squared distance from the mean times n squared
    (null beyond 64 bits), ``identity_error`` the largest difference between
    the covariance of ``whitened`` and the identity matrix.

    Vectors that are null, empty or hold a null or a component of 2**26 or
    more in size are left out, as are those of another length than most (the
    longest, if tied).  Axes without variance are left out, so equal vectors
    alone give empty arrays.  Repeated rows and ids and null ids stay.
    """
    v = F.col(vector_col)
    sound = F.coalesce(F.forall(v, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))) & (F.size(v) > 0), F.lit(False))
    rows = vectors.where(sound).select(F.col(id_col).alias("id"), v.alias("vector"))
    groups = settle(rows.groupBy("vector").agg(F.count("*").alias("copies")).withColumn("dims", F.size("vector")), "vectors")
    usual = groups.groupBy("dims").agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    own = groups.where(F.col("dims") == F.lit(usual and usual.dims)).drop("dims").withColumn("weight", F.col("copies") if weight == "count" else F.lit(1).cast("long"))
    model = fit(own, components)
    if model is None:
        return rows.select(F.col("id").alias(id_col), *[F.lit(None).cast(t).alias(c) for c, t in (f.split() for f in OUTPUT.split(", "))])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch.column("vector"))
            new = [pa.array(list(model.apply(x)), pa.list_(pa.float64())), pa.array(model.deviations(x), pa.int64())]
            yield pa.record_batch([*batch.columns, *new], [*batch.schema.names, "whitened", "deviation"])

    done = settle(own.mapInArrow(transform, "vector array<long>, copies long, weight long, whitened array<double>, deviation long"), "whitened")
    k = len(model.values)
    # A column of ones beside the coordinates gives their means in the same product.
    beside = lambda b: (np.column_stack([_vectors(b.column("whitened")) if k else np.zeros((len(b), 0)), np.ones(len(b))]), b.column("weight").to_numpy())
    products = _products(done.select("whitened", "weight"), k + 1, beside) / model.count
    error = np.abs(products[:k, :k] - np.outer(products[:k, k], products[:k, k]) - np.eye(k)).max(initial=0)

    # Fewer than COMMON vectors can be this common, so the broadcast has a fixed bound.
    total = groups.agg(F.sum("copies")).first()[0]
    common = F.col("copies") * COMMON > total
    columns = ["vector", "whitened", "deviation"]
    hot = done.where(common).select(*columns)
    found = rows.join(F.broadcast(hot), "vector").unionByName(
        rows.join(F.broadcast(hot.select("vector")), "vector", "left_anti").join(done.where(~common).select(*columns), "vector")
    )
    return found.select(
        F.col("id").alias(id_col), "whitened", F.lit([float(e) for e in model.explained]).cast("array<double>").alias("explained"),
        F.lit(model.count).cast("long").alias("n"), "deviation", F.lit(float(error)).alias("identity_error"),
    )
