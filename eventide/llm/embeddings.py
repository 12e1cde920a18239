"""Near-duplicate embeddings by hashing to E8 lattice points."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.storage import settle

TABLES = 6
BLOCKS = 2  # lattice points per table; more make cells smaller
SCALE = 0.5  # of the projections, against the lattice's smallest distance of 1.41
BLOCK_ROWS = 1024  # vectors of one cell compared with as many others at a time
DENSE = 64  # cells of more vectors are compared by matrix products


def _nearest_d8(y: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum."""
    z = np.rint(y)
    gap = y - z
    odd = np.flatnonzero(z.sum(axis=-1) % 2)
    worst = np.abs(gap[odd]).argmax(axis=-1)
    z[odd, worst] += np.where(gap[odd, worst] >= 0, 1.0, -1.0)
    return z


def lattice_points(y: np.ndarray) -> np.ndarray:
    """For each row of ``y`` its E8 point and a neighbouring one, in doubled coordinates.

    E8 is D8 and a copy of it moved by one half; the nearest points of both are
    the vector's own cell and the one to probe.
    """
    return np.stack([2 * _nearest_d8(y), 2 * _nearest_d8(y - 0.5) + 1], axis=1).astype(np.int64)


@lru_cache(8)
def _projection(dim: int, table: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([dim, table])
    odd = rng.integers(0, 1 << 62, (BLOCKS, 8), np.int64) * 2 + 1
    return rng.normal(0, SCALE, (BLOCKS, dim, 8)), rng.random((BLOCKS, 8)), odd


def cells(unit: np.ndarray, table: int) -> np.ndarray:
    """The numbers of the cells of one table that each vector of length 1 enters."""
    project, shift, odd = _projection(unit.shape[1], table)
    out = np.zeros((len(unit), 1), np.int64)
    for b in range(BLOCKS):
        own = (lattice_points(unit @ project[b] + shift[b]) * odd[b]).sum(axis=-1)
        out = (out[:, :, None] * 0x5851F42D4C957F2D + own[:, None, :]).reshape(len(unit), -1)
    return out


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _memberships(vectors: DataFrame) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same in _by_dim(batch):
                unit = _unit(same.column("vector"))
                for table in range(TABLES):
                    own = cells(unit, table)
                    rows = pa.array(np.repeat(np.arange(len(own)), own.shape[1]))
                    yield pa.record_batch(
                        [same.column("label").take(rows), same.column("dim").take(rows), pa.array(np.full(own.size, table, np.int32)),
                         pa.array(own.reshape(-1)), same.column("key").take(rows)],
                        ["label", "dim", "table", "cell", "key"],
                    )

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.select("label", "dim", "key", "vector").mapInArrow(place, f"label {kind}, dim int, table int, cell long, key long")


def _by_dim(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    dims = batch.column("dim").to_numpy(zero_copy_only=False)
    for d in np.unique(dims):
        yield batch if (dims == d).all() else batch.take(pa.array(np.flatnonzero(dims == d)))


def _roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` once a and b are joined; each node points to the smallest of its group."""
    while True:
        while (parent[parent] != parent).any():
            parent = parent[parent]
        left, right = parent[a], parent[b]
        if (left == right).all():
            return parent
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def _close_pairs(unit: np.ndarray, start: np.ndarray, stop: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), i < j, of rows of one cell whose cosine is ``least`` or more, some at a time."""
    size = stop - start
    cell = np.repeat(np.arange(len(size)), np.where(size <= DENSE, size, 0))
    rows = np.flatnonzero(np.repeat(size <= DENSE, size))
    for off in range(1, DENSE):
        i = np.flatnonzero(cell[:-off] == cell[off:])
        if not len(i):
            break
        a, b = rows[i], rows[i + off]
        ok = np.einsum("ij,ij->i", unit[a], unit[b]) >= least
        yield a[ok], b[ok]
    for lo, hi in zip(start[size > DENSE], stop[size > DENSE]):
        for at in range(lo, hi, 256):
            i, j = np.nonzero(unit[at : min(at + 256, hi)] @ unit[at:hi].T >= least)
            yield i[i < j] + at, j[i < j] + at


def _first_meeting(own: dict[int, np.ndarray], a: np.ndarray, b: np.ndarray, table: int, cell: np.ndarray) -> np.ndarray:
    """Which pairs meet here for the first time: in no earlier table and no smaller cell of this one."""
    new = np.ones(len(a), bool)
    for t in range(table + 1):
        at = np.flatnonzero(new)
        x, y = own[t][a[at]], own[t][b[at]]
        for k in range(x.shape[1]):
            shared = (x[:, k : k + 1] == y).any(axis=1)
            new[at[shared & ((t < table) | (x[:, k] < cell[at]))]] = False
    return new


def _compare(least: float):
    """Counts each vector's links within cells; rows come sorted by unit, a cell or two parts of a large one."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        col = {c: rows.column(c).combine_chunks() for c in rows.column_names}
        num = {c: col[c].to_numpy(zero_copy_only=False) for c in ("table", "cell", "key", "part", "low", "high", "copies", "unit")}
        unit, n = _unit(col["vector"]), rows.num_rows
        start = np.flatnonzero(np.concatenate([[True], num["unit"][1:] != num["unit"][:-1]]))
        count, parent = np.zeros(n, np.int64), np.arange(n)
        own = {t: cells(unit, t) for t in range(int(num["table"].max()) + 1)}
        for a, b in _close_pairs(unit, start, np.append(start[1:], n), least):
            # Two parts of a cell are compared with each other only; each with itself in a unit of its own.
            right = (num["low"][a] == num["high"][a]) | (num["part"][a] != num["part"][b])
            a, b = a[right], b[right]
            for t in np.unique(num["table"][a]):
                mine = num["table"][a] == t
                i, j = a[mine], b[mine]
                new = _first_meeting(own, i, j, int(t), num["cell"][i])
                i, j = i[new], j[new]
                count += np.bincount(i, num["copies"][j], n).astype(np.int64) + np.bincount(j, num["copies"][i], n).astype(np.int64)
                parent = _roots(parent, i, j)
        linked = np.flatnonzero(count)
        return pa.record_batch([pa.array(num["key"][linked]), pa.array(count[linked]), pa.array(num["key"][parent[linked]])], ["key", "links", "root"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            units = batch.column("unit").to_numpy(zero_copy_only=False)
            dims = batch.column("dim").to_numpy(zero_copy_only=False)
            cut = np.flatnonzero(np.concatenate([[False], units[1:] != units[:-1]]))
            if held and held[-1].column("unit")[-1].as_py() != units[0]:
                cut = np.concatenate([[0], cut])
            turns = [c for c in cut if c == cut[-1] or dims[c] != dims[c - 1] or (c == 0)] if len(cut) else []
            at = 0
            for c in turns:
                held.append(batch.slice(at, c - at))
                if sum(h.num_rows for h in held):
                    yield links(pa.Table.from_batches(held))
                held, at = [], c
            held.append(batch.slice(at))
        if held:
            yield links(pa.Table.from_batches(held))

    return compare


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", min_cosine: float = 0.93) -> DataFrame:
    """One row (id, n_links, component_id, kept) for each row of ``vectors``.

    Vectors of one label are linked if their cosine is at least ``min_cosine``.
    Candidates are vectors that share a cell in one of several tables; a table
    projects at random and takes the nearest E8 lattice points, a vector's own
    and a neighbouring one.  At a cosine of 0.93 about 94 in 100 pairs share a
    cell, and more the closer they are.  Each pair is counted where it first
    meets.  Large cells are compared part by part, so no task holds one whole.

    ``component_id`` is the smallest id reachable over links, and ``kept`` says
    whether it is the row's own.  Equal vectors are compared once and linked to
    each other.  Vectors that are null, empty, zero or hold null or non-finite
    components, and those without a label, are linked to nothing.
    """
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    sound = F.coalesce(sound & F.col(label_col).isNotNull(), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), F.when(sound, F.xxhash64(label_col, vector_col)).alias("key"))
    distinct = settle(
        rows.where("key IS NOT NULL").groupBy("key").agg(
            F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector")
        ).withColumn("dim", F.size("vector")),
        "vectors",
    )
    placed = settle(_memberships(distinct), "cells")
    where = ["label", "dim", "table", "cell"]
    sizes = placed.groupBy(*where).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1")
    parted = placed.join(sizes.drop("n"), where).withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    paired = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    paired = paired.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    unit = F.xxhash64(*where, "low", "high")
    units = paired.withColumn("unit", unit).join(distinct.select("key", "copies", "vector"), "key")
    units = units.select("dim", "table", "cell", "key", "part", "low", "high", "copies", "unit", "vector")
    links = units.repartition("dim", "unit").sortWithinPartitions("dim", "unit").mapInArrow(_compare(min_cosine), "key long, links long, root long")
    links = settle(links, "links")

    roots = connected_components(links, "key", "root")
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    known = distinct.select("key", "first", "copies").join(counts, "key", "left").join(roots.withColumnRenamed("node", "key"), "key", "left")
    known = known.select("key", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "key").alias("root"))
    named = known.join(known.groupBy("root").agg(F.min("first").alias("component")), "root").select("key", "n_links", "component")
    found = rows.select("id", "key").join(named, "key", "left")
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component"))
    return found.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
