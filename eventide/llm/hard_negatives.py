"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Scores are inner products of whole numbers.  They are computed by float32
matrix products over residues modulo a few small primes, which are exact, and
put together again by the Chinese remainder theorem.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import settle
from eventide.llm.vectors import fixed_point

BLOCK_ROWS = 65_536  # rows that a task holds while all anchors pass by
SPREAD_ROWS = 4_096  # small tables are dealt over more tasks, down to this many rows each
ANCHORS = 32  # scored against a block at a time
DIMS = 4_096  # columns of one matrix product
LONGEST = 2.0**55  # squared length; a vector beyond it could have scores outside 64 bits
NONE = np.iinfo(np.int64).min


def moduli(dims: int, bound: int) -> list[int]:
    """Primes whose centred residues have exact float32 products over ``dims`` columns, and whose product exceeds ``2 * bound``."""
    found, product = [], 1
    p = int(2 * (2**24 / min(dims, DIMS)) ** 0.5)
    while product <= 2 * bound:
        if all(p % k for k in range(2, int(p**0.5) + 1)):
            found.append(p)
            product *= p
        p -= 1
    return found


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """The residue of smallest size."""
    r = x % p
    return r - p * (r > p // 2)


def exact_products(a: np.ndarray, b: np.ndarray, primes: list[int], residue: Callable[[int], np.ndarray]) -> np.ndarray:
    """``a @ b.T`` for whole numbers, where ``residue(p)`` gives b's residues as float32."""
    total, weight = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes:
        own, other = _centred(a, p).astype(np.float32), residue(p)
        found = sum((own[:, k : k + DIMS] @ other[:, k : k + DIMS].T).astype(np.int64) for k in range(0, a.shape[1], DIMS))
        # The next digit in mixed radix: what is still missing, modulo p.
        total += weight * _centred((found - total) % p * pow(weight, -1, p), p)
        weight *= p
    return total


def first(score: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, best first, ties by smaller ``order``."""
    at = np.arange(len(score))
    if len(score) > k:
        at = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
    return at[np.lexsort((order[at], -score[at]))][:k]


class Block:
    """Rows of one block by label, and their scores with anchors."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("label", "ascending"), ("id", "ascending")]).combine_chunks()
        self.ids = rows.column("id").combine_chunks()
        self.order = np.empty(len(rows), np.int64)
        self.order[pc.sort_indices(self.ids).to_numpy()] = np.arange(len(rows))
        labels = rows.column("label").combine_chunks().dictionary_encode()
        self.labels = labels.dictionary
        self.starts = np.searchsorted(labels.indices.to_numpy(), np.arange(len(self.labels) + 1))
        self.vectors = _matrix(rows.column("vector").combine_chunks())
        self.length = _longest(self.vectors)
        self._residues: dict[int, np.ndarray] = {}

    def same_label(self, label: pa.Array) -> np.ndarray:
        """(first, end) of the rows with each label; empty if there are none."""
        found = pc.fill_null(pc.index_in(label, value_set=self.labels), -1).to_numpy(zero_copy_only=False)
        return np.stack([np.where(found < 0, 0, self.starts[found]), np.where(found < 0, 0, self.starts[found + 1])], axis=1)

    def scores(self, anchors: np.ndarray, rows: slice = slice(None)) -> np.ndarray:
        primes = moduli(anchors.shape[1], int(_longest(anchors) * self.length) + 1)
        for p in primes:
            if p not in self._residues:
                self._residues[p] = _centred(self.vectors, p).astype(np.float32)
        return exact_products(anchors, self.vectors[rows], primes, lambda p: self._residues[p][rows])


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _longest(x: np.ndarray) -> float:
    return float((x.astype(float) ** 2).sum(axis=1).max(initial=0)) ** 0.5 * 1.0001


def _against_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, pick: Callable[[Block, pa.Table], Iterator[dict]], output: str) -> DataFrame:
    """``pick`` for every block of rows and some anchors at a time; each task holds one block."""
    deal = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in anchors.schema if f.name not in rows.columns]
    both = rows.select("*", *missing, F.lit(False).alias("anchor")).unionByName(anchors.drop("block").select("*", deal, F.lit(True).alias("anchor")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_rows, unit = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            kinds = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("dim", "block", "anchor")]
            cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in kinds], axis=0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
                part, own = batch.slice(lo, hi - lo), (kinds[0][lo], kinds[1][lo])
                if own != unit:
                    held, held_rows, unit = None, [], own
                if not kinds[2][lo]:
                    held_rows.append(part)
                    continue
                if held_rows:
                    held, held_rows = Block(pa.Table.from_batches(held_rows)), []
                if held:
                    for at in range(0, len(part), ANCHORS):
                        yield from pick(held, part.slice(at, ANCHORS))

    dealt = both.repartition(blocks, "dim", "block").sortWithinPartitions("dim", "block", "anchor")
    return dealt.mapInArrow(run, output)


def _positives(k: int):
    def pick(block: Block, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors, ids = _matrix(anchors.column("vector")), anchors.column("id")
        spans = block.same_label(anchors.column("label"))
        own = pc.fill_null(pc.index_in(ids, value_set=block.ids), -1).to_numpy(zero_copy_only=False)
        for lo, hi in np.unique(spans, axis=0):
            mine = np.flatnonzero((spans == (lo, hi)).all(axis=1))
            for i, score in zip(mine, block.scores(vectors[mine], slice(lo, hi))):
                at = np.arange(lo, hi) != own[i]
                best = first(score[at], block.order[lo:hi][at], k)
                rows = pa.array(np.arange(lo, hi)[at][best])
                yield pa.record_batch([ids.take(pa.array([i] * len(best), pa.int32())), block.ids.take(rows), pa.array(score[at][best])], ["anchor_id", "positive_id", "positive_score"])

    return pick


def _negatives(k: int, least: int, most: int):
    def pick(block: Block, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scores, ids = block.scores(_matrix(anchors.column("vector"))), anchors.column("id")
        for i, (lo, hi) in enumerate(block.same_label(anchors.column("label"))):
            scores[i, lo:hi] = NONE
            goals = anchors.column("positives")[i].as_py()
            windows = [(-(-least * g["positive_score"] // 100), most * g["positive_score"] // 100) for g in goals]
            near = np.flatnonzero((scores[i] >= min(w[0] for w in windows)) & (scores[i] <= max(w[1] for w in windows)) & (scores[i] > NONE))
            for goal, (low, high) in zip(goals, windows):
                at = near[(scores[i, near] >= low) & (scores[i, near] <= high)]
                at = at[first(scores[i, at], block.order[at], k)]
                n = len(at)
                yield pa.record_batch(
                    [ids.take(pa.array([i] * n, pa.int32())), pa.array([goal["positive_id"]] * n, ids.type), block.ids.take(pa.array(at)),
                     pa.array([goal["positive_score"]] * n, pa.int64()), pa.array(scores[i, at])],
                    ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"],
                )

    return pick


def _best(found: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), tie))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchors`` holds.

    A score is the inner product of two vectors in units of ``1 / scale``,
    exact.  An anchor's positives are the ``positives`` highest-scoring other
    rows of its label; for each, the ``negatives`` highest-scoring rows of
    other labels follow whose score is between ``least`` and ``most`` percent
    of the positive's.  Ties go to the smaller id.

    Rows without an id or label take no part, nor do vectors that are null,
    empty, hold null or non-finite components, or are so long that scores
    could leave 64 bits.  Only vectors of one length are compared.  Of rows
    with one id the smallest by label and vector counts.

    Rows lie in blocks of bounded size.  Every anchor visits every block, once
    for its positives and once for the negatives in their windows; a block
    gives only its best few, so no task gathers all scores of an anchor.
    """
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), fixed_point(vector_col, scale).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("chosen")
    ).where("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")
    rows = rows.where(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x) < LONGEST)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "chosen")).alias("r")).select("id", "r.*", F.size("r.vector").alias("dim"))
    rows = settle(rows, "vectors")
    n = rows.count()
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-n // BLOCK_ROWS), min(tasks, -(-n // SPREAD_ROWS)), 1)
    placed = rows.drop("chosen").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = rows.where("chosen").drop("chosen")
    kind = rows.schema["id"].dataType.simpleString()

    found = _against_blocks(placed, asked, blocks, _positives(positives), f"anchor_id {kind}, positive_id {kind}, positive_score long")
    best = _best(found, ["anchor_id"], "positive_score", "positive_id", positives)
    goals = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    aimed = settle(asked.join(goals, "id"), "anchors")

    output = f"anchor_id {kind}, positive_id {kind}, negative_id {kind}, positive_score long, negative_score long"
    found = _against_blocks(placed, aimed, blocks, _negatives(negatives, least, most), output)
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
