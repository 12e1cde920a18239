"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.storage import settle

BITS = 64
HASH_SEED = 42
VOTE_ROWS = 1 << 16  # shingle hashes counted at a time, whatever the text's length


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The text's SimHash as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles)
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, n, VOTE_ROWS):
        part = np.fromiter(hashes, np.uint64, min(VOTE_ROWS, n - at))
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def fingerprints(text: str | Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column over word shingles, repeats included.

    A-Z are lower-cased and words are parted by ASCII white space.  A text
    shorter than a shingle is one shingle; null, empty and blank texts get 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_of(t.as_py(), shingle_words) for t in texts), pa.int64())

    return simhash(text)


def close_fingerprints(prints: DataFrame, column: str = "fingerprint", max_distance: int = 2, pair_bucket: int = 64) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``max_distance`` bits.

    Fingerprints are cut into ``max_distance + 2`` blocks, two of which any
    close pair must share.  Fingerprints that share two blocks meet in a
    bucket, and pairs in it are kept if their distance holds.  A bucket of
    more than ``pair_bucket`` fingerprints would make too many pairs, so its
    members are linked through the points between them (``_by_midpoints``),
    which gives the same groups from a number of rows in proportion to the
    members.
    """
    blocks = max_distance + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    pairs = [_signed(a | b) for a, b in combinations(masks, 2)]
    distinct = prints.select(F.col(column).alias("fp")).distinct()
    placed = distinct.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("which"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(pairs)
    ])).alias("block")).select("fp", "block.*")
    sizes = placed.groupBy("which", "bits").agg(F.count("*").alias("members")).where("members > 1")
    met = settle(placed.join(sizes, ["which", "bits"]), "blocks")
    small = met.where(F.col("members") <= pair_bucket)
    left, right = small.withColumnRenamed("fp", "a"), small.select("which", "bits", F.col("fp").alias("b"))
    close = (
        left.join(right, ["which", "bits"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .select("a", "b")
    )
    crowded = met.where(F.col("members") > pair_bucket).select("fp").distinct()
    return close.unionByName(_by_midpoints(crowded, max_distance)).distinct()


def _by_midpoints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links between fingerprints within reach of a common point.

    Two fingerprints at distance d share a point at half the way, one of them
    being a bit further from it if d is odd.  All within the shorter half of
    ``max_distance`` around a point are close to each other and to all within
    the longer half, so each is linked to the smallest of the inner ones.
    """
    inner = max_distance // 2
    flips = [
        _signed(sum(1 << b for b in bits)) for k in range(max_distance - inner + 1) for bits in combinations(range(BITS), k)
    ]
    is_inner = F.bit_count("flip") <= inner if max_distance % 2 else F.lit(True)
    around = prints.select("fp", F.explode(F.lit(np.array(flips, np.int64))).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"), is_inner.alias("inner")
    )
    least = around.groupBy("point").agg(F.min(F.when(F.col("inner"), F.col("fp"))).alias("a"), F.count("*").alias("n")).where("n > 1")
    return around.join(least, "point").where("a <> fp").select("a", F.col("fp").alias("b")).distinct()


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _rooted(marked: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, first, root) for each fingerprint of ``marked``: its smallest id and its group."""
    roots = connected_components(close_fingerprints(marked, max_distance=max_distance), "a", "b")
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    return firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row (id, fingerprint, component_id) for each row of ``docs``.

    Texts whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links.  Repeated
    rows share their group.  Texts without words all have fingerprint zero and
    so form one group.  Null ids are never chosen: a group of rows without ids
    has a null ``component_id``.  Other columns are ignored, whatever their names.
    """
    marked = settle(
        docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints"
    )
    groups = _rooted(marked, max_distance)
    named = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(named, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with only the document of the smallest id of each near-duplicate group.

    Rows that share an id but have unlike texts are in groups of their own, and
    each group keeps one.  Of rows that repeat both id and text the smallest by
    its columns stays.  Rows without an id can't be named as copies and stay.
    """
    same = F.xxhash64(text_col).alias("__same")
    marked = settle(docs.select(F.col(id_col).alias("id"), same, fingerprints(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    groups = _rooted(marked, max_distance).select("fingerprint", "root")
    first = marked.where("id is not null").join(groups, "fingerprint").groupBy("root").agg(F.min(F.struct("id", "__same")).alias("first"))
    first = first.select(F.col("first.id").alias(id_col), "first.__same")
    named = docs.select("*", same).join(first, [id_col, "__same"], "left_semi")
    others = [c for c in docs.columns if c != id_col]
    one = named.groupBy(id_col, "__same").agg(F.min(F.struct(*[F.col(c) for c in others])).alias("__row"))
    one = one.select(*[F.col(id_col) if c == id_col else F.col("__row")[c].alias(c) for c in docs.columns])
    return one.unionByName(docs.where(F.col(id_col).isNull()))
