"""Removal of lines that several documents share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: ASCII letters' case and white space at the ends don't count."""
    return line.lower().strip()


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "surrogatepass")) >= min_chars)


def _digests(text: str | None, min_chars: int) -> list[bytes | None]:
    """For each line the 128-bit hash of its key, or None for a line that always stays."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    return [xxhash.xxh3_128_digest(k) if _long_enough(k := line_key(x), min_chars) else None for x in lines]


def _keys(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """The distinct line keys of every row that has an id."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for i, text in enumerate(batch.column(1)):
                own = {d for d in _digests(text.as_py(), min_chars) if d}
                rows += [i] * len(own)
                keys += own
                if len(keys) > 100_000 or i == batch.num_rows - 1:
                    yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(keys, pa.binary())], ["id", "key"])
                    rows, keys = [], []

    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(explode, f"id {source.schema['id'].dataType.simpleString()}, key binary")


def _without(text: Column, dropped: Column, min_chars: int) -> Column:
    """(text, n_lines, n_dropped) once the lines with the given keys are gone."""

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def cut(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept, lines, gone = [], [], []
        for t, d in zip(texts, drops):
            t, out = t.as_py() or "", set(d.as_py() or ())
            parts = t.split("\n")
            left = [x for x, k in zip(parts, _digests(t, min_chars)) if k not in out] if out else parts
            kept.append("\n".join(left))
            lines.append(len(parts))
            gone.append(len(parts) - len(left))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(lines, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_lines", "n_dropped"])

    return cut(text, dropped)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` whose lines stay only in the first document that holds them.

    A line of at least ``min_chars`` code points (white space at its ends not
    counted) that ``min_docs`` or more documents hold, whatever the case of its
    ASCII letters, is removed from all of them but the one with the smallest
    id.  Shorter lines stay.  Lines that a document repeats stay or go together.

    The result has the columns of ``docs`` with the shortened text, and
    ``n_lines`` (before) and ``n_dropped``, which replace columns of these
    names.  A null text counts as one empty line and becomes an empty text.
    Rows that share an id count as one document; rows without an id are left
    as they are and count for no line.
    """
    keys = _keys(docs, id_col, text_col, min_chars)
    holders = F.count_distinct("id") if min_docs > 2 else F.when(F.min("id") < F.max("id"), 2).otherwise(1)
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), holders.alias("holders")).where(F.col("holders") >= min_docs)
    drops = (
        keys.join(shared.select("key", "first"), "key")
        .where("id <> first")
        .groupBy(F.col("id").alias("__id"))
        .agg(F.collect_set("key").alias("__dropped"))
    )
    joined = docs.join(drops, F.col(id_col) == F.col("__id"), "left")
    joined = joined.withColumn("__cut", _without(F.col(text_col), F.col("__dropped"), min_chars))
    new = {text_col: F.col("__cut.text"), "n_lines": F.col("__cut.n_lines"), "n_dropped": F.col("__cut.n_dropped")}
    return joined.select(*[new.pop(c, F.col(c)).alias(c) for c in docs.columns], *[v.alias(k) for k, v in new.items()])
