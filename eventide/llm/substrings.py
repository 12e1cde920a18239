"""Removal of long word sequences that earlier documents hold, by recompression.

Texts are shortened in rounds: runs of one symbol get a name of their own, then
pairs of neighbours do, the pairs being chosen by the symbols alone.  Names are
hashes of what they stand for, so all tasks name alike without talking to each
other, and equal passages get equal symbols but for a few at their ends.  Each
window of a text is then represented by one high-level symbol inside it, and
neighbouring windows with the same one form a segment.  Only segments whose
symbol several documents share can repeat; equal segments settle whole groups
of copies at once, and only where segments differ are single windows compared,
each with those of the same symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import settle

ROUNDS = 2
LONGEST = 16  # words that one symbol stands for at most
BATCH_WORDS = 1 << 18  # words that are shortened together
GROUP_SEGMENTS = 1 << 14  # differing segments whose windows are compared in one group, about
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Symbols(NamedTuple):
    """A shortened text.  ``low`` to ``high`` are the words that decided on a symbol."""

    name: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _name_runs(s: Symbols) -> Symbols:
    """Runs of one symbol become one, unless they are too long and stay as they are."""
    first = np.flatnonzero(np.concatenate([[True], s.name[1:] != s.name[:-1]]))
    last = np.append(first[1:], len(s.name)) - 1
    count = last - first + 1
    joined = (count > 1) & (s.size[first] * count <= LONGEST)
    run = np.repeat(np.arange(len(first)), np.where(joined, 1, count))
    at, joined = first[run], joined[run]
    name = np.where(joined, _mix(s.name[at] + count[run].astype(np.uint64) * np.uint64(_BASE)), s.name[at])
    size = np.where(joined, s.size[at] * count[run], s.size[at])
    return Symbols(name, size, s.low[np.maximum(at - 1, 0)], s.high[np.minimum(last[run] + 1, len(s.name) - 1)])


def _name_pairs(s: Symbols, turn: int) -> Symbols:
    """A left symbol and a right one after it become one; a hash of its name says what a symbol is."""
    left = (_mix(s.name + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
    join = np.append(left[:-1] & ~left[1:] & (s.size[:-1] + s.size[1:] <= LONGEST), False)
    after = np.minimum(np.arange(1, len(join) + 1), len(join) - 1)
    before = np.maximum(np.arange(-1, len(join) - 1), 0)
    name = np.where(join, _mix(s.name * np.uint64(_BASE) + _mix(s.name[after])), s.name)
    size = np.where(join, s.size + s.size[after], s.size)
    low, high = np.where(left, s.low, s.low[before]), np.where(left, s.high[after], s.high)
    stay = np.append(True, ~join[:-1])
    return Symbols(name[stay], size[stay], low[stay], high[stay])


def shorten(words: np.ndarray, ends: np.ndarray) -> Symbols:
    """The symbols of texts that lie one after the other, each closed by an end mark."""
    at = np.arange(len(words))
    size = np.ones(len(words), np.int64)
    size[ends] = LONGEST + 1  # so that an end mark joins with nothing
    s = Symbols(words, size, at, at + 1)
    for turn in range(ROUNDS):
        s = _name_pairs(_name_runs(s), turn)
    return s


class Hashes:
    """Hashes of any stretch of a word sequence from sums over its prefixes."""

    def __init__(self, words: np.ndarray):
        powers, self.back = (np.full(len(words) + 1, x, np.uint64) for x in (_BASE, _INVERSE))
        for x in (powers, self.back):
            x[0] = 1
            np.cumprod(x, out=x)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mix((self.sums[stop] - self.sums[start]) * self.back[start] + (stop - start).astype(np.uint64))


def _least_between(name: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Where the smallest name from first to last stands, the leftmost if several do."""
    level, tables = np.log2(last - first + 1).astype(np.int64), [np.arange(len(name))]
    for k in range(int(level.max(initial=0))):
        a, b = tables[-1][: -(1 << k)], tables[-1][1 << k :]
        tables.append(np.where(name[a] <= name[b], a, b))
    out = np.empty(len(first), np.int64)
    for k, table in enumerate(tables):
        own = np.flatnonzero(level == k)
        a, b = table[first[own]], table[last[own] + 1 - (1 << k)]
        out[own] = np.where(name[a] <= name[b], a, b)
    return out


def segments(words: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(name, content, start, windows) of all segments of the texts.

    A window's symbol is the smallest-named one that words within the window
    alone decided on, so that equal windows have equal symbols.  A window
    without any, as in very long runs, is named by its own words, and forms a
    segment with equal ones next to it.
    """
    s = shorten(words, ends)
    inside = np.ones(len(words), bool)
    for k in range(window):
        inside[ends[ends >= k] - k] = False
    at = np.flatnonzero(inside)
    if not len(at):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    first, last = np.searchsorted(s.low, at), np.searchsorted(s.high, at + window, "right") - 1
    found = first <= last
    symbol = np.full(len(at), -1)
    symbol[found] = _least_between(s.name, first[found], last[found])
    hashes, alone = Hashes(words), np.zeros(len(at), np.uint64)
    alone[~found] = hashes.of(at[~found], at[~found] + window)
    new = np.flatnonzero(np.concatenate([[True], (symbol[1:] != symbol[:-1]) | (alone[1:] != alone[:-1]) | (at[1:] != at[:-1] + 1)]))
    count = np.diff(np.append(new, len(at)))
    start, symbol = at[new], symbol[new]
    content = hashes.of(start, start + np.where(symbol < 0, 1, count) + window - 1)
    return np.where(symbol < 0, _mix(content), s.name[symbol]), content, start, count


def _hash_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, starts, ends): the texts' words as hashes, each text closed by a mark of its own."""
    parts, ends, n = [np.zeros(1, np.uint64)], [0], 1
    for own in texts:
        parts.append(np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own)))
        n += len(own)
        parts.append(np.array([n], np.uint64))
        ends.append(n)
        n += 1
    ends = np.array(ends)
    return np.concatenate(parts), ends[:-1] + 1, ends


def _words(text: str | bytes | None) -> list[bytes]:
    """The words of a text or of a packed one."""
    return (_unpacked(text) if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")).split()


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """The batches cut so that each part has about BATCH_WORDS words, with the words of the column ``text``."""
    for batch in batches:
        first, size, texts = 0, 0, []
        for i, t in enumerate(batch.column("text")):
            texts.append(_words(t.as_py()))
            size += len(texts[-1])
            if size >= BATCH_WORDS or i == batch.num_rows - 1:
                yield batch.slice(first, i + 1 - first), texts
                first, size, texts = i + 1, 0, []


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _segment_rows(docs: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _in_parts(batches):
            words, starts, ends = _hash_words(texts)
            name, content, start, count = segments(words, ends, window)
            doc = np.searchsorted(ends, start) - 1
            yield pa.record_batch(
                [part.column("id").take(pa.array(doc)), part.column("version").take(pa.array(doc)), _signed(name), _signed(content),
                 pa.array(start - starts[doc], pa.int32()), pa.array(count, pa.int32())],
                ["id", "version", "name", "content", "start", "windows"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {kind}, version int, name long, content long, start int, windows int")


def _packed(text: Column) -> Column:
    """The text compressed, which halves what a shuffle of whole texts writes."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        raw = ((t.as_py() or "").encode("utf-8", "surrogatepass") for t in texts)
        return pa.array((len(t).to_bytes(8, "little") + pa.compress(t, "zstd", asbytes=True) for t in raw), pa.binary())

    return pack(text)


def _unpacked(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


def _window_rows(docs: DataFrame, window: int) -> DataFrame:
    """The hashes of all windows in the segments listed in ``open``.

    A row holds those of one segment.  Where a name has more than one group, a
    row holds one window, and its hash says to which ``part`` it belongs.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _in_parts(batches):
            words, starts, _ = _hash_words(texts)
            lists = part.column("open")
            doc = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
            flat = lists.flatten()
            start, count, groups, name = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("start", "windows", "groups", "name"))
            single = groups > 1
            times = np.where(single, count, 1)
            row = np.repeat(np.arange(len(doc)), times)
            at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            size = np.where(single, 1, count)[row]
            ends = np.cumsum(size)
            every = np.repeat(starts[doc[row]] + at - (ends - size), size) + np.arange(size.sum())
            hashes = Hashes(words).of(every, every + window)
            group = np.where(single[row], hashes[ends - size] % groups[row].astype(np.uint64), 0).astype(np.int32) if len(row) else np.zeros(0, np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(np.append(0, 8 * ends).astype(np.int32)), pa.py_buffer(hashes.tobytes())])
            own = pa.array(doc[row])
            yield pa.record_batch(
                [pa.array(name[row]), pa.array(group), part.column("id").take(own), part.column("version").take(own), pa.array(at, pa.int32()), packed],
                ["name", "part", "id", "version", "start", "hashes"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(expand, f"name long, part int, id {kind}, version int, start int, hashes binary")


def _seen_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that a smaller id has, from rows sorted by name, part and id."""
    group, first = None, {}
    for batch in batches:
        names, parts, starts = (batch.column(c).to_pylist() for c in ("name", "part", "start"))
        row, start, count = [], [], []
        for i, (name, part, at, own, hashes) in enumerate(zip(names, parts, starts, batch.column("id").to_pylist(), batch.column("hashes"))):
            if group != (name, part):
                group, first = (name, part), {}
            run = False
            for k, h in enumerate(np.frombuffer(hashes.as_buffer(), np.int64).tolist()):
                old = first.setdefault(h, own) != own
                if old and run:
                    count[-1] += 1
                elif old:
                    row.append(i)
                    start.append(at + k)
                    count.append(1)
                run = old
        own = pa.array(row, pa.int64())
        yield pa.record_batch([batch.column("id").take(own), batch.column("version").take(own), pa.array(start, pa.int32()), pa.array(count, pa.int32())], ["id", "version", "start", "windows"])


def repeated_stretches(docs: DataFrame, window: int) -> DataFrame:
    """(id, version, start, windows): runs of windows that a document with a smaller id holds too.

    ``docs`` has the columns id, version and text.
    """
    rows = settle(_segment_rows(docs, window), "segments")
    shared = rows.groupBy("name").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("name")
    rows = settle(rows.join(shared, "name"), "shared-segments")
    firsts = rows.groupBy("name", "content").agg(F.min("id").alias("first"))
    judged = rows.join(firsts, ["name", "content"]).select("id", "version", "start", "windows", "name", (F.col("id") > F.col("first")).alias("copy"))
    judged = settle(judged, "judged-segments")
    copies = judged.where("copy").select("id", "version", "start", "windows")
    # The first holder of a segment stands for all its copies where segments differ.
    leaders = judged.where("NOT copy").drop("copy")
    groups = leaders.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name", F.ceil(F.col("n") / GROUP_SEGMENTS).cast("int").alias("groups"))
    leaders = leaders.join(groups, "name").groupBy("id", "version").agg(F.collect_list(F.struct("start", "windows", "groups", "name")).alias("open"))
    held = docs.select("id", "version", _packed(F.col("text")).alias("text")).join(leaders, ["id", "version"])
    single = _window_rows(held, window).repartition("name", "part").sortWithinPartitions("name", "part", "id")
    return copies.unionByName(single.mapInArrow(_seen_before, copies.schema))


def _without(text: Column, stretches: Column, window: int) -> Column:
    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for i, t in enumerate(texts):
            words = _words(t.as_py())
            left = words
            if gone[i].is_valid:
                own = gone[i].values
                start, count = (own.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("start", "windows"))
                edge = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + count + window - 1, minlength=len(words) + 1)
                left = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
            total.append(len(words))
            removed.append(len(words) - len(left))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])

    return cut(text, stretches)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """``docs`` without the words of passages that a document with a smaller id holds.

    A word goes if any ``window`` consecutive words around it also stand, in
    the same order, in a document with a smaller id.  What earlier removals left
    of that document plays no part.  Texts shorter than ``window`` words stay.

    The result has the columns of ``docs``, the text's remaining words joined by
    one blank, and ``n_words`` (before) and ``n_removed``, which replace columns
    of these names.  A null text has no words.  Rows that share an id don't
    count against each other; rows without an id stay whole and count for none.
    """
    # Rows are told apart by their id, and by a hash of their text only where an id repeats.
    repeated = settle(docs.groupBy(F.col(id_col).alias("__id")).agg(F.count("*").alias("n")).where("n > 1").select("__id"), "repeated-ids")
    own = F.when(F.col("__id").isNotNull(), F.hash(text_col)).otherwise(0).alias("__own")
    docs, columns = docs.join(repeated, F.col(id_col) == F.col("__id"), "left").select(*docs.columns, own), docs.columns
    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col("__own").alias("version"), F.col(text_col).alias("text"))
    marks = repeated_stretches(source, window).groupBy(F.col("id").alias("__id"), F.col("version").alias("__version")).agg(
        F.collect_list(F.struct("start", "windows")).alias("__gone")
    )
    packed = docs.withColumn(text_col, _packed(F.col(text_col)))
    joined = packed.join(marks, (F.col(id_col) == F.col("__id")) & (F.col("__own") == F.col("__version")), "left")
    joined = joined.withColumn("__cut", _without(F.col(text_col), F.col("__gone"), window))
    new = {text_col: F.col("__cut.text"), "n_words": F.col("__cut.n_words"), "n_removed": F.col("__cut.n_removed")}
    return joined.select(*[new.pop(c, F.col(c)).alias(c) for c in columns], *[v.alias(k) for k, v in new.items()])
