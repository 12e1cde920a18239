"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary."""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = regex.compile(SPLIT)
# The same pattern for texts of Latin-1 characters only, with the classes written out
# for the standard library's faster matcher.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN_WORDS = re.compile(rf" ?[{_L}]+| ?[{_N}]+|'(?:s|t|re|ve|m|ll|d)| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
TEXT_CHARS = 1 << 24  # characters encoded at a time
REPLAY_WORDS = 1 << 18  # words replayed at a time
NONE = np.iinfo(np.int32).max


def rank_file(spark: SparkSession, folder: str | None = None, name: str = "byte_bpe_50k.tiktoken"):
    """The rank file (about 1 MB) as a broadcast; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


class Vocabulary:
    """Tokens by rank, and for each token the tokens that it merges with.

    Two neighbouring tokens merge if their joined bytes are a token; its rank
    is the merge's rank.
    """

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)}
        by_rank = sorted((r, t) for t, r in tokens.items())
        lengths = np.zeros(by_rank[-1][0] + 2, np.int64)
        lengths[[r + 1 for r, _ in by_rank]] = [len(t) for _, t in by_rank]
        self.text, self.text_bounds = np.frombuffer(b"".join(t for _, t in by_rank), np.uint8), np.cumsum(lengths)
        self.bytes = np.array([tokens[bytes([b])] for b in range(256)], np.int32)
        size = max(tokens.values()) + 1
        after, before = defaultdict(list), defaultdict(list)
        for token, rank in tokens.items():
            for cut in range(1, len(token)):
                a, b = tokens.get(token[:cut]), tokens.get(token[cut:])
                if a is not None and b is not None:
                    after[a].append((b, rank))
                    before[b].append((a, rank))
        self.after, self.before = _partners(after), _partners(before)
        self.end = size  # stands between words and merges with nothing
        self.byte_pairs = np.full((257, 257), NONE, np.int32)
        for a in range(256):
            self.byte_pairs[a, :256] = _ranks(self.after.get(int(self.bytes[a])), self.bytes)

    def first_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge ranks of pairs of single bytes (0 to 255; 256 stands between words)."""
        return self.byte_pairs[left, right]


def _partners(found: dict[int, list]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    out = {}
    for token, own in found.items():
        own.sort()
        out[token] = (np.array([o[0] for o in own], np.int32), np.array([o[1] for o in own], np.int32))
    return out


def _ranks(partners: tuple[np.ndarray, np.ndarray] | None, others: np.ndarray) -> np.ndarray:
    if partners is None:
        return np.full(len(others), NONE, np.int32)
    ids, ranks = partners
    at = np.minimum(np.searchsorted(ids, others), len(ids) - 1)
    return np.where(ids[at] == others, ranks[at], NONE)


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words in one array, and where each word's ids end.

    All words lie in one sequence.  An index holds, for the merge of each rank,
    the positions where its pair stands.  The merges are applied in rank order,
    each to all its positions at once; only the pairs next to a merged one are
    looked up anew and join the index.
    """
    raw = np.frombuffer(b"\0".join(words) + b"\0", np.uint8).astype(np.int16)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    ids = vocabulary.bytes[raw]
    ids[ends], raw[ends] = vocabulary.end, 256
    after = np.arange(1, len(ids) + 1, dtype=np.int32)
    before = np.arange(-1, len(ids) - 1, dtype=np.int32)
    pair = np.full(len(ids), NONE, np.int32)  # the rank of the merge that starts here
    pair[:-1] = vocabulary.first_ranks(raw[:-1], raw[1:])

    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def add(positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, at in zip(ranks[starts].tolist(), np.split(positions, starts[1:])):
            if rank not in index:
                index[rank] = []
                heapq.heappush(queue, rank)
            index[rank].append(at)

    found = np.flatnonzero(pair != NONE).astype(np.int32)
    if len(found):
        add(found, pair[found])
    while queue:
        rank = heapq.heappop(queue)
        own = index.pop(rank)
        at = own[0] if len(own) == 1 else np.unique(np.concatenate(own))
        at = at[pair[at] == rank]
        at = _apart(at, after)
        if not len(at):
            continue
        gone = after[at]
        ids[at] = rank
        ids[gone] = -1
        pair[gone] = NONE
        right = after[gone]
        after[at] = right
        before[right] = at
        left = before[at]
        pair[at] = _ranks(vocabulary.after.get(rank), ids[right])
        has_left = left >= 0
        left = left[has_left]
        pair[left] = _ranks(vocabulary.before.get(rank), ids[left])
        # A merged left neighbour was looked up as a left end above; its right end is this token.
        near = np.concatenate([at, left])
        near = near[pair[near] != NONE]
        if len(near):
            add(near, pair[near])
    stay = (ids >= 0) & (ids != vocabulary.end)
    return ids[stay], np.cumsum(stay)[ends]


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that overlap, as in ``aaa``, every second one, from the left."""
    touching = after[at[:-1]] == at[1:]
    if not touching.any():
        return at
    touching = np.concatenate([[False], touching])
    first = np.maximum.accumulate(np.where(touching, 0, np.arange(len(at))))
    return at[(np.arange(len(at)) - first) % 2 == 0]


@lru_cache(1)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def split_words(text: str) -> list[str]:
    """The matches of the split pattern, which are encoded one by one."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORDS.findall(text)
    return LATIN_WORDS.findall(text)


def _gather(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The runs of ``values`` numbered by ``chosen``, one after the other; run i is bounds[i] to bounds[i + 1]."""
    if not len(chosen):
        return values[:0]
    ends = bounds[chosen + 1]
    lengths = ends - bounds[chosen]
    stops = np.cumsum(lengths)
    at = np.repeat(ends - stops, lengths)
    at += np.arange(stops[-1])
    return values[at]


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> list[np.ndarray]:
    """Token ids of each text; a word that the texts repeat is encoded once."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    chosen = []
    for text in texts:
        words = split_words(text)
        chosen.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
    words, ids, bounds, total = list(numbers), [], [np.zeros(1, np.int64)], 0
    del numbers
    for i in range(0, len(words), REPLAY_WORDS):
        own, stops = replay_merges([w.encode("utf-8", "surrogatepass") for w in words[i : i + REPLAY_WORDS]], vocabulary)
        ids.append(own)
        bounds.append(stops + total)
        total += len(own)
    ids, bounds = np.concatenate([*ids, np.zeros(0, np.int32)]), np.concatenate(bounds)
    return [_gather(ids, bounds, c) for c in chosen]


def encode(text: str | Column, ranks) -> Column:
    """The token ids of a text column; an empty array for null and empty texts.

    ``ranks`` is what ``rank_file`` returns.  Each match of the split pattern is
    encoded by itself, and nothing in a text counts as a special token.
    """

    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        vocabulary, out, waiting, size = _vocabulary(ranks.value), [np.zeros(0, np.int32)], [], 0
        for i, t in enumerate(texts):
            waiting.append(t.as_py() or "")
            size += len(waiting[-1])
            if size > TEXT_CHARS or i == len(texts) - 1:
                out += encode_texts(waiting, vocabulary)
                waiting, size = [], 0
        return pa.ListArray.from_arrays(pa.array(np.cumsum([len(x) for x in out]), pa.int32()), pa.array(np.concatenate(out)))

    return bpe_encode(text)


def decode(ids: str | Column, ranks) -> Column:
    """The bytes that a column of token ids stands for; empty for null.

    A token may end within a character, so the result is binary; cast it to a
    string where the ids cover a whole text.
    """

    @F.arrow_udf("binary")
    def bpe_decode(rows: pa.Array) -> pa.Array:
        return pa.array(decode_rows(rows, _vocabulary(ranks.value)), pa.binary())

    return bpe_decode(ids)


def decode_rows(rows: pa.Array, vocabulary: Vocabulary):
    for row in rows:
        ids = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, np.int32)
        yield _gather(vocabulary.text, vocabulary.text_bounds, ids).tobytes()
