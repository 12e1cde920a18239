import random

import numpy as np
import xxhash

from eventide.llm.components import connected_components
from eventide.llm.simhash import close_fingerprints, fingerprint_of, near_duplicates, one_per_group


def brute_force_groups(prints, reach=2):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= reach:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {p: find(p) for p in prints}


def spark_groups(spark, prints, **settings):
    links = close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), **settings)
    roots = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    return {p: roots.get(p, p) for p in prints}


def near_prints(n, seed):
    rng = random.Random(seed)
    out = [rng.getrandbits(64) for _ in range(5)]
    while len(out) < n:
        out.append(rng.choice(out) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    return sorted({x - 2**64 if x >> 63 else x for x in out})


def test_fingerprint_counts_each_shingle_bit():
    text = "The Cat sat\ton the CAT sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint_of(text, 3) & (2**64 - 1) == want
    assert fingerprint_of("Two  words", 3) & (2**64 - 1) == xxhash.xxh64_intdigest("two words", seed=42)
    assert fingerprint_of(None, 3) == fingerprint_of(" \n", 3) == 0


def test_groups_equal_brute_force_for_small_and_crowded_blocks(spark):
    prints = near_prints(120, 1)
    want = brute_force_groups(prints)
    assert spark_groups(spark, prints) == want
    assert spark_groups(spark, prints, pair_bucket=1) == want


def test_odd_distances(spark):
    prints = near_prints(60, 2)
    for reach in (1, 3):
        want = brute_force_groups(prints, reach)
        assert spark_groups(spark, prints, max_distance=reach) == want
        assert spark_groups(spark, prints, max_distance=reach, pair_bucket=1) == want


def test_long_chains_reach_their_smallest_node(spark):
    order = np.random.default_rng(0).permutation(60).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101), (None, 3)], "root long, node long")
    found = {r.node: r.root for r in connected_components(links, "root", "node").collect()}
    assert found == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


def test_odd_rows(odd_docs):
    found = near_duplicates(odd_docs)
    rows = {(r.doc_id, r.fingerprint): r.component_id for r in found.collect()}
    assert found.count() == odd_docs.count()
    assert rows[1, 0] == rows[2, 0] == rows[3, 0] == rows[8, 0] == rows[None, 0] == 1
    assert {v for (i, _), v in rows.items() if i in (5, 6)} == {5}
    kept = one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 4, 5, 7, 9]


def test_unlike_texts_of_one_id_are_both_kept(make_docs):
    first, second = "the mill stands by the river", "nobody saw the boat again that year"
    kept = one_per_group(make_docs([(1, first), (1, second), (2, second), (3, first)]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, second), (1, first)]


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
    assert one_per_group(make_docs([])).count() == 0
