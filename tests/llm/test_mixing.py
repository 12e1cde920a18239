from collections import defaultdict

from pyspark.sql import functions as F

from eventide.llm.mixing import mix, mixed_documents


def wanted_targets(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Words per source, by handing out the excess again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    free, out, left = set(names), {}, share * sum(sizes.values())
    while free:
        level = left / sum(weight[n] for n in free)
        full = [n for n in free if level * weight[n] > repeats * sizes[n]]
        if not full:
            return out | {n: level * weight[n] for n in free}
        for n in full:
            out[n] = repeats * sizes[n]
            left -= out[n]
            free.discard(n)
    return out


def test_targets_and_taken_words(make_docs):
    docs = make_docs([(i, "w " * (i % 13 + 1), None, [None, "a", "b", "c", "d"][min(i % 9, 4)]) for i in range(900)])
    rows = mix(docs).collect()
    assert {tuple(r) for r in rows} == {tuple(r) for r in mix(docs.repartition(7)).collect()}
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.taken in (0, r["size"], 2 * r["size"])
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    want = wanted_targets(sizes)
    assert all(abs(targets[s] - want[s]) < 1e-6 for s in sizes)
    assert all(abs(taken[s] - want[s]) <= 2 for s in sizes)


def test_mixed_rows_are_repeated_and_interleaved(make_docs):
    docs = make_docs([(i, "w w w", None, "ab"[i % 4 == 0]) for i in range(400)])
    taken = {r.doc_id: r.copies for r in mix(docs).collect()}
    rows = mixed_documents(docs)
    assert rows.columns == docs.columns
    order = [(r.doc_id, r.source) for r in rows.collect()]
    counts = defaultdict(int)
    for i, _ in order:
        counts[i] += 1
    assert counts == {i: c for i, c in taken.items() if c}
    # Both sources advance alike: each half of the order has about half of either.
    half = [s for _, s in order[: len(order) // 2]]
    for s in "ab":
        assert abs(half.count(s) / sum(x == s for _, x in order) - 0.5) < 0.1


def test_rows_without_an_id_are_mixed_like_others(make_docs):
    docs = make_docs([(None if i % 2 else i, f"w w {i}", None, "ab"[i % 4 > 1]) for i in range(200)])
    rows = mixed_documents(docs, budget_share=2.0).collect()
    assert sorted(r.text for r in rows) == sorted(2 * [f"w w {i}" for i in range(200)])
    assert sum(r.doc_id is None for r in rows) == 200


def test_odd_rows(odd_docs, make_docs):
    rows = mix(odd_docs)
    assert rows.count() == odd_docs.count()
    assert rows.where(F.col("taken") > 2 * F.col("size")).count() == 0
    assert mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixed_documents(odd_docs, budget_share=2.0).where("doc_id is null and text is not null").count() == 2
    blank = make_docs([(1, None), (2, " ")])
    assert {tuple(r) for r in mix(blank).select("doc_id", "size", "target", "taken").collect()} == {(1, 0, 0.0, 0), (2, 0, 0.0, 0)}
    assert mix(make_docs([])).count() == 0
