import random

import pytest

from eventide.llm.substrings import drop_repeated_passages


def brute_force(docs, window):
    words, first = {i: (t or "").split() for i, t in docs}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(k, k + window)}
        out[i] = (" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone))
    return out


def result(docs, window):
    return {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(docs, window=window).collect()}


@pytest.mark.parametrize("window, letters", [(50, 500), (50, 3), (12, 4)])
def test_equals_brute_force(make_docs, window, letters):
    """Random texts that share passages, overlap and repeat themselves; few letters make long runs."""
    rng = random.Random(window + letters)
    word = lambda: f"w{rng.randrange(letters)}"
    passages = [[word() for _ in range(rng.randrange(window // 2, 3 * window))] for _ in range(12)]
    docs = []
    for i in rng.sample(range(1000), 60):
        text = []
        for _ in range(rng.randrange(1, 6)):
            part = rng.choice(passages) if rng.random() < 0.5 else [word()] * rng.randrange(80) if rng.random() < 0.3 else [word() for _ in range(60)]
            text += part[rng.randrange(10) :] if rng.random() < 0.3 else part
        docs.append((i, " ".join(text)))
    assert result(make_docs(docs), window) == brute_force(docs, window)


def test_odd_rows(odd_docs, make_docs):
    long = " ".join(map(str, range(60)))
    docs = odd_docs.union(make_docs([(20, long), (20, long), (20, "x " + long), (21, long + " tail"), (None, long)]))
    rows = drop_repeated_passages(docs)
    assert set(rows.columns) == {*docs.columns, "n_removed"}
    found = [(r.doc_id, r.n_words, r.n_removed) for r in rows.collect()]
    assert len(found) == docs.count()
    assert [x for x in found if x[2]] == [(21, 61, 60)]
    assert (1, 0, 0) in found and (None, 60, 0) in found
    assert drop_repeated_passages(make_docs([])).count() == 0
