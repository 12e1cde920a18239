import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label string, block int, anchor string, rank string"


def make(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, 1, "a", "r") for i, v, label in rows], SCHEMA)


def brute_force(rows, scale=256, every=5):
    x = {i: [int(np.floor(scale * c)) for c in v] for i, v, _ in rows}
    label = {i: lab for i, _, lab in rows}
    score = lambda a, b: sum(p * q for p, q in zip(x[a], x[b]))
    out = set()
    for a in x:
        if a % every:
            continue
        ranked = sorted((-score(a, b), b) for b in x if b != a and len(x[b]) == len(x[a]))
        for s, p in [r for r in ranked if label[r[1]] == label[a]][:5]:
            fit = [(t, b) for t, b in ranked if label[b] != label[a] and 80 * -s <= 100 * -t <= 100 * -s]
            out |= {(a, p, k, b, -s, -t) for k, (t, b) in enumerate(fit[:5], 1)}
    return out


def found(df, every=5):
    rows = hn.hard_negatives(df, F.col("vec_id") % every == 0).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("per_block", [4096, 17])
def test_equals_brute_force(spark, monkeypatch, per_block):
    monkeypatch.setattr(hn, "BLOCK_ROWS", per_block)
    monkeypatch.setattr(hn, "SPREAD_ROWS", per_block)
    rng = np.random.default_rng(2)
    centre = rng.normal(size=24)
    rows = [(i, (centre + rng.normal(size=24) * rng.choice([0.1, 0.6])) * 0.2, "abc"[i % 3]) for i in range(120)]
    rows += [(200 + i, rows[0][1], "b") for i in range(30)]  # ties
    want = brute_force(rows)
    assert found(make(spark, rows)) == want and len(want) > 300


def test_products_are_exact_where_float32_is_not():
    rng = np.random.default_rng(3)
    for size, dims in [(300, 64), (2**20, 5000), (2**26, 7)]:
        a, b = (rng.integers(-size, size, (n, dims)) for n in (3, 40))
        primes = hn.moduli(dims, size * size * dims)
        got = hn.exact_products(a, b, primes, lambda p: hn._centred(b, p).astype(np.float32))
        assert (got == a @ b.T).all()


def test_odd_rows(spark):
    rows = [(0, [1, 0], "a"), (1, [1, 0], "a"), (2, [0.9, 0], "b"), (2, [0.9, 0], "b"), (3, None, "b"), (4, [1, None], "b"), (6, [float("nan"), 1], "b"),
            (7, [1, 0], None), (None, [1, 0], "b"), (8, [], "b"), (9, [1, 0, 0], "b"), (10, [1e300, 0], "b"), (11, [-1, 0], "a"), (15, [5, 5, 5], "c")]
    assert found(make(spark, rows)) == {(0, 1, 1, 2, 65536, 256 * 230)}
    assert found(make(spark, [])) == set()
