import numpy as np
import pytest

from eventide.llm import whitening
from eventide.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<long>, copies long, weight string, whitened string, id string"


def make(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else int(x) for x in v], 1, "w", "x", "i") for i, v in rows], SCHEMA)


@pytest.mark.parametrize("weight", ["count", "one"])
def test_equals_plain_whitening(spark, weight):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 200).astype(int) + 100_000
    x[100:200] = x[7]  # a common vector
    rows = list(enumerate(x))
    base = x if weight == "count" else np.unique(x, axis=0)
    n = len(base)
    values, axes = np.linalg.eigh(np.cov(base.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = (x - base.mean(axis=0)) @ axes / np.sqrt(values)
    got = {r.vec_id: r for r in whiten(make(spark, rows), weight=weight).collect()}
    white = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-6)
    assert all((np.sign(white[:, k]) == np.sign(want[:, k])).mean() in (0, 1) for k in range(8))
    assert np.allclose(got[0].explained, values / np.trace(np.cov(base.T, bias=True)))
    assert got[0].identity_error < 1e-9 and got[0].n == n
    sums = [int(s) for s in base.sum(axis=0)]
    assert all(got[i].deviation == sum((n * int(c) - s) ** 2 for c, s in zip(x[i], sums)) for i in range(300))


def test_sums_and_deviations_beyond_64_bits():
    top = whitening.LARGEST - 1
    model = whitening.Whitening(2**38, [2**38 * top, 0], np.zeros((2, 0)), np.zeros(0), np.zeros(0))
    assert model.deviations(np.array([[top, 0], [0, 0], [top, 5]])) == [0, None, None]


def test_odd_rows(spark):
    rows = [(1, None), (2, []), (3, [1, None]), (4, [2**40, 1]), (5, [1, 2, 3]), (6, [1, 5]), (6, [1, 5]), (None, [1, 7]), (7, [1, 9])]
    got = whiten(make(spark, rows)).collect()
    assert sorted((r.vec_id or 0) for r in got) == [0, 6, 6, 7]
    assert {len(r.whitened) for r in got} == {1}  # the first dimension never varies
    same = whiten(make(spark, [(1, [4, 4]), (2, [4, 4])])).collect()
    assert [(r.whitened, r.deviation) for r in same] == [([], 0)] * 2
    assert whiten(make(spark, [])).count() == 0
