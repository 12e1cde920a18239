import numpy as np
import pytest

from eventide.llm import embeddings
from eventide.llm.embeddings import lattice_points, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, key string, root int, unit string"


def make(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "k", 1, "u") for i, v, label in rows], SCHEMA)


def brute_force(rows, least=0.93):
    found = {}
    ids = [r[0] for r in rows]
    x = np.array([np.float32(r[1]) for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = (x @ x.T >= least) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    np.fill_diagonal(close, False)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.where(close, root[None, :], len(rows)).min(axis=1, initial=len(rows)).clip(max=root)
    for i, n, r in zip(ids, close.sum(axis=1), root):
        found[i] = (int(n), ids[r])
    return found


def groups(rng, n, dim=32):
    out = []
    for i in range(n):
        centre = rng.normal(size=dim) if i % 6 == 0 else centre
        out.append((i, centre + rng.normal(size=dim) * 0.12, i // 6 % 2))
    return out


@pytest.mark.parametrize("block", [1024, 7])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block)
    rng = np.random.default_rng(0)
    rows = groups(rng, 240)
    rows += [(1000 + i, rows[0][1] + rng.normal(size=32) * 0.02, 0) for i in range(80)]  # one crowded cell
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(make(spark, rows)).collect()}
    want = brute_force(rows)
    links = lambda x: sum(n for n, _ in x.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert links(got) >= 0.98 * links(want)
    assert sum(got[i][1] == want[i][1] for i in want) >= 0.98 * len(want)


def test_nearest_lattice_point():
    y = np.random.default_rng(1).normal(size=(200, 8)) * 2
    own = lattice_points(y) / 2
    best = ((own - y[:, None]) ** 2).sum(axis=2).min(axis=1)
    assert best.max() <= 1 + 1e-9  # the lattice's covering radius
    assert (own.sum(axis=2) % 2 == 0).all()


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, [], 0), (3, [0, 0], 0), (4, [1, None], 0), (5, [1, float("nan")], 0), (6, [1, float("inf")], 0),
            (7, [1, 2], None), (8, [1, 2], None), (9, [1, 2], 0), (10, [1, 2], 0), (11, [2, 4], 0), (12, [1, 2, 0], 0), (13, [1, 2], 1), (9, [1, 2], 0)]
    got = near_duplicate_vectors(make(spark, rows))
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    found = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got.collect()}
    assert found == {(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 7, 8, 12, 13)} | {(9, 3, 9, True), (10, 3, 9, False), (11, 3, 9, False)}
    assert near_duplicate_vectors(make(spark, [])).count() == 0
