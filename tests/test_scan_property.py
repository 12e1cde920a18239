"""The prefix scan equals a brute-force running fold for random keys, orders and bucket sizes."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, neighbour_aggs, plan_buckets, prefix_aggregate

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, per_bucket=st.integers(1, 15), seed=st.integers(0, 1000))
def test_scan_matches_brute_force(spark, rows, per_bucket, seed):
    rng = random.Random(seed)
    seqs = rng.sample(range(0, 10_000), len(rows))
    data = [(s, k, v) for s, (k, v) in zip(seqs, rows)]
    df = spark.createDataFrame(data, "seq long, k string, v int")
    aggs = [
        Agg("s", "sum", F.col("v").cast("long")),
        Agg("n", "count", F.col("v")),
        Agg("m", "max", F.col("v"), inclusive=False),
        Agg("later_min", "min", F.col("v"), reverse=True),
    ] + neighbour_aggs(["seq"], ["v"])
    out = prefix_aggregate(df, ["k"], ["seq"], aggs, plan_buckets(df, "seq", per_bucket))
    got = {r.seq: (r.s, r.n, r.m, r.later_min, r.prev and r.prev.seq, r.next and r.next.seq) for r in out.collect()}

    for s, k, _ in data:
        mine = sorted((q, v) for q, kk, v in data if kk == k)
        before = [v for q, v in mine if q <= s]
        earlier = [v for q, v in mine if q < s]
        after = [v for q, v in mine if q >= s]
        vals = [v for v in before if v is not None]
        prev_q = [q for q, _ in mine if q < s]
        next_q = [q for q, _ in mine if q > s]
        want = (
            sum(vals) if vals else None,
            len(vals),
            max([v for v in earlier if v is not None], default=None),
            min([v for v in after if v is not None], default=None),
            prev_q[-1] if prev_q else None,
            next_q[0] if next_q else None,
        )
        assert got[s] == want, (s, k, got[s], want)
