"""Small hand-checked cases for the operators, on rows built here."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from eventide.functions.text import split_keep_inner
from eventide.operators import lateness
from eventide.operators.joins import latest_before
from eventide.operators.patterns import prepare
from eventide.operators.running import running_max_row, running_sum_avg, running_top_n
from eventide.operators.scan import plan_buckets
from eventide.operators.stateful import jump_alerts, rising_alarms, top_n_per_key
from eventide.operators.windows import count_tumbling, sessions, sliding

# Two sensors, (seq, id, ts ms, vc), seq following time.
SIX = [(1, "s1", 1000, 10), (2, "s1", 2000, 20), (3, "s2", 3000, 30), (4, "s1", 4000, 40), (5, "s1", 5000, 50), (6, "s2", 6000, 60)]


def six(spark):
    return spark.createDataFrame(SIX, "seq long, id string, ts long, vc int")


def by_seq(df, col):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_running_sum_and_top3(spark):
    s = running_sum_avg(six(spark), "id", "seq", "vc", rows_per_bucket=2)
    assert by_seq(s, "_sum") == [10, 30, 30, 70, 120, 90]
    t = running_top_n(six(spark), "id", "seq", "vc", 3, out="top", rows_per_bucket=2)
    assert [list(x) for x in by_seq(t, "top")] == [[10], [20, 10], [30], [40, 20, 10], [50, 40, 20], [60, 30]]


def test_top2_with_repeated_maximum(spark):
    df = spark.createDataFrame([("k", 5), ("k", 5), ("k", 3)], "id string, vc int")
    assert sorted((r["rank"], r["vc"]) for r in top_n_per_key(df, "id", "vc", 2).collect()) == [(1, 5), (2, 5)]


def test_max_row_ties(spark):
    df = spark.createDataFrame([(1, "k", 1, 3), (2, "k", 2, 5), (3, "k", 3, 5)], "seq long, id string, ts long, vc int")
    first = running_max_row(df, "id", "seq", "vc", ["ts", "vc"], ties="first").orderBy("seq").collect()[-1]
    last = running_max_row(df, "id", "seq", "vc", ["ts", "vc"], ties="last").orderBy("seq").collect()[-1]
    assert (first["ts"], first["vc"]) == (2, 5) and (last["ts"], last["vc"]) == (3, 5)


def test_windows_on_six_rows(spark):
    slide = sliding(six(spark), ["id"], "ts", 3000, 2000, {"s": F.sum("vc")})
    got = sorted((r["id"], r["window_start"].timestamp(), r["s"]) for r in slide.collect())
    assert got == [("s1", 0, 30), ("s1", 2, 60), ("s1", 4, 90), ("s2", 2, 30), ("s2", 4, 60), ("s2", 6, 60)]
    sess = sessions(six(spark), ["id"], "ts", 2000, {"s": F.sum("vc")}, tiebreak=["seq"], rows_per_bucket=2)
    got = sorted((r["id"], r["session_start"], r["session_end"], r["s"]) for r in sess.collect())
    assert got == [("s1", 1000, 7000, 120), ("s2", 3000, 5000, 30), ("s2", 6000, 8000, 60)]
    counts = count_tumbling(six(spark), "id", "seq", 3, "vc", [])
    assert [r["_sum"] for r in counts.collect()] == [70]


def test_jump_alert(spark):
    got = jump_alerts(six(spark), "id", "seq", "vc", 10, rows_per_bucket=2)
    assert sorted((r["id"], r["vc"]) for r in got.collect()) == [("s1", 40), ("s2", 60)]


def test_late_data_trace(spark):
    # One key, 5 s windows, 3 s delay, 2 s lateness; event seconds in arrival order.
    rows = [(i + 1, "k", s * 1000) for i, s in enumerate([1, 8, 2, 10, 2])]
    df = spark.createDataFrame(rows, "seq long, id string, ts long")
    c = lateness.classify_lateness(df, "seq", "ts", 5000, 3000, 2000, rows_per_bucket=2)
    assert by_seq(c, "status") == ["on_time", "on_time", "late_accepted", "on_time", "too_late"]
    fires = lateness.window_firings(c, ["id"], "seq", 5000, 3000, rows_per_bucket=2)
    got = sorted((r["window_start"].timestamp(), r["fire_seq"], r["cnt"]) for r in fires.collect())
    assert got == [(0, 2, 1), (0, 3, 2), (5, None, 1), (10, None, 1)]


def test_rising_alarm_cancel(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, "k", base + dt.timedelta(seconds=s), v) for i, (s, v) in enumerate([(0, 1), (2, 2), (6, 3), (7, 3)])]
    df = spark.createDataFrame(rows, "seq long, id string, arrival_time timestamp, vc int")
    got = rising_alarms(df, "id", "seq", "arrival_time", "vc", 5.0).collect()
    assert [(r["trigger_seq"], r["alarm_time"].replace(tzinfo=dt.timezone.utc) - base) for r in got] == [
        (1, dt.timedelta(seconds=5))
    ]


def test_switch_routing(spark):
    data = spark.createDataFrame([(1, "a"), (3, "b"), (5, "c"), (7, "d")], "seq long, id string")
    control = spark.createDataFrame([(2, "1"), (4, "2"), (6, "x")], "seq long, value string")
    got = latest_before(data, control, "seq", "value", "ctl", rows_per_bucket=2)
    branch = F.when(F.col("ctl") == "1", 1).when(F.col("ctl") == "2", 2).otherwise(3)
    assert [r[0] for r in got.orderBy("seq").select(branch).collect()] == [3, 1, 2, 3]


def test_split_on_space(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("  ",), ("\tx y",)], "v string")
    got = [list(r[0]) for r in df.select(split_keep_inner("v", " ")).collect()]
    assert got == [["a", "", "b"], [""], [], ["\tx", "y"]]


def test_next_and_first_following(spark):
    # A A B A B A with ts 1..6.
    ids = ["a", "a", "b", "a", "b", "a"]
    df = spark.createDataFrame([(i + 1, "k", i + 1, x) for i, x in enumerate(ids)], "seq long, key string, ts long, kind string")
    p = prepare(df, "key", "ts", "seq", {"a": F.col("kind") == "a", "b": F.col("kind") == "b"},
                next_matching=["b"], rows_per_bucket=2)
    rows = p.orderBy("seq").collect()
    assert [(r.seq, r.next.seq) for r in rows if r.is_a and r.next is not None and r.next.is_b] == [(2, 3), (4, 5)]
    assert [(r.seq, r.next_b.seq) for r in rows if r.is_a and r.next_b is not None] == [(1, 3), (2, 3), (4, 5)]


def test_sessions_over_many_ranges_of_time(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(3000)) for _ in range(400)]
    want, last = {}, {}
    for key, t in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        if key not in last or t - last[key][1] > 9:
            last[key] = [t, t]
        last[key][1] = t
        n = want.get((key, last[key][0]), (0, 0))[1]
        want[key, last[key][0]] = (t + 9, n + 1)
    df = spark.createDataFrame(rows, "id string, ts long")
    for per_range in (3, 40, 1000):
        found = sessions(df, ["id"], "ts", 9, {"n": F.count("*")}, rows_per_bucket=per_range)
        assert {(r.id, r.session_start): (r.session_end, r.n) for r in found.collect()} == want
    # The rows are read once to be numbered and once to say how ranges of time hang together.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") <= 2


def test_session_counts_in_one_pass_over_the_rows(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, *range(-900, 900)]), rng.choice("xy")) for _ in range(300)]
    # A pause of exactly the gap, over zero, and repeated rows.
    rows += [("c", t, "x") for t in (-14, -5, 4, 4, 14, 23)] + [(None, None, "x")] * 2
    df = spark.createDataFrame(rows, "id string, ts long, kind string")
    counts = {"n": F.count("*"), "x": F.count_if(F.col("kind") == "x")}
    for gap in (0, 9):
        found = sessions(df, ["id"], "ts", gap, counts, only_counts=True)
        assert sorted(found.collect(), key=str) == sorted(sessions(df, ["id"], "ts", gap, counts).collect(), key=str)
    assert [tuple(r)[1:] for r in found.where("id = 'c'").orderBy("session_start").collect()] == [(-14, 13, 4, 4), (14, 32, 2, 2)]
    assert not sessions(df.limit(0), ["id"], "ts", 9, counts, only_counts=True).collect()
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_only_hot_keys_are_cut_into_ranges(spark):
    rng = random.Random(11)
    ids = ["hot"] * 200 + [None] * 60 + [f"k{i % 30}" for i in range(90)]
    rows = [(seq, key, rng.randrange(500), rng.random() < 0.2) for seq, key in enumerate(ids)]
    df = spark.createDataFrame(rows, "seq long, key string, ts long, low boolean")
    find = lambda per_range: prepare(df, "key", "ts", "seq", {"b": F.col("low")}, want_next=False, next_matching=["b"], rank=["b"], rows_per_bucket=per_range)
    want, following, position = {}, {}, Counter()
    for seq, key, ts, low in sorted(rows, key=lambda r: (r[2], r[0]), reverse=True):
        want[seq] = [following.get(key)]
        following[key] = seq if low else following.get(key)
    for seq, key, ts, low in sorted(rows, key=lambda r: (r[2], r[0])):
        position[key] += low
        want[seq].append(position[key] if low else None)
    for per_range in (40, 1000):
        got = find(per_range).select("seq", "next_b.seq", "rank_b").collect()
        assert len(got) == len(rows) and {r[0]: [r[1], r[2]] for r in got} == want
    assert set(plan_buckets(df, "ts", 40, "key").hot) == {"hot", None}
    # Without hot keys the rows are read once and nothing is joined.
    plan = find(1000)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1 and "Join" not in plan
    assert not find(40).where("false").collect() and prepare(df.limit(0), "key", "ts", "seq", {"b": F.col("low")}).count() == 0
