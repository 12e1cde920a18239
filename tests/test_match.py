"""Declared patterns give the same matches in tables, on streams, and as the fixed jobs."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.match import Stage, match_pattern, output_schema, pattern_step, stage_flags
from eventide.plans import sensor_patterns
from eventide.plans.common import readings_with_level
from eventide.streaming.follow import in_time_order

HIGH, LOW = "vc >= 60", "vc < 60"

FIXED = {
    "pattern_single_stage": ([Stage("a", HIGH)], None, {"id": "id", "a_first": "seq", "start_time": "ts"}),
    "pattern_next_pair": ([Stage("a", HIGH), Stage("b", LOW, strict=True)], None,
                          {"id": "id", "a_first": "a_seq", "b_first": "b_seq", "start_time": "a_ts", "end_time": "b_ts"}),
    "pattern_followed_by_first": ([Stage("a", HIGH), Stage("b", LOW)], None, {"id": "id", "a_first": "a_seq", "b_first": "b_seq"}),
    "pattern_within_limit": ([Stage("a", HIGH), Stage("b", LOW, strict=True)], 120_000, {"id": "id", "a_first": "a_seq", "b_first": "b_seq"}),
    "pattern_consecutive_pairs": ([Stage("a", HIGH, 2, 2, adjacent=True)], None, {"id": "id", "a_first": "first_seq", "a_last": "last_seq"}),
    "pattern_times_exact": ([Stage("a", HIGH, 2, 2)], None, {"id": "id", "a_first": "first_seq", "a_last": "last_seq"}),
    "pattern_times_range": ([Stage("a", HIGH, 2, 4)], None, {"id": "id", "a_first": "first_seq", "a_last": "last_seq", "a_count": "len"}),
}


@pytest.mark.parametrize("name", FIXED)
def test_equals_fixed_job(spark, data_root, name):
    stages, within, columns = FIXED[name]
    base = os.path.join(data_root, "sf0.001")
    want = getattr(sensor_patterns, name)(spark, base).select(*columns.values())
    got = match_pattern(readings_with_level(spark, base), ["id"], "ts", "seq", stages, within).select(*[F.col(a).alias(b) for a, b in columns.items()])
    assert (want.count() > 0 or within) and got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_timeouts_equal_fixed_job(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    stages = [Stage("a", HIGH), Stage("b", LOW, strict=True)]
    found = match_pattern(readings_with_level(spark, base), ["id"], "ts", "seq", stages, 120_000, timeouts=True)
    late = F.when(F.col("status") == "timeout", F.col("end_time")).alias("timeout_at")
    got, want = found.select("id", F.col("a_first").alias("a_seq"), "status", F.col("b_first").alias("b_seq"), late), sensor_patterns.pattern_timeout_report(spark, base)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


PATTERNS = [
    ([Stage("a", "v = 0"), Stage("b", "v = 1"), Stage("c", "v <= 1", strict=True)], 9, True),
    ([Stage("a", "v <= 1", 1, 3), Stage("b", "v >= 1", 2, 3, adjacent=True)], 12, False),
    ([Stage("a", "v = 0", 2, 2), Stage("b", "v = 2")], 8, True),
    ([Stage("a", "v = 0", 2, 3, adjacent=True), Stage("b", "v = 1", 1, 2, strict=True)], None, False),
    ([Stage("a", "v = 0", 2, None), Stage("b", "v = 1")], 6, False),
    ([Stage("a", "v <= 1", 1, None), Stage("b", "v = 2"), Stage("c", "v = 0", 1, 2)], 10, False),
]


@pytest.mark.parametrize("number", range(len(PATTERNS)))
def test_streams_match_as_tables_do(spark, number):
    stages, within, timeouts = PATTERNS[number]
    rng = random.Random(number)
    rows = [(key, i, i // 2 + rng.randrange(3), rng.choice([0, 0, 1, 2, None])) for key in ("x", "y", None) for i in range(150)]
    df = spark.createDataFrame(rows, "k string, o long, t long, v int")
    want = sorted(map(str, match_pattern(df, ["k"], "t", "o", stages, within, timeouts).toDF(*output_schema_names(df, stages)).collect()))
    flags = {r.o: r.f for r in df.where("k = 'x'").select("o", stage_flags(stages).alias("f")).collect()}
    got = []
    for key in ("x", "y", None):
        flags = {r.o: r.f for r in df.where(F.col("k").eqNullSafe(key)).select("o", stage_flags(stages).alias("f")).collect()}
        own = [(o, t, flags[o]) for k, o, t, _ in rows if k == key]
        state, step = None, in_time_order(pattern_step(stages, within, timeouts))
        for at in range(0, 150, 20):  # some rows at a time; the watermark stays behind what may still come
            state, out, _ = step((key,), state, own[at : at + 20], at // 2 - 3)
            got += out
        got += step((key,), state, [], math.inf)[1]
    make = spark.createDataFrame(got, output_schema(df, ["k"], stages)).collect()
    assert len(want) > 10 and sorted(map(str, make)) == want


def output_schema_names(df, stages):
    return [c.split()[0] for c in output_schema(df, ["k"], stages).split(", ")]


def test_patterns_without_a_defined_result_are_refused(spark):
    df = spark.createDataFrame([], "k string, o long, t long")
    for stages, within, timeouts in [([Stage("a", "true", 1, None)], None, False), ([Stage("a", "true"), Stage("a", "true")], None, False),
                                     ([Stage("a", "true", 3, 2)], None, False), ([Stage("a", "true")], None, True)]:
        with pytest.raises(ValueError):
            match_pattern(df, ["k"], "t", "o", stages, within, timeouts)
    assert match_pattern(df, ["k"], "t", "o", [Stage("a", "true"), Stage("b", "true")], 5).count() == 0
