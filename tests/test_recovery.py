"""Rows that must not get lost: null keys, stray values, slow streams, both table layouts."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from eventide.functions.text import split_keep_inner
from eventide.functions.udfs import register_all
from eventide.operators.running import running
from eventide.operators.scan import plan_buckets
from eventide.streaming.jobs import topic_copy


def test_one_stray_value_leaves_the_others_spread(spark):
    times = spark.range(1_700_000_000_000, 1_700_000_001_000).union(spark.range(0, 1))
    ranges = times.groupBy(plan_buckets(times, "id", 100).expr().alias("r")).count()
    assert ranges.agg(F.max("count")).first()[0] <= 250
    order = times.select("id", plan_buckets(times, "id", 100).expr().alias("r")).orderBy("id").collect()
    assert [r.r for r in order] == sorted(r.r for r in order)


def test_splitting_drops_only_separators_at_the_end(spark):
    rows = spark.createDataFrame([("abc  \r",), ("a b  ",), ("   ",), ("",)], "s string")
    assert [r[0] for r in rows.select(split_keep_inner("s", " ")).collect()] == [["abc", "", "\r"], ["a", "b"], [], [""]]
    register_all(spark)
    assert [r.word for r in spark.sql("SELECT * FROM split_parts('a__\\n__')").collect()] == ["a", "", "\n"]
