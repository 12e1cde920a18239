"""Word jobs over text lines: tokens, batch and running counts, time-windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import explode_tokens
from eventide.functions.time import timestamp_to_us
from eventide.operators.running import running
from eventide.operators.scan import Agg
from eventide.operators.windows import sessions, sliding_timestamp, tumbling_timestamp
from eventide.plans.common import load


def tokens(lines: DataFrame) -> DataFrame:
    """One row per space-separated token of ``value``: seq, pos, word (+ other columns)."""
    return explode_tokens(lines, "value", " ")


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of every line with its 0-based position."""
    return tokens(load(spark, base_dir, "text_lines").select("seq", "value")).select("seq", "pos", "word")


def word_count_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences per distinct token, case and white space kept as they are."""
    toks = tokens(load(spark, base_dir, "text_lines").select("value"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every token occurrence in (seq, pos) order, the count of its word so far.

    A running count keyed by word; frequent words are split into arrival
    ranges by the prefix scan, so one common word does not serialise the job.
    """
    toks = tokens(load(spark, base_dir, "text_lines").select("seq", "value"))
    out = running(toks, ["word"], ["seq", "pos"], [Agg("cnt", "count", F.lit(1))])
    return out.select("seq", "pos", "word", "cnt")


def _arrival_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return tokens(load(spark, base_dir, "text_lines").select("seq", "value", "arrival_time"))


def tumble_arrival_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per word per 5-minute tumbling window of arrival time."""
    return tumbling_timestamp(
        _arrival_tokens(spark, base_dir), ["word"], "arrival_time", "5 minutes", {"cnt": F.count(F.lit(1))}
    )


def slide_arrival_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per word over 6-minute windows of arrival time starting every 3 minutes."""
    return sliding_timestamp(
        _arrival_tokens(spark, base_dir), ["word"], "arrival_time", "6 minutes", "3 minutes", {"cnt": F.count(F.lit(1))}
    )


def session_arrival_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per word per arrival-time session (gaps over 5 minutes split)."""
    gap_us = 5 * 60 * 1_000_000
    toks = _arrival_tokens(spark, base_dir).withColumn("_t", timestamp_to_us("arrival_time"))
    out = sessions(toks, ["word"], "_t", gap_us, {"cnt": F.count(F.lit(1))}, tiebreak=["seq", "pos"])
    return out.select(
        "word",
        F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros("session_end").alias("session_end"),
        "cnt",
    )
