"""Pattern jobs over each sensor's readings in event-time order (ties by arrival).

A reading is "high" (A) when its level is at least 60 and "low" (B) below 60.
Only readings with a level take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.patterns import after_in_order, band_pairs, nth_following, prepare
from eventide.operators.running import running
from eventide.operators.scan import Agg
from eventide.plans.common import readings_with_level

HIGH = 60
MINUTE, TWO_MIN = 60_000, 120_000
LATE_MARCH = 1774742400000  # 2026-03-29 00:00 UTC in epoch ms


def _seq_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_with_level(spark, base_dir).select("id", "seq", "ts", "vc")


def _a() -> Column:
    return F.col("vc") >= HIGH


def _b() -> Column:
    return F.col("vc") < HIGH


def pattern_single_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every high reading is one match."""
    return _seq_rows(spark, base_dir).where(_a()).select("id", "seq", "ts", "vc")


def pattern_condition_combo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings matching (60 <= vc <= 100) or ts on/after 2026-03-29."""
    cond = ((F.col("vc") >= 60) & (F.col("vc") <= 100)) | (F.col("ts") >= F.lit(LATE_MARCH))
    return _seq_rows(spark, base_dir).where(cond).select("id", "seq", "ts", "vc")


def _with_next(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    return prepare(_seq_rows(spark, base_dir), "id", "ts", "seq", {"a": _a(), "b": _b()}, **kw)


def pattern_next_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """A high reading and the reading directly after it, when that one is low."""
    p = _with_next(spark, base_dir)
    return p.where(F.col("is_a") & F.col("next.is_b")).select(
        "id", F.col("seq").alias("a_seq"), F.col("next.seq").alias("b_seq"), F.col("ts").alias("a_ts"), F.col("next.ts").alias("b_ts")
    )


def pattern_not_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """A high reading whose next reading exists and is not low."""
    p = _with_next(spark, base_dir)
    return p.where(F.col("is_a") & F.col("next").isNotNull() & ~F.col("next.is_b")).select(
        "id", F.col("seq").alias("a_seq"), F.col("next.seq").alias("next_seq")
    )


def pattern_within_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    """High directly followed by low, less than two minutes apart."""
    p = _with_next(spark, base_dir)
    cond = F.col("is_a") & F.col("next.is_b") & (F.col("next.ts") - F.col("ts") < TWO_MIN)
    return p.where(cond).select("id", F.col("seq").alias("a_seq"), F.col("next.seq").alias("b_seq"))


def pattern_timeout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed 'high then directly low within 2 min' matches and expired partial matches."""
    p = _with_next(spark, base_dir).where("is_a")
    in_time = F.col("next").isNotNull() & (F.col("next.ts") - F.col("ts") < TWO_MIN)
    status = F.when(in_time & F.col("next.is_b"), F.lit("matched")).when(~in_time | F.col("next").isNull(), F.lit("timeout"))
    out = p.select("id", F.col("seq").alias("a_seq"), status.alias("status"), "next", "ts").where(F.col("status").isNotNull())
    return out.select(
        "id", "a_seq", "status",
        F.when(F.col("status") == "matched", F.col("next.seq")).alias("b_seq"),
        F.when(F.col("status") == "timeout", F.col("ts") + F.lit(TWO_MIN)).alias("timeout_at"),
    )


def split_timeouts(report: DataFrame) -> dict[str, DataFrame]:
    """Completed matches and timeouts as two separate outputs."""
    return {s: report.where(F.col("status") == s) for s in ("matched", "timeout")}


def pattern_consecutive_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two high readings directly adjacent."""
    p = _with_next(spark, base_dir)
    return p.where(F.col("is_a") & F.col("next.is_a")).select(
        "id", F.col("seq").alias("first_seq"), F.col("next.seq").alias("last_seq")
    )


def pattern_followed_by_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each high reading with the first later low reading."""
    p = _with_next(spark, base_dir, want_next=False, next_matching=["b"])
    return p.where(F.col("is_a") & F.col("next_b").isNotNull()).select(
        "id", F.col("seq").alias("a_seq"), F.col("next_b.seq").alias("b_seq")
    )


def _ranked_high(spark: SparkSession, base_dir: str) -> DataFrame:
    p = prepare(_seq_rows(spark, base_dir).where(_a()), "id", "ts", "seq", {"a": F.lit(True)}, want_next=False, rank=["a"])
    return p.select("id", "seq", "ts", F.col("rank_a").alias("r"))


def pattern_times_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each high reading with the next high reading (others skipped)."""
    return nth_following(_ranked_high(spark, base_dir), "id", "r", "seq", [1]).select("id", "first_seq", "last_seq")


def pattern_times_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two to four consecutive high readings (others skipped), one match per length."""
    return nth_following(_ranked_high(spark, base_dir), "id", "r", "seq", [1, 2, 3])


def _runs_within(rows: DataFrame, keys: list[str], min_len: int, limit: int) -> DataFrame:
    """Stretches ``i..j`` of ranked rows (same keys) spanning less than ``limit``."""
    pairs = band_pairs(rows, rows, keys, "ts", limit, after=F.col("r_r") >= F.col("l_r") + F.lit(min_len - 1))
    return pairs.select(
        F.col("l_id").alias("id"), F.col("l_seq").alias("first_seq"), F.col("r_seq").alias("last_seq"),
        (F.col("r_r") - F.col("l_r") + 1).cast("int").alias("len"),
    )


def pattern_one_or_more_within(spark: SparkSession, base_dir: str) -> DataFrame:
    """One or more consecutive high readings spanning under one minute."""
    return _runs_within(_ranked_high(spark, base_dir), ["id"], 1, MINUTE)


def pattern_times_or_more_within(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two or more consecutive high readings spanning under one minute."""
    return _runs_within(_ranked_high(spark, base_dir), ["id"], 2, MINUTE)


def pattern_until(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two or more loop readings (60 <= vc < 90) between stop readings (vc >= 90), under one minute.

    One scan numbers the loop readings and counts the stop readings so far;
    a match must stay inside one stretch between stops.
    """
    rows = _seq_rows(spark, base_dir).where(F.col("vc") >= HIGH)
    stop = F.col("vc") >= 90
    scanned = running(
        rows, ["id"], ["ts", "seq"],
        [Agg("r", "count", F.when(~stop, F.lit(1))), Agg("_stretch", "count", F.when(stop, F.lit(1)))],
    )
    loop = scanned.where(~stop).select("id", "seq", "ts", "r", "_stretch")
    return _runs_within(loop, ["id", "_stretch"], 2, MINUTE)


def pattern_combination_pairs_within(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordered pair of high readings within one minute, skipping anything between."""
    a = _seq_rows(spark, base_dir).where(_a()).select("id", "seq", "ts")
    pairs = band_pairs(a, a, ["id"], "ts", MINUTE, after=after_in_order("ts", "seq"))
    return pairs.select(F.col("l_id").alias("id"), F.col("l_seq").alias("first_seq"), F.col("r_seq").alias("last_seq"))


def pattern_followed_by_any_within(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each high reading with every later low reading within one minute."""
    rows = _seq_rows(spark, base_dir)
    a = rows.where(_a()).select("id", "seq", "ts")
    b = rows.where(_b()).select("id", "seq", "ts")
    pairs = band_pairs(a, b, ["id"], "ts", MINUTE, after=after_in_order("ts", "seq"))
    return pairs.select(F.col("l_id").alias("id"), F.col("l_seq").alias("a_seq"), F.col("r_seq").alias("b_seq"))


def _next_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_next(spark, base_dir, next_matching=["a"])


def pattern_group_twice(spark: SparkSession, base_dir: str) -> DataFrame:
    """(high, directly low) twice: strict inside each repeat, relaxed between."""
    p = _next_info(spark, base_dir)
    first = p.where(F.col("is_a") & F.col("next.is_b") & F.col("next_a").isNotNull()).select(
        "id", F.col("seq").alias("a1_seq"), F.col("next.seq").alias("b1_seq"), F.col("next_a.seq").alias("a2_seq")
    )
    second = p.where(F.col("next.is_b")).select(F.col("seq").alias("a2_seq"), F.col("next.seq").alias("b2_seq"))
    return first.join(second, "a2_seq").select("id", "a1_seq", "b1_seq", "a2_seq", "b2_seq")


def pattern_optional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Optional stage of two high readings, then directly a low reading."""
    p = _next_info(spark, base_dir)
    alone = p.where("is_b").select(
        "id", F.lit(None).cast("long").alias("a1_seq"), F.lit(None).cast("long").alias("a2_seq"), F.col("seq").alias("b_seq")
    )
    pairs = p.where(F.col("is_a") & F.col("next_a").isNotNull()).select(
        "id", F.col("seq").alias("a1_seq"), F.col("next_a.seq").alias("a2_seq")
    )
    closing = p.where(F.col("is_a") & F.col("next.is_b")).select(F.col("seq").alias("a2_seq"), F.col("next.seq").alias("b_seq"))
    full = pairs.join(closing, "a2_seq").select("id", "a1_seq", "a2_seq", "b_seq")
    return alone.unionByName(full)


# Marker stage of the greedy pattern: levels 55..65 overlap the loop's high
# levels 60..65, so the greedy rule decides where such a reading goes.
MARKER_LOW, MARKER_HIGH = 55, 65


def pattern_greedy(spark: SparkSession, base_dir: str, greedy: bool = True) -> DataFrame:
    """Two to three high readings (others skipped) directly followed by a marker reading.

    With ``greedy`` a reading that fits both the loop and the marker goes to
    the loop, so a shorter loop whose marker is also high is dropped.
    """
    rows = _seq_rows(spark, base_dir)
    marker = (F.col("vc") >= MARKER_LOW) & (F.col("vc") <= MARKER_HIGH)
    p = prepare(rows, "id", "ts", "seq", {"a": _a(), "m": marker}, rank=["a"])
    ranked = p.where("is_a").select("id", "seq", F.col("rank_a").alias("r"))
    loops = nth_following(ranked, "id", "r", "seq", [1, 2])
    ends = p.where(F.col("next.is_m")).select(
        F.col("seq").alias("last_seq"), F.col("next.seq").alias("marker_seq"), F.col("next.is_a").alias("_marker_high")
    )
    out = loops.join(ends, "last_seq")
    if greedy:
        out = out.where(~(F.col("_marker_high") & (F.col("len") < 3)))
    return out.select("id", "first_seq", "last_seq", "len", "marker_seq")
