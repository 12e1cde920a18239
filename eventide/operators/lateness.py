"""Watermarks advanced on every row, and late-data classification, in batch.

The watermark after a row is the highest event time among all rows that
arrived up to it (over all keys) minus a delay.  That is a global running max
in arrival order, computed with the prefix scan: each arrival range is a
separate task, and only one number per range crosses to the carry step.

For a row whose window ends at ``E`` and with ``M`` the highest event time of
all earlier arrivals:

* on time if there is no earlier row or ``M - delay < E``;
* late but accepted if ``E <= M - delay < E + lateness``;
* too late otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import epoch_ms_timestamp, window_start_ms
from eventide.operators.scan import Agg, plan_buckets, prefix_aggregate

ON_TIME, ACCEPTED, TOO_LATE = "on_time", "late_accepted", "too_late"


def per_row_watermark(df: DataFrame, order: str, time_ms: str, delay_ms: int, rows_per_bucket: int | None = None):
    """Add ``watermark`` = (highest ``time_ms`` up to this row) - delay - 1."""
    b = plan_buckets(df, order, rows_per_bucket)
    out = prefix_aggregate(df, [], [order], [Agg("_hi", "max", F.col(time_ms))], b)
    return out.withColumn("watermark", F.col("_hi") - F.lit(delay_ms + 1)).drop("_hi")


def classify_lateness(
    df: DataFrame,
    order: str,
    time_ms: str,
    size_ms: int,
    delay_ms: int,
    lateness_ms: int,
    rows_per_bucket: int | None = None,
    seen_before: int | None = None,
) -> DataFrame:
    """Add ``_ws`` (window start, ms), ``_seen`` (M), ``_hi`` (M including this row) and ``status``.

    ``seen_before`` is the highest event time of rows that arrived before all of ``df``.
    """
    b = plan_buckets(df, order, rows_per_bucket)
    out = prefix_aggregate(
        df,
        [],
        [order],
        [Agg("_seen", "max", F.col(time_ms), inclusive=False), Agg("_hi", "max", F.col(time_ms))],
        b,
    )
    if seen_before is not None:
        out = out.withColumns({c: F.greatest(c, F.lit(seen_before)) for c in ("_seen", "_hi")})
    ws = window_start_ms(time_ms, size_ms)
    end = ws + F.lit(size_ms)
    wm = F.col("_seen") - F.lit(delay_ms)
    status = (
        F.when(F.col("_seen").isNull() | (wm < end), F.lit(ON_TIME))
        .when(wm < end + F.lit(lateness_ms), F.lit(ACCEPTED))
        .otherwise(F.lit(TOO_LATE))
    )
    return out.withColumn("_ws", ws).withColumn("status", status)


def window_counts(classified: DataFrame, keys: list[str], size_ms: int) -> DataFrame:
    """Per key and window, the number of on-time and accepted rows."""
    return (
        classified.where(F.col("status") != TOO_LATE)
        .groupBy(*keys, "_ws")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            *keys,
            epoch_ms_timestamp("_ws").alias("window_start"),
            epoch_ms_timestamp(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
            "cnt",
        )
    )


def window_firings(
    classified: DataFrame, keys: list[str], order: str, size_ms: int, delay_ms: int, rows_per_bucket: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Every firing of every window: once when the watermark passes its end,
    then once more for each accepted late row.

    The first firing of a window ending at ``E`` is the first row after which
    the running max reaches ``E + delay``.  Rows that raise the running max
    ("records") rise in both order and time, so this is an as-of lookup: the
    windows' thresholds and the records are merged in time order, and a
    reverse scan gives each threshold the earliest record at or above it.

    ``counted`` holds windows (keys, ``_ws``, cnt, fired) of rows that arrived
    before all of these; a fired one fires for late rows only.
    """
    on_time = (
        classified.where(F.col("status") == "on_time")
        .groupBy(*keys, "_ws")
        .agg(F.count(F.lit(1)).alias("_on"))
        .withColumn("_fired", F.lit(False))
    )
    if counted is not None:
        before = counted.select(*keys, "_ws", F.col("cnt").alias("_on"), F.col("fired").alias("_fired"))
        on_time = on_time.unionByName(before).groupBy(*keys, "_ws").agg(F.sum("_on").alias("_on"), F.max("_fired").alias("_fired"))
    records = classified.where(F.col("_seen").isNull() | (F.col("_hi") > F.col("_seen"))).select(
        F.col("_hi").alias("_v"), F.lit(1).alias("_tag"), F.col(order).alias("_rseq")
    )
    thresholds = on_time.select(
        (F.col("_ws") + F.lit(size_ms + delay_ms)).alias("_v"), F.lit(0).alias("_tag"), F.lit(None).cast("long").alias("_rseq")
    ).distinct()
    merged = records.unionByName(thresholds)
    b = plan_buckets(merged, "_v", rows_per_bucket)
    found = prefix_aggregate(
        merged, [], ["_v", "_tag", "_rseq"], [Agg("_fire", "min", F.col("_rseq"), inclusive=False, reverse=True)], b
    )
    fire_at = found.where(F.col("_tag") == 0).select(
        (F.col("_v") - F.lit(size_ms + delay_ms)).alias("_ws"), F.col("_fire").alias("fire_seq")
    )
    first = on_time.where("NOT _fired").join(fire_at, "_ws", "left").select(*keys, "_ws", "fire_seq", F.col("_on").alias("cnt"))

    accepted = classified.where(F.col("status") == ACCEPTED).select(*keys, "_ws", order)
    w = Window.partitionBy(*keys, "_ws").orderBy(order)
    late = (
        accepted.withColumn("_k", F.row_number().over(w))
        .join(on_time, [*keys, "_ws"], "left")
        .select(*keys, "_ws", F.col(order).alias("fire_seq"), (F.coalesce("_on", F.lit(0)) + F.col("_k")).alias("cnt"))
    )
    return first.unionByName(late).select(
        *keys,
        epoch_ms_timestamp("_ws").alias("window_start"),
        epoch_ms_timestamp(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
        "fire_seq",
        F.col("cnt").cast("long").alias("cnt"),
    )
