"""Grouping windows: tumbling, sliding, session, dynamic-gap and row-count windows.

Time windows are half-open ``[start, end)`` and aligned to the epoch; they are
plain ``groupBy`` aggregations, partially aggregated before the shuffle, so a
hot key only costs one partial row per task.  Sessions are computed as
gaps-and-islands on the prefix scan rather than with ``session_window``,
whose batch form gathers every row of a key in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.time import epoch_ms_timestamp, window_start_ms
from eventide.operators.running import running
from eventide.operators.scan import Agg, plan_buckets, prefix_aggregate


def _named(aggs: dict[str, Column]) -> list[Column]:
    return [c.alias(n) for n, c in aggs.items()]


def tumbling(df: DataFrame, keys: list[str], time_ms: str, size_ms: int, aggs: dict[str, Column]) -> DataFrame:
    """Aggregate per key and epoch-aligned window ``[k*size, (k+1)*size)`` of ``time_ms``."""
    start = window_start_ms(time_ms, size_ms)
    return (
        df.groupBy(*keys, start.alias("_ws"))
        .agg(*_named(aggs))
        .select(
            *keys,
            epoch_ms_timestamp("_ws").alias("window_start"),
            epoch_ms_timestamp(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
            *aggs.keys(),
        )
    )


def sliding(
    df: DataFrame, keys: list[str], time_ms: str, size_ms: int, slide_ms: int, aggs: dict[str, Column]
) -> DataFrame:
    """Aggregate per key over windows ``[s, s+size)`` for every multiple ``s`` of ``slide``.

    Each row is expanded to the ``ceil(size/slide)`` windows that may hold it,
    and kept only where it falls inside; the slide need not divide the size.
    """
    n = -(-size_ms // slide_ms)
    last = window_start_ms(time_ms, slide_ms)
    starts = F.array(*[last - F.lit(i * slide_ms) for i in range(n)])
    exploded = df.select("*", F.explode(starts).alias("_ws")).where(
        F.col(time_ms) < F.col("_ws") + F.lit(size_ms)
    )
    return (
        exploded.groupBy(*keys, "_ws")
        .agg(*_named(aggs))
        .select(
            *keys,
            epoch_ms_timestamp("_ws").alias("window_start"),
            epoch_ms_timestamp(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
            *aggs.keys(),
        )
    )


def tumbling_timestamp(df: DataFrame, keys: list[str], t: str, size: str, aggs: dict[str, Column]) -> DataFrame:
    """Tumbling windows over a timestamp column with Spark's ``window``."""
    return df.groupBy(*keys, F.window(t, size).alias("w")).agg(*_named(aggs)).select(
        *keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *aggs.keys()
    )


def sliding_timestamp(df: DataFrame, keys: list[str], t: str, size: str, slide: str, aggs: dict[str, Column]) -> DataFrame:
    """Sliding windows over a timestamp column with Spark's ``window``."""
    return df.groupBy(*keys, F.window(t, size, slide).alias("w")).agg(*_named(aggs)).select(
        *keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *aggs.keys()
    )


def sessions(
    df: DataFrame,
    keys: list[str],
    time: str,
    gap: int,
    aggs: dict[str, Column],
    tiebreak: list[str] | None = None,
    rows_per_bucket: int | None = None,
    only_counts: bool = False,
) -> DataFrame:
    """Session windows per key over an integral time column.

    Rows at most ``gap`` apart (ends included) share a session; the session
    runs from its first time to its last time plus ``gap``.  Sessions are first
    told apart within ranges of time.  Then a table with one row per key and
    range says where the first session of a range goes on from an earlier one.

    ``only_counts`` promises that all ``aggs`` are counts, which is much
    cheaper: rows are first counted by stretches of ``gap``, and only these
    stretches are ordered, all of a key in one task.  Their number depends on
    the time that the log spans, not on how many rows a key has, so leave it
    out where ``gap`` is tiny beside that time.
    """
    if only_counts:
        return _session_counts(df, keys, time, gap, aggs)
    b = plan_buckets(df, time, rows_per_bucket)
    # One struct as the key: inside it, unlike in a plain join, null equals null.
    ranged = df.withColumn("_part", F.struct(*keys, b.expr().alias("_bk")))
    so_far = Window.partitionBy("_part").orderBy(time, *(tiebreak or []))
    near = F.col(time) - F.lag(time).over(so_far) <= F.lit(gap)
    local = ranged.withColumn("_start", F.when(~F.coalesce(near, F.lit(False)), F.col(time)))
    local = local.withColumn("_sid", F.max("_start").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    ranges = local.groupBy("_part").agg(F.min(time).alias("_first"), F.max(time).alias("_end"), F.max("_start").alias("_open"))
    earlier = Window.partitionBy(*[F.col("_part")[k] for k in keys]).orderBy(F.col("_part")["_bk"])
    goes_on = F.coalesce(F.col("_first") - F.lag("_end").over(earlier) <= F.lit(gap), F.lit(False))
    ranges = ranges.withColumn("_on", goes_on)
    opened = F.when(~F.col("_on") | (F.col("_open") > F.col("_first")), F.col("_open"))
    before = F.max(opened).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    carried = ranges.select("_part", F.when(F.col("_on"), F.col("_first")).alias("_first"), before.alias("_from"))
    sess = local.join(carried, "_part").withColumn("_sid", F.when(F.col("_sid") == F.col("_first"), F.col("_from")).otherwise(F.col("_sid")))
    return sess.groupBy(*keys, "_sid").agg(F.max(time).alias("_last"), *_named(aggs)).select(
        *keys, F.col("_sid").alias("session_start"), (F.col("_last") + F.lit(gap)).alias("session_end"), *aggs.keys()
    )


def _session_counts(df: DataFrame, keys: list[str], time: str, gap: int, counts: dict[str, Column]) -> DataFrame:
    """``sessions`` for counts: those up to a session's end, less those up to the end of the session before."""
    # Times that differ by ``gap`` or less share a session, so a stretch never holds two.
    stretch = window_start_ms(time, gap + 1).alias("_stretch")
    parts = df.groupBy(*keys, stretch).agg(F.min(time).alias("_first"), F.max(time).alias("_last"), *_named(counts))
    by_time = Window.partitionBy(*keys).orderBy("_first")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.coalesce(F.col("_first") - F.lag("_last").over(by_time) > F.lit(gap), F.lit(True))
    closes = F.coalesce(F.lead("_first").over(by_time) - F.col("_last") > F.lit(gap), F.lit(True))
    totals = [F.sum(name).over(so_far).alias(name) for name in counts]
    ends = parts.select(*keys, "_first", "_last", F.when(opens, F.col("_first")).alias("_start"), closes.alias("_closes"), *totals)
    ends = ends.withColumn("_start", F.max("_start").over(so_far)).where("_closes")
    return ends.select(
        *keys, F.col("_start").alias("session_start"), (F.col("_last") + F.lit(gap)).alias("session_end"),
        *[(F.col(name) - F.lag(name, 1, 0).over(by_time)).alias(name) for name in counts],
    )


def dynamic_gap_sessions(
    df: DataFrame,
    keys: list[str],
    start: str,
    end: str,
    aggs: dict[str, Column],
    tiebreak: list[str] | None = None,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Merge per-row spans ``[start, end)`` that overlap or touch, transitively.

    In start order a row opens a new session when it starts after the largest
    end of all earlier rows of its key.
    """
    order = [start] + list(tiebreak or [])
    b = plan_buckets(df, start, rows_per_bucket)
    prev = prefix_aggregate(df, keys, order, [Agg("_reach", "max", F.col(end), inclusive=False)], b, keep_bucket=True)
    flagged = prev.withColumn(
        "_open", F.when(F.col("_reach").isNull() | (F.col(start) > F.col("_reach")), F.col(start))
    )
    sess = prefix_aggregate(flagged, keys, order, [Agg("_sid", "max", F.col("_open"))], b)
    return sess.groupBy(*keys, "_sid").agg(F.max(end).alias("_end"), *_named(aggs)).select(
        *keys, F.col("_sid").alias("session_start"), F.col("_end").alias("session_end"), *aggs.keys()
    )


def count_tumbling(
    df: DataFrame, key: str, order: str, size: int, value: str, first: list[str], rows_per_bucket: int | None = None
) -> DataFrame:
    """Sum ``value`` over each full group of ``size`` consecutive rows of a key.

    Rows are numbered per key by a distributed running count; group ``k``
    holds rows ``k*size+1 .. (k+1)*size``; an incomplete last group is dropped.
    ``first`` columns come from the group's first row.
    """
    numbered = running(df, [key], [order], [Agg("_n", "count", F.lit(1))], rows_per_bucket=rows_per_bucket)
    grp = F.expr(f"(_n - 1) div {size}")
    head = F.struct(F.col(order), *[F.col(c) for c in first])
    return (
        numbered.groupBy(key, grp.alias("_g"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.min(head).alias("_head"), F.sum(F.col(value).cast("long")).alias("_sum"))
        .where(F.col("_rows") == size)
        .select(key, F.col(f"_head.{order}").alias(f"first_{order}"), *[F.col(f"_head.{c}").alias(c) for c in first], "_sum")
    )


def count_sliding(
    df: DataFrame, key: str, order: str, size: int, every: int, value: str, rows_per_bucket: int | None = None
) -> DataFrame:
    """At every ``every``-th row of a key, sum ``value`` over its last ``size`` rows or fewer.

    With running count ``n`` and running sum ``S``, the sum is
    ``S(n) - S(n - size)``; ``S(n - size)`` comes from an equi-join on the
    unique ``(key, n)``, which spreads evenly over tasks.
    """
    numbered = running(
        df,
        [key],
        [order],
        [Agg("_n", "count", F.lit(1)), Agg("_s", "sum", F.col(value).cast("long"))],
        rows_per_bucket=rows_per_bucket,
    )
    ends = numbered.where(F.pmod(F.col("_n"), F.lit(every)) == 0)
    back = numbered.select(F.col(key).alias("_k"), (F.col("_n") + F.lit(size)).alias("_m"), F.col("_s").alias("_s0"))
    joined = ends.join(back, (F.col(key) == F.col("_k")) & (F.col("_n") == F.col("_m")), "left")
    return joined.select(
        key,
        F.col(order).alias(f"end_{order}"),
        F.least(F.col("_n"), F.lit(size)).cast("int").alias("rows"),
        (F.col("_s") - F.coalesce(F.col("_s0"), F.lit(0))).alias("_sum"),
    )


def window_process(
    df: DataFrame,
    keys: list[str],
    time_ms: str,
    size_ms: int,
    row_fields: list[str],
    fn: Callable[[Column, Column, Column], dict[str, Column]],
) -> DataFrame:
    """Apply ``fn(rows, start, end)`` to all rows of each tumbling window of each key.

    ``rows`` is the window's rows as an array of structs of ``row_fields``,
    sorted by those fields; ``start``/``end`` are the window bounds (epoch ms).
    ``fn`` returns named columns built with higher-order functions, so it runs
    in the JVM.  A window holds only the rows of one key and one time range.
    """
    start = window_start_ms(time_ms, size_ms)
    grouped = df.groupBy(*keys, start.alias("_ws")).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in row_fields]))).alias("_rows")
    )
    out = fn(F.col("_rows"), F.col("_ws"), F.col("_ws") + F.lit(size_ms))
    return grouped.select(
        *keys,
        epoch_ms_timestamp("_ws").alias("window_start"),
        epoch_ms_timestamp(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
        *[c.alias(n) for n, c in out.items()],
    )


def window_apply(
    df: DataFrame,
    keys: list[str],
    time_ms: str,
    size_ms: int,
    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Run ``fn(key, rows)`` over all rows of each tumbling window of each key.

    The grouping key passed to ``fn`` is ``(*keys, window_start_ms)``; ``fn``
    returns a pandas frame matching ``schema``.  Groups are bounded by the
    window length, and only the columns of ``df`` travel to Python.
    """
    with_w = df.withColumn("_ws", window_start_ms(time_ms, size_ms))
    return with_w.groupBy(*keys, "_ws").applyInPandas(fn, schema)
