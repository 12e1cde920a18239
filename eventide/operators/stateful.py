"""Keyed state and timers, expressed over whole tables.

Value state that compares a row with the key's previous one becomes the
previous row from the prefix scan; timers become extra marker rows; the one
truly sequential state machine (the rising alarm, whose timers chain) runs in
Python over arrival-ordered runs that are cut at every cancelling row, so each
run is short and runs of one hot key spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, neighbour_aggs, plan_buckets, prefix_aggregate


def jump_alerts(df: DataFrame, key: str, order: str, value: str, threshold: int, rows_per_bucket: int | None = None):
    """Rows whose ``value`` differs from the key's previous row by more than ``threshold``."""
    b = plan_buckets(df, order, rows_per_bucket)
    prev = prefix_aggregate(df, [key], [order], neighbour_aggs([order], [value], "_prev", None), b)
    jump = F.abs(F.col(value) - F.col(f"_prev.{value}"))
    return prev.where(F.col("_prev").isNotNull() & (jump > threshold)).select(
        order, key, value, F.col(f"_prev.{value}").alias(f"prev_{value}"), jump.alias("jump")
    )


def top_n_per_key(df: DataFrame, key: str, value: str, n: int = 2) -> DataFrame:
    """The ``n`` highest values of each key with rank 1..n; repeats fill several ranks.

    ``row_number() <= n`` is planned as a window group limit, which keeps only
    ``n`` rows per key in each task before the shuffle, so a hot key sends at
    most ``n`` rows per task.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    return df.select(key, value, F.row_number().over(w).alias("rank")).where(F.col("rank") <= n).select(
        key, F.col("rank").cast("int").alias("rank"), value
    )


def first_per_value(df: DataFrame, keys: list[str], order: str, carry: list[str]) -> DataFrame:
    """The earliest row (smallest ``order``) of every distinct ``keys`` combination."""
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in carry])).alias("_f")
    return df.groupBy(*keys).agg(first).select(
        *keys, F.col(f"_f.{order}").alias(f"first_{order}"), *[F.col(f"_f.{c}").alias(c) for c in carry]
    )


def timer_markers(df: DataFrame, key: str, order: str, time: str, delay, out: str) -> DataFrame:
    """Pass rows through as kind 'row' and add one 'timer' row per distinct (key, time + delay).

    ``delay`` is a number for integral times or an interval string for
    timestamps.  In batch every timer fires at the end of input.
    """
    fire = F.col(time) + (F.expr(f"INTERVAL {delay}") if isinstance(delay, str) else F.lit(delay))
    rows = df.select(F.lit("row").alias("kind"), F.col(key), F.col(order), F.col(time).alias(out))
    timers = df.select(F.col(key), fire.alias(out)).distinct().select(
        F.lit("timer").alias("kind"), F.col(key), F.lit(None).cast(df.schema[order].dataType).alias(order), F.col(out)
    )
    return rows.unionByName(timers)


ALARM_SCHEMA = "id string, trigger_seq bigint, alarm_time timestamp"


def _alarm_runs(delay_us: int):
    """Sequential timer chain inside each run of one key (rows sorted by key, run, order)."""

    def fire(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None  # (key, run, pending_time, pending_seq) across Arrow batches
        for pdf in batches:
            out_id, out_seq, out_t = [], [], []
            keys = pdf["_key"].to_numpy()
            runs = pdf["_run"].to_numpy()
            seqs = pdf["_seq"].to_numpy()
            times = pdf["_t"].to_numpy()
            rises = pdf["_rise"].to_numpy()
            for i in range(len(pdf)):
                k, r, t = keys[i], runs[i], times[i]
                if carry is None or carry[0] != k or carry[1] != r:
                    if carry is not None and carry[2] is not None:
                        out_id.append(carry[0]), out_seq.append(carry[3]), out_t.append(carry[2])
                    carry = [k, r, None, None]
                if carry[2] is not None and carry[2] <= t:
                    out_id.append(k), out_seq.append(carry[3]), out_t.append(carry[2])
                    carry[2] = carry[3] = None
                if rises[i]:
                    if carry[2] is None:
                        carry[2], carry[3] = t + delay_us, seqs[i]
                else:
                    carry[2] = carry[3] = None
            if out_id:
                yield pd.DataFrame(
                    {"_key": out_id, "_seq": np.asarray(out_seq, dtype="int64"), "_t": np.asarray(out_t, dtype="int64")}
                )
        if carry is not None and carry[2] is not None:
            yield pd.DataFrame({"_key": [carry[0]], "_seq": [carry[3]], "_t": [carry[2]]}).astype(
                {"_seq": "int64", "_t": "int64"}
            )

    return fire


def rising_alarms(
    df: DataFrame,
    key: str,
    order: str,
    time: str,
    value: str,
    delay_seconds: float = 5.0,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Alarm when a rise is not cancelled by an equal-or-lower reading within the delay.

    A rise (first row of a key, or a higher value than the previous row)
    starts a timer at ``time + delay`` unless one is pending; a row that is
    not a rise cancels the pending timer; a timer fires when a later row comes
    at or after its time, or at the end of input.  Because every non-rise row
    clears the state, the chain only runs inside a run of consecutive rises:
    the runs are numbered by a running count of non-rise rows, and each run is
    processed in order in Python on a partition sorted by (key, run, order).
    """
    b = plan_buckets(df, order, rows_per_bucket)
    prev = prefix_aggregate(
        df, [key], [order], neighbour_aggs([order], [value], "_prev", None), b, keep_bucket=True
    )
    rise = F.col("_prev").isNull() | (F.col(value) > F.col(f"_prev.{value}"))
    flagged = prev.withColumn("_rise", rise)
    runs = prefix_aggregate(
        flagged, [key], [order], [Agg("_run", "count", F.when(~F.col("_rise"), F.lit(1)))], b
    )
    slim = runs.select(
        F.col(key).alias("_key"),
        F.col("_run"),
        F.col(order).alias("_seq"),
        F.unix_micros(F.col(time)).alias("_t"),
        F.col("_rise"),
    )
    # The cancelling row closes a run, so it must be seen with the run it ends.
    slim = slim.withColumn("_run", F.when(F.col("_rise"), F.col("_run")).otherwise(F.col("_run") - 1))
    ordered = slim.repartition("_key", "_run").sortWithinPartitions("_key", "_run", "_seq")
    fired = ordered.mapInPandas(_alarm_runs(int(delay_seconds * 1_000_000)), "_key string, _seq bigint, _t bigint")
    return fired.select(
        F.col("_key").alias(key), F.col("_seq").alias(f"trigger_{order}"), F.timestamp_micros("_t").alias("alarm_time")
    )
