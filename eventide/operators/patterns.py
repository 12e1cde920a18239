"""Sequence pattern matching over keyed, ordered rows.

Conditions are Spark columns evaluated in the JVM.  Each pattern shape is a
composition of three distributed building blocks instead of an automaton that
holds a whole key in one task:

* ``prepare``: per key, the next row, the next row meeting a condition and the
  position among rows meeting a condition, all from one prefix-scan pass;
* equi-joins on ``(key, position)`` for "the k-th next matching row";
* ``band_pairs``: a time-bounded self-join, bucketed by the time limit so each
  row meets only the rows of its own and the following bucket.

Rows are ordered by event time, ties by arrival order; all overlapping matches
are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, plan_buckets, prefix_aggregate


def _row(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def prepare(
    df: DataFrame,
    key: str,
    time: str,
    order: str,
    conditions: dict[str, Column],
    payload: list[str] | None = None,
    want_next: bool = True,
    next_matching: list[str] | None = None,
    rank: list[str] | None = None,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Flag columns per condition plus neighbour and position columns.

    * ``next``: struct (time, order, payload..., flags...) of the following row;
    * ``next_<c>``: the first later row meeting condition ``c``;
    * ``rank_<c>``: 1-based position among the key's rows meeting ``c``
      (null on other rows).
    """
    payload = list(payload or [])
    flagged = df.select("*", *[cond.alias(f"is_{name}") for name, cond in conditions.items()])
    fields = [time, order] + payload + [f"is_{n}" for n in conditions]
    row = _row(fields)
    aggs = []
    if want_next:
        aggs.append(Agg("next", "min", row, inclusive=False, reverse=True))
    for c in next_matching or []:
        aggs.append(Agg(f"next_{c}", "min", F.when(F.col(f"is_{c}"), row), inclusive=False, reverse=True))
    for c in rank or []:
        aggs.append(Agg(f"_cnt_{c}", "count", F.when(F.col(f"is_{c}"), F.lit(1))))
    if not aggs:
        return flagged
    b = plan_buckets(flagged, time, rows_per_bucket, key)
    out = prefix_aggregate(flagged, [key], [time, order], aggs, b)
    for c in rank or []:
        out = out.withColumn(f"rank_{c}", F.when(F.col(f"is_{c}"), F.col(f"_cnt_{c}"))).drop(f"_cnt_{c}")
    return out


def nth_following(rows: DataFrame, key: str, rank: str, order: str, offsets: list[int]) -> DataFrame:
    """Pairs (start, end) where end is ``k`` positions after start, for k in ``offsets``.

    An equi-join on the unique ``(key, position)``: evenly spread, no window
    over a whole key.
    """
    starts = rows.select(F.col(key), F.col(rank).alias("_r0"), F.col(order).alias("first_" + order))
    ks = F.array(*[F.lit(k) for k in offsets])
    targets = starts.select(key, "_r0", "first_" + order, F.explode(ks).alias("_k")).withColumn(
        "_rt", F.col("_r0") + F.col("_k")
    )
    ends = rows.select(F.col(key).alias("_key2"), F.col(rank).alias("_rt2"), F.col(order).alias("last_" + order))
    return targets.join(ends, (F.col(key) == F.col("_key2")) & (F.col("_rt") == F.col("_rt2"))).select(
        key, "first_" + order, "last_" + order, (F.col("_k") + 1).cast("int").alias("len")
    )


def band_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    time: str,
    limit: int,
    after: Column | None = None,
) -> DataFrame:
    """Pairs (l, r) of the same key with ``0 <= r.time - l.time < limit``.

    Columns of ``left`` are prefixed ``l_`` and of ``right`` ``r_``.  Rows are
    bucketed by ``time div limit``; a left row is sent to its own bucket and
    the next one, so the join is an equi-join on (keys, bucket) and never
    compares rows further apart than two buckets.  ``after`` is an extra
    condition over the prefixed columns.
    """
    lcols = [F.col(c).alias(f"l_{c}") for c in left.columns]
    rcols = [F.col(c).alias(f"r_{c}") for c in right.columns]
    lb = left.select(*lcols).withColumn(
        "_b", F.explode(F.array(F.expr(f"`l_{time}` div {limit}"), F.expr(f"`l_{time}` div {limit} + 1")))
    )
    rb = right.select(*rcols).withColumn("_b2", F.expr(f"`r_{time}` div {limit}"))
    cond = F.col("_b") == F.col("_b2")
    for k in keys:
        cond = cond & (F.col(f"l_{k}") == F.col(f"r_{k}"))
    diff = F.col(f"r_{time}") - F.col(f"l_{time}")
    cond = cond & (diff >= 0) & (diff < F.lit(limit))
    if after is not None:
        cond = cond & after
    return lb.join(rb, cond).drop("_b", "_b2")


def after_in_order(time: str, order: str) -> Column:
    """Condition for ``band_pairs``: the right row comes after the left one."""
    lt, lo, rt, ro = F.col(f"l_{time}"), F.col(f"l_{order}"), F.col(f"r_{time}"), F.col(f"r_{order}")
    return (rt > lt) | ((rt == lt) & (ro > lo))
