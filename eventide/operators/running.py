"""Keyed running aggregates: one output row per input row, in a given order.

Each function takes the key and order columns as parameters; the order must be
unique within a key (an arrival offset such as ``seq``).  All of them run on the
two-level prefix scan of :mod:`eventide.operators.scan`, so hot keys are split
into ranges of the order column instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, Buckets, plan_buckets, prefix_aggregate


def _buckets(df: DataFrame, order: str, buckets: Buckets | None, rows_per_bucket: int) -> Buckets:
    return buckets or plan_buckets(df, order, rows_per_bucket)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: list[Agg],
    buckets: Buckets | None = None,
    rows_per_bucket: int | None = None,
    keep_bucket: bool = False,
) -> DataFrame:
    """General entry point: add the running aggregates ``aggs`` per key."""
    return prefix_aggregate(df, keys, order, aggs, _buckets(df, order[0], buckets, rows_per_bucket), keep_bucket)


def running_count(df: DataFrame, key: list[str], order: list[str], name: str = "n", **kw) -> DataFrame:
    """1-based position of each row within its key (a distributed row_number)."""
    return running(df, key, order, [Agg(name, "count", F.lit(1))], **kw)


def running_max_keep_first(df: DataFrame, key: str, order: str, value: str, keep: list[str], **kw) -> DataFrame:
    """Highest ``value`` so far; the ``keep`` fields stay those of the key's first row."""
    first = F.struct(F.col(order), *[F.col(c) for c in keep])
    out = running(df, [key], [order], [Agg("_max", "max", F.col(value)), Agg("_first", "min", first)], **kw)
    return out.select(
        *[c for c in df.columns if c not in keep and c != value],
        *[F.col(f"_first.{c}").alias(c) for c in keep],
        F.col("_max").alias(value),
    )


def running_max_row(
    df: DataFrame, key: str, order: str, value: str, fields: list[str], ties: str = "first", **kw
) -> DataFrame:
    """The whole row with the highest ``value`` so far, as ``max_<order>`` plus ``fields``.

    ``ties='first'`` lets the earlier row win equal values, ``'last'`` the later.
    """
    tie = F.negative(F.col(order)) if ties == "first" else F.col(order)
    best = F.struct(
        F.col(value).alias("_v"), tie.alias("_tie"), F.col(order).alias("_o"), *[F.col(c).alias(f"_f_{c}") for c in fields]
    )
    out = running(df, [key], [order], [Agg("_best", "max", best)], **kw)
    return out.select(
        F.col(order),
        F.col(key),
        F.col("_best._o").alias(f"max_{order}"),
        *[F.col(f"_best._f_{c}").alias(c) for c in fields],
    )


def running_fold_first_sum(df: DataFrame, key: str, order: str, keep: str, value: str, out: str, **kw) -> DataFrame:
    """Fold that keeps the key's first ``keep`` and sums ``value`` (64-bit)."""
    first = F.struct(F.col(order), F.col(keep))
    res = running(
        df, [key], [order], [Agg("_first", "min", first), Agg(out, "sum", F.col(value).cast("long"))], **kw
    )
    return res.select(F.col(order), F.col(key), F.col(f"_first.{keep}").alias(keep), F.col(out))


def running_sum_avg(df: DataFrame, key: str, order: str, value: str, **kw) -> DataFrame:
    """Running 64-bit sum, count and mean (double) per key."""
    return running(
        df,
        [key],
        [order],
        [Agg("_sum", "sum", F.col(value).cast("long")), Agg("_cnt", "count", F.col(value))],
        **kw,
    ).withColumn("_avg", F.col("_sum").cast("double") / F.col("_cnt"))


def retract_changelog(df: DataFrame, key: str, order: str, value: str, out: str = "vc_sum", **kw) -> DataFrame:
    """Running sum as a changelog: a retract of the old value, then an add of the new.

    The key's first row only adds.  The old value is the new one minus this
    row's value, so no second scan is needed.
    """
    s = running_sum_avg(df, key, order, value, **kw)
    changes = F.array(
        F.when(F.col("_cnt") > 1, F.struct(F.lit(False).alias("is_add"), (F.col("_sum") - F.col(value)).alias(out))),
        F.struct(F.lit(True).alias("is_add"), F.col("_sum").alias(out)),
    )
    return s.select(F.col(order), F.col(key), F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("_c")).select(
        order, key, "_c.is_add", f"_c.{out}"
    )


def running_top_n(df: DataFrame, key: str, order: str, value: str, n: int = 3, out: str = "top", **kw) -> DataFrame:
    """After each row, the key's ``n`` highest values so far, descending, repeats kept.

    The k-th largest of a multiset equals the largest ``min(v_j, m_{k-1}(j-1))``
    over rows j, where ``m_{k-1}(j-1)`` is the (k-1)-th largest before j.  Each
    level is one more running max over the same ``(key, bucket)`` partitioning.
    """
    b = _buckets(df, order, kw.pop("buckets", None), kw.pop("rows_per_bucket", None))
    cur = df
    names = []
    for k in range(1, n + 1):
        prev = F.col(f"_p{k - 1}") if k > 1 else None
        v = F.col(value) if k == 1 else F.when(prev.isNotNull(), F.least(F.col(value), prev))
        aggs = [Agg(f"_m{k}", "max", v)]
        if k < n:
            aggs.append(Agg(f"_p{k}", "max", v, inclusive=False))
        cur = prefix_aggregate(cur, [key], [order], aggs, b, keep_bucket=True)
        names.append(f"_m{k}")
    top = F.filter(F.array(*[F.col(c) for c in names]), lambda x: x.isNotNull())
    return cur.select(*[c for c in df.columns], top.alias(out))
