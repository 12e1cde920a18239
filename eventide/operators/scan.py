"""Two-level prefix scan: running aggregates over an ordered, keyed table.

A window ``partitionBy(key).orderBy(seq)`` puts all rows of a key in one task,
and a window with no key puts the whole table in one task.  Both break when one
key holds a large share of the data.  Here the order column is cut into ranges
("buckets") sized from the data so that a bucket holds about
``rows_per_bucket`` rows of the whole table:

1. inside each ``(key, bucket)`` a window computes the local running value;
2. a ``groupBy(key, bucket)`` (partially aggregated map-side) gives one total
   per bucket; a window over that much smaller table gives the carry, i.e. the
   aggregate of all earlier buckets of the key;
3. the carry is joined back on ``(key, bucket)`` and combined with the local
   value.  The big side is already partitioned on ``(key, bucket)`` by step 1,
   so the join adds no shuffle of the big side; adaptive execution broadcasts
   the carry table when its measured size is small.

Ranges made for a key column (``plan_buckets(..., key=...)``) are used for its
hot keys only.  All others stay whole, in one window without a second pass, since
a table of totals per key and range would outgrow the rows: both the keys and
the ranges become more as the data grows.

Only associative aggregates are allowed (sum, count, max, min); max and min
over structs give "row with the largest / smallest ..." and, with an exclusive
frame, the previous or next row.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1 << 20
MAX_QUANTILES = 64
ROWS_PER_BUCKET_CONF = "spark.eventide.rowsPerBucket"
_KINDS = ("sum", "count", "max", "min")


@dataclass(frozen=True)
class Buckets:
    """Cuts an integral order column into ranges that hold like numbers of rows.

    ``starts`` are quantiles of the column; the stretch from one to the next is
    cut into ranges of its own ``widths`` entry, numbered from ``firsts``.
    ``hot`` holds the keys whose rows are to be cut, None stands for all; the
    others are dealt out whole to so many ``tasks``.
    """

    column: str
    starts: tuple[int, ...]
    widths: tuple[int, ...]
    firsts: tuple[int, ...]
    hot: tuple | None = None
    tasks: int = 1

    def expr(self) -> Column:
        """The row's range as a number that rises with the column; null for null."""
        return F.expr(self._search(0, len(self.starts)))

    def _search(self, lo: int, hi: int) -> str:
        if hi - lo == 1:
            return f"(`{self.column}` - ({self.starts[lo]})) div ({self.widths[lo]}) + {self.firsts[lo]}"
        mid = (lo + hi) // 2
        return f"IF(`{self.column}` >= {self.starts[mid]}, {self._search(mid, hi)}, {self._search(lo, mid)})"


def plan_whole_keys(df: DataFrame, column: str, key: str, rows_per_bucket: int) -> Buckets:
    """Keep a task to about an eighth of a range's rows; only keys with more rows than that are cut into ranges.

    At most one key for each such share of the rows reaches the driver.
    """
    n, share = df.count(), max(1, rows_per_bucket // 8)
    tasks = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // share + 1)
    hot = df.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > share).collect() if n > rows_per_bucket else []
    ranges = plan_buckets(df, column, rows_per_bucket) if hot else Buckets(column, (0,), (1 << 62,), (0,))
    return replace(ranges, hot=tuple(row[0] for row in hot), tasks=tasks)


def plan_buckets(df: DataFrame, column: str, rows_per_bucket: int | None = None, key: str | None = None) -> Buckets:
    """Choose range bounds from the column's approximate quantiles and the row count.

    One small aggregate job, partially aggregated; up to ``MAX_QUANTILES``
    numbers reach the driver.  Quantiles keep the ranges even where values
    bunch up, as behind a single stray timestamp.  The target rows per range
    comes from the argument, else the session setting
    ``spark.eventide.rowsPerBucket``, else ``ROWS_PER_BUCKET``.  With ``key``
    only the rows of that column's hot keys are cut into ranges.
    """
    if rows_per_bucket is None:
        rows_per_bucket = int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(ROWS_PER_BUCKET)))
    if key is not None:
        return plan_whole_keys(df, column, key, rows_per_bucket)
    cuts = [i / MAX_QUANTILES for i in range(1, MAX_QUANTILES)]
    row = df.agg(F.min(column), F.max(column), F.count(column), F.percentile_approx(column, cuts, 16 * MAX_QUANTILES)).first()
    lo, hi, n = row[0], row[1], row[2]
    if not n:
        return Buckets(column, (0,), (1 << 62,), (0,))
    parts = max(1, -(-n // max(1, rows_per_bucket)))
    used = min(parts, MAX_QUANTILES)
    starts = sorted({int(lo), *(int(row[3][i * MAX_QUANTILES // used - 1]) for i in range(1, used))})
    each = -(-parts // used)
    widths = [max(1, (end - start) // each + 1) for start, end in zip(starts, [*starts[1:], int(hi)])]
    firsts = [i * (each + 1) for i in range(len(starts))]
    return Buckets(column, tuple(starts), tuple(widths), tuple(firsts))


@dataclass(frozen=True)
class Agg:
    """One running aggregate.

    ``kind`` is sum, count, max or min.  ``inclusive=False`` leaves the current
    row out; ``reverse=True`` aggregates the rows after this one instead of
    the rows before it.
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True
    reverse: bool = False

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"unsupported running aggregate {self.kind!r}")


def _fn(kind: str):
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind]


def _carry_fn(kind: str):
    return {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}[kind]


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind in ("sum", "count"):
        both_null = local.isNull() & carry.isNull()
        total = F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
        return F.when(both_null, F.lit(None)).otherwise(total) if kind == "sum" else total
    if kind == "max":
        return F.greatest(local, carry)
    return F.least(local, carry)


def _frame(agg: Agg, keys: list[str], order: list[str]) -> WindowSpec:
    ordering = [F.col(c).desc() if agg.reverse else F.col(c).asc() for c in order]
    return Window.partitionBy(*keys).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, Window.currentRow if agg.inclusive else -1)


def _over_whole_keys(df: DataFrame, keys: list[str], order: list[str], aggs: list[Agg], tasks: int) -> DataFrame:
    # Rows are dealt out before the aggregates' inputs are made from them, which would be shuffled as well.
    return df.repartition(tasks, *keys).select("*", *[_fn(a.kind)(a.expr).over(_frame(a, keys, order)).alias(a.name) for a in aggs])


def prefix_aggregate(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: list[Agg],
    buckets: Buckets,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add one column per ``Agg``: its value over the key's earlier (or later) rows.

    ``order`` must be a total order within a key whose first column is the
    bucket column.  All aggregates share one shuffle on ``(keys, bucket)``.
    With ``keep_bucket`` the range and key columns (``_bk``, ``_part_...``) stay
    in the output, so a following scan over the same keys reuses the
    partitioning without a new shuffle of the big side.  Rows with a null key
    form a group of their own.
    """
    if buckets.hot is not None and not keep_bucket:
        if not buckets.hot:
            return _over_whole_keys(df, keys, order, aggs, buckets.tasks)
        key = F.col(keys[0])
        hot = F.when(key.isNull(), F.lit(None in buckets.hot)).otherwise(key.isin([k for k in buckets.hot if k is not None]))
        whole = _over_whole_keys(df.where(~hot), keys, order, aggs, buckets.tasks)
        return whole.unionByName(prefix_aggregate(df.where(hot), keys, order, aggs, replace(buckets, hot=None)))
    # One struct as the key: inside it, unlike in a plain join, null equals null.
    part = "_part_" + "_".join(keys)
    d = df if "_bk" in df.columns else df.withColumn("_bk", buckets.expr())
    if part not in d.columns:
        d = d.withColumn(part, F.struct(*keys, "_bk"))
    for i, a in enumerate(aggs):
        d = d.withColumn(f"_a{i}", a.expr)

    local = d.select("*", *[_fn(a.kind)(f"_a{i}").over(_frame(a, [part], order)).alias(f"_l{i}") for i, a in enumerate(aggs)])

    totals = d.groupBy(part).agg(*[_fn(a.kind)(f"_a{i}").alias(f"_t{i}") for i, a in enumerate(aggs)])
    carry_cols = []
    for i, a in enumerate(aggs):
        range_no = F.col(part)["_bk"]
        w = Window.partitionBy(*[F.col(part)[k] for k in keys]).orderBy(range_no.desc() if a.reverse else range_no.asc())
        w = w.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols.append(_carry_fn(a.kind)(f"_t{i}").over(w).alias(f"_c{i}"))
    carry = totals.select(part, *carry_cols)

    joined = local.join(carry, on=part, how="inner")
    base = [c for c in df.columns if c != "_bk" and not c.startswith("_part_")] + (["_bk", part] if keep_bucket else [])
    return joined.select(
        *[F.col(c) for c in base],
        *[_combine(a.kind, F.col(f"_l{i}"), F.col(f"_c{i}")).alias(a.name) for i, a in enumerate(aggs)],
    )


def neighbour_aggs(
    order: list[str],
    payload: list[str],
    prev_name: str | None = "prev",
    next_name: str | None = "next",
) -> list[Agg]:
    """Aggregates giving the previous and/or next row as a struct.

    The struct holds the order columns followed by ``payload``, so the largest
    earlier struct is the previous row and the smallest later one the next.
    """
    fields = list(dict.fromkeys(list(order) + list(payload)))
    row = F.struct(*[F.col(c) for c in fields])
    out = []
    if prev_name:
        out.append(Agg(prev_name, "max", row, inclusive=False))
    if next_name:
        out.append(Agg(next_name, "min", row, inclusive=False, reverse=True))
    return out
