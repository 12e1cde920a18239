"""Joins the event jobs need beyond a plain equi-join.

* ``pair_by_occurrence``: one-to-one matching of two inputs on a key, the k-th
  row of one side (in arrival order) with the k-th row of the other.  With
  unique keys it is an inner equi-join.
* ``latest_before``: as-of lookup of the latest control row that arrived before
  each data row, in one shared arrival order.  Both inputs are merged and a
  global running max over arrival order carries the latest control value, so
  the control table never has to fit in memory and nothing is broadcast
  blindly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, plan_buckets, prefix_aggregate


def pair_by_occurrence(left: DataFrame, right: DataFrame, key: str, left_order: str, right_order: str) -> DataFrame:
    """Join the k-th ``left`` row of each key with the k-th ``right`` row of the same key.

    Extra rows on either side stay unmatched.  For keys such as transaction
    ids, which hold a few rows each: the rows of a key are numbered in one
    task, and the join uses the same partitioning.
    """
    number = lambda order: F.row_number().over(Window.partitionBy(key).orderBy(order))
    return left.withColumn("_k", number(left_order)).join(right.withColumn("_k", number(right_order)), [key, "_k"]).drop("_k")


def latest_before(
    data: DataFrame,
    control: DataFrame,
    order: str,
    value: str,
    out: str = "control_value",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Attach to each ``data`` row the ``value`` of the last ``control`` row before it.

    ``order`` is an arrival offset shared by both inputs (never tied across
    them).  ``out`` is null when no control row came earlier; ``out + '_seen'``
    tells whether one did (the value itself may be null).
    """
    d = data.select("*", F.lit(None).cast("struct<o:bigint,v:string>").alias("_ctl"), F.lit(False).alias("_is_ctl"))
    c = control.select(
        F.col(order),
        F.struct(F.col(order).cast("long").alias("o"), F.col(value).cast("string").alias("v")).alias("_ctl"),
        F.lit(True).alias("_is_ctl"),
    )
    merged = d.unionByName(c, allowMissingColumns=True)
    b = plan_buckets(merged, order, rows_per_bucket)
    scanned = prefix_aggregate(merged, [], [order], [Agg("_last", "max", F.col("_ctl"))], b)
    return scanned.where(~F.col("_is_ctl")).select(
        *data.columns, F.col("_last.v").alias(out), F.col("_last").isNotNull().alias(out + "_seen")
    )
