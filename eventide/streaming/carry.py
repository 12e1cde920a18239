"""Micro-batches that need to know a little of the ones before, worked on as tables.

``carry_over`` hands each micro-batch a table that the last one left.  Both are
DataFrames, so a rule over all keys, or keys with very many rows, runs as
distributed SQL.  Output and table are written per micro-batch; a replayed one
replaces its own, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators import lateness
from eventide.operators.joins import latest_before
from eventide.operators.running import running
from eventide.operators.scan import Agg

Rule = Callable[[DataFrame, "DataFrame | None"], tuple[DataFrame, DataFrame]]


def carry_over(stream: DataFrame, rule: Rule, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Run ``rule(rows, carried) -> (output, carried on)`` on each micro-batch; ``carried`` is None at first.

    Output is found in ``<out_dir>/given``, what was carried in ``<out_dir>/carried``.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        try:
            before = batch.sparkSession.read.parquet(f"{out_dir}/carried/batch={batch_id - 1}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":  # there is nothing before the first micro-batch
                raise
            before = None
        given, after = rule(batch, before)
        given.write.mode("overwrite").parquet(f"{out_dir}/given/batch={batch_id}")
        after.write.mode("overwrite").parquet(f"{out_dir}/carried/batch={batch_id}")

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def given(spark: SparkSession, out_dir: str) -> DataFrame:
    """All output so far."""
    return spark.read.parquet(f"{out_dir}/given").drop("batch")


def carried(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the last micro-batch left."""
    rows = spark.read.parquet(f"{out_dir}/carried")
    return rows.where(F.col("batch") == F.lit(rows.agg(F.max("batch")).first()[0])).drop("batch")


# ---------------------------------------------------------------- rules


def running_total(key: str, order: list[str], value: Column, name: str) -> Rule:
    """The sum of ``value`` over the key's rows so far, for each row; the keys' totals are carried on.

    Keys with very many rows are split by the prefix scan, as in a table.
    """

    def rule(rows: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        found = running(rows, [key], order, [Agg(name, "sum", value)])
        totals = rows.groupBy(F.col(key).alias("_k")).agg(F.sum(value).alias("_total"))
        if before is None:
            return found, totals
        joined = found.join(before, F.col(key).eqNullSafe(F.col("_k")), "left")
        found = joined.withColumn(name, F.col(name) + F.coalesce("_total", F.lit(0))).drop("_k", "_total")
        return found, totals.unionByName(before).groupBy("_k").agg(F.sum("_total").alias("_total"))

    return rule


def latest_control(rows: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Readings with the control value that arrived last before them.

    ``rows`` are readings (seq, id) and control rows (seq, value) of one log,
    told apart by ``is_control``.  Only the newest control row is carried on.
    """
    control = rows.where("is_control").select("seq", "value")
    control = control if before is None else control.unionByName(before)
    last = control.agg(F.max(F.struct("seq", "value")).alias("c")).where("c IS NOT NULL").select("c.*")
    return latest_before(rows.where("NOT is_control").select("seq", "id"), control, "seq", "value"), last


def window_firings(size_ms: int, delay_ms: int, lateness_ms: int) -> Rule:
    """Windows (id, window_start, fire_seq, cnt) as the watermark passes their end, and again for each late row accepted.

    The watermark rises with every row of (seq, id, ts), over all ids.  Carried
    on are the highest time seen and the windows that may still get rows.
    """

    def rule(rows: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        top = before and before.agg(F.max("hi")).first()[0]
        classified = lateness.classify_lateness(rows, "seq", "ts", size_ms, delay_ms, lateness_ms, seen_before=top)
        hi = max((t for t in (top, rows.agg(F.max("ts")).first()[0]) if t is not None), default=None)
        seen = None if before is None else before.where("_ws IS NOT NULL")
        firings = lateness.window_firings(classified, ["id"], "seq", size_ms, delay_ms, counted=seen).where("fire_seq IS NOT NULL")
        new = classified.where(F.col("status") != lateness.TOO_LATE).groupBy("id", "_ws").agg(F.count("*").alias("cnt"))
        counts = new if seen is None else new.unionByName(seen.select("id", "_ws", "cnt"))
        passed = F.lit(hi).cast("long") - delay_ms
        windows = counts.groupBy("id", "_ws").agg(F.sum("cnt").alias("cnt")).where(F.col("_ws") + size_ms + lateness_ms > passed)
        windows = windows.select("id", "_ws", "cnt", (F.col("_ws") + size_ms <= passed).alias("fired"), F.lit(hi).cast("long").alias("hi"))
        mark = rows.sparkSession.createDataFrame([(None, None, None, None, hi)], windows.schema)
        return firings, windows.unionByName(mark)

    return rule
