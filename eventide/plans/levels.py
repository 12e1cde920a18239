"""Water levels prepared for charts, forecasts and flood protection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.table_aggregates import LeastReached, aggregate_table
from eventide.operators.running import running
from eventide.operators.scan import neighbour_aggs
from eventide.plans.common import readings_with_level

HOUR_MS = 3_600_000
PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def hourly_level_series(spark: SparkSession, base_dir: str, longest_gap_ms: int = 6 * HOUR_MS) -> DataFrame:
    """Each sensor's level at every full hour, on the straight line between the readings around it.

    Hours between readings further apart than ``longest_gap_ms`` are left out,
    unless a reading lies exactly on them.  Of readings at one time the last to
    arrive counts.
    """
    rows = readings_with_level(spark, base_dir).groupBy("id", "ts").agg(F.max_by("vc", "seq").alias("vc"))
    rows = running(rows, ["id"], ["ts"], neighbour_aggs(["ts"], ["vc"], prev_name=None))
    first = F.col("ts") + F.pmod(-F.col("ts"), F.lit(HOUR_MS))
    joined = F.coalesce(F.col("next.ts") - F.col("ts") <= longest_gap_ms, F.lit(False))
    # A reading answers for the hours from its own time up to, but without, the next one's.
    last = F.when(joined, F.col("next.ts") - 1).otherwise(F.col("ts"))
    hours = rows.withColumn("first", first).withColumn("last", last).where("first <= last")
    hours = hours.withColumn("hour", F.explode(F.sequence("first", "last", F.lit(HOUR_MS))))
    rise = (F.col("next.vc").cast("long") - F.col("vc")) * (F.col("hour") - F.col("ts")) / (F.col("next.ts") - F.col("ts"))
    level = F.when(F.col("hour") == F.col("ts"), F.col("vc").cast("double")).otherwise(F.col("vc") + rise)
    return hours.select("id", F.timestamp_millis("hour").alias("hour"), level.alias("level"))


def level_exceedance_curve(spark: SparkSession, base_dir: str, percents: tuple[int, ...] = PERCENTS) -> DataFrame:
    """Per sensor and percent, the highest level that at least so many of its readings reach."""
    counts = readings_with_level(spark, base_dir).groupBy("id", "vc").agg(F.count("*").alias("n"))
    return aggregate_table(counts, ["id"], ["vc", "n"], LeastReached(percents), "percent int, vc int")
