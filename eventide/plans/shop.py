"""Shop, app-store and ad-network counting jobs.

All are ``groupBy`` aggregations: partial counts are formed in every task
before the shuffle, so a hot item, ad or province costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_ms_timestamp, window_start_ms
from eventide.operators.windows import tumbling
from eventide.plans.common import load, page_views

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def page_view_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of page-view rows; exact repeats each count."""
    return page_views(spark, base_dir).agg(F.count(F.lit(1)).alias("page_views"))


def unique_visitor_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct users with a page view.

    Distinct users are found by a grouped shuffle on user_id (partially
    de-duplicated per task), then counted; no set is held by one task.
    """
    users = page_views(spark, base_dir).select("user_id").distinct()
    return users.agg(F.count(F.lit(1)).alias("unique_visitors"))


def hourly_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per UTC hour of event time."""
    pv = page_views(spark, base_dir).withColumn("_t", F.col("ts") * 1000)
    return tumbling(pv, [], "_t", HOUR_MS, {"page_views": F.count(F.lit(1))})


def hourly_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct page-viewing users per UTC hour (distinct pairs first, then counts)."""
    pv = page_views(spark, base_dir).select((F.col("ts") * 1000).alias("_t"), "user_id")
    hours = pv.select(window_start_ms("_t", HOUR_MS).alias("_t"), "user_id").distinct()
    return tumbling(hours, [], "_t", HOUR_MS, {"unique_visitors": F.count(F.lit(1))})


def approx_daily_unique_visitors(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct page-viewing users per UTC day (HyperLogLog++ sketches).

    Each task keeps a fixed-size sketch per day; sketches merge in the shuffle.
    With ``rsd = 0.01`` the standard error is 1 %, well inside a 5 % bound.
    """
    pv = page_views(spark, base_dir).select(window_start_ms(F.col("ts") * 1000, DAY_MS).alias("_d"), "user_id")
    return pv.groupBy("_d").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors")).select(
        epoch_ms_timestamp("_d").alias("day_start"), "visitors"
    )


def marketing_counts_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per (channel, behaviour); a null channel is its own group."""
    ev = load(spark, base_dir, "marketing_events")
    return ev.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("cnt"))


def marketing_counts_by_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per behaviour over all channels."""
    ev = load(spark, base_dir, "marketing_events")
    return ev.groupBy("behavior").agg(F.count(F.lit(1)).alias("cnt"))


def hourly_channel_behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per UTC hour, channel and behaviour."""
    ev = load(spark, base_dir, "marketing_events")
    out = tumbling(ev, ["channel", "behavior"], "ts", HOUR_MS, {"cnt": F.count(F.lit(1))})
    return out.select("window_start", "window_end", "channel", "behavior", "cnt")


def ad_clicks_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per (province, ad); repeated rows each count, city ignored."""
    clicks = load(spark, base_dir, "ad_click_log")
    return clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def daily_ad_clicks_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per UTC day, province and ad."""
    clicks = load(spark, base_dir, "ad_click_log").select(
        window_start_ms(F.col("ts") * 1000, DAY_MS).alias("_d"), "province", "ad_id"
    )
    return clicks.groupBy("_d", "province", "ad_id").agg(F.count(F.lit(1)).alias("clicks")).select(
        epoch_ms_timestamp("_d").alias("day_start"), "province", "ad_id", "clicks"
    )
