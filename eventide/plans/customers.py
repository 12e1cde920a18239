"""What customers do over time: clicks to bill, items bought together, users who stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.spacing import spaced_out
from eventide.plans.common import load

DAY_S = 86_400


def _judged_clicks(spark: SparkSession, base_dir: str, wait_s: int) -> DataFrame:
    """One row per user, ad and second with its number of clicks and whether one of them is billed."""
    # However often a user clicks, an ad has at most one row per second here.
    moments = load(spark, base_dir, "ad_click_log").groupBy("user_id", "ad_id", "ts").agg(F.count("*").alias("clicks"))
    return spaced_out(moments, ["user_id", "ad_id"], "ts", wait_s, "billed")


def billable_ad_clicks(spark: SparkSession, base_dir: str, wait_s: int = DAY_S) -> DataFrame:
    """Clicks per UTC day and ad, and how many are billed: a user's clicks on an ad at most once in ``wait_s``."""
    day = F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(DAY_S))).alias("day_start")
    return _judged_clicks(spark, base_dir, wait_s).groupBy(day, "ad_id").agg(F.sum("clicks").alias("clicks"), F.count_if("billed").alias("billed"))


def unbilled_ad_clicks(spark: SparkSession, base_dir: str, wait_s: int = DAY_S) -> DataFrame:
    """The clicks that ``billable_ad_clicks`` doesn't charge, by user, ad and second."""
    free = F.col("clicks") - F.col("billed").cast("int")
    return _judged_clicks(spark, base_dir, wait_s).select("user_id", "ad_id", "ts", free.alias("clicks")).where("clicks > 0")


def items_bought_together(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """For each item the ``top`` others whose buyers are most alike, of those with two or more buyers in common.

    Similarity is the share of common buyers among all buyers of either item.

    Each item sets aside the buyer with the fullest basket.  Two items with two
    common buyers still meet through another one, so no pair is lost, and a
    user who buys nearly everything makes no pairs at all.  Whether the buyers
    set aside are common too is looked up for the pairs found.
    """
    bought = load(spark, base_dir, "user_behavior").where("behavior = 'buy'").select("user_id", "item_id").distinct()
    baskets = bought.groupBy("user_id").agg(F.count("*").alias("basket"))
    items = bought.join(baskets, "user_id").groupBy("item_id").agg(
        F.count("*").alias("buyers"), F.max(F.struct("basket", "user_id")).alias("fullest")
    )
    items = items.where("buyers > 1").select("item_id", "buyers", F.col("fullest.user_id").alias("aside"))
    near = bought.join(items, "item_id").where("user_id <> aside")
    side = lambda name: near.select("user_id", F.struct("item_id", "buyers", "aside").alias(name))
    pairs = side("a").join(side("b"), "user_id").where("a.item_id < b.item_id").groupBy("a", "b").agg(F.count("*").alias("met"))

    also = lambda item, user: bought.select(F.col("item_id").alias(item), F.col("user_id").alias(user), F.lit(1).alias(f"{user}_too"))
    flat = pairs.select("a", "b", "met", F.col("a.item_id").alias("a_item"), F.col("b.item_id").alias("b_item"), F.col("a.aside").alias("a_aside"), F.col("b.aside").alias("b_aside"))
    flat = flat.join(also("b_item", "a_aside"), ["b_item", "a_aside"], "left").join(also("a_item", "b_aside"), ["a_item", "b_aside"], "left")
    second = F.when(F.col("a_aside") != F.col("b_aside"), F.col("b_aside_too"))
    common = F.col("met") + F.coalesce("a_aside_too", F.lit(0)) + F.coalesce(second, F.lit(0))
    alike = flat.withColumn("common_buyers", common).where("common_buyers > 1")
    similarity = F.col("common_buyers") / (F.col("a.buyers") + F.col("b.buyers") - F.col("common_buyers"))

    ways = F.explode(F.array(F.struct(F.col("a_item").alias("item_id"), F.col("b_item").alias("other_item_id")),
                             F.struct(F.col("b_item").alias("item_id"), F.col("a_item").alias("other_item_id"))))
    both = alike.select(ways.alias("way"), "common_buyers", similarity.alias("similarity")).select("way.*", "common_buyers", "similarity")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("similarity"), "other_item_id"))
    return both.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "other_item_id", "common_buyers", "similarity")


def install_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per install day and days since: all users who first installed on that day, and those active in the shop then."""
    day = lambda seconds: F.expr(f"CAST(({seconds} - pmod({seconds}, {DAY_S})) div {DAY_S} AS INT)")
    first = load(spark, base_dir, "marketing_events").where("behavior = 'install'").groupBy("user_id").agg(F.min("ts").alias("ts"))
    first = first.select("user_id", day("((ts - pmod(ts, 1000)) div 1000)").alias("installed_on"))
    active = load(spark, base_dir, "user_behavior").select("user_id", day("ts").alias("day")).distinct()
    kept = active.join(first, "user_id").where("day >= installed_on").groupBy("installed_on", (F.col("day") - F.col("installed_on")).alias("days_since"))
    installed = first.groupBy("installed_on").agg(F.count("*").alias("installed"))
    return kept.agg(F.count("*").alias("active")).join(installed, "installed_on").select(
        F.timestamp_seconds(F.col("installed_on").cast("long") * DAY_S).alias("install_day"), "days_since", "installed", "active"
    )
