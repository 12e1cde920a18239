"""Order, payment and login jobs: reconciliation, order timeouts, failed-login bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import epoch_ms_timestamp, window_start_ms
from eventide.operators.joins import pair_by_occurrence
from eventide.operators.patterns import band_pairs
from eventide.operators.running import running
from eventide.operators.scan import Agg
from eventide.plans.common import load

ORDER_LIMIT_S = 900
RECONCILE_BOUND_S = 1800
LOGIN_WINDOW_S = 2
DAY_MS = 86_400_000


def _payments(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = load(spark, base_dir, "order_log")
    has_tx = F.col("tx_id").isNotNull() & (F.col("tx_id") != F.lit(""))
    return orders.where((F.col("event_type") == "pay") & has_tx).select(
        "order_id", "tx_id", F.col("seq").alias("pay_seq"), F.col("event_time").alias("pay_time")
    )


def _receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    receipts = load(spark, base_dir, "receipt_log")
    has_tx = F.col("tx_id").isNotNull() & (F.col("tx_id") != F.lit(""))
    return receipts.where(has_tx).select(
        "tx_id", F.col("seq").alias("receipt_seq"), F.col("event_time").alias("receipt_time"), "pay_channel"
    )


RECONCILED = ["order_id", "tx_id", "pay_seq", "receipt_seq", "pay_time", "receipt_time", "pay_channel"]


def order_receipt_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments matched one-to-one with receipts on transaction id, in arrival order."""
    pairs = pair_by_occurrence(_payments(spark, base_dir), _receipts(spark, base_dir), "tx_id", "pay_seq", "receipt_seq")
    return pairs.select(*RECONCILED)


def order_receipt_reconcile_within(spark: SparkSession, base_dir: str, bound_s: int = RECONCILE_BOUND_S) -> DataFrame:
    """The same pairs, kept only when payment and receipt are at most ``bound_s`` apart."""
    pairs = order_receipt_reconcile(spark, base_dir)
    return pairs.where(F.abs(F.col("receipt_time") - F.col("pay_time")) <= bound_s)


def tagged_order_receipt_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events and receipts as one tagged input, each side with its own mapping."""
    orders = load(spark, base_dir, "order_log").select(
        F.lit("order").alias("source"), "seq", "tx_id", "event_time", F.col("event_type").alias("detail")
    )
    receipts = load(spark, base_dir, "receipt_log").select(
        F.lit("receipt").alias("source"), "seq", "tx_id", "event_time", F.col("pay_channel").alias("detail")
    )
    return orders.unionByName(receipts)


def _order_outcomes(spark: SparkSession, base_dir: str, limit_s: int = ORDER_LIMIT_S) -> DataFrame:
    """Per create: paid when the order's next event is a pay within the limit,
    nothing when the next event is another kind within the limit, otherwise a
    timeout (also when no event follows before the end of input)."""
    log = load(spark, base_dir, "order_log").select("order_id", "seq", "event_type", "event_time")
    following = Window.partitionBy("order_id").orderBy("event_time", "seq")  # an order has a few events
    nxt = log.withColumn("next", F.lead(F.struct("event_time", "seq", "event_type")).over(following))
    creates = nxt.where(F.col("event_type") == "create")
    within = F.col("next").isNotNull() & (F.col("next.event_time") - F.col("event_time") < limit_s)
    status = F.when(within & (F.col("next.event_type") == "pay"), F.lit("paid")).when(~within, F.lit("timeout"))
    return creates.select(
        "order_id",
        F.col("seq").alias("create_seq"),
        F.col("event_time").alias("create_time"),
        status.alias("status"),
        F.when(status == "paid", F.col("next.seq")).alias("pay_seq"),
        F.when(status == "paid", F.col("next.event_time")).alias("pay_time"),
        F.when(status == "timeout", F.col("event_time") + F.lit(limit_s)).alias("timeout_at"),
    ).where(F.col("status").isNotNull())


def order_timeout_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid and timed-out creates (the two outputs are ``status`` values)."""
    return _order_outcomes(spark, base_dir)


def daily_order_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid and timed-out creates per UTC day of creation."""
    o = _order_outcomes(spark, base_dir).select(
        window_start_ms(F.col("create_time") * 1000, DAY_MS).alias("_d"), "status"
    )
    return o.groupBy("_d").agg(
        F.count(F.when(F.col("status") == "paid", 1)).alias("paid"),
        F.count(F.when(F.col("status") == "timeout", 1)).alias("timed_out"),
    ).select(epoch_ms_timestamp("_d").alias("day_start"), "paid", "timed_out")


def login_failure_alerts(spark: SparkSession, base_dir: str, window_s: int = LOGIN_WINDOW_S) -> DataFrame:
    """Stretches of two or more adjacent failed logins of one user spanning under ``window_s``.

    One scan numbers each user's logins and counts successes so far (a run of
    failures shares that count); a time-bucketed self-join then pairs the
    first and last failure of every qualifying stretch.  A user under attack
    is spread over time buckets instead of one task.
    """
    log = load(spark, base_dir, "login_log").select("seq", "user_id", "event_type", "event_time")
    scanned = running(
        log,
        ["user_id"],
        ["event_time", "seq"],
        [Agg("_pos", "count", F.lit(1)), Agg("_run", "count", F.when(F.col("event_type") != "fail", F.lit(1)))],
    )
    fails = scanned.where(F.col("event_type") == "fail").select("user_id", "_run", "seq", "event_time", "_pos")
    pairs = band_pairs(fails, fails, ["user_id", "_run"], "event_time", window_s, after=F.col("r__pos") > F.col("l__pos"))
    return pairs.select(
        F.col("l_user_id").alias("user_id"),
        F.col("l_seq").alias("first_seq"),
        F.col("r_seq").alias("last_seq"),
        F.col("l_event_time").alias("first_time"),
        F.col("r_event_time").alias("last_time"),
        (F.col("r__pos") - F.col("l__pos") + 1).cast("int").alias("fails"),
    )
