import random

from eventide.operators.spacing import spaced_out
from eventide.plans import customers


def test_equals_a_walk_through_each_key(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(-50, 300), i) for i in range(400)]
    df = spark.createDataFrame(rows, "id string, at long, seq long").repartition(7)
    got = spaced_out(df, ["id"], "at", 10).where("taken").select("id", "at").collect()
    want, free = [], {}
    for key, at in sorted({r[:2] for r in rows}, key=lambda r: r[1]):
        if at >= free.get(key, at):
            want.append((key, at))
            free[key] = at + 10
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_clicks_are_billed_or_set_aside(spark, data_root):
    base = f"{data_root}/sf0.001"
    total = customers.billable_ad_clicks(spark, base).selectExpr("sum(clicks) AS clicks", "sum(billed) AS billed").first()
    aside = customers.unbilled_ad_clicks(spark, base).selectExpr("sum(clicks)").first()[0]
    assert total.clicks == spark.read.parquet(f"{base}/ad_click_log.parquet").count() == total.billed + aside
