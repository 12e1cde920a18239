"""Jobs whose results SQL can't state exactly: estimates, the clock, task context, greedy loops, clock timers."""

import datetime as dt
import os
import time

from eventide.functions.table_aggregates import Highest, aggregate_table
from eventide.plans import sensor_patterns, sensors, shop
from eventide.streaming import follow, jobs


def test_estimated_visitors_are_close(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    exact = spark.sql(f"""SELECT CAST(ts div 86400 * 86400 AS TIMESTAMP) AS day_start, count(DISTINCT user_id) AS n
                          FROM parquet.`{base}/user_behavior.parquet` WHERE behavior = 'pv' GROUP BY 1""")
    both = shop.approx_daily_unique_visitors(spark, base).join(exact, "day_start", "full").collect()
    assert len(both) > 20 and all(abs(r.visitors - r.n) <= 0.05 * r.n for r in both)


def test_arrival_column_is_the_clock(spark, data_root):
    before = dt.datetime.now()
    rows = sensors.arrival_time_column(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and all(before <= r.pt.replace(tzinfo=None) <= dt.datetime.now() for r in rows)


def test_greedy_loops_keep_rows_that_fit_both(spark, monkeypatch):
    levels = [70, 62, 64, 58, 30, 80, 90, 61]  # high from 60, markers from 55 to 65
    rows = spark.createDataFrame([("a", i, i, v) for i, v in enumerate(levels)], "id string, seq long, ts long, vc int")
    monkeypatch.setattr(sensor_patterns, "readings_with_level", lambda *_: rows)
    found = lambda greedy: {tuple(r)[1:] for r in sensor_patterns.pattern_greedy(spark, "", greedy).collect()}
    greedy = {(0, 2, 3, 3), (1, 2, 2, 3), (2, 6, 3, 7)}
    assert found(True) == greedy
    assert found(False) == greedy | {(0, 1, 2, 2), (5, 6, 2, 7)}


def test_user_aggregates_merge_across_tasks(spark):
    rows = [(k, v) for k in ("a", None) for v in (3, None, 9, 9, 1, 4)] + [("b", None)]
    df = spark.createDataFrame(rows, "id string, vc int").repartition(5)
    found = sorted(map(str, aggregate_table(df, ["id"], ["vc"], Highest(3), "rank int, vc int").toDF("k", "r", "v").collect()))
    assert found == sorted(f"Row(k={k!r}, r={r}, v={v})" for k in ("a", None) for r, v in ((1, 9), (2, 9), (3, 4)))


def test_clock_timers_with_a_controlled_clock():
    step = follow.markers(5000)
    state, out, wake = step(("a",), None, [(1, 1000), (2, 1000), (3, 2500)], 2600)
    assert [r[0] for r in out] == ["row"] * 3 and wake == 6000
    state, out, wake = step(("a",), state, [], 5999)
    assert out == [] and wake == 6000
    state, out, wake = step(("a",), state, [], 6000)
    assert out == [("timer", "a", None, 6000)] and wake == 7500
    assert step(("a",), state, [], 8000) == (None, [("timer", "a", None, 7500)], None)


def test_clock_timers_fire_without_new_rows(spark, tmp_path):
    now = int(time.time() * 1000)
    spark.createDataFrame([("a", 1, now), ("b", 2, now)], "id string, seq long, at long").write.parquet(str(tmp_path / "in"))
    rows = spark.readStream.schema("id string, seq long, at long").parquet(str(tmp_path / "in"))
    found = follow.follow_keys(rows, ["id"], ["seq", "at"], follow.markers(3000), "kind string, id string, seq long, at long", clock=True)
    query = found.writeStream.format("memory").queryName("clock_timers").option("checkpointLocation", str(tmp_path / "c")).start()
    try:
        for _ in range(60):
            time.sleep(1)
            if spark.table("clock_timers").count() == 4:
                break
    finally:
        query.stop()
    assert {(r.kind, r.id, r.at) for r in spark.table("clock_timers").collect()} == {("row", "a", now), ("row", "b", now), ("timer", "a", now + 3000), ("timer", "b", now + 3000)}
