"""Keyed stream jobs equal their batch forms across a stop and restart."""

import os

import pyarrow as pa
import pytest

from eventide.plans import payments, sensors
from eventide.streaming import follow, jobs, keyed
from eventide.streaming.replay import delivering
from test_streaming import chunk, feed, run_twice

JOBS = {
    "level_jump_alert": (keyed.jump_alerts, keyed.JUMP_OUT),
    "running_level_avg": (keyed.running_mean, keyed.MEAN_OUT),
    "running_top3_levels": (keyed.running_top, keyed.TOP_OUT),
    "distinct_levels_per_sensor": (keyed.first_of_each_level, keyed.DISTINCT_OUT),
}


def same_rows(got, want):
    rows = lambda df: sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.select(*got.columns).collect())
    assert rows(got) == rows(want)


@pytest.mark.parametrize("name", JOBS)
def test_sensor_jobs_resume(spark, data_root, tmp_path, name):
    step, output = JOBS[name]
    source, out, ckpt = (str(tmp_path / x) for x in ("in", "out", "ckpt"))

    def start():
        rows = jobs.file_stream(spark, source, "sensor_readings").where("vc IS NOT NULL").select("seq", "id", "ts", "vc")
        return keyed.process_keyed(rows, ["id"], "seq", step, output, out, ckpt)

    run_twice(chunk(spark, data_root, "sensor_readings", 4), source, start)
    same_rows(keyed.delivered(spark, out, output), getattr(sensors, name)(spark, os.path.join(data_root, "sf0.001")))


def test_a_hot_key_comes_in_chunks(spark, tmp_path):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        spark.range(95).selectExpr("id AS seq", "'a' AS id", "id AS ts", "CAST(1 AS INT) AS vc").write.parquet(str(tmp_path / "in"))
        rows = spark.readStream.schema("seq long, id string, ts long, vc int").parquet(str(tmp_path / "in"))
        size = lambda state, rows: ((state or 0) + len(rows), rows.assign(n=len(rows), total=(state or 0) + len(rows)).tail(1))
        out = str(tmp_path / "out")
        jobs.run_available(keyed.process_keyed(rows, ["id"], "seq", size, "n long, total long", out, str(tmp_path / "c")))
        found = keyed.delivered(spark, out, "n long, total long").collect()
        assert max(r.n for r in found) <= 10 and max(r.total for r in found) == 95
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_payments_pair_one_to_one_whichever_comes_first(spark, data_root, tmp_path):
    orders, receipts = chunk(spark, data_root, "order_log", 2), chunk(spark, data_root, "receipt_log", 2)
    out, ckpt, a, b = (str(tmp_path / x) for x in ("out", "ckpt", "orders", "receipts"))
    for turn in range(2):
        feed(orders[turn : turn + 1], a)
        feed(receipts[turn : turn + 1], b)
        both = keyed.tagged_payments(jobs.file_stream(spark, a, "order_log"), jobs.file_stream(spark, b, "receipt_log"))
        jobs.run_available(delivering(follow.payment_pairs(both), out, ckpt))
    same_rows(spark.read.parquet(out), payments.order_receipt_reconcile(spark, os.path.join(data_root, "sf0.001")))


def test_many_keys_share_few_states(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / x) for x in ("in", "out", "ckpt"))
    spark.range(6000).selectExpr("id AS seq", "CAST(id AS STRING) AS tx_id", "true AS is_pay", "id AS event_time", "'1' AS detail").write.parquet(source)
    stream = spark.readStream.schema("seq long, tx_id string, is_pay boolean, event_time long, detail string").parquet(source)
    jobs.run_available(delivering(follow.payment_pairs(stream), out, ckpt))
    kept = spark.read.format("statestore").option("path", ckpt).option("stateVarName", "kept").load()
    assert 0 < kept.count() <= follow.SHARES


def test_rows_of_a_share_travel_together():
    rows = pa.table({"__share": [i % 3 for i in range(900)], "id": [None if i % 2 else str(i) for i in range(900)], "vc": range(900)})
    held = list(follow.packed(iter(rows.to_batches(max_chunksize=50))))
    assert sum(len(b) for b in held) == 3 * -(-18 // follow.PACKED_BATCHES)
    back = pa.Table.from_batches(follow.unpacked(iter(held))).sort_by("vc")
    assert back.to_pydict() == rows.drop_columns("__share").to_pydict()
    assert not list(follow.packed(iter(rows.slice(0, 0).to_batches())))


def test_a_step_gets_and_gives_values_of_any_type(spark, tmp_path):
    source, output = str(tmp_path / "in"), "k string, n bigint, at timestamp, level double, names array<string>"
    rows = spark.range(6).selectExpr(
        "IF(id % 2 = 0, NULL, 'a') AS k", "id AS n", "IF(id = 3, NULL, timestamp_seconds(id)) AS at", "id / 4 AS level", "IF(id = 4, NULL, array('x', NULL)) AS names")
    rows.write.parquet(source)
    same = lambda key, state, rows, now: (None, [(*key, *r) for r in rows], None)
    stream = follow.follow_keys(spark.readStream.schema(output).parquet(source), ["k"], ["n", "at", "level", "names"], same, output)
    jobs.run_available(delivering(stream, str(tmp_path / "out"), str(tmp_path / "ckpt")))
    assert sorted(spark.read.parquet(str(tmp_path / "out")).collect(), key=lambda r: r.n) == rows.orderBy("n").collect()
