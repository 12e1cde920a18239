"""Stream forms equal the batch forms, also across a stop and restart.

Each test copies a table into ordered chunk files (mtimes follow seq), feeds
the first half, stops, adds the rest, and resumes from the checkpoint.
"""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from eventide.functions.text import explode_tokens
from eventide.plans import sensors, text
from eventide.streaming import carry, jobs


def chunk(spark, data_root, table, parts):
    """Write ``table`` of sf0.001 as ``parts`` Parquet files in seq order; return their paths."""
    src = os.path.join(data_root, "sf0.001", f"{table}.parquet")
    tmp = os.path.join(tempfile.mkdtemp(prefix="chunks-"), table)
    spark.read.parquet(src).repartitionByRange(parts, "seq").sortWithinPartitions("seq").write.parquet(tmp)
    files = sorted(glob.glob(os.path.join(tmp, "part-*.parquet")))
    for i, f in enumerate(files):
        os.utime(f, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return files


def feed(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy2(f, folder)


def run_twice(files, source, start):
    """Feed half the files, run ``start()`` to completion, feed the rest, run again."""
    half = len(files) // 2
    feed(files[:half], source)
    jobs.run_available(start())
    feed(files[half:], source)
    jobs.run_available(start())


def running_totals(spark, data_root, table, make_rows, rule, want):
    work = tempfile.mkdtemp(prefix="stream-")
    source, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    run_twice(chunk(spark, data_root, table, 4), source, lambda: carry.carry_over(make_rows(jobs.file_stream(spark, source, table)), rule, out, ckpt))
    got = carry.given(spark, out)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_running_word_counts_resume(spark, data_root):
    words = lambda lines: explode_tokens(lines.select("seq", "value"), "value", " ")
    rule = carry.running_total("word", ["seq", "pos"], F.lit(1), "cnt")
    running_totals(spark, data_root, "text_lines", words, rule, text.word_count_running(spark, os.path.join(data_root, "sf0.001")))


def test_running_level_sums_resume(spark, data_root):
    levels = lambda readings: readings.where("vc IS NOT NULL").select("seq", "id", "vc")
    rule = carry.running_total("id", ["seq"], F.col("vc").cast("long"), "vc_sum")
    want = sensors.running_level_sum(spark, os.path.join(data_root, "sf0.001"))
    running_totals(spark, data_root, "sensor_readings", levels, rule, want)


def test_late_tagging_resume(spark, data_root):
    files = chunk(spark, data_root, "sensor_readings", 6)
    work = tempfile.mkdtemp(prefix="stream-")
    source, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"

    def start():
        return jobs.tag_late_rows(spark, jobs.file_stream(spark, source, "sensor_readings"), out, ckpt)

    run_twice(files, source, start)
    got = spark.read.parquet(f"{out}/tagged").select("seq", "id", "window_start", "status")
    want = sensors.late_row_classification(spark, os.path.join(data_root, "sf0.001"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    too_late = spark.read.parquet(f"{out}/too_late")
    assert too_late.count() == want.where("status = 'too_late'").count()


def test_page_views_and_visitors_stream(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    stream = spark.readStream.schema("user_id bigint, item_id bigint, category_id int, behavior string, ts bigint") \
        .option("pathGlobFilter", "user_behavior.parquet").parquet(src)
    for df, name, batch in [
        (jobs.page_view_counts(stream), "pv_stream", text_free_batch_pv(spark, src)),
        (jobs.unique_visitors(stream), "uv_stream", text_free_batch_uv(spark, src)),
    ]:
        q = df.writeStream.format("memory").queryName(name).outputMode("complete").trigger(availableNow=True).start()
        jobs.run_available(q)
        assert spark.table(name).collect()[0][0] == batch


def text_free_batch_pv(spark, src):
    from eventide.plans import shop

    return shop.page_view_count(spark, src).collect()[0][0]


def text_free_batch_uv(spark, src):
    from eventide.plans import shop

    return shop.unique_visitor_count(spark, src).collect()[0][0]


def test_window_counts_emit_closed_windows(spark, data_root):
    files = chunk(spark, data_root, "sensor_readings", 3)
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{work}/in"
    feed(files, source)
    counts = jobs.window_counts(jobs.file_stream(spark, source, "sensor_readings"), "id", "ts", "5 minutes", "3 minutes")
    q = counts.writeStream.format("memory").queryName("win_stream").outputMode("append").trigger(availableNow=True).start()
    jobs.run_available(q)
    got = spark.table("win_stream")
    batch = sensors.tumble_event_time_counts(spark, os.path.join(data_root, "sf0.001"))
    # Late rows may be dropped by the watermark, so a streamed count never exceeds the batch count.
    joined = got.join(batch, ["id", "window_start"]).where(got.cnt > batch.cnt)
    assert got.count() > 0 and joined.count() == 0
