"""Jobs that run as streaming queries over a table's files and return what they delivered.

Each job reads the table's folder as a stream, runs until the available input
is drained (``availableNow``), writes through a checkpoint below the shared
folder, and returns the delivered output read back.  Running the same job
again on a grown folder with the same checkpoint would deliver only the new
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.records import reading_csv, reading_json
from eventide.plans.sensors import HOT_SENSOR
from eventide.session import ensure_utc, fresh_path
from eventide.sources.tables import stream_table
from eventide.streaming import jobs
from eventide.streaming.replay import drain


def line_stream_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines read as a stream from the start, each delivered once."""
    ensure_utc(spark)
    lines = stream_table(spark, base_dir, "text_lines").select("seq", "value")
    return drain(lines)


def streaming_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor per 5-minute event-time window, emitted as windows close (3-minute watermark).

    Rows behind the watermark of their micro-batch are dropped, as on a live
    stream; at the end of input the still-open windows are not emitted.
    """
    ensure_utc(spark)
    counts = jobs.window_counts(stream_table(spark, base_dir, "sensor_readings"), "id", "ts", "5 minutes", "3 minutes")
    return drain(counts)


def streaming_late_tagging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings tagged on time / late accepted / too late by a streaming query, exactly as in batch."""
    ensure_utc(spark)
    out, ckpt = fresh_path(spark, "late-out"), fresh_path(spark, "late-ckpt")
    jobs.run_available(jobs.tag_late_rows(spark, stream_table(spark, base_dir, "sensor_readings"), out, ckpt))
    return spark.read.parquet(f"{out}/tagged").select("seq", "id", "window_start", F.col("status"))


def json_topic_group_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level sum per sensor, kept up to date from a stream of JSON messages; the final sums."""
    ensure_utc(spark)
    sums = jobs.topic_level_sums(stream_table(spark, base_dir, "sensor_readings").select(reading_json().alias("value")))
    out = fresh_path(spark, "sums-out")
    jobs.run_available(jobs.keep_updates(sums, out, fresh_path(spark, "sums-ckpt")))
    return jobs.latest_updates(spark, out, sums.schema, ["id"])


def sensor_topic_filtered_copy(spark: SparkSession, base_dir: str, sensor: str = HOT_SENSOR) -> DataFrame:
    """One sensor's CSV messages copied from one topic to another; what the other topic then holds."""
    ensure_utc(spark)
    return drain(jobs.topic_copy(stream_table(spark, base_dir, "sensor_readings").select(reading_csv().alias("value")), sensor))
