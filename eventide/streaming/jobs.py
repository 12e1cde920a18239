"""Structured Streaming forms of the jobs.

Built-in streaming operators are used where their semantics match (counts in
``update`` mode, event-time windows with a watermark in ``append`` mode,
append-only filters).  Logic per key is in ``follow`` and ``keyed``, running
values are in ``carry``.  The global late-data rule,
whose state is one number over all keys, runs the batch operator on each
micro-batch in ``foreachBatch`` and keeps that number in a small table next
to the checkpoint, so a restart resumes exactly.

Every query writes through a checkpoint location, so a stop and restart
neither loses nor repeats output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from eventide.functions.records import from_reading_csv, from_reading_json, reading_csv
from eventide.functions.time import epoch_ms_timestamp
from eventide.operators import lateness
from eventide.sources.tables import SCHEMAS

# ---------------------------------------------------------------- sources


def file_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A folder of Parquet files of one table, read as an unbounded stream."""
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1, start: str | dt.datetime = "earliest",
                servers: str | None = None, topic: str | None = None) -> DataFrame:
    """Text lines as a stream: from a message topic or from a folder of files.

    ``start`` is ``earliest`` or ``latest``.  A folder has no offsets, so
    ``latest`` leaves out files written before now; to resume such a stream
    later, pass the time of its first start instead.
    """
    if servers:
        return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic).option("startingOffsets", start).load()
                .select(F.col("value").cast("string").alias("value")))
    lines = file_stream(spark, folder, "text_lines", max_files_per_trigger)
    if start == "earliest":
        return lines
    since = dt.datetime.now(dt.timezone.utc) if start == "latest" else start
    return lines.where(F.col("_metadata.file_modification_time") > F.lit(since))


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an ``availableNow`` query has drained its input.

    There is no time limit unless the caller sets one; if it runs out, the
    query is stopped and ``TimeoutError`` raised, since its output is incomplete.
    """
    done = query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination() or True
    if not done:
        query.stop()
        raise TimeoutError(f"the stream was not drained within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- built-in operators


def keyed_counts(stream: DataFrame, keys: list[str], name: str = "cnt") -> DataFrame:
    """Counts per key, emitted in ``update`` mode as they change."""
    return stream.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def page_view_counts(stream: DataFrame) -> DataFrame:
    """Running page-view count of a shop click stream (``update`` or ``complete`` mode)."""
    return stream.where(F.col("behavior") == "pv").agg(F.count(F.lit(1)).alias("page_views"))


def unique_visitors(stream: DataFrame) -> DataFrame:
    """Distinct page-viewing users: de-duplicated in state, then counted."""
    users = stream.where(F.col("behavior") == "pv").select("user_id").dropDuplicates(["user_id"])
    return users.agg(F.count(F.lit(1)).alias("unique_visitors"))


def window_counts(stream: DataFrame, key: str, ts_ms: str, size: str, watermark: str) -> DataFrame:
    """Rows per key per event-time window; each window is emitted once it closes (``append``)."""
    t = stream.withColumn("_t", epoch_ms_timestamp(ts_ms)).withWatermark("_t", watermark)
    return t.groupBy(key, F.window("_t", size).alias("w")).agg(F.count(F.lit(1)).alias("cnt")).select(
        key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"
    )


def filtered_copy(stream: DataFrame, column: str, value: str) -> DataFrame:
    """Append-only selection of one key's rows."""
    return stream.where(F.col(column) == F.lit(value))


def topic_level_sums(messages: DataFrame) -> DataFrame:
    """Level sum per sensor from JSON messages, for ``update`` mode; null while no message has a level."""
    parsed = messages.select(from_reading_json("value").alias("r")).select("r.*")
    return parsed.groupBy("id").agg(F.sum(F.col("vc").cast("long")).alias("vc_sum"))


def topic_copy(messages: DataFrame, sensor: str) -> DataFrame:
    """One sensor's CSV messages as messages for another topic."""
    parsed = messages.select(from_reading_csv("value").alias("r")).select("r.*")
    return parsed.where(F.col("id") == F.lit(sensor)).select(reading_csv().alias("value"))


def keep_updates(updates: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Write what an aggregation changes, a folder per micro-batch; a replayed batch replaces its own."""

    def save(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = updates.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def latest_updates(spark: SparkSession, out_dir: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The last value of each key among the updates that ``keep_updates`` wrote."""
    rows = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(out_dir)
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*schema.names), "batch").alias("last"))
    return last.select("last.*")


# ---------------------------------------------------------------- late-data tagging


def _highest_before(spark: SparkSession, state_dir: str, batch_id: int) -> int | None:
    """The highest event time of all earlier micro-batches, as the last one left it."""
    try:
        row = spark.read.schema("max_ts bigint").parquet(f"{state_dir}/batch={batch_id - 1}").first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # nothing was kept before the first batch
            raise
        return None
    return row and row[0]


def tag_late_rows(spark: SparkSession, readings: DataFrame, out_dir: str, checkpoint: str,
                  size_ms: int = 300_000, delay_ms: int = 180_000, lateness_ms: int = 120_000,
                  trigger_available_now: bool = True) -> StreamingQuery:
    """Tag each reading on time / late accepted / too late exactly as in batch.

    Each micro-batch is classified with the batch operator, seeded with the
    highest event time of all earlier micro-batches.  That number lives in
    ``<checkpoint>/max_ts/batch=<id>``; a replayed batch id overwrites its own
    output and state, so a restart after a failure yields the same result.
    Outputs: ``<out_dir>/tagged`` (all rows with status) and
    ``<out_dir>/too_late`` (the side output); window counts are read from the
    tagged rows.
    """
    state_dir = f"{checkpoint}/max_ts"

    def process(batch: DataFrame, batch_id: int) -> None:
        prior = _highest_before(spark, state_dir, batch_id)
        rows = batch.select("seq", "id", "ts", "vc")
        tagged = lateness.classify_lateness(rows, "seq", "ts", size_ms, delay_ms, lateness_ms, seen_before=prior)
        out = tagged.select("seq", "id", "ts", "vc", epoch_ms_timestamp("_ws").alias("window_start"), "status")
        out = out.withColumn("batch", F.lit(batch_id)).persist()
        try:
            out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
                f"{out_dir}/tagged"
            )
            out.where(F.col("status") == lateness.TOO_LATE).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch").parquet(f"{out_dir}/too_late")
            hi = batch.agg(F.max("ts")).first()[0]
            best = max(v for v in (hi, prior) if v is not None) if (hi is not None or prior is not None) else None
            if best is not None:
                spark.createDataFrame([(batch_id, int(best))], "batch bigint, max_ts bigint").write.mode(
                    "overwrite"
                ).option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(state_dir)
        finally:
            out.unpersist()

    writer = readings.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()
