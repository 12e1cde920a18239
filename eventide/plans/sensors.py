"""Jobs over the water-level sensor stream.

Keyed running jobs follow arrival order (``seq``); windowed jobs follow event
time (``ts``, epoch ms).  Levels (``vc``) may be null: running and pattern
jobs skip such rows, counting jobs keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.records import parse_reading_lines, reading_json
from eventide.functions.time import epoch_ms_timestamp, epoch_ms_to_second, timestamp_to_us
from eventide.operators import lateness, running as run
from eventide.operators.joins import latest_before
from eventide.operators.scan import Agg, plan_buckets, prefix_aggregate
from eventide.operators.stateful import first_per_value, jump_alerts, rising_alarms, timer_markers, top_n_per_key
from eventide.operators.windows import (
    count_sliding,
    count_tumbling,
    dynamic_gap_sessions as merge_spans,
    sessions,
    sliding,
    tumbling,
    window_process,
)
from eventide.plans.common import load, readings_with_level

HOT_SENSOR = "ws_alder_000001"
MIN5, MIN3, MIN2 = 300_000, 180_000, 120_000


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "sensor_readings")


# ------------------------------------------------------------ projections, routing


def side_output_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag each reading 'side' (level above 5) or 'main' (5 or less, or no level)."""
    r = _readings(spark, base_dir)
    tag = F.when(F.col("vc") > 5, F.lit("side")).otherwise(F.lit("main"))
    return r.select("seq", "id", "vc", tag.alias("output"))


def split_outputs(tagged: DataFrame, column: str = "output") -> dict[str, DataFrame]:
    """One DataFrame per output tag, to be written separately."""
    return {t: tagged.where(F.col(column) == t).drop(column) for t in ("main", "side")}


def sql_view_sensor_filter(spark: SparkSession, base_dir: str, sensor: str = HOT_SENSOR) -> DataFrame:
    """Name the readings as a temporary view and select one sensor with SQL."""
    _readings(spark, base_dir).createOrReplaceTempView("sensor_readings")
    return spark.sql("SELECT seq, id, ts, vc, arrival_time FROM sensor_readings WHERE id = :sensor", args={"sensor": sensor})


def event_time_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with event time ``t`` (ts cut to the whole second) and a 5-second watermark."""
    r = _readings(spark, base_dir).select("seq", "id", "ts", "vc", epoch_ms_to_second("ts").alias("t"))
    return r.withWatermark("t", "5 seconds")


def arrival_time_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with a processing-time column taken from the wall clock."""
    return _readings(spark, base_dir).select("seq", "id", "ts", "vc", F.current_timestamp().alias("pt"))


def merged_sensor_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings and valid parsed raw lines as one input of the same type, duplicates kept."""
    typed = _readings(spark, base_dir).select(F.lit("readings").alias("source"), "seq", "id", "ts", "vc")
    lines = parse_reading_lines(load(spark, base_dir, "sensor_lines"), "line", keep=["seq"])
    parsed = lines.where("valid").select(F.lit("lines").alias("source"), "seq", "id", "ts", "vc")
    return typed.unionByName(parsed)


def parse_sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line with ``valid`` and its typed fields (null when invalid)."""
    parsed = parse_reading_lines(load(spark, base_dir, "sensor_lines"), "line", keep=["seq"])
    return parsed.select("seq", "valid", "id", "ts", "vc")


def invalid_sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine output: invalid lines with their seq."""
    parsed = parse_reading_lines(load(spark, base_dir, "sensor_lines"), "line", keep=["seq"])
    return parsed.where(~F.col("valid")).select("seq", "line")


# ------------------------------------------------------------ running (arrival order)


def running_max_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest level so far per sensor; ts stays that of the sensor's first reading."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "ts", "vc")
    return run.running_max_keep_first(r, "id", "seq", "vc", ["ts"]).select("seq", "id", "ts", "vc")


def running_max_row_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row with the highest level so far; the earlier row wins ties."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "ts", "vc")
    return run.running_max_row(r, "id", "seq", "vc", ["ts", "vc"], ties="first")


def running_max_row_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row with the highest level so far; the later row wins ties."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "ts", "vc")
    return run.running_max_row(r, "id", "seq", "vc", ["ts", "vc"], ties="last")


def running_reduce_first_ts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold keeping the first reading time and summing levels (64-bit)."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "ts", "vc")
    return run.running_fold_first_sum(r, "id", "seq", "ts", "vc", "vc_sum")


def running_level_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running 64-bit level sum per sensor."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "vc")
    return run.running_sum_avg(r, "id", "seq", "vc").select("seq", "id", F.col("_sum").alias("vc_sum"))


def running_level_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean level per sensor, as a double."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "vc")
    return run.running_sum_avg(r, "id", "seq", "vc").select("seq", "id", F.col("_avg").alias("vc_avg"))


def level_sum_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final level sum per sensor (null when every level is null)."""
    r = _readings(spark, base_dir)
    return r.groupBy("id").agg(F.sum(F.col("vc").cast("long")).alias("vc_sum"))


def level_sum_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum as retract/add pairs."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "vc")
    return run.retract_changelog(r, "id", "seq", "vc", "vc_sum")


def running_top3_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, the sensor's three highest levels so far."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "vc")
    return run.running_top_n(r, "id", "seq", "vc", 3, out="top3").select("seq", "id", "top3")


def level_jump_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose level moved by more than 10 from the sensor's previous reading."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "vc")
    return jump_alerts(r, "id", "seq", "vc", 10)


def distinct_levels_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """First reading of each distinct level per sensor."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "ts", "vc")
    return first_per_value(r, ["id", "vc"], "seq", ["ts"])


def top2_levels_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's two highest levels with ranks 1 and 2."""
    return top_n_per_key(readings_with_level(spark, base_dir), "id", "vc", 2)


def control_switch_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch per reading from the latest control value that arrived before it."""
    readings = _readings(spark, base_dir).select("seq", "id")
    control = load(spark, base_dir, "switch_control").select("seq", "value")
    routed = latest_before(readings, control, "seq", "value", "ctl")
    branch = F.when(F.col("ctl") == "1", 1).when(F.col("ctl") == "2", 2).otherwise(3)
    return routed.select("seq", "id", branch.cast("int").alias("branch"))


def rising_level_alarm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms for rises not cancelled by an equal-or-lower reading within 5 s of arrival."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "vc", "arrival_time")
    return rising_alarms(r, "id", "seq", "arrival_time", "vc", 5.0)


# ------------------------------------------------------------ over windows (event time)


def _level_sums_by_time(r: DataFrame, back_ms: int | None) -> DataFrame:
    """Per reading: sum of the sensor's levels with ts <= this ts (and, with
    ``back_ms``, minus those with ts < ts - back_ms).

    Per-time totals and the readings' bounds are merged in time order and one
    running sum is taken over the merge: equal times share a result, and no
    frame ever spans more than the prefix scan's buckets.
    """
    totals = r.groupBy("id", "ts").agg(F.sum(F.col("vc").cast("long")).alias("_v")).select(
        "id", F.col("ts").alias("_t"), F.lit(1).alias("_tag"), F.lit(None).cast("long").alias("_q"), "_v"
    )
    hi = r.select("id", F.col("ts").alias("_t"), F.lit(2).alias("_tag"), F.col("seq").alias("_q"), F.lit(None).cast("long").alias("_v"))
    parts = [totals, hi]
    if back_ms is not None:
        lo = r.select(
            "id", (F.col("ts") - F.lit(back_ms)).alias("_t"), F.lit(0).alias("_tag"), F.col("seq").alias("_q"),
            F.lit(None).cast("long").alias("_v"),
        )
        parts.append(lo)
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    b = plan_buckets(merged, "_t")
    scanned = prefix_aggregate(merged, ["id"], ["_t", "_tag", "_q"], [Agg("_s", "sum", F.col("_v"))], b)
    high = scanned.where(F.col("_tag") == 2).select(F.col("_q").alias("seq"), F.coalesce("_s", F.lit(0)).alias("_hi"))
    if back_ms is None:
        return r.join(high, "seq").select("seq", "id", "ts", F.col("_hi").alias("vc_sum"))
    low = scanned.where(F.col("_tag") == 0).select(F.col("_q").alias("seq"), F.coalesce("_s", F.lit(0)).alias("_lo"))
    return r.join(high, "seq").join(low, "seq").select("seq", "id", "ts", (F.col("_hi") - F.col("_lo")).alias("vc_sum"))


def over_unbounded_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the sensor's levels up to this reading's event time; equal times share it."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "ts", "vc")
    return _level_sums_by_time(r, None)


def over_time_range_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the sensor's levels with event time in [ts - 2 min, ts]."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "ts", "vc")
    return _level_sums_by_time(r, MIN2)


def over_rows_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of this level and the two before it in (ts, seq) order."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "ts", "vc")
    numbered = run.running(r, ["id"], ["ts", "seq"], [Agg("_n", "count", F.lit(1)), Agg("_s", "sum", F.col("vc").cast("long"))])
    back = numbered.select(F.col("id").alias("_id"), (F.col("_n") + 3).alias("_m"), F.col("_s").alias("_s0"))
    j = numbered.join(back, (F.col("id") == F.col("_id")) & (F.col("_n") == F.col("_m")), "left")
    return j.select("seq", "id", "ts", (F.col("_s") - F.coalesce("_s0", F.lit(0))).alias("vc_sum"))


# ------------------------------------------------------------ grouping windows


def tumble_event_time_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor per 5-minute event-time window."""
    return tumbling(_readings(spark, base_dir), ["id"], "ts", MIN5, {"cnt": F.count(F.lit(1))})


def slide_event_time_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor over 6-minute windows every 3 minutes."""
    return sliding(_readings(spark, base_dir), ["id"], "ts", 360_000, MIN3, {"cnt": F.count(F.lit(1))})


def session_event_time_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor session (gap 3 minutes, exact gap merges)."""
    out = sessions(_readings(spark, base_dir), ["id"], "ts", MIN3, {"cnt": F.count(F.lit(1))}, tiebreak=["seq"])
    return out.select("id", epoch_ms_timestamp("session_start").alias("session_start"),
                      epoch_ms_timestamp("session_end").alias("session_end"), "cnt")


def window_sums_with_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level sums per sensor in 3-minute tumbling windows, as SQL over a view with event time."""
    r = _readings(spark, base_dir).select("id", "ts", "vc", epoch_ms_timestamp("ts").alias("t"))
    r.withWatermark("t", "0 seconds").createOrReplaceTempView("sensor_events")
    return spark.sql(
        "SELECT id, window.start AS window_start, window.end AS window_end, "
        "CAST(sum(vc) AS BIGINT) AS vc_sum FROM sensor_events GROUP BY id, window(t, '3 minutes')"
    )


def hop_window_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level sums per sensor in 3-minute windows every 2 minutes."""
    return sliding(_readings(spark, base_dir), ["id"], "ts", MIN3, MIN2, {"vc_sum": F.sum(F.col("vc").cast("long"))})


def session_window_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level sums per sensor session with a 2-minute gap."""
    out = sessions(_readings(spark, base_dir), ["id"], "ts", MIN2, {"vc_sum": F.sum(F.col("vc").cast("long"))}, tiebreak=["seq"])
    return out.select("id", epoch_ms_timestamp("session_start").alias("session_start"),
                      epoch_ms_timestamp("session_end").alias("session_end"), "vc_sum")


def dynamic_gap_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival-time sessions where each reading stays open for its level in seconds."""
    r = _readings(spark, base_dir).where(F.col("vc") > 0)
    spans = r.select(
        "id", "seq", timestamp_to_us("arrival_time").alias("_s"),
        (timestamp_to_us("arrival_time") + F.col("vc").cast("long") * 1_000_000).alias("_e"),
    )
    out = merge_spans(spans, ["id"], "_s", "_e", {"cnt": F.count(F.lit(1))}, tiebreak=["seq"])
    return out.select("id", F.timestamp_micros("session_start").alias("session_start"),
                      F.timestamp_micros("session_end").alias("session_end"), "cnt")


def count_window_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level sums over each full group of three readings per sensor."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "ts", "vc")
    return count_tumbling(r, "id", "seq", 3, "vc", ["ts"]).select("id", "first_seq", "ts", F.col("_sum").alias("vc_sum"))


def pair_count_window_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level sums over each full pair of readings per sensor."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "vc")
    return count_tumbling(r, "id", "seq", 2, "vc", []).select("id", "first_seq", F.col("_sum").alias("vc_sum"))


def count_slide_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """At every second reading, the level sum of the last five readings or fewer."""
    r = readings_with_level(spark, base_dir).select("seq", "id", "vc")
    return count_sliding(r, "id", "seq", 5, 2, "vc").select("id", "end_seq", "rows", F.col("_sum").alias("vc_sum"))


def window_row_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """A function over all rows of each 5-minute window per sensor, given key and bounds.

    The example function reports the row count and the levels in (ts, seq)
    order, null levels kept.
    """
    r = _readings(spark, base_dir).select("id", "seq", "ts", "vc")

    def summary(rows, start, end):
        return {"cnt": F.size(rows).cast("long"), "levels": F.transform(rows, lambda x: x["vc"])}

    return window_process(r, ["id"], "ts", MIN5, ["ts", "seq", "vc"], summary)


# ------------------------------------------------------------ watermarks and late data


def per_row_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watermark after each reading when it advances on every row (delay 3 s)."""
    r = _readings(spark, base_dir).select("seq", "ts")
    return lateness.per_row_watermark(r, "seq", "ts", 3000).select("seq", "watermark")


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return lateness.classify_lateness(r, "seq", "ts", MIN5, MIN3, MIN2)


def late_row_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading as on time, late but accepted, or too late (5-min windows, 3-min delay, 2-min lateness)."""
    c = _classified(spark, base_dir)
    return c.select("seq", "id", epoch_ms_timestamp("_ws").alias("window_start"), "status")


def late_window_counts_with_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window counts of on-time and accepted readings; too-late rows excluded."""
    return lateness.window_counts(_classified(spark, base_dir), ["id"], MIN5)


def too_late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The side output: readings too late even with the allowed lateness."""
    c = _classified(spark, base_dir).where(F.col("status") == lateness.TOO_LATE)
    return c.select("seq", "id", "ts", "vc", epoch_ms_timestamp("_ws").alias("window_start"))


def late_window_firings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every firing of every window: at the watermark, then once per accepted late row."""
    return lateness.window_firings(_classified(spark, base_dir), ["id"], "seq", MIN5, MIN3)


# ------------------------------------------------------------ timers


def event_time_timer_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings passed through plus one timer marker per (sensor, ts + 5 s)."""
    r = _readings(spark, base_dir)
    return timer_markers(r, "id", "seq", "ts", 5000, "fire_ts")


def processing_time_timer_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings passed through plus one timer marker per (sensor, arrival + 5 s)."""
    r = _readings(spark, base_dir)
    return timer_markers(r, "id", "seq", "arrival_time", "5 seconds", "fire_time")


# ------------------------------------------------------------ messages


def sensor_json_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One compact JSON message per reading, no key."""
    return _readings(spark, base_dir).select("seq", reading_json().alias("value"))


def latest_reading_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key-value contents: per sensor the JSON of its last-arrived reading."""
    from eventide.sinks.writers import latest_per_key

    r = _readings(spark, base_dir).select("id", "seq", reading_json().alias("_json"))
    return latest_per_key(r, "id", "seq", "_json")


def sensor_search_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search documents: id = seq as text, source = the reading's JSON."""
    r = _readings(spark, base_dir)
    return r.select(F.col("seq").cast("string").alias("doc_id"), reading_json().alias("source"))
