"""Stored logs put through stream jobs, and what the jobs delivered."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.session import fresh_path
from eventide.streaming.follow import Step, follow_keys, unfinished
from eventide.streaming.jobs import run_available


def drain(df: DataFrame, mode: str = "append") -> DataFrame:
    """What the stream delivers until its input is drained, read back."""
    out = fresh_path(df.sparkSession, "stream-out")
    run_available(delivering(df, out, fresh_path(df.sparkSession, "stream-state"), mode))
    return df.sparkSession.read.schema(df.schema).parquet(out)


def delivering(df: DataFrame, out: str, checkpoint: str, mode: str = "append") -> StreamingQuery:
    """The running query that writes what is available to a folder of Parquet files."""
    return df.writeStream.format("parquet").outputMode(mode).option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def replay(log: DataFrame, order: str, start: Callable[[DataFrame], StreamingQuery], parts: int = 2) -> None:
    """Put a log through a stream job as it once arrived: ``parts`` stretches of ``order``, one after another.

    The job is started for each stretch, works it off and stops, so it also
    resumes from its checkpoint each time.  ``start`` gets the stream and
    returns the running query.  A stretch is written by as many tasks as read it.
    """
    spark, path = log.sparkSession, fresh_path(log.sparkSession, "replay")
    cuts = log.agg(F.percentile_approx(order, [i / parts for i in range(1, parts)])).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    for low, high in zip(edges, edges[1:]):
        part = log if low is None else log.where(F.col(order) > low)
        part = part if high is None else part.where(F.col(order) <= high)
        part.write.mode("append").parquet(path)
        run_available(start(spark.readStream.schema(log.schema).parquet(path)))


def replay_keys(log: DataFrame, order: str, keys: list[str], columns: list[str], step: Step, output: str,
                event_time: Column | None = None, delay: str = "0 seconds", to_the_end: bool = True, parts: int = 2) -> DataFrame:
    """What ``follow_keys`` delivers for a stored log; with ``to_the_end`` also what its states still lead to."""
    spark, out, checkpoint = log.sparkSession, fresh_path(log.sparkSession, "followed"), fresh_path(log.sparkSession, "follow-state")

    def start(stream: DataFrame) -> StreamingQuery:
        return delivering(follow_keys(stream, keys, columns, step, output, event_time, delay), out, checkpoint)

    replay(log, order, start, parts)
    given = spark.read.schema(output).parquet(out)
    return given.unionByName(unfinished(spark, checkpoint, step, output)) if to_the_end else given
