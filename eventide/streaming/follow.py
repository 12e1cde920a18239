"""User logic for each key of a stream, with state and wake-up calls kept by Spark.

The logic is one plain function, a *step*:

    step(key, state, rows, now) -> (state, output rows, wake)

It is called with a key's new rows, and without rows once the time it asked to
be woken at has passed.  ``now`` is the watermark, or the clock, in epoch
milliseconds; ``wake`` is the next time to be called at, or None.  Spark keeps
state and wake-up calls in its state store, so a restart resumes exactly.  A
call to the store takes about as long as a hundred rows, so keys are dealt into
``SHARES`` shares whose states are read and written together; a share without
news costs nothing.  Spark hands rows to a stateful operator value by value, so
those of a share travel packed as Arrow data, and so do the results.

A step knows nothing of Spark, so ``unfinished`` can also run it on what a
stream left behind, with time at its end.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

Step = Callable[[tuple, object, list[tuple], float], tuple[object, Iterable[tuple], int | None]]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SHARES = 2048
PACKED_BATCHES = 64  # Arrow batches whose rows are packed at once
OUT_ROWS = 10_000
DAY_MS = 86_400_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _dumped(rows: pa.Table | pa.RecordBatch) -> bytes:
    to = pa.BufferOutputStream()
    with pa.ipc.new_stream(to, rows.schema) as stream:
        stream.write(rows)
    return to.getvalue().to_pybytes()


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with a ``__share`` as few rows (__share, rows), which hold the others as Arrow data."""
    for some in batched(batches, PACKED_BATCHES):
        table = pa.Table.from_batches(some).sort_by("__share").combine_chunks()
        if not len(table):
            continue
        shares, rows = table["__share"].to_numpy(), table.drop_columns("__share")
        edges = [0, *(np.flatnonzero(np.diff(shares)) + 1).tolist(), len(table)]
        held = [_dumped(rows.slice(low, high - low)) for low, high in zip(edges, edges[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(shares[edges[:-1]]), pa.array(held, pa.binary())], ["__share", "rows"])


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that are held as Arrow data."""
    for batch in batches:
        for held in batch.column("rows"):
            yield from pa.ipc.open_stream(held.as_buffer())


def _as_arrow(rows: Iterable[tuple], output: StructType) -> Iterator[pa.RecordBatch]:
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(output)
    for some in batched(rows, OUT_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*some), schema)], schema=schema)


class _Follower(StatefulProcessor):
    """Calls a step for each key of a share with news or a due wake-up call.

    The state store holds, for each share, the state and wake-up time of each of its keys.
    """

    def __init__(self, step: Step, n_keys: int, output: StructType, clock: bool) -> None:
        self.step, self.n_keys, self.output, self.clock = step, n_keys, output, clock

    def init(self, handle) -> None:
        self.handle = handle
        self.kept = handle.getValueState("kept", "states binary, wake bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        news: dict[tuple, list[tuple]] = {}
        for held in rows:
            columns = pa.ipc.open_stream(held.rows).read_all().columns
            for r in zip(*(c.to_pylist() for c in columns)):
                news.setdefault(r[: self.n_keys], []).append(r[self.n_keys :])
        for of_key in news.values():
            of_key.sort(key=lambda r: r[0])
        yield from self._told(self._call(news, timerValues))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._told(self._call({}, timerValues, expiredTimerInfo.getExpiryTimeInMs() + 1))

    def _told(self, out: Iterator[tuple]) -> Iterator[Row]:
        for batch in _as_arrow(out, self.output):
            yield Row(rows=_dumped(batch))

    def _call(self, news: dict[tuple, list[tuple]], times, fired: int | None = None) -> Iterator[tuple]:
        kept = self.kept.get()
        states, wake = (pickle.loads(kept[0]), kept[1]) if kept else ({}, None)
        now = times.getCurrentProcessingTimeInMs() if self.clock else times.getCurrentWatermarkInMs()
        due = [key for key, (_, at) in states.items() if at is not None and at <= now and key not in news]
        for key in [*news, *due]:
            state, out, at = self.step(key, states.get(key, (None, None))[0], news.get(key, []), now)
            yield from out
            if state is None and at is None:
                states.pop(key, None)
            else:
                states[key] = (state, at)
        again = min((at for _, at in states.values() if at is not None), default=None)
        if wake != again and wake is not None and wake != fired:
            self.handle.deleteTimer(wake - 1)
        if again is not None and again != (None if fired == wake else wake):
            self.handle.registerTimer(again - 1)  # Spark fires a timer only once time is beyond it
        if states:
            self.kept.update((pickle.dumps(states), again))
        elif kept:
            self.kept.clear()

    def close(self) -> None:
        pass


def follow_keys(stream: DataFrame, keys: list[str], columns: list[str], step: Step, output: str,
                event_time: Column | None = None, delay: str = "0 seconds", clock: bool = False) -> DataFrame:
    """A stream of what ``step`` gives for the rows of each key, columns as declared in ``output``.

    Rows are tuples of ``columns``, sorted by the first of them within a
    micro-batch; the rows that one share of the keys has in a micro-batch are
    held in memory, so limit what a trigger reads.  With ``event_time`` steps
    are woken as the watermark (the highest event time seen less ``delay``)
    passes; rows behind it still arrive.  With ``clock`` they are woken by the
    wall clock.  State may be anything that can be pickled; None forgets the
    key.  Null is a key like any other.
    """
    stream.sparkSession.conf.set(STATE_STORE, ROCKSDB)  # the only store with timers
    if event_time is not None:
        # Spark drops rows behind the watermark only where it still sees the marked column.
        stream = stream.withColumn("__time", event_time).withWatermark("__time", delay)
    mode = "eventTime" if event_time is not None else "processingTime" if clock else "none"
    follower = _Follower(step, len(keys), StructType.fromDDL(output), clock)
    share = F.pmod(F.xxhash64(*keys), F.lit(SHARES)).alias("__share")
    rows = stream.select(share, *keys, *columns).mapInArrow(packed, "__share bigint, rows binary")
    return rows.groupBy("__share").transformWithState(follower, "rows binary", "append", mode).mapInArrow(unpacked, output)


def _slice_of(time: Column, size: int) -> Column:
    return time - F.pmod(time, F.lit(size).cast("long"))


def sliced(rows: DataFrame, time: str, reach: int, size: int = DAY_MS) -> DataFrame:
    """Rows with the start of each ``slice`` of time that needs them: their own, and those starting up to ``reach`` ms later.

    A step that looks back no further than ``reach`` gives the same for the
    keys (key, slice), and a key with very many rows no longer has to fit in
    one task.  Keep of its output what is ``in_own_slice``.
    """
    at = F.col(time)
    return rows.withColumn("slice", F.explode(F.sequence(_slice_of(at, size), _slice_of(at + reach, size), F.lit(size).cast("long"))))


def in_own_slice(time: str, size: int = DAY_MS) -> Column:
    """Whether a row of output lies in the slice that gave it; the slices around it may have given it too, or seen only a part."""
    return F.col("slice") == _slice_of(F.col(time), size)


def unfinished(spark: SparkSession, checkpoint: str, step: Step, output: str) -> DataFrame:
    """What the stream with this checkpoint would still give if no more rows came and time ran to its end."""
    spark.conf.set(STATE_STORE, ROCKSDB)
    kept = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", "kept").load()
    schema = StructType.fromDDL(output)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for states in batch.column("states"):
                waiting = ((key, state) for key, (state, at) in pickle.loads(states.as_py()).items() if at is not None)
                yield from _as_arrow((row for key, state in waiting for row in step(key, state, [], math.inf)[1]), schema)

    return kept.where("value.wake IS NOT NULL").select("value.states").mapInArrow(run, schema)


# ---------------------------------------------------------------- steps


def in_time_order(step: Step, time: int = 1) -> Step:
    """``step`` with rows held back until time has passed them, then given in the order of (time, first column).

    ``time`` is the place of the event time (ms) in a row.  A row that comes
    when later ones have already been given follows them at once.
    """

    def ordered(key, state, rows, now):
        held, inner, wake = state or ([], None, None)
        held = sorted([*map(tuple, held), *rows], key=lambda r: (r[time], r[0]))
        ready = [r for r in held if r[time] < now]
        held, out = held[len(ready) :], []
        if ready or (wake is not None and wake < now):
            # Nothing later than the held rows may have happened yet.
            inner, out, wake = step(key, inner, ready, now)
        if not held and inner is None and wake is None:
            return None, out, None
        calls = [t for t in (held and held[0][time] + 1, wake and wake + 1) if t]
        return [held, inner, wake], out, min(calls, default=None)

    return ordered


def markers(after: int) -> Step:
    """Rows (seq, time) as they come, and one marker per time once ``after`` ms have passed since."""

    def step(key, due, rows, now):
        due = sorted({*(due or []), *(t + after for _, t in rows)})
        fired = [t for t in due if t <= now]
        due = due[len(fired) :]
        out = [("row", *key, seq, t) for seq, t in rows] + [("timer", *key, None, t) for t in fired]
        return due or None, out, due[0] if due else None

    return step


def rising_alarm(delay_us: int) -> Step:
    """Rows (seq, time in us, level) passed on as 'reading', and an 'alarm' where a rise isn't taken back in time.

    A rise sets the alarm unless one is set; a level that isn't higher than
    the one before cancels it; a row at or after its time comes too late for
    that.  An alarm carries the rise that set it and its own time.
    """

    def step(key, state, rows, now):
        last, due, rise = state or (None, None, None)
        out = []
        for seq, at, level in rows:
            if due is not None and at >= due:
                out.append(("alarm", *key, rise, due))
                due = None
            if last is not None and level <= last:
                due = None
            elif due is None:
                due, rise = at + delay_us, seq
            last = level
            out.append(("reading", *key, seq, at))
        if due is not None and due <= now * 1000:
            out.append(("alarm", *key, rise, due))
            due = None
        return [last, due, rise], out, None if due is None else -(-due // 1000)

    return step


def silence_alerts(limit_us: int) -> Step:
    """For rows (seq, time in us): (key, last time, alert time, time of return or None), once as the limit passes and again on return."""

    def step(key, state, rows, now):
        last, raised = state or (None, False)
        out = []
        for _, at in rows:
            if last is not None and at >= last + limit_us:
                out.append((*key, last, last + limit_us, at))
            last, raised = at if last is None else max(last, at), False
        if not raised and last + limit_us <= now * 1000:
            out.append((*key, last, last + limit_us, None))
            raised = True
        return [last, raised], out, None if raised else -(-(last + limit_us) // 1000)

    return step


def range_sums(back: int) -> Step:
    """For rows (seq, time, value) in order of time: the sum of values from ``back`` ms before to each row's time.

    Use with ``in_time_order``, which gives rows of one time together.
    """

    def step(key, recent, rows, now):
        recent, out, at = [tuple(r) for r in recent or []], [], 0
        recent += [(t, v) for _, t, v in rows]
        start = total = end = 0
        for seq, t, _ in rows:
            while end < len(recent) and recent[end][0] <= t:
                total, end = total + recent[end][1], end + 1
            while recent[start][0] < t - back:
                total, start = total - recent[start][1], start + 1
            out.append((seq, *key, t, total))
        kept = [r for r in recent if r[0] >= now - back]
        return kept or None, out, kept[-1][0] + back + 1 if kept else None

    return step


def merging_spans() -> Step:
    """For rows (seq, start, end): spans that touch merged into one, given as (key, start, end, rows) once time has passed its end."""

    def step(key, state, rows, now):
        merged: list[list] = []
        for start, end, n in heapq.merge(sorted(map(tuple, state or [])), sorted((s, e, 1) for _, s, e in rows)):
            if merged and start <= merged[-1][1]:
                merged[-1][1:] = [max(end, merged[-1][1]), merged[-1][2] + n]
            else:
                merged.append([start, end, n])
        out = [(*key, *span) for span in merged if span[1] < now]
        still = [span for span in merged if span[1] >= now]
        return still or None, out, min(e for _, e, _ in still) + 1 if still else None

    return step


def pair_up(key: tuple, state: list | None, rows: list[tuple], now: float):
    """For rows (seq, is_left, ...): the k-th left row of a key with its k-th right one, whichever comes first.

    Gives (key, left seq, left values, right seq, right values).  Rows that
    are paired leave the state; waiting ones stay, since their partner may
    still come.
    """
    waiting, out = state or [[], []], []
    for seq, is_left, *values in rows:
        mine, others = waiting if is_left else waiting[::-1]
        if others:
            pair = [seq, *values], others.pop(0)
            out.append((*key, *pair[not is_left], *pair[bool(is_left)]))
        else:
            mine.append([seq, *values])
    return waiting if any(waiting) else None, out, None


PAIR_OUT = "tx_id string, pay_seq bigint, pay_time bigint, order_id string, receipt_seq bigint, receipt_time bigint, pay_channel string"


def payment_pairs(tagged: DataFrame) -> DataFrame:
    """A stream of payments with their receipts, each pair given once its second row arrives; see ``keyed.tagged_payments``."""
    pairs = follow_keys(tagged, ["tx_id"], ["seq", "is_pay", "event_time", "detail"], pair_up, PAIR_OUT)
    return pairs.select(F.col("order_id").cast("long").alias("order_id"), "tx_id", "pay_seq", "receipt_seq", "pay_time", "receipt_time", "pay_channel")
