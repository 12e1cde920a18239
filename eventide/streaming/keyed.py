"""User logic for few keys with very many rows each, in pandas, and the jobs built on it.

For many keys, or logic that waits for time to pass, see ``follow``.  A step function sees the rows of one key in order, some at a time, with the
state it left for that key.  It runs inside ``foreachBatch``: each micro-batch
is joined by the states of the last one, dealt by key, sorted, and worked
through chunk by chunk, so a hot key never has to fit in memory.  Output and
states are written per micro-batch; a replayed one replaces its own, so a
restart neither loses nor repeats anything.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import NumericType, StringType, StructField, StructType, TimestampType

Step = Callable[[object, pd.DataFrame], tuple[object, pd.DataFrame]]


def process_keyed(stream: DataFrame, keys: list[str], order: str, step: Step, output: str, out_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Run ``step(state, rows) -> (state, output rows)`` over each key's rows in ``order``.

    ``state`` is None at first and may be anything that JSON can hold; it
    should stay small, since the states of all keys are written anew for each
    micro-batch.  Rows must reach the stream in order of their micro-batches.
    Null is a key like any other.  Read the result with ``delivered``.
    """
    out_type = StructType.fromDDL(output)
    given = stream.schema
    key_fields = [StructField(f"_key_{k}", given[k].dataType) for k in keys]
    written = StructType([*out_type.fields, *key_fields, StructField("_state", StringType())])

    names, key_names = written.names, [f.name for f in key_fields]
    objects = {f.name: object for f in written if not isinstance(f.dataType, NumericType)}

    def run(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the key that is under way, and its state

        def shaped(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.reindex(columns=names).astype(objects)
            return rows.assign(**{c: rows[c].where(rows[c].notna(), None) for c in objects})

        def left(done: list[tuple]) -> pd.DataFrame:
            return shaped(pd.DataFrame([(*key, json.dumps(state)) for key, state in done], columns=[*key_names, "_state"]))

        for chunk in chunks:
            number = chunk.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
            cuts = np.flatnonzero(number[1:] != number[:-1]) + 1
            firsts = chunk[keys].iloc[[0, *cuts]].astype(object)
            firsts = firsts.where(firsts.notna(), None).itertuples(index=False, name=None)
            states, new, given_rows = chunk["_state"].tolist(), chunk["_new"].to_numpy(), chunk[given.names]
            done, outs = [], []
            for lo, hi, key in zip([0, *cuts], [*cuts, len(chunk)], firsts):
                if held and held[0] != key:
                    done.append(held)
                    held = None
                state = held[1] if held else None
                if not new[lo]:  # a key's state of the last micro-batch comes before its rows
                    state, lo = json.loads(states[lo]), lo + 1
                if lo < hi:
                    state, out = step(state, given_rows.iloc[lo:hi])
                    if len(out):
                        outs.append(out)
                held = (key, state)
            if outs:
                yield shaped(pd.concat(outs))
            if done:
                yield left(done)
        if held:
            yield left([held])

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumns({"_new": F.lit(True), "_state": F.lit(None).cast("string")})
        old = _states(spark, out_dir, batch_id, written)
        if old is not None:
            # Numbers are zero rather than null, which pandas would turn into floats.
            blank = {f.name: F.lit(0 if isinstance(f.dataType, (NumericType, TimestampType)) else None).cast(f.dataType) for f in given}
            old = old.select(*[(F.col(f"_key_{n}") if n in keys else blank[n]).alias(n) for n in given.names], F.lit(False).alias("_new"), "_state")
            rows = rows.unionByName(old)
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # as a number, so that small micro-batches don't end in one task
        done = rows.repartition(tasks, *keys).sortWithinPartitions(*keys, "_new", order).mapInPandas(run, written)
        kind = F.when(F.col("_state").isNull(), "out").otherwise("state").alias("kind")
        done.select("*", kind).write.mode("overwrite").partitionBy("kind").parquet(f"{out_dir}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _states(spark: SparkSession, out_dir: str, batch_id: int, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(f"{out_dir}/batch={batch_id - 1}/kind=state")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # there are none before the first micro-batch
            raise
        return None


def delivered(spark: SparkSession, out_dir: str, output: str) -> DataFrame:
    """All output rows of the micro-batches so far."""
    schema = StructType.fromDDL(f"{output}, kind string")
    return spark.read.schema(schema).parquet(out_dir).where("kind = 'out'").drop("kind", "batch")


def last_states(spark: SparkSession, out_dir: str, keys: str) -> DataFrame:
    """(``keys`` as declared, state as JSON text): what each key was left with by the last micro-batch."""
    schema = StructType.fromDDL(keys)
    stored = StructType([*[StructField(f"_key_{f.name}", f.dataType) for f in schema], *StructType.fromDDL("_state string, batch bigint, kind string")])
    rows = spark.read.schema(stored).parquet(out_dir).where("kind = 'state'")
    last = rows.agg(F.max("batch")).first()[0]
    return rows.where(F.col("batch") == F.lit(last)).select(*[F.col(f"_key_{f.name}").alias(f.name) for f in schema], F.col("_state").alias("state"))


# ---------------------------------------------------------------- steps: rows have seq, id, ts and vc (never null)

JUMP_OUT = "seq bigint, id string, vc int, prev_vc int, jump int"
MEAN_OUT = "seq bigint, id string, vc_avg double"
TOP_OUT = "seq bigint, id string, top3 array<int>"
DISTINCT_OUT = "id string, vc int, first_seq bigint, ts bigint"


def jump_alerts(last: int | None, rows: pd.DataFrame, limit: int = 10) -> tuple[int, pd.DataFrame]:
    """Readings that differ from the one before by more than ``limit``."""
    before = rows["vc"].shift()
    before.iloc[0] = last
    jump = (rows["vc"] - before).abs()
    found = rows.assign(prev_vc=before, jump=jump)[jump > limit]
    return int(rows["vc"].iloc[-1]), found.astype({"prev_vc": "int64", "jump": "int64"})


def running_mean(state: list | None, rows: pd.DataFrame) -> tuple[list, pd.DataFrame]:
    """The mean level up to each reading."""
    total, n = state or (0, 0)
    sums = total + rows["vc"].astype("int64").cumsum()
    counts = n + pd.Series(range(1, len(rows) + 1), rows.index)
    return [int(sums.iloc[-1]), int(counts.iloc[-1])], rows.assign(vc_avg=sums / counts)


def running_top(state: list | None, rows: pd.DataFrame, n: int = 3) -> tuple[list, pd.DataFrame]:
    """The ``n`` highest levels up to each reading, highest first."""
    top, out = list(state or []), []
    for vc in rows["vc"].tolist():
        top = heapq.nlargest(n, [*top, int(vc)])
        out.append(top)
    return top, rows.assign(top3=pd.Series(out, rows.index, dtype=object))


def first_of_each_level(state: list | None, rows: pd.DataFrame) -> tuple[list, pd.DataFrame]:
    """The first reading of each level that the sensor hasn't shown before."""
    seen = set(state or [])
    new = rows[~rows["vc"].isin(seen)].drop_duplicates("vc")
    return sorted(seen | {int(v) for v in new["vc"]}), new.rename(columns={"seq": "first_seq"})


def tagged_payments(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments and receipts with a transaction id as one stream, each with its order or its channel as text."""
    has_tx = "tx_id IS NOT NULL AND tx_id <> ''"
    pays = orders.where(has_tx).where("event_type = 'pay'").selectExpr("tx_id", "seq", "true AS is_pay", "event_time", "CAST(order_id AS STRING) AS detail")
    return pays.unionByName(receipts.where(has_tx).selectExpr("tx_id", "seq", "false AS is_pay", "event_time", "pay_channel AS detail"))


EPISODE = "start_seq bigint, start_time timestamp, end_seq bigint, end_time timestamp, peak int, readings bigint"


def high_water(state: dict | None, rows: pd.DataFrame, start: int = 75, clear: int = 60) -> tuple[dict | None, pd.DataFrame]:
    """Episodes from a level of ``start`` or more to the first one under ``clear``; ``state`` is the open one."""
    out = []
    for seq, key, time, vc in zip(rows["seq"].tolist(), rows["id"], rows["arrival_time"], rows["vc"].tolist()):
        if state and vc < clear:
            out.append(state | {"id": key, "start_time": pd.Timestamp(state["start_time"]), "end_seq": seq, "end_time": time})
            state = None
        elif state:
            state = state | {"peak": max(state["peak"], vc), "readings": state["readings"] + 1}
        elif vc >= start:
            state = {"start_seq": seq, "start_time": str(time), "peak": vc, "readings": 1}
    return state, pd.DataFrame(out)
