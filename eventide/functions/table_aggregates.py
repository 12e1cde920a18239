"""Users' own aggregates that give any number of rows per key.

Tasks first fold their own rows into accumulators, then these are merged per
key, so a key with very many rows sends one small accumulator per task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HELD_KEYS = 100_000  # accumulators a task holds before it passes them on


class TableAggregate:
    """What to do with the rows of a key; accumulators may be any Python object of bounded size."""

    def start(self) -> object:
        """The accumulator of no rows."""
        raise NotImplementedError

    def add(self, so_far: object, row: tuple) -> object:
        raise NotImplementedError

    def merge(self, one: object, other: object) -> object:
        raise NotImplementedError

    def finish(self, total: object) -> Iterable[tuple]:
        """The key's output rows."""
        raise NotImplementedError


class Highest(TableAggregate):
    """The ``n`` highest values as (rank, value); repeated ones take several ranks, nulls none."""

    def __init__(self, n: int) -> None:
        self.n = n

    def start(self) -> list:
        return []

    def add(self, so_far: list, row: tuple) -> list:
        return so_far if row[0] is None else self.merge(so_far, [row[0]])

    def merge(self, one: list, other: list) -> list:
        return sorted(one + other, reverse=True)[: self.n]

    def finish(self, total: list) -> Iterable[tuple]:
        return enumerate(total, 1)


class LeastReached(TableAggregate):
    """For rows (value, count) and each percent, (percent, the highest value that at least so many of all reach or exceed).

    The accumulator holds a count for each different value of a key.
    """

    def __init__(self, percents: Iterable[int]) -> None:
        self.percents = sorted(percents)

    def start(self) -> dict:
        return {}

    def add(self, so_far: dict, row: tuple) -> dict:
        return self.merge(so_far, {row[0]: row[1]})

    def merge(self, one: dict, other: dict) -> dict:
        for value, n in other.items():
            one[value] = one.get(value, 0) + n
        return one

    def finish(self, total: dict) -> Iterable[tuple]:
        wanted, reached, n = iter(self.percents), 0, sum(total.values())
        percent = next(wanted, None)
        for value in sorted(total, reverse=True):
            reached += total[value]
            while percent is not None and 100 * reached >= percent * n:
                yield percent, value
                percent = next(wanted, None)


def aggregate_table(df: DataFrame, keys: list[str], columns: list[str], aggregate: TableAggregate, output: str) -> DataFrame:
    """The rows that ``aggregate`` gives for each key's ``columns``: the keys, then the columns of ``output``.

    Rows may come in any order.  Null is a key like any other.
    """
    given = StructType.fromDDL(output)
    key_type = df.select(*keys).schema
    partial = StructType([*key_type.fields, *StructType.fromDDL("_sofar binary").fields])
    result = StructType([*key_type.fields, *given.fields])
    n = len(keys)

    def table(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=to_arrow_schema(schema))

    def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(*[c.to_pylist() for c in batch.columns])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, object] = {}
        packed = lambda: table([(*k, pickle.dumps(v)) for k, v in held.items()], partial)
        for batch in batches:
            for row in rows_of(batch):
                key = row[:n]
                held[key] = aggregate.add(held[key] if key in held else aggregate.start(), row[n:])
            if len(held) > HELD_KEYS:
                yield packed()
                held.clear()
        yield packed()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, None
        for batch in batches:
            out: list[tuple] = []
            for row in rows_of(batch):
                other = pickle.loads(row[n])
                if key == row[:n]:
                    total = aggregate.merge(total, other)
                    continue
                out += [(*key, *r) for r in aggregate.finish(total)] if key else []
                key, total = row[:n], other
            yield table(out, result)
        if key:
            yield table([(*key, *r) for r in aggregate.finish(total)], result)

    folded = df.select(*keys, *columns).mapInArrow(fold, partial)
    return folded.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, result)
