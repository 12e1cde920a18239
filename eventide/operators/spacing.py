"""Rows that lie a minimum time apart."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spaced_out(df: DataFrame, keys: list[str], time: str, wait: int, out: str = "taken") -> DataFrame:
    """``df`` with a flag on each key's first row in order of ``time``, and on each at least ``wait`` after the last flagged.

    Which row comes next depends on the one before, so a key's rows pass
    through one task, sorted by Spark, with a single time held between them.
    Of rows at the same time one is flagged at most: for keys with very many
    rows, group these by time first.
    """

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, free_from = None, 0
        for batch in batches:
            flags = []
            own = zip(*[batch.column(k).to_pylist() for k in keys])
            for key, at in zip(own, batch.column(time).to_pylist()):
                taken = key != last_key or at >= free_from
                if taken:
                    last_key, free_from = key, at + wait
                flags.append(taken)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(flags, pa.bool_())], names=[*batch.schema.names, out])

    schema = df.withColumn(out, F.lit(True)).schema
    return df.repartition(*keys).sortWithinPartitions(*keys, time).mapInArrow(flag, schema)
