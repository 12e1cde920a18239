"""User-defined functions: scalar, table, aggregate and task-level map.

These are the extension points for users' own code.  All are vectorised
(Arrow batches) except the table function, which yields rows per input row.
Each is registered under a name so SQL can call it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf, udtf


def code_point_length(s: pd.Series) -> pd.Series:
    """Number of Unicode code points (an emoji counts 1)."""
    return s.str.len().astype("Int32")


def weighted_mean(total: pd.Series, count: pd.Series) -> float:
    """Mean from partial (sum, count) accumulators; null when the count is 0.

    The accumulator/merge split of an aggregate function: callers pre-aggregate
    with built-in ``sum`` and ``count`` per split of the key, so this function
    only merges a bounded number of partial states per group.
    """
    n = count.sum()
    return float(total.sum()) / float(n) if n else None


class SplitOnUnderscore:
    """Table function: one row per part of a string split on '_'.

    Empty parts between or before separators are kept, trailing empty parts
    are dropped, an empty string gives one empty part.
    """

    def eval(self, text: str):
        if text is None:
            return
        parts = text.split("_")
        while len(parts) > 1 and parts[-1] == "":
            parts.pop()
        if parts == [""] and text != "":
            return
        for i, p in enumerate(parts):
            yield i, p


# SQL-bodied functions: user-defined, callable by name from SQL and inline,
# and compiled into the query like built-ins (no Python round trip).
SQL_FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION id_length(s STRING) RETURNS INT
       RETURN char_length(s)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION split_parts(s STRING) RETURNS TABLE (pos INT, word STRING)
       RETURN SELECT CAST(pos AS INT) AS pos, col AS word FROM (SELECT posexplode(
         CASE WHEN s = '' THEN array('')
              WHEN rtrim('_', s) = '' THEN CAST(array() AS ARRAY<STRING>)
              ELSE split(rtrim('_', s), '_', -1) END))""",
]


def register_all(spark: SparkSession) -> None:
    """Register the functions under their SQL names.

    ``id_length`` and ``split_parts`` are SQL-bodied and run in the JVM; the
    ``_py`` variants are the same logic as Python functions, the extension
    point for logic SQL cannot express.  ``weighted_mean`` is a vectorised
    grouped aggregate.
    """
    for stmt in SQL_FUNCTIONS:
        spark.sql(stmt)
    spark.udf.register("id_length_py", pandas_udf(code_point_length, "int"))
    spark.udf.register("weighted_mean", pandas_udf(weighted_mean, "double"))
    spark.udtf.register("split_parts_py", udtf(SplitOnUnderscore, returnType="pos int, word string"))


def with_task_context(setup_value: str = "opened"):
    """A ``mapInPandas`` function with per-task setup, teardown and task context.

    Setup runs once per task before the first batch, teardown once after the
    last; each row is tagged with the task's partition id and attempt number.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        partition = ctx.partitionId() if ctx else -1
        attempt = ctx.attemptNumber() if ctx else 0
        state = {"resource": setup_value, "rows": 0}
        try:
            for pdf in batches:
                state["rows"] += len(pdf)
                out = pdf.copy()
                out["partition_id"] = partition
                out["attempt"] = attempt
                out["resource"] = state["resource"]
                yield out
        finally:
            state["resource"] = "closed"

    return run
