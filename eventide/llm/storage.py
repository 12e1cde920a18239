"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.session import fresh_path


def settle(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and return the written table.

    Later steps neither repeat the work nor depend on shuffle files of lost
    executors, and the planner knows the table's true size.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
