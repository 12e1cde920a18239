"""Shared loading helpers for the jobs: every job reads whole tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ensure_utc
from eventide.sources.tables import read_table


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, name)


def readings_with_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor readings that carry a level (the rows every keyed operator folds)."""
    return load(spark, base_dir, "sensor_readings").where(F.col("vc").isNotNull())


def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop rows whose behaviour is exactly 'pv'."""
    return load(spark, base_dir, "user_behavior").where(F.col("behavior") == F.lit("pv"))
