"""Session settings and shared-storage locations."""

from __future__ import annotations

import tempfile
import uuid
import warnings

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast of small join sides, skew splitting, partition coalescing).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "eventide", conf: dict | None = None,
                  persistent_catalog: bool = False) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied.

    With ``persistent_catalog`` databases and tables are kept in the Hive
    metastore that the cluster's configuration names.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    if persistent_catalog:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Timestamps are reported in UTC; window bounds never depend on the zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Sinks that must be read back, checkpoints and catalog tables live below it.
    On a cluster an unset setting is an error the caller must fix; only a
    local-mode session, where the local disk is all there is, gets a fresh
    folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jsc_dir.isDefined():
            path = jsc_dir.get()
    if not path and spark.sparkContext.master.startswith("local"):
        # Single-machine mode: the local disk is the shared storage.
        path = tempfile.mkdtemp(prefix="eventide-")
        warnings.warn(f"spark.checkpoint.dir is not set; this local session uses {path}", stacklevel=2)
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/eventide/{name}-{uuid.uuid4().hex[:12]}"
