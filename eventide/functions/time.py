"""Epoch conversions and window arithmetic that never depend on the session zone.

All arithmetic stays in 64-bit integers (``pmod``), so it is exact for any
epoch value; windows are aligned to the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER = {"ms": 1, "s": 1000}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_ms(col: Column | str, unit: str) -> Column:
    """Epoch value in ``unit`` ('ms' or 's') as epoch milliseconds."""
    return _c(col) if unit == "ms" else _c(col) * F.lit(MS_PER[unit])


def epoch_ms_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(_c(col))


def epoch_ms_to_second(col: Column | str) -> Column:
    """Epoch milliseconds as a timestamp cut down (floor) to the whole second."""
    return F.timestamp_millis(window_start_ms(col, 1000))


def window_start_ms(col: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start (epoch ms) of the epoch-aligned window of ``size_ms`` holding ``col``."""
    shifted = _c(col) - F.lit(offset_ms)
    return shifted - F.pmod(shifted, F.lit(size_ms)) + F.lit(offset_ms)


def timestamp_to_ms(col: Column | str) -> Column:
    """Timestamp as epoch milliseconds (exact for millisecond precision)."""
    return F.unix_millis(_c(col))


def timestamp_to_us(col: Column | str) -> Column:
    """Timestamp as epoch microseconds (exact)."""
    return F.unix_micros(_c(col))
