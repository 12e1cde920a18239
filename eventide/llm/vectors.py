"""Vectors as whole numbers, so that sums and products are exact in any order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_point(vector: str | Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a long; null if the vector or a component is null or not finite."""
    v = F.col(vector) if isinstance(vector, str) else vector
    sound = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(sound, F.transform(v, lambda x: F.floor(x.cast("double") * scale)))
