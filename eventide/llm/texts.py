"""Column expressions over the words of texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def words_of(text: str | Column) -> Column:
    """The runs of anything but ASCII white space, in order; none for null."""
    parts = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)), "[ \t-\r]+")
    return F.when(F.element_at(parts, 1) == "", F.array().cast("array<string>")).otherwise(parts)


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often inner functions look at it."""
    return F.transform(F.array(value), use)[0]
