"""Text splitting with the semantics of a single-character ``String.split``.

Empty tokens between or before separators are kept, empty tokens at the end of
the string are dropped, an empty string gives one empty token, and a string of
separators only gives no token.  Everything stays a JVM column expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_keep_inner(col: Column | str, sep: str) -> Column:
    """Array of tokens of ``col`` split on the single character ``sep``."""
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    c = F.col(col) if isinstance(col, str) else col
    pattern = re.escape(sep)
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern, -1))
    )


def explode_tokens(
    df: DataFrame, col: str, sep: str = " ", pos: str = "pos", word: str = "word", keep: list[str] | None = None
) -> DataFrame:
    """One row per token with its 0-based position among the kept tokens."""
    keep = [c for c in (keep if keep is not None else df.columns) if c != col]
    return df.select(*keep, F.posexplode(split_keep_inner(col, sep)).alias(pos, word)).withColumn(
        pos, F.col(pos).cast("int")
    )
