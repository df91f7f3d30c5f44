"""Row filters.  Plain ``where`` predicates, so Catalyst pushes them into scans."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonbook.functions.names import quoted


def keep_complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``.

    Only NULL is dropped: a NaN double stays, unlike ``dropna``.
    """
    if not columns:
        return df
    return df.where(reduce(lambda a, b: a & b, [quoted(c).isNotNull() for c in columns]))


def keep_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly (NULL never matches)."""
    return df.where(quoted(column) == F.lit(value))
