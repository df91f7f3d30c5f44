"""Rename, cast and concatenate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seasonbook.functions.names import quoted


def conform(df: DataFrame, spec: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Select, rename and cast in one projection.

    ``spec`` lists ``(source column, output name, type name)`` in output order.
    """
    return df.select(*[quoted(src).cast(dtype).alias(dst) for src, dst, dtype in spec])


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    return first.unionByName(second)
