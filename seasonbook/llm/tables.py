"""Reading the corpus tables, and keeping a caller's columns apart from an operator's own."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def column(name: str) -> Column:
    """A top-level column by its exact name, which may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(rows: DataFrame) -> Column:
    """The whole row as one struct, so that no name of the caller's meets an operator's own."""
    return F.struct(*(column(name) for name in rows.columns))


def unpacked(rows: DataFrame, row: str, names: Iterable[str], added: dict[str, Column] | None = None) -> DataFrame:
    """The columns ``names`` out of the struct ``row``, then ``added``, which replace columns of the same name."""
    added = added or {}
    taken = {name.lower() for name in added}
    kept = [column(row).getField(name).alias(name) for name in names if name.lower() not in taken]
    return rows.select(*kept, *(value.alias(name) for name, value in added.items()))
