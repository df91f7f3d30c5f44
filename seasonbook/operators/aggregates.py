"""Grouped aggregates, pivots and the one-pass profile aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonbook.functions.baseball import era_units, exact_mean, win_ratio
from seasonbook.functions.names import quoted


def era_parts(era: str = "ERA") -> list[Column]:
    """Additive per-group pieces of an ERA mean, for a later (weighted) combine.

    ``era_units``: exact sum in millionths; ``era_float``: plain double sum;
    ``era_n``: non-NULL count; ``era_inexact``: values with no exact
    millionth form.  Combine them with :func:`combined_era_mean`.
    """
    value = quoted(era)
    return [
        F.sum(era_units(value)).alias("era_units"),
        F.sum(value).alias("era_float"),
        F.count(value).alias("era_n"),
        F.count_if(value.isNotNull() & era_units(value).isNull()).alias("era_inexact"),
    ]


def combined_era_mean(weight: Column | None = None) -> Column:
    """Mean ERA over groups of :func:`era_parts`, each group counted ``weight`` times.

    Exact when every input had a whole-millionth form; otherwise the plain
    double mean, so NaN and infinities propagate as IEEE arithmetic says.
    """
    w = F.lit(1) if weight is None else weight
    exact = exact_mean(F.sum(F.col("era_units").cast("decimal(38,0)") * w), F.sum(F.col("era_n") * w))
    floating = F.try_divide(F.sum(F.col("era_float") * w), F.sum(F.col("era_n") * w).cast("double"))
    return F.when(F.sum(F.col("era_inexact")) > 0, floating).otherwise(exact)


def exact_era_mean(era: str = "ERA") -> Column:
    """Mean ERA as one aggregate expression: exact when every value has a
    whole-millionth form, else the plain double mean.

    The result does not depend on the order rows arrive in or on how they are
    split, which matters for a running aggregate fed by a stream.
    """
    value = quoted(era)
    inexact = F.count_if(value.isNotNull() & era_units(value).isNull())
    return F.when(inexact > 0, F.avg(value)).otherwise(exact_mean(F.sum(era_units(value)), F.count(value)))


def pitching_totals(
    df: DataFrame, keys: Sequence[str], era: str = "ERA", wins: str = "W", losses: str = "L"
) -> DataFrame:
    """Per group: the ERA parts, row count and summed wins and losses.

    Every column is additive, so totals of finer groups (a stint) combine
    into coarser ones (a season) with :func:`metrics_from_totals`.
    """
    return df.groupBy(*keys).agg(
        *era_parts(era),
        F.count(F.lit(1)).alias("rows"),
        F.sum(quoted(wins)).alias("wins"),
        F.sum(quoted(losses)).alias("losses"),
    )


def metrics_from_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, era, win_ratio, rows) from :func:`pitching_totals` rows."""
    return totals.groupBy(*keys).agg(
        combined_era_mean().alias("era"),
        win_ratio(F.sum("wins"), F.sum("losses")).alias("win_ratio"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def mean_and_win_ratio(
    df: DataFrame,
    keys: Sequence[str],
    era: str = "ERA",
    wins: str = "W",
    losses: str = "L",
) -> DataFrame:
    """Per group: mean ERA, win ratio from summed wins and losses, and row count.

    The ratio is ``sum(W) / (sum(W) + sum(L))``: integer sums are exact, so
    equal records give bit-equal ratios; the ERA mean is exact likewise.
    """
    return metrics_from_totals(pitching_totals(df, keys, era, wins, losses), keys)


def pivot_values(
    df: DataFrame,
    row_key: Sequence[str],
    pivot_column: str,
    values: Sequence[str],
    value_column: str,
) -> DataFrame:
    """Long to wide: the mean of ``value_column`` per row key and listed pivot value.

    A missing cell is NULL; a cell with one row holds that row's value.  The
    values are passed in, so Spark runs no extra job to discover them and
    every listed column exists even when no row carries that value.
    """
    return (
        df.groupBy(*row_key)
        .pivot(pivot_column, list(values))
        .agg(F.avg(quoted(value_column)))
    )


def null_count_rows(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, nulls, rows) for every column, in one pass.

    NaN and empty strings are values, not NULL.
    """
    aggregates = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(quoted(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)
    ]
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
        for i, c in enumerate(df.columns)
    ]
    return (
        df.agg(*aggregates)
        .select(F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("e.column_name").alias("column_name"),
            F.col("e.nulls").cast("bigint").alias("nulls"),
            F.col("rows").cast("bigint").alias("rows"),
        )
    )


def row_count_rows(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, rows) for one table; repeated rows and NULL rows all count."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(table_name).alias("table_name"), "rows"
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with ``rows`` = the group's size.

    NULL keys form their own group.
    """
    return (
        df.groupBy(*[quoted(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
