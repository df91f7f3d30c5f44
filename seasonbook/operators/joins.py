"""Join shapes used by the reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonbook.functions.names import quoted


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose ``keys`` occur in ``right``, each kept once.

    A left-semi join never multiplies left rows however many right rows
    match, and needs no ``distinct`` on the right side first.
    """
    return left.join(right.select(*keys), list(keys), "left_semi")


def rows_at_group_max(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest ``value`` of their group, ties included.

    The maximum is aggregated (partial aggregation keeps the shuffle to one
    row per group and task) and semi-joined back, rather than computed with a
    window that would move every row of a group into one task.  A NULL
    group key forms its own group; a NULL value never equals the maximum.
    """
    top = df.groupBy(*[quoted(g).alias(f"__g{i}") for i, g in enumerate(group)]).agg(
        F.max(quoted(value)).alias("__group_max")
    )
    condition = reduce(
        lambda a, b: a & b,
        [df[g].eqNullSafe(top[f"__g{i}"]) for i, g in enumerate(group)]
        + [df[value] == top["__group_max"]],
    )
    return df.join(top, condition, "left_semi")


def attach_group_means(
    df: DataFrame, group: Sequence[str], columns: dict[str, str], order: Sequence[str] = ()
) -> DataFrame:
    """Add, on every row, the mean of each source column over the row's group.

    ``columns`` maps a source column to the name of its group mean.  With
    ``order`` (a unique key within the group) the values are summed in that
    order, so the means are the same bits on every run.  Meant for small
    groups (a top-k cohort); use an aggregate and a join for large ones.
    """
    window = Window.partitionBy(*group)
    if order:
        window = window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.select(
        "*", *[F.avg(quoted(src)).over(window).alias(dst) for src, dst in columns.items()]
    )


# Largest number of copies one row expands into at once; larger counts are
# first split into chunks of at most this many.
REPEAT_CHUNK = 1024


def split_counts(df: DataFrame, count_column: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Split each row's count into rows of at most ``chunk``, keeping the total.

    This turns one huge count into many rows of bounded size, which can be
    spread over tasks instead of expanding inside a single one.
    """
    n = quoted(count_column)
    pieces = F.sequence(F.lit(0), F.floor((n - 1) / F.lit(chunk)).cast("bigint"))
    sizes = F.transform(pieces, lambda i: F.least(F.lit(chunk).cast("bigint"), n - i * F.lit(chunk)))
    others = [quoted(c) for c in df.columns if c != count_column]
    return df.where(n > 0).select(*others, F.explode(sizes).alias(count_column))


def replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times and drop the count.

    Lets a join run on pre-aggregated (key, count) rows and still return the
    full bag of pairs afterwards.  Give it counts from :func:`split_counts`
    so no row builds an array larger than :data:`REPEAT_CHUNK`.
    """
    others = [c for c in df.columns if c != count_column]
    return df.select(
        *[quoted(c) for c in others],
        F.explode(F.array_repeat(F.lit(0), quoted(count_column).cast("int"))).alias("__copy"),
    ).drop("__copy")


def replicate_evenly(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, with the copies spread over all tasks.

    A few small rows may stand for most of the output, and Spark balances tasks
    by the bytes they read.  So the rows are split into chunks and dealt round
    before they grow.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replicate_rows(split_counts(df, count_column).repartition(tasks), count_column)
