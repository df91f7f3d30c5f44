"""Numbering and top-k within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within_group(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... within each partition in ``order``.

    Give ``order`` a unique last key so the numbering is deterministic.
    """
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))


def top_k_per_group(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """At most ``k`` first rows of each partition; smaller groups stay whole.

    Filtering straight on the row number lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so each task sends at most ``k``
    rows per group however large the group is.
    """
    return number_within_group(df, partition, order, name).where(F.col(name) <= k)


def number_in_order(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... within each group in ``order``, for groups of any size.

    A window would move each whole group into one task.  Here the rows are
    range-partitioned and sorted on (group, order), so a large group spans
    many tasks.  Inside a partition, ``monotonically_increasing_id`` gives
    consecutive positions.  A small aggregate of (partition, group) spans
    supplies each span's first position and the number of rows of its group in
    earlier partitions; the number is position - first + 1 + offset.

    The positions are written to the shared checkpoint folder once and both
    steps read them from there: range boundaries come from a sample, so sorting
    twice could place rows differently.

    The span table has at most (partitions + groups) rows.  NULL group
    keys form their own group.  ``order`` must end in a unique key so the
    numbering is deterministic.  ``partitions`` defaults to the session's
    shuffle partition count.
    """
    sort_keys = [*[F.col(g) for g in group], *order]
    if not partitions:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(partitions, *sort_keys).sortWithinPartitions(*sort_keys)
    positioned = ordered.withColumn("__part", F.spark_partition_id()).withColumn(
        "__pos", F.monotonically_increasing_id()
    ).checkpoint()
    spans = positioned.groupBy("__part", *group).agg(
        F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__rows")
    )
    earlier = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        F.col("__part").alias("__span_part"),
        *[F.col(g).alias(f"__span_g{i}") for i, g in enumerate(group)],
        "__first",
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__offset"),
    )
    condition = positioned["__part"] == offsets["__span_part"]
    for i, g in enumerate(group):
        condition = condition & positioned[g].eqNullSafe(offsets[f"__span_g{i}"])
    joined = positioned.join(offsets, condition)
    number = (F.col("__pos") - F.col("__first") + 1 + F.col("__offset")).cast("int")
    return joined.select(*[positioned[c] for c in df.columns], number.alias(name))
