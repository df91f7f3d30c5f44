"""The pitching feed week by week: new lines, re-deliveries and backfills of earlier seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonbook.streaming.feed import ingest_feed


def weekly_arrivals(lines: DataFrame) -> DataFrame:
    """Per week with any delivery: its Monday, ``new_lines``, ``redelivered``, ``backfills`` and ``mean_delay_hours``.

    ``lines`` has feed_id, loaded_at and yearID.  The earliest delivery of a
    feed_id is the new line, the others are re-deliveries, and equal deliveries
    count once.  Weeks follow ``loaded_at`` as stored, without time zone.
    """
    deliveries = lines.groupBy("feed_id", "loaded_at").agg(F.min("yearID").alias("yearID"))
    first = F.min("loaded_at").over(Window.partitionBy("feed_id"))
    timed = deliveries.select("*", first.alias("first_at")).select(
        F.trunc(F.to_date("loaded_at"), "week").alias("week_start"),
        (F.col("loaded_at") == F.col("first_at")).alias("new"),
        (F.col("yearID") < F.year("loaded_at")).alias("earlier_season"),
        F.expr("CAST(CAST(loaded_at - first_at AS INTERVAL SECOND) AS DECIMAL(18, 6))").alias("delay"),
    )
    late_seconds = F.sum(F.when(~F.col("new"), F.col("delay"))).cast("double")
    return timed.groupBy("week_start").agg(
        F.count_if("new").alias("new_lines"),
        F.count_if(~F.col("new")).alias("redelivered"),
        F.count_if(F.col("new") & F.col("earlier_season")).alias("backfills"),
        F.try_divide(late_seconds, F.count_if(~F.col("new")) * F.lit(3600.0)).alias("mean_delay_hours"),
    )


def watch_arrivals(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every newly landed file, then count all weeks again.

    A first delivery may land after its re-delivery and change a week long past,
    so no week is ever closed, and the counts come from the table of all lines.
    """
    return weekly_arrivals(ingest_feed(spark, landing, table, checkpoint, max_files_per_trigger))
