"""Keep the season pitching table current from lines that arrive as files.

Each stored line remembers the ``loaded_at`` and ``feed_id`` it came from, so the
newest line of a stint wins in whatever order the files land, and a batch that is
replayed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.sinks.filesystem import HadoopPaths
from seasonbook.streaming.feed import ANY_AGE, FEED_SCHEMA, drop_superseded, feed_stream, latest_snapshot, new_version

STINT = ["playerID", "yearID", "stint"]
#: What makes a line newer than another.
AGE = ["loaded_at", "feed_id"]
LINE = [name for name in FEED_SCHEMA.names if name not in (*STINT, *AGE)]


def starting_table(pitching: DataFrame) -> DataFrame:
    """``pitching`` with one row per stint, none of which comes from the feed yet."""
    unfed = [F.lit(None).cast(FEED_SCHEMA[name].dataType).alias(name) for name in reversed(AGE)]
    return pitching.dropDuplicates(STINT).select(*pitching.columns, *unfed)


def upsert_lines(table: DataFrame, lines: DataFrame) -> DataFrame:
    """``table`` with the newest of ``lines`` for each stint, unless the table's own line is newer.

    A stint that the table lacks is added, with NULL in the columns that the feed
    does not have.  The lines are reduced to one per stint before the join.
    """
    newest = lines.groupBy(*STINT).agg(F.max(F.struct(*AGE, *LINE)).alias("line"))
    own = F.struct(*AGE)
    arrived = F.struct(*(F.col(f"line.{name}").alias(name) for name in AGE))
    newer = F.col("line").isNotNull() & (F.col("loaded_at").isNull() | (arrived > own))
    updated = {name: F.when(newer, F.col(f"line.{name}")).otherwise(F.col(name)).alias(name) for name in (*AGE, *LINE)}
    return table.join(newest, STINT, "full").select(*(updated.get(name, F.col(name)) for name in table.columns))


def has_snapshot(spark: SparkSession, snapshot: str) -> bool:
    """Whether a complete version exists; a first write that was cut off leaves none."""
    try:
        return HadoopPaths(spark).exists(snapshot) and bool(latest_snapshot(spark, snapshot))
    except FileNotFoundError:
        return False


def upsert_feed(
    spark: SparkSession,
    landing: str,
    pitching: DataFrame,
    snapshot: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """Bring the table under ``snapshot`` up to date with every newly landed file, and return it.

    The first run starts from ``pitching``; later ones go on from the newest
    version.  Each batch writes the table as a new version folder, so readers
    never see half a table, and a stop between two batches loses nothing.  Of
    the versions that one run writes, the newest two stay.
    """
    made: list[str] = []

    def write(table: DataFrame, batch: int | str) -> None:
        version = new_version(snapshot, batch)
        table.write.parquet(version)
        made.append(version)
        drop_superseded(spark, made)

    if not has_snapshot(spark, snapshot):
        write(starting_table(pitching), "start")

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        table = session.read.parquet(latest_snapshot(session, snapshot))
        write(upsert_lines(table, batch), batch_id)

    query = (
        feed_stream(spark, landing, max_files_per_trigger, max_file_age)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(latest_snapshot(spark, snapshot))
