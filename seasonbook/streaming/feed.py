"""Streaming jobs over the pitching feed: files landing in a folder.

Both jobs read the landing folder as a file stream with a declared schema and
keep their progress (and, for the aggregate, its running state) in a
checkpoint folder, so a stop and a restart neither lose nor repeat a file.
They run with ``availableNow``: each start processes every file that has
landed since the last run and then stops, which suits scheduled runs; pass a
processing-time trigger instead to keep a query running.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from seasonbook.operators.aggregates import exact_era_mean
from seasonbook.sinks.csv_folder import write_csv_folder
from seasonbook.sinks.filesystem import HadoopPaths
from seasonbook.sources.tables import TABLE_SCHEMAS

FEED_SCHEMA: StructType = TABLE_SCHEMAS["pitching_feed"]
# The published label of the running mean, as Spark names avg(ERA).
ERA_MEAN_LABEL = "avg(ERA)"
# Longer than any feed's history.
ANY_AGE = "36500d"
SNAPSHOT_SCHEMA = StructType(
    [StructField("yearID", IntegerType(), True), StructField(ERA_MEAN_LABEL, DoubleType(), True)]
)


def feed_stream(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """The landing folder as a stream of rows with the feed's declared schema.

    Files count however old their modification time is: Spark's file source
    would by default skip those dated a week before the newest one it has seen.
    A shorter ``max_file_age`` (for example ``"365d"``) lets it forget old files.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxFileAge", max_file_age).parquet(landing)


def ingest_feed(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """Append every newly landed file to the Parquet table at ``table``.

    The file sink records each committed batch in the table's own metadata log
    and the checkpoint records which files were read, so a replayed batch is
    never written twice.  Returns the table as committed so far.
    """
    query = (
        feed_stream(spark, landing, max_files_per_trigger, max_file_age)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(FEED_SCHEMA).parquet(table)


def era_by_year(stream: DataFrame) -> DataFrame:
    """Running mean ERA per season; state is a few sums and counts per season.

    The ERAs are summed exactly (in millionths), so neither arrival order nor
    file boundaries change the result: it equals the mean over the whole table.
    """
    return stream.groupBy("yearID").agg(exact_era_mean("ERA").alias(ERA_MEAN_LABEL))


SNAPSHOT_PREFIX = "batch-"


def new_version(snapshot: str, batch: int | str) -> str:
    """A folder for the next version under ``snapshot``.

    Names sort by the time of publishing, as batch numbers start anew with each
    checkpoint.
    """
    return f"{snapshot}/{SNAPSHOT_PREFIX}{time.time_ns():020d}-{batch}-{uuid.uuid4().hex[:8]}"


def drop_superseded(spark: SparkSession, made: list[str]) -> None:
    """Remove all but the newest two of the versions in ``made``, which the running job wrote itself.

    The last but one stays for readers that opened it before the newest came.
    """
    while len(made) > 2:
        HadoopPaths(spark).delete(made.pop(0), recursive=True)


def _republish(snapshot: str):
    made: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole result.  Each batch publishes a
        # new version folder beside the earlier ones, so a replayed batch only
        # adds an identical version.
        # The shuffle keeps the state updates parallel.
        version = new_version(snapshot, batch_id)
        write_csv_folder(batch.repartition(1), version)
        made.append(version)
        drop_superseded(batch.sparkSession, made)

    return publish


def running_era_by_year(
    spark: SparkSession,
    landing: str,
    snapshot: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """Update the running mean ERA per season and republish it as CSV after each batch.

    The result has one row per season seen so far; there is no watermark, so a
    late line of any season still updates that season's mean.  Each batch
    publishes the whole result as a new version folder under ``snapshot``
    (``batch-<time>-<id>-<tag>``); readers take the newest complete one.  Returns
    that latest snapshot read back with its schema.
    """
    query = (
        era_by_year(feed_stream(spark, landing, max_files_per_trigger, max_file_age))
        .writeStream.outputMode("complete")
        .foreachBatch(_republish(snapshot))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_era_snapshot(spark, snapshot)


def latest_snapshot(spark: SparkSession, snapshot: str) -> str:
    """The newest complete version folder under ``snapshot``."""
    paths = HadoopPaths(spark)
    for name in sorted(paths.list_names(snapshot), reverse=True):
        if name.startswith(SNAPSHOT_PREFIX) and paths.exists(f"{snapshot}/{name}/_SUCCESS"):
            return f"{snapshot}/{name}"
    raise FileNotFoundError(f"no complete snapshot under {snapshot}")


def read_era_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """The latest published snapshot as (yearID, avg_ERA)."""
    published = (
        spark.read.schema(SNAPSHOT_SCHEMA)
        .option("header", True)
        .option("mode", "FAILFAST")
        .csv(latest_snapshot(spark, snapshot))
    )
    return published.select("yearID", F.col(f"`{ERA_MEAN_LABEL}`").alias("avg_ERA"))
