import os
import uuid

import pytest
from pyspark.sql import functions as F

from seasonbook.sources.tables import read_season_table
from seasonbook.streaming import ingest_feed, running_era_by_year
from tests.conftest import rows


@pytest.fixture
def feed(spark, data_root):
    return read_season_table(spark, os.path.join(data_root, "odd"), "pitching_feed")


@pytest.fixture
def base(scratch):
    return os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")


def waves(feed):
    bounds = [F.lit(b).cast("timestamp_ntz") for b in ("2016-06-01 00:00:00", "2016-09-01 00:00:00")]
    return [
        feed.where(F.col("loaded_at") < bounds[0]),
        feed.where((F.col("loaded_at") >= bounds[0]) & (F.col("loaded_at") < bounds[1])),
        feed.where(F.col("loaded_at") >= bounds[1]),
    ]


def test_ingest_survives_restarts_without_loss_or_repeats(spark, feed, base):
    landing, table, checkpoint = f"{base}/landing", f"{base}/table", f"{base}/checkpoint"
    for wave in waves(feed):
        wave.write.mode("append").parquet(landing)
        landed = ingest_feed(spark, landing, table, checkpoint, max_files_per_trigger=2)
    # a restart with no new files writes nothing more
    landed = ingest_feed(spark, landing, table, checkpoint)
    assert landed.columns == feed.columns
    assert rows(landed) == rows(feed)


def test_running_mean_equals_batch_mean_after_restarts(spark, feed, base):
    landing, snapshot, checkpoint = f"{base}/landing", f"{base}/snapshot", f"{base}/checkpoint"
    for wave in waves(feed):
        wave.write.mode("append").parquet(landing)
        result = running_era_by_year(spark, landing, snapshot, checkpoint, max_files_per_trigger=2)
    batch = feed.groupBy("yearID").agg(F.avg("ERA").alias("avg_ERA"))
    assert rows(result) == rows(batch)
    versions = sorted(n for n in os.listdir(snapshot) if n.startswith("batch-"))
    assert len(versions) >= 3  # no run removes what an earlier one wrote
    latest = os.path.join(snapshot, versions[-1])
    part = next(n for n in os.listdir(latest) if n.startswith("part-"))
    with open(os.path.join(latest, part)) as handle:
        assert handle.readline().strip() == "yearID,avg(ERA)"


def test_a_run_of_many_batches_leaves_its_newest_two_versions(spark, feed, base):
    feed.repartition(4).write.parquet(f"{base}/landing")
    result = running_era_by_year(spark, f"{base}/landing", f"{base}/snapshot", f"{base}/checkpoint", max_files_per_trigger=1)
    assert rows(result) == rows(feed.groupBy("yearID").agg(F.avg("ERA").alias("avg_ERA")))
    assert len(os.listdir(f"{base}/snapshot")) == 2


def test_old_file_times_are_read_with_a_larger_max_file_age(spark, feed, base):
    landing, table, checkpoint = f"{base}/landing", f"{base}/table", f"{base}/checkpoint"
    early, middle, late = waves(feed)
    early.write.mode("append").parquet(landing)
    ingest_feed(spark, landing, table, checkpoint, max_file_age="3650d")
    # the later waves are copied in with file times ten days older than the first wave
    late.unionByName(middle).write.parquet(f"{base}/staged")
    first_file = next(n for n in os.listdir(landing) if n.endswith(".parquet"))
    old = os.path.getmtime(os.path.join(landing, first_file)) - 10 * 86400
    for name in os.listdir(f"{base}/staged"):
        if name.endswith(".parquet"):
            os.utime(os.path.join(f"{base}/staged", name), (old, old))
            os.link(os.path.join(f"{base}/staged", name), os.path.join(landing, "late-" + name))
    landed = ingest_feed(spark, landing, table, checkpoint, max_file_age="3650d")
    assert rows(landed) == rows(feed)
