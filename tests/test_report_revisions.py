import os
import uuid

from pyspark.sql import functions as F

from seasonbook.plans.top_pitchers import top_pitchers
from seasonbook.sources.tables import SeasonTables
from seasonbook.streaming.revisions import report_revisions, revise_top_pitchers
from tests.conftest import rows

REPORT = "Year int, Player string, era double, ratio double, post_era double, post_ratio double"


def test_only_added_removed_and_changed_rows_are_listed(spark):
    old = [(2000, "gone", 1.0, 0.5, 2.0, None), (2000, "same", 1.0, 0.5, 2.0, None), (2001, "moved", 1.0, 0.5, 2.0, None), (2001, "null", 1.0, None, 2.0, 0.0)]
    new = [(2000, "new", 1.0, 0.5, 2.0, None), (2000, "same", 1.0 + 1e-12, 0.5, 2.0, None), (2001, "moved", 1.5, 0.5, 2.0, None), (2001, "null", 1.0, 0.0, 2.0, 0.0)]
    found = report_revisions(spark.createDataFrame(old, REPORT), spark.createDataFrame(new, REPORT))
    assert rows(found.select("Year", "Player", "change", "old_regular_ERA", "new_regular_ERA")) == [
        (2000, "gone", "removed", 1.0, None),
        (2000, "new", "added", None, 1.0),
        (2001, "moved", "changed", 1.0, 1.5),
        (2001, "null", "changed", 1.0, 1.0),
    ]


def test_published_report_follows_the_feed(spark, data_root, scratch):
    tables = SeasonTables(spark, os.path.join(data_root, "sf0.01"))
    base = os.path.join(scratch, f"revisions-{uuid.uuid4().hex[:8]}")
    # The best pitcher of one season turns out to have been the worst.
    year, player = top_pitchers(tables.pitching, tables.pitching_post).orderBy("Year", "Player").select("Year", "Player").first()
    line = tables.pitching.where((F.col("yearID") == year) & (F.col("playerID") == player)).dropDuplicates(["stint"])
    feed = tables.pitching_feed
    values = {"feed_id": F.lit(1), "loaded_at": F.lit("2016-05-01").cast("timestamp_ntz"), "ERA": F.lit(99.0)}
    line.select(*(values.get(name, F.col(name) if name in line.columns else F.lit(None)).cast(feed.schema[name].dataType).alias(name) for name in feed.columns)).write.parquet(f"{base}/landing")
    found = revise_top_pitchers(spark, f"{base}/landing", tables.pitching, tables.pitching_post, f"{base}/table", f"{base}/checkpoint", f"{base}/published")
    changes = found.where(F.col("Year") == year)
    assert not changes.isEmpty()
    published = spark.read.option("header", True).csv(f"{base}/published/Pitching*")
    kept = {row.Player for row in published.where(F.col("Year") == year).collect()}
    assert {row.Player for row in changes.collect() if row.change != "removed"} <= kept
