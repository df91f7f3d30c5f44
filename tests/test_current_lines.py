"""The pitching table kept current from a feed: the newest line of a stint wins."""

import datetime as dt
import os
import uuid

from seasonbook.sources.tables import TABLE_SCHEMAS
from seasonbook.streaming.upsert import upsert_feed

DAY = dt.datetime(2016, 5, 1)


def pitching_row(player, wins):
    return (player, 2016, 1, "T", "L", wins, 0, 9, 9, 0, 0, 27, 5, 3, 1, 1, 1, 3.0)


def line(feed_id, days, player, wins, era=1.0):
    return (feed_id, DAY + dt.timedelta(days=days), 2016, player, "U", 1, wins, 0, 27, 1, era)


def test_newest_line_wins_in_any_order_and_over_restarts(spark, scratch):
    pitching = spark.createDataFrame(
        [pitching_row("kept", 1), pitching_row("kept", 1), pitching_row("fed", 2)], TABLE_SCHEMAS["pitching"]
    )
    base = os.path.join(scratch, f"upsert-{uuid.uuid4().hex[:8]}")
    waves = [
        [line(5, 9, "fed", 7, None), line(4, 9, "fed", 6)],  # same time: the larger feed_id wins
        [line(9, 1, "fed", 3), line(1, 1, "new", 4), line(1, 1, "new", 4)],  # an older line, late; a stint the table lacks
        [],
    ]
    for wave in waves:
        spark.createDataFrame(wave, TABLE_SCHEMAS["pitching_feed"]).write.mode("append").parquet(f"{base}/landing")
        table = upsert_feed(spark, f"{base}/landing", pitching, f"{base}/table", f"{base}/checkpoint")
    found = {(r.playerID, r.teamID, r.lgID, r.W, r.G, r.ERA, r.feed_id) for r in table.collect()}
    assert table.count() == 3
    assert found == {("kept", "T", "L", 1, 9, 3.0, None), ("fed", "U", "L", 7, 9, None, 5), ("new", "U", None, 4, None, 1.0, 1)}
    assert table.columns == [*TABLE_SCHEMAS["pitching"].names, "feed_id", "loaded_at"]
