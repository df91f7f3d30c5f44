import datetime as dt

from seasonbook.plans import pitching_seasons as m
from seasonbook.sources.tables import TABLE_SCHEMAS
from tests.conftest import rows


def test_season_era_weights_innings(spark):
    pitching = spark.createDataFrame(
        [
            ("a", 2000, 1, 27, 3, 3.0),  # a full game, 3 earned runs
            ("a", 2000, 2, 3, 3, 27.0),  # one inning, 3 earned runs
            ("b", 2000, 1, 0, 1, None),  # no outs recorded
        ],
        "playerID string, yearID int, stint int, IPouts int, ER int, ERA double",
    )
    got = rows(m.pitcher_season_totals(pitching))
    assert got == [("a", 2000, 2, 30, 6, 5.4, 15.0), ("b", 2000, 1, 0, 1, None, None)]


def test_latest_delivery_per_feed_id(spark):
    t = dt.datetime
    line = dict(yearID=2016, playerID="p", teamID="T", stint=1, W=1, L=0, IPouts=9, ER=1, ERA=3.0)
    data = [
        (1, t(2016, 4, 1), *line.values()),
        (1, t(2016, 5, 1), *line.values()),  # re-delivered later
        (1, t(2016, 5, 1), *line.values()),  # exact copy of the re-delivery
        (2, t(2016, 4, 2), *line.values()),
    ]
    feed = spark.createDataFrame(data, TABLE_SCHEMAS["pitching_feed"])
    got = [(r.feed_id, r.loaded_at) for r in m.feed_latest_lines(feed).orderBy("feed_id").collect()]
    assert got == [(1, t(2016, 5, 1)), (2, t(2016, 4, 2))]
    assert m.feed_latest_lines(feed).columns == feed.columns
