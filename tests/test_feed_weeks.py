"""Weekly feed counts on a hand-worked table."""

from datetime import date, datetime

from seasonbook.streaming.arrivals import weekly_arrivals


def test_weeks_count_new_lines_redeliveries_and_backfills(spark):
    monday, later, next_week = datetime(2016, 4, 4), datetime(2016, 4, 10, 23, 30), datetime(2016, 4, 11)
    rows = [(1, monday, 2016), (1, monday, 2016), (1, next_week, 2016), (2, later, 1950), (2, next_week, 1950), (3, next_week, None)]
    lines = spark.createDataFrame(rows, "feed_id long, loaded_at timestamp_ntz, yearID int")
    found = [tuple(row) for row in weekly_arrivals(lines).orderBy("week_start").collect()]
    assert found == [(date(2016, 4, 4), 2, 0, 1, None), (date(2016, 4, 11), 1, 2, 0, (168 + 0.5) / 2)]
    assert weekly_arrivals(lines.limit(0)).isEmpty()
