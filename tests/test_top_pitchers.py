import pytest

from seasonbook.plans import top_pitchers as m
from tests.conftest import rows

LINE = "yearID int, playerID string, teamID string, ERA double, W int, L int"


@pytest.fixture
def tables(spark):
    pitching = spark.createDataFrame(
        [
            (2000, "a", "X", 1.0, 3, 1), (2000, "a", "Y", 9.0, 0, 5),  # team Y is ignored
            (2000, "b", "X", 2.0, 3, 1),
            (2000, "c", "X", 2.0, 1, 3),  # ties b on ERA, worse ratio ranks first
            (2000, "d", "X", 0.5, 9, 0),  # best ERA, never in the post-season
            (2000, "e", "X", None, 1, 0),  # NULL ERA is dropped
            (2001, "a", "X", 4.0, 0, 0),  # 0-0 record
        ],
        LINE,
    )
    pitching_post = spark.createDataFrame(
        [
            (2000, "a", "X", 2.0, 1, 0), (2000, "a", "X", 4.0, 0, 1),
            (2000, "b", "X", 1.0, 1, 0),
            (2000, "c", "X", 5.0, 0, 0),
            (2000, "e", "X", 1.0, 1, 0),
            (2001, "a", "X", 3.0, 1, 0),
        ],
        LINE,
    )
    return pitching, pitching_post


def test_report_k2(spark, tables):
    report = m.top_pitchers(*tables, k=2)
    assert rows(report) == [
        (2000, "a", 1.5, 0.5, 4.0, 0.5),
        (2000, "c", 1.5, 0.5, 4.0, 0.5),
        (2001, "a", 4.0, None, 3.0, 1.0),
    ]


def test_report_k10(spark, tables):
    report = m.top_pitchers(*tables)
    assert report.columns == [
        "Year", "Player", "Regular Season ERA", "Regular Season Win/Loss", "Post-season ERA", "Post-season Win/Loss",
    ]
    expected_2000 = (round(5 / 3, 9), round(1.75 / 3, 9), 3.0, 0.75)
    assert rows(report) == [
        (2000, "a", *expected_2000), (2000, "b", *expected_2000), (2000, "c", *expected_2000),
        (2001, "a", 4.0, None, 3.0, 1.0),
    ]


def test_rank_order(spark, tables):
    ranked = rows(m.pitcher_year_rank(*tables).select("yearID", "playerID", "rank"))
    assert ranked == [(2000, "a", 1), (2000, "b", 3), (2000, "c", 2), (2001, "a", 1)]


def test_eligibility_is_per_team_and_not_multiplied(spark, tables):
    pitching, pitching_post = tables
    eligible = rows(m.eligible_regular_rows(pitching, pitching_post))
    assert eligible == [
        (2000, "a", "X", 1.0, 3, 1), (2000, "b", "X", 2.0, 3, 1), (2000, "c", "X", 2.0, 1, 3), (2001, "a", "X", 4.0, 0, 0),
    ]


def test_top_k_keeps_small_seasons_whole_and_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    lines = [
        (1990 + rng.randrange(3), f"p{rng.randrange(40)}", "T", rng.choice([1.0, 2.0, 3.5, 4.25]), rng.randrange(3), rng.randrange(3))
        for _ in range(300)
    ]
    pitching = spark.createDataFrame(lines, LINE)
    post = pitching.select("yearID", "playerID", "teamID", "ERA", "W", "L")
    got = rows(m.top_regular_pitchers(pitching, post, k=5).select("yearID", "playerID", "rank"))

    by_player = {}
    for year, player, _, era, w, l in lines:
        s = by_player.setdefault((year, player), [0.0, 0, 0, 0])
        s[0] += era
        s[1] += 1
        s[2] += w
        s[3] += l
    expected = []
    for year in sorted({y for y, _ in by_player}):
        players = []
        for (y, p), (era_sum, n, w, l) in by_player.items():
            if y == year:
                ratio = None if w + l == 0 else w / (w + l)
                players.append((era_sum / n, ratio is not None, ratio or 0.0, p))
        players.sort()
        expected += [(year, p, i + 1) for i, (_, _, _, p) in enumerate(players[:5])]
    assert got == sorted(expected)


def test_distributed_numbering_matches_a_window(spark):
    import random

    from pyspark.sql import functions as F

    from seasonbook.operators.ranking import number_in_order, number_within_group

    rng = random.Random(11)
    # a hot season holding most rows, a NULL season and many small ones
    data = [
        (2000 if rng.random() < 0.5 else rng.choice([None, 1990, 1991, 1992]), f"p{i}",
         rng.choice([1.0, 2.0, 3.5, None]), rng.choice([0.5, None, 0.25]))
        for i in range(5000)
    ]
    df = spark.createDataFrame(data, "yearID int, playerID string, era double, win_ratio double")
    order = [F.col("era").asc(), F.col("win_ratio").asc_nulls_first(), F.col("playerID").asc()]
    expected = rows(number_within_group(df, ["yearID"], order))
    assert rows(number_in_order(df, ["yearID"], order, partitions=7)) == expected
    assert rows(number_in_order(df, ["yearID"], order)) == expected


def test_report_job_orders_rows(spark, data_root):
    import os

    report = m.top_pitchers_report(spark, os.path.join(data_root, "sf0.01"))
    keys = [(r.Year, r.Player) for r in report.collect()]
    assert keys == sorted(keys)
