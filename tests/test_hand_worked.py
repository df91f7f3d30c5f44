"""Profiles, row filters and pitcher metrics on small tables with answers worked out by hand."""

import pytest

from seasonbook.plans import careers, first_last_teams, payrolls, profiling, references, top_pitchers
from tests.conftest import rows

LINE = "yearID int, playerID string, teamID string, ERA double, W int, L int"


@pytest.fixture(scope="module")
def pitching(spark):
    return spark.createDataFrame(
        [
            (2000, "a", "T", 2.0, 3, 1),
            (2000, "a", "T", 4.0, 1, 3),
            (2000, "b", "T", 5.0, 0, 0),
            (2000, "c", "U", 1.0, 9, 0),  # reached the post-season with another team
            (2000, "a", "T", None, 1, 1),
            (2000, "a", "T", 1.0, None, 1),
            (2000, "a", "T", 1.0, 1, None),
        ],
        LINE,
    )


@pytest.fixture(scope="module")
def pitching_post(spark):
    return spark.createDataFrame(
        [
            (2000, "a", "T", 1.0, 1, 0),
            (2000, "a", "V", 3.0, 0, 1),
            (2000, "b", "T", 6.0, 1, 1),
            (2000, "b", "T", 6.0, 1, 1),
            (2000, "c", "T", 0.5, 1, 0),
            (2000, "d", "T", None, 1, 0),
        ],
        LINE,
    )


def test_rows_without_era_wins_or_losses_are_dropped(pitching, pitching_post):
    assert rows(top_pitchers.complete_rows(pitching)) == [
        (2000, "a", "T", 2.0, 3, 1),
        (2000, "a", "T", 4.0, 1, 3),
        (2000, "b", "T", 5.0, 0, 0),
        (2000, "c", "U", 1.0, 9, 0),
    ]
    assert len(rows(top_pitchers.complete_rows(pitching_post))) == 5


def test_postseason_stints_are_named_once(pitching_post):
    assert rows(top_pitchers.postseason_stints_distinct(pitching_post)) == [
        (2000, "a", "T"),
        (2000, "a", "V"),
        (2000, "b", "T"),
        (2000, "c", "T"),
    ]


def test_postseason_metrics_cover_all_teams_of_a_pitcher(pitching_post):
    assert rows(top_pitchers.post_pitcher_metrics(pitching_post)) == [
        (2000, "a", 2.0, 0.5, 2),
        (2000, "b", 6.0, 0.5, 2),
        (2000, "c", 0.5, 1.0, 1),
    ]


def test_cohort_means_weigh_each_pitcher_once(pitching, pitching_post):
    assert rows(top_pitchers.top_cohort_means(pitching, pitching_post)) == [(2000, 4.0, 0.5, 4.0, 0.5, 2)]
    assert rows(top_pitchers.top_cohort_means(pitching, pitching_post, k=1)) == [(2000, 3.0, 0.5, 2.0, 0.5, 1)]


def test_teams_need_a_place_and_at_bats(spark):
    teams = spark.createDataFrame(
        [(2000, "A", 1, 10), (2000, "B", None, 10), (2000, "C", 3, None), (2000, "D", 2, 0), (2000, "D", 2, 0)],
        "yearID int, teamID string, Rank int, AB int",
    )
    assert rows(first_last_teams.ranked_teams_rows(teams)) == [(2000, "A", 1, 10), (2000, "D", 2, 0), (2000, "D", 2, 0)]


def test_profiles_count_nulls_rows_and_repeats(spark):
    table = spark.createDataFrame(
        [("a", 2000, 1, "T", float("nan")), ("a", 2000, 1, "T", None), ("", 2000, 2, "U", 1.0), (None, 2001, 1, "T", None)],
        "playerID string, yearID int, stint int, teamID string, ERA double",
    )
    assert rows(profiling.null_counts_by_column({"t": table.select("playerID", "ERA")})) == [("t", "ERA", 2, 4), ("t", "playerID", 1, 4)]
    assert rows(profiling.table_row_counts({"t": table, "u": table.limit(0)})) == [("t", 4), ("u", 0)]
    assert rows(profiling.duplicate_team_seasons(table)) == [(2000, "T", 2)]
    assert rows(profiling.duplicate_pitching_stints(table)) == [("a", 2000, 1, 2)]
    assert rows(profiling.distinct_player_seasons(table)) == [("", 2000), ("a", 2000), (None, 2001)]


def test_a_career_counts_copies_once(spark):
    appearances = spark.createDataFrame(
        [("a", 2000, "T", 5), ("a", 2000, "T", 5), ("a", 2001, "U", None), ("b", 2000, "T", None)],
        "playerID string, yearID int, teamID string, G_all int",
    )
    pitching = spark.createDataFrame(
        [("a", 2000, 1, 3, 1, 27, 2), ("a", 2000, 1, 3, 1, 27, 2), ("b", 2000, 1, 0, 1, 0, 4)],
        "playerID string, yearID int, stint int, W int, L int, IPouts int, ER int",
    )
    salaries = spark.createDataFrame([("a", 2000, 10), ("a", 2000, 10), ("a", 2000, 15)], "playerID string, yearID int, salary bigint")
    allstar = spark.createDataFrame([("a", 2000, 1), ("a", 2000, 1), ("a", 2001, 0)], "playerID string, yearID int, GP int")
    fame = spark.createDataFrame(
        [("a", 2011, "y"), ("a", 2013, "Y"), ("a", 2012, "Y"), (None, 2000, "Y")], "playerID string, yearID int, inducted string"
    )
    assert rows(careers.player_career_summary(appearances, pitching, salaries, allstar, fame)) == [
        ("a", 2000, 2001, 2, 2, 5, 3, 1, 2.0, 25, 1, 2012),
        ("b", 2000, 2000, 1, 1, None, 0, 1, None, None, 0, None),
    ]


def test_payrolls_are_compared_within_the_league(spark):
    teams = spark.createDataFrame(
        [(2000, "A", "L", 4, 1, 1), (2000, "B", "L", 0, 5, None), (2000, "C", "M", 1, 1, 1), (2000, "D", "L", 1, 1, 1)],
        "yearID int, teamID string, lgID string, W int, L int, Rank int",
    )
    salaries = spark.createDataFrame(
        [(2000, "A", "p", 10), (2000, "A", "p", 10), (2000, "A", "p", 20), (2000, "B", "q", 10), (2000, "C", "r", None)],
        "yearID int, teamID string, playerID string, salary bigint",
    )
    assert rows(payrolls.team_payroll_results(teams, salaries)) == [
        (2000, "A", "L", 4, 1, 1, 30, 1, 1.5, 7.5),
        (2000, "B", "L", 0, 5, None, 10, 1, 0.5, None),
        (2000, "C", "M", 1, 1, 1, None, 1, None, None),
    ]


def test_quartiles_interpolate_over_several_lanes(spark, monkeypatch):
    monkeypatch.setattr(payrolls, "LANE_WIDTH", 15)
    appearances = spark.createDataFrame(
        [("a", 2000, "T", 0, 0, 0, 0, 3), ("b", 2000, "T", 0, 0, 0, 0, 3), ("b", 2000, "U", 0, 0, 0, 0, 3), ("n", 2001, "T", 1, 0, 0, 0, 0)],
        "playerID string, yearID int, teamID string, G_1B int, G_2B int, G_3B int, G_SS int, G_P int",
    )
    salaries = spark.createDataFrame(
        [("a", 2000, 10), ("a", 2000, 40), ("b", 2000, 20), ("b", 2000, None), ("n", 2001, None)],
        "playerID string, yearID int, salary bigint",
    )
    # Pitching in 2000 pairs up as 10, 20, 20, 40.
    assert rows(payrolls.role_salary_distribution(salaries, appearances)) == [
        (2000, "Pitching", 17.5, 20.0, 25.0, 22.5, 4),
        (2001, "Fielding", None, None, None, None, 0),
    ]


def test_rows_without_a_partner_are_named_with_their_count(spark):
    def table(*found):
        return spark.createDataFrame(list(found), "playerID string, yearID int, teamID string, category string")

    tables = {
        "teams": table((None, 2000, "T", None)),
        "appearances": table(("a", 2000, "T", None), ("a", 2000, "X", None), ("a", 2000, "X", None)),
        "salaries": table(("a", 2000, "T", None), ("a", 2001, "T", None)),
        "pitching": table(("a", 2000, "T", None)),
        "allstar_full": table(("a", 2000, "T", None)),
        "pitching_post": table(("a", 2000, "X", None)),
        "hall_of_fame": table(("z", 2010, None, "Player"), (None, 2010, None, "Player"), ("m", 2010, None, "Manager")),
    }
    assert rows(references.unmatched_source_rows(tables)) == [
        ("appearances", "teams", None, 2000, "X", 2),
        ("hall_of_fame", "appearances", "z", None, None, 1),
        ("hall_of_fame", "appearances", None, None, None, 1),
        ("pitching_post", "pitching", "a", 2000, "X", 1),
        ("salaries", "appearances", "a", 2001, "T", 1),
    ]
