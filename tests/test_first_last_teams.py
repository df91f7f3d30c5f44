import pytest

from seasonbook.plans import first_last_teams as m
from tests.conftest import rows


@pytest.fixture
def teams(spark):
    return spark.createDataFrame(
        [
            (2000, "A", 1, 5000), (2000, "B", 2, 5100), (2000, "C", 3, 5200),
            (2000, "D", 1, 5300), (2000, "E", 2, 5400),  # bottom of a smaller division
            (2000, "F", 4, None),  # dropped before the maximum
            (2001, "A", 1, 5500),  # first and last
            (2001, "B", None, 5600),
        ],
        "yearID int, teamID string, Rank int, AB int",
    )


def test_report_keeps_repeats(spark, teams):
    report = m.first_last_teams(teams)
    assert report.columns == ["Team ID", "Year", "Rank", "At Bats"]
    assert rows(report) == [
        ("A", 2000, 1, 5000), ("A", 2001, 1, 5500), ("A", 2001, 1, 5500), ("C", 2000, 3, 5200), ("D", 2000, 1, 5300),
    ]


def test_last_rank_and_ties(spark, teams):
    teams = teams.union(spark.createDataFrame([(2000, "G", 3, 4000)], teams.schema))
    assert rows(m.year_last_rank(teams)) == [(2000, 3), (2001, 1)]
    assert rows(m.last_place_teams(teams)) == [("A", 2001, 1, 5500), ("C", 2000, 3, 5200), ("G", 2000, 3, 4000)]
    assert rows(m.first_place_teams(teams)) == [("A", 2000, 1, 5000), ("A", 2001, 1, 5500), ("D", 2000, 1, 5300)]


def test_group_max_keeps_a_null_group(spark):
    from seasonbook.operators.joins import rows_at_group_max

    df = spark.createDataFrame([(None, 1), (None, 3), (1, 2), (1, None)], "g int, v int")
    assert rows(rows_at_group_max(df, ["g"], "v")) == [(1, 2), (None, 3)]
