import pytest

from seasonbook.plans import hof_allstar as m
from tests.conftest import rows


@pytest.fixture
def tables(spark):
    hall_of_fame = spark.createDataFrame(
        [
            ("a", 1990, "N"), ("a", 1992, "Y"), ("a", 1995, "Y"),
            ("b", 1993, "Y"), ("c", 1994, "N"), ("d", 1996, "Y"),
            (None, 1990, "Y"),  # NULL key
            ("e", 1991, "y"),  # lower-case flag does not count
        ],
        "playerID string, yearID int, inducted string",
    )
    allstar_full = spark.createDataFrame(
        [
            ("a", 1960, 1), ("a", 1960, 1), ("a", 1961, 1), ("a", 1962, 0), ("a", 1963, 1),
            ("b", 1960, 1), ("c", 1960, 1), ("d", 1970, 1), ("e", 1970, 1), ("a", 1964, None),
        ],
        "playerID string, yearID int, GP int",
    )
    pitching = spark.createDataFrame(
        [
            ("a", 1960, 2.0), ("a", 1961, 3.0), ("a", 1961, 6.0), ("a", 1962, 9.0),
            ("c", 1960, 1.0), ("d", 1970, None), ("e", 1970, 4.0),
        ],
        "playerID string, yearID int, ERA double",
    )
    return hall_of_fame, allstar_full, pitching


def test_report_values(spark, tables):
    report = m.hof_allstar_pitchers(*tables)
    assert report.columns == ["Player", "ERA", "# All Star Appearances", "Hall of Fame Induction Year"]
    assert [t for _, t in report.dtypes] == ["string", "double", "bigint", "int"]
    assert rows(report) == [("a", 3.25, 4, 1992), ("d", None, 1, 1996)]


def test_intermediate_tables(spark, tables):
    hall_of_fame, allstar_full, pitching = tables
    assert rows(m.inducted_rows(hall_of_fame)) == [("a", 1992), ("a", 1995), ("b", 1993), ("d", 1996), (None, 1990)]
    assert rows(m.induction_years(hall_of_fame)) == [("a", 1992), ("b", 1993), ("d", 1996)]
    assert len(rows(m.allstar_played_rows(allstar_full))) == 8
    assert rows(m.inductee_allstar_counts(hall_of_fame, allstar_full)) == [("a", 4), ("b", 1), ("d", 1)]
    # a: 1960 2 games x 2.0, 1961 1 game x (3.0, 6.0): (4 + 9) / 4 over 4 pairs
    assert rows(m.allstar_year_era(allstar_full, pitching)) == [
        ("a", 3.25, 4), ("c", 1.0, 1), ("d", None, 1), ("e", 4.0, 1),
    ]


def test_era_matches_brute_force_pairs(spark, tables):
    _, allstar_full, pitching = tables
    pairs = m.allstar_played_rows(allstar_full).join(pitching, ["playerID", "yearID"])
    brute = rows(pairs.groupBy("playerID").agg({"ERA": "avg", "*": "count"}).select("playerID", "avg(ERA)", "count(1)"))
    assert rows(m.allstar_year_era(allstar_full, pitching)) == brute
