import pytest

from seasonbook.plans import salary_by_role as m
from tests.conftest import rows

APPEARANCE_SCHEMA = "playerID string, yearID int, teamID string, G_1B int, G_2B int, G_3B int, G_SS int, G_P int"
SALARY_SCHEMA = "playerID string, yearID int, salary bigint"


@pytest.fixture
def tables(spark):
    appearances = spark.createDataFrame(
        [
            ("a", 2000, "X", 0, 0, 0, 0, 30),  # pitcher
            ("b", 2000, "X", 5, 0, 0, 0, 5),  # tie goes to Fielding
            ("c", 2000, "X", 0, 0, 0, 0, 0),  # no role
            ("d", 2000, "X", 10, 0, 0, 0, 0),  # two appearance rows
            ("d", 2000, "Y", 0, 20, 0, 0, 0),
            ("e", 2000, "X", None, 0, 0, 0, 40),  # NULL infield count: no role
            ("f", 2000, "X", 3, 0, 0, 0, None),  # NULL pitcher count: Fielding
            ("a", 2001, "X", 0, 0, 0, 0, 10),  # a season with one role
        ],
        APPEARANCE_SCHEMA,
    )
    salaries = spark.createDataFrame(
        [
            ("a", 2000, 100), ("b", 2000, 300), ("c", 2000, 500), ("d", 2000, 800),
            ("e", 2000, 900), ("f", 2000, 1100), ("g", 2000, 50), ("a", 2001, 200),
        ],
        SALARY_SCHEMA,
    )
    return salaries, appearances


def test_roles_follow_first_matching_rule(spark, tables):
    _, appearances = tables
    got = {(r.playerID, r.teamID): r.role for r in m.appearance_roles(appearances).collect() if r.yearID == 2000}
    assert got == {
        ("a", "X"): "Pitching", ("b", "X"): "Fielding", ("c", "X"): None, ("d", "X"): "Fielding",
        ("d", "Y"): "Fielding", ("e", "X"): None, ("f", "X"): "Fielding",
    }


def test_report_values(spark, tables):
    report = m.salary_by_role(*tables)
    assert report.columns == ["Year", "Fielding", "Pitching"]
    assert [t for _, t in report.dtypes] == ["int", "double", "double"]
    assert rows(report) == [(2000, 750.0, 100.0), (2001, None, 200.0)]


def test_pairs_keep_fan_out(spark, tables):
    salaries, appearances = tables
    # two salary rows for d and a repeated appearance row multiply the pairs
    salaries = salaries.union(spark.createDataFrame([("d", 2000, 400)], SALARY_SCHEMA))
    appearances = appearances.union(appearances.where("playerID = 'd' AND teamID = 'X'"))
    got = rows(m.salary_role_pairs(salaries, appearances))
    brute = rows(
        salaries.join(m.appearance_roles(appearances).where("role IS NOT NULL"), ["playerID", "yearID"])
        .select("playerID", "yearID", "salary", "role")
    )
    assert got == brute
    assert sum(1 for r in got if r[0] == "d") == 2 * 3


def test_long_form_counts_non_null_pairs(spark, tables):
    salaries, appearances = tables
    salaries = salaries.union(spark.createDataFrame([("a", 2000, None)], SALARY_SCHEMA))
    got = rows(m.salary_means_by_year_role(salaries, appearances))
    assert got == [(2000, "Fielding", 750.0, 4), (2000, "Pitching", 100.0, 1), (2001, "Pitching", 200.0, 1)]


def test_season_with_only_null_salaries_gives_null(spark):
    appearances = spark.createDataFrame([("a", 1999, "X", 0, 0, 0, 0, 3)], APPEARANCE_SCHEMA)
    salaries = spark.createDataFrame([("a", 1999, None)], SALARY_SCHEMA)
    assert rows(m.salary_means_by_year_role(salaries, appearances)) == [(1999, "Pitching", None, 0)]
    assert rows(m.salary_by_role(salaries, appearances)) == [(1999, None, None)]


def test_ids_match_exactly(spark):
    appearances = spark.createDataFrame([("a", 2000, "X", 0, 0, 0, 0, 3)], APPEARANCE_SCHEMA)
    salaries = spark.createDataFrame([("A", 2000, 10), ("a ", 2000, 20)], SALARY_SCHEMA)
    assert m.salary_by_role(salaries, appearances).count() == 0


def test_large_counts_expand_in_bounded_chunks(spark):
    from seasonbook.operators.joins import replicate_rows, split_counts

    counts = spark.createDataFrame([("k", 2500), ("j", 3), ("z", 0)], "key string, n bigint")
    chunks = split_counts(counts, "n", chunk=1000)
    assert sorted((r.key, r.n) for r in chunks.collect()) == [("j", 3), ("k", 500), ("k", 1000), ("k", 1000)]
    expanded = replicate_rows(chunks, "n")
    assert sum(1 for r in expanded.collect() if r.key == "k") == 2500
    assert expanded.count() == 2503


def test_hot_player_season_pairs(spark):
    # one player-season holds most appearance rows (made-up rows for the test)
    appearances = spark.createDataFrame(
        [("hot", 2000, f"T{i % 7}", 0, 0, 0, 0, 5) for i in range(3000)] + [("b", 2000, "X", 5, 0, 0, 0, 0)],
        APPEARANCE_SCHEMA,
    )
    salaries = spark.createDataFrame([("hot", 2000, 10), ("hot", 2000, 20), ("b", 2000, 7)], SALARY_SCHEMA)
    pairs = m.salary_role_pairs(salaries, appearances)
    assert pairs.count() == 2 * 3000 + 1
    assert rows(m.salary_means_by_year_role(salaries, appearances)) == [
        (2000, "Fielding", 7.0, 1), (2000, "Pitching", 15.0, 6000),
    ]
