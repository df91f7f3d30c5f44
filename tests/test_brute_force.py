"""The count-based fan-out reports against plain pairwise computation on random tables."""

import random
from collections import defaultdict

import pytest

from seasonbook.plans import hof_allstar, salary_by_role

APPEARANCE_SCHEMA = "playerID string, yearID int, teamID string, G_1B int, G_2B int, G_3B int, G_SS int, G_P int"


def maybe(rng, value, null_rate=0.1):
    return None if rng.random() < null_rate else value


def role_of(row):
    _, _, _, g1, g2, g3, gs, gp = row
    infield = None if None in (g1, g2, g3, gs) else g1 + g2 + g3 + gs
    if infield is None:
        return None
    if gp is not None and gp > infield:
        return "Pitching"
    if infield > 0:
        return "Fielding"
    return None


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_salary_means_match_pairwise_means(spark, seed):
    rng = random.Random(seed)
    players = ["hot"] * 6 + [f"p{i}" for i in range(8)]  # one player holds many rows
    appearances = [
        (rng.choice(players), rng.choice([2000, 2001]), rng.choice("XY"),
         *[maybe(rng, rng.randrange(4), 0.05) for _ in range(4)], maybe(rng, rng.randrange(6), 0.05))
        for _ in range(120)
    ]
    appearances += appearances[:10]  # exact repeats
    salaries = [(rng.choice(players), rng.choice([2000, 2001]), maybe(rng, rng.randrange(1, 10**6))) for _ in range(40)]
    a_df = spark.createDataFrame(appearances, APPEARANCE_SCHEMA)
    s_df = spark.createDataFrame(salaries, "playerID string, yearID int, salary bigint")

    sums = defaultdict(lambda: [0, 0, 0])
    for player, year, salary in salaries:
        for row in appearances:
            role = role_of(row)
            if row[0] == player and row[1] == year and role is not None:
                cell = sums[(year, role)]
                cell[2] += 1
                if salary is not None:
                    cell[0] += salary
                    cell[1] += 1
    expected = sorted((y, r, (s / n) if n else None, n) for (y, r), (s, n, _) in sums.items())
    got = sorted(tuple(r) for r in salary_by_role.salary_means_by_year_role(s_df, a_df).collect())
    assert [g[:2] + (g[3],) for g in got] == [e[:2] + (e[3],) for e in expected]
    for g, e in zip(got, expected):
        assert (g[2] is None and e[2] is None) or g[2] == pytest.approx(e[2], rel=1e-12)
    assert salary_by_role.salary_role_pairs(s_df, a_df).count() == sum(c[2] for c in sums.values())


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_allstar_era_matches_pairwise_mean(spark, seed):
    rng = random.Random(seed)
    players = ["a", "a", "a", "b", "c", "d"]
    allstar = [(rng.choice(players), rng.choice([1960, 1961, 1962]), maybe(rng, rng.choice([0, 1]))) for _ in range(30)]
    pitching = [(rng.choice(players), rng.choice([1960, 1961, 1962]), maybe(rng, rng.randrange(0, 900) / 100)) for _ in range(30)]
    a_df = spark.createDataFrame(allstar, "playerID string, yearID int, GP int")
    p_df = spark.createDataFrame(pitching, "playerID string, yearID int, ERA double")

    pairs = defaultdict(list)
    for player, year, gp in allstar:
        if gp != 1:
            continue
        for p_player, p_year, era in pitching:
            if p_player == player and p_year == year:
                pairs[player].append(era)
    expected = {}
    for player, eras in pairs.items():
        known = [e for e in eras if e is not None]
        expected[player] = ((sum(known) / len(known)) if known else None, len(eras))
    got = {r.playerID: (r.avg_era, r.pairs) for r in hof_allstar.allstar_year_era(a_df, p_df).collect()}
    assert set(got) == set(expected)
    for player, (era, n) in expected.items():
        assert got[player][1] == n
        assert (era is None and got[player][0] is None) or got[player][0] == pytest.approx(era, rel=1e-12)


@pytest.mark.parametrize("seed", [8, 9, 10])
def test_contract_findings_match_direct_counts(spark, seed):
    from seasonbook.contracts import contract_findings, get_contract

    rng = random.Random(seed)
    rows = [
        (rng.choice(["A", "B", None]), rng.choice([2000, 2001, None]), maybe(rng, rng.randrange(3), 0.2),
         rng.choice([1, 2, None, 3]))
        for _ in range(60)
    ]
    df = spark.createDataFrame(rows, "`Team ID` string, Year int, Rank int, `At Bats` int")
    got = {(r.check, r.column): r.violations for r in contract_findings(df, get_contract("Rankings")).collect()}

    columns = ["Team ID", "Year", "Rank", "At Bats"]
    expected = {("columns", c): 0 for c in columns}
    expected.update({("types", c): 0 for c in columns})
    expected.update({("not_null", c): sum(1 for r in rows if r[i] is None) for i, c in enumerate(columns)})
    expected[("unique_key", "Team ID,Year")] = len(rows) - len({(r[0], r[1]) for r in rows})
    assert got == expected
