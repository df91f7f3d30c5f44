import math

import pytest
from pyspark.sql import functions as F

from seasonbook.functions import appearance_role, era_units, field_name, win_ratio
from seasonbook.operators.aggregates import mean_and_win_ratio, metrics_from_totals, pitching_totals


def test_field_names():
    assert field_name("# All Star Appearances") == "All_Star_Appearances"
    assert field_name("Post-season Win/Loss") == "Post_season_Win_Loss"
    assert field_name("Team ID") == "Team_ID"
    assert field_name("Year") == "Year"


def test_role_and_ratio_expressions(spark):
    df = spark.createDataFrame(
        [(3, 0, 0, 0, 0, 3), (0, 0, 0, 0, 0, 0), (None, 1, 1, 1, 1, 9)],
        "G_P int, G_1B int, G_2B int, G_3B int, G_SS int, W int",
    )
    got = [r[0] for r in df.select(appearance_role()).collect()]
    assert got == ["Pitching", None, "Fielding"]
    ratios = [r[0] for r in df.select(win_ratio(F.col("W"), F.col("G_1B"))).collect()]
    assert ratios == [1.0, None, 0.9]


def test_era_units_only_for_exact_values(spark):
    df = spark.createDataFrame([(3.47,), (1 / 3,), (float("nan"),), (None,), (float("inf"),)], "ERA double")
    assert [r[0] for r in df.select(era_units(F.col("ERA"))).collect()] == [3470000, None, None, None, None]


def test_equal_means_tie_however_rows_are_split(spark):
    # 0.1 + 0.2 + 0.3 over three rows equals 0.2 exactly; as doubles the sums differ
    lines = spark.createDataFrame(
        [(1, "a", 0.1, 1, 0), (1, "a", 0.2, 0, 0), (1, "a", 0.3, 0, 0), (1, "b", 0.2, 1, 0)],
        "yearID int, playerID string, ERA double, W int, L int",
    )
    direct = {r.playerID: r.era for r in mean_and_win_ratio(lines, ["yearID", "playerID"]).collect()}
    assert direct["a"] == direct["b"] == 0.2
    # totals of finer groups combine to the same bits
    finer = pitching_totals(lines.withColumn("part", F.col("ERA") > 0.15), ["yearID", "playerID", "part"])
    combined = {r.playerID: r.era for r in metrics_from_totals(finer, ["yearID", "playerID"]).collect()}
    assert combined == direct


def test_inexact_values_fall_back_to_floating_mean(spark):
    lines = spark.createDataFrame(
        [(1, "a", float("nan"), 1, 0), (1, "a", 2.0, 1, 0), (1, "b", 1 / 3, 0, 0), (1, "b", 1.0, 0, 0)],
        "yearID int, playerID string, ERA double, W int, L int",
    )
    got = {r.playerID: (r.era, r.win_ratio, r.rows) for r in mean_and_win_ratio(lines, ["yearID", "playerID"]).collect()}
    assert math.isnan(got["a"][0]) and got["a"][1:] == (1.0, 2)
    assert got["b"][0] == pytest.approx(2 / 3) and got["b"][1] is None
