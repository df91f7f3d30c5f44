"""The physical plans the reports rely on at scale."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from seasonbook.plans import first_last_teams, hof_allstar, profiling, salary_by_role, top_pitchers
from seasonbook.sources.tables import SeasonTables


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return SeasonTables(spark, os.path.join(data_root, "sf0.01"))


def reports(tables):
    return {
        "salary": salary_by_role.salary_by_role(tables.salaries, tables.appearances),
        "pairs": salary_by_role.salary_role_pairs(tables.salaries, tables.appearances),
        "hof": hof_allstar.hof_allstar_pitchers(tables.hall_of_fame, tables.allstar_full, tables.pitching),
        "top": top_pitchers.top_pitchers(tables.pitching, tables.pitching_post),
        "teams": first_last_teams.first_last_teams(tables.teams),
        "nulls": profiling.null_counts_by_column({"teams": tables.teams, "pitching": tables.pitching}),
    }


def test_no_python_udf_and_no_cartesian_product(tables):
    for name, df in reports(tables).items():
        text = plan(df)
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in text, (name, forbidden)


def test_top_k_is_cut_before_the_shuffle(tables):
    text = plan(top_pitchers.top_pitchers(tables.pitching, tables.pitching_post))
    assert "WindowGroupLimit" in text
    assert "Partial" in text


def test_filters_and_columns_reach_the_scan(tables):
    text = plan(top_pitchers.complete_rows(tables.pitching))
    assert "PushedFilters: [IsNotNull(ERA), IsNotNull(W), IsNotNull(L)]" in text
    assert "ReadSchema: struct<playerID:string,yearID:int,teamID:string,W:int,L:int,ERA:double>" in text
    text = plan(hof_allstar.inducted_rows(tables.hall_of_fame))
    assert "EqualTo(inducted,Y)" in text
    assert "ReadSchema: struct<playerID:string,yearID:int,inducted:string>" in text


def test_salary_pairs_are_counted_not_built(tables):
    text = plan(salary_by_role.salary_by_role(tables.salaries, tables.appearances))
    # both sides are pre-aggregated before they are joined, and no row is repeated
    assert text.count("partial_count") >= 2
    assert "array_repeat" not in text


def test_hall_of_fame_reads_allstar_games_once(tables):
    text = plan(hof_allstar.hof_allstar_pitchers(tables.hall_of_fame, tables.allstar_full, tables.pitching))
    assert text.count("allstar_full.parquet") == 1


def test_last_place_aggregates_instead_of_a_window(tables):
    text = plan(first_last_teams.last_place_teams(tables.teams))
    assert "Window" not in text
    assert "LeftSemi" in text


@contextlib.contextmanager
def settings(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_a_hot_salary_key_is_split_across_tasks(spark):
    # made-up rows: one player-season holds almost every salary row
    appearances = spark.createDataFrame(
        [(f"p{i % 50}", 2000, "T", 0, 0, 0, 0, 3) for i in range(200)] + [("hot", 2000, "T", 0, 0, 0, 0, 3)],
        "playerID string, yearID int, teamID string, G_1B int, G_2B int, G_3B int, G_SS int, G_P int",
    )
    salaries = spark.createDataFrame(
        [("hot", 2000, i) for i in range(20000)] + [(f"p{i}", 2000, i) for i in range(50)],
        "playerID string, yearID int, salary bigint",
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        pairs = salary_by_role.salary_role_pairs(salaries, appearances)
        assert len(pairs.collect()) == 20000 + 200
        executed = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in executed


def test_the_pairs_of_a_hot_player_are_spread_at_default_settings(spark):
    appearances = spark.createDataFrame(
        [("hot", 2000, "T", 0, 0, 0, 0, 3)] * 200,
        "playerID string, yearID int, teamID string, G_1B int, G_2B int, G_3B int, G_SS int, G_P int",
    )
    salaries = spark.createDataFrame([("hot", 2000, 5)] * 400, "playerID string, yearID int, salary bigint")
    pairs = salary_by_role.salary_role_pairs(salaries, appearances)
    shares = [row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 80_000
    assert max(shares) < 20_000


def test_rankings_read_teams_twice_and_shuffle_only_the_last_places(tables):
    text = plan(first_last_teams.first_last_teams(tables.teams))
    assert text.count("teams.parquet") == 2
    assert text.count("hashpartitioning(") == 1
    assert "BroadcastHashJoin" in text


def test_latest_feed_lines_aggregate_partially(tables):
    from seasonbook.plans.pitching_seasons import feed_latest_lines

    text = plan(feed_latest_lines(tables.pitching_feed))
    assert "partial_max_by" in text
    assert "Window" not in text
