"""Payrolls by division, with subtotals for each league and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonbook.sources.tables import SeasonTables

GROUPS = ["yearID", "lgID", "divID"]


def payroll_breakdown(salaries: DataFrame, teams: DataFrame) -> DataFrame:
    """Teams, players, payroll and share of the season's payroll per division, league and season.

    Exact copies of a row count once.  Team seasons without a division, or
    missing from ``teams``, form a group of their own.  Salaries are added up per
    player and team first, so the three levels share one small table.
    """
    divisions = teams.select("yearID", "teamID", "divID").distinct()
    paid = salaries.distinct().groupBy("yearID", "lgID", "teamID", "playerID").agg(F.sum("salary").alias("salary"))
    levels = paid.join(divisions, ["yearID", "teamID"], "left").groupingSets([GROUPS, GROUPS[:2], GROUPS[:1]], *GROUPS)
    totals = levels.agg(
        F.grouping_id().alias("rolled_up"),
        F.count_distinct("teamID").alias("teams"),
        F.count_distinct("playerID").alias("players"),
        F.sum("salary").alias("payroll"),
    )
    season = F.max(F.when(F.col("rolled_up") == 3, F.col("payroll"))).over(Window.partitionBy("yearID"))
    return totals.select(
        F.element_at(F.array(F.lit("division"), F.lit("league"), F.lit(None), F.lit("season")), F.col("rolled_up").cast("int") + 1).alias("level"),
        *GROUPS,
        "teams",
        "players",
        "payroll",
        F.try_divide(F.col("payroll").cast("double"), season.cast("double")).alias("season_share"),
    )


def payroll_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every season's payroll by league and division."""
    tables = SeasonTables(spark, folder)
    return payroll_breakdown(tables.salaries, tables.teams)


PAYROLL_BREAKDOWN_SQL = """
WITH paid AS (
    SELECT s.*, t.divID FROM (SELECT DISTINCT * FROM salaries) s
    LEFT JOIN (SELECT DISTINCT yearID, teamID, divID FROM teams) t USING (yearID, teamID)
), levels AS (
    SELECT 'division' AS level, yearID, lgID, divID, count(DISTINCT teamID) AS teams, count(DISTINCT playerID) AS players, sum(salary)::BIGINT AS payroll
    FROM paid GROUP BY ALL
    UNION ALL
    SELECT 'league', yearID, lgID, NULL, count(DISTINCT teamID), count(DISTINCT playerID), sum(salary)::BIGINT FROM paid GROUP BY ALL
    UNION ALL
    SELECT 'season', yearID, NULL, NULL, count(DISTINCT teamID), count(DISTINCT playerID), sum(salary)::BIGINT FROM paid GROUP BY ALL
)
SELECT l.*, l.payroll::DOUBLE / nullif(s.payroll, 0) AS season_share
FROM levels l JOIN (SELECT yearID, payroll FROM levels WHERE level = 'season') s USING (yearID)
"""
