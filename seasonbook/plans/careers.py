"""One line per player over the whole career.

Exact copies of a row count once in every table, so re-delivered rows do not
inflate games or earnings.  Each table is reduced to one row per player before
the joins, which then need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.plans.hof_allstar import allstar_played_rows, induction_years
from seasonbook.plans.pitching_seasons import OUTS_PER_GAME
from seasonbook.sources.tables import SeasonTables


def player_career_summary(
    appearances: DataFrame, pitching: DataFrame, salaries: DataFrame, allstar_full: DataFrame, hall_of_fame: DataFrame
) -> DataFrame:
    """Seasons, teams, games, pitching record, earnings, All-Star seasons and induction of every player who appeared.

    ``career_ERA`` weighs innings (27 * ER / IPouts) and is NULL without outs.
    Sums skip NULLs, and a sum without any value is NULL.
    """
    careers = (
        appearances.distinct()
        .groupBy("playerID")
        .agg(
            F.min("yearID").alias("first_season"),
            F.max("yearID").alias("last_season"),
            F.count_distinct("yearID").alias("seasons"),
            F.count_distinct("teamID").alias("teams"),
            F.sum("G_all").alias("games"),
        )
    )
    records = (
        pitching.distinct()
        .groupBy("playerID")
        .agg(
            F.sum("W").alias("wins"),
            F.sum("L").alias("losses"),
            F.try_divide(OUTS_PER_GAME * F.sum("ER").cast("double"), F.sum("IPouts").cast("double")).alias("career_ERA"),
        )
    )
    earnings = salaries.distinct().groupBy("playerID").agg(F.sum("salary").alias("earnings"))
    allstars = allstar_played_rows(allstar_full).groupBy("playerID").agg(F.count_distinct("yearID").alias("allstar_seasons"))
    return (
        careers.join(records, "playerID", "left")
        .join(earnings, "playerID", "left")
        .join(allstars, "playerID", "left")
        .join(induction_years(hall_of_fame), "playerID", "left")
        .withColumn("allstar_seasons", F.coalesce("allstar_seasons", F.lit(0)))
    )


# ---- jobs of (spark, folder) ----


def player_career_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = SeasonTables(spark, folder)
    return player_career_summary(
        tables.appearances, tables.pitching, tables.salaries, tables.allstar_full, tables.hall_of_fame
    )


# ---- expected-result SQL (DuckDB dialect, tables registered under their names) ----

PLAYER_CAREER_SUMMARY_SQL = """
WITH careers AS (
    SELECT playerID, min(yearID) AS first_season, max(yearID) AS last_season,
           count(DISTINCT yearID) AS seasons, count(DISTINCT teamID) AS teams, CAST(sum(G_all) AS BIGINT) AS games
    FROM (SELECT DISTINCT * FROM appearances) GROUP BY playerID),
records AS (
    SELECT playerID, CAST(sum(W) AS BIGINT) AS wins, CAST(sum(L) AS BIGINT) AS losses,
           27 * CAST(sum(ER) AS DOUBLE) / NULLIF(CAST(sum(IPouts) AS DOUBLE), 0) AS career_ERA
    FROM (SELECT DISTINCT * FROM pitching) GROUP BY playerID),
paid AS (
    SELECT playerID, CAST(sum(salary) AS BIGINT) AS earnings
    FROM (SELECT DISTINCT * FROM salaries) GROUP BY playerID),
allstars AS (SELECT playerID, count(DISTINCT yearID) AS n FROM allstar_full WHERE GP = 1 GROUP BY playerID),
inducted AS (SELECT playerID, min(yearID) AS induction_year FROM hall_of_fame WHERE inducted = 'Y' GROUP BY playerID)
SELECT playerID, first_season, last_season, seasons, teams, games, wins, losses, career_ERA, earnings,
       coalesce(n, 0) AS allstar_seasons, induction_year
FROM careers LEFT JOIN records USING (playerID) LEFT JOIN paid USING (playerID)
LEFT JOIN allstars USING (playerID) LEFT JOIN inducted USING (playerID)
"""
