"""First- and last-placed teams of every season with their at-bats.

Rows without a place or an at-bats count are dropped first, which can change
the last place.  First place is every row at rank 1; last place is every row
at the season's largest rank over all leagues and divisions (the bottom team
of a smaller division is not last).  Both sets are concatenated with repeats,
so a season whose largest rank is 1 lists its teams twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.contracts.model import get_contract
from seasonbook.operators.filters import keep_complete
from seasonbook.operators.joins import rows_at_group_max
from seasonbook.operators.shaping import conform
from seasonbook.plans.publishing import check_and_publish, with_field_names
from seasonbook.sources.guards import require_rows
from seasonbook.sources.tables import SeasonTables
from seasonbook.workspace import published_folder

CONTRACT_NAME = "Rankings"
FIRST_PLACE = 1


def ranked_teams_rows(teams: DataFrame) -> DataFrame:
    """(yearID, teamID, Rank, AB) of team seasons with both a place and at-bats."""
    return keep_complete(teams.select("yearID", "teamID", "Rank", "AB"), ["Rank", "AB"])


def year_last_rank(teams: DataFrame) -> DataFrame:
    """(yearID, last_rank): the largest place number of each season."""
    return ranked_teams_rows(teams).groupBy("yearID").agg(F.max("Rank").alias("last_rank"))


def first_place_teams(teams: DataFrame) -> DataFrame:
    """(teamID, yearID, Rank, AB) of every ranked row at place 1."""
    ranked = ranked_teams_rows(teams)
    return ranked.where(F.col("Rank") == FIRST_PLACE).select("teamID", "yearID", "Rank", "AB")


def last_place_teams(teams: DataFrame) -> DataFrame:
    """(teamID, yearID, Rank, AB) of every ranked row at its season's largest place."""
    return rows_at_group_max(ranked_teams_rows(teams), ["yearID"], "Rank").select(
        "teamID", "yearID", "Rank", "AB"
    )


def first_last_teams(teams: DataFrame) -> DataFrame:
    """The Rankings report (display names): first and last places.

    One pass over the ranked rows: each meets its season's last place and is kept
    once for every set it belongs to.  The last places are broadcast, as there
    is one row per season.
    """
    last = year_last_rank(teams).select(F.col("yearID").alias("season"), "last_rank")
    ranked = ranked_teams_rows(teams).join(F.broadcast(last), F.col("yearID").eqNullSafe(F.col("season")))
    sets = F.array(F.col("Rank") == FIRST_PLACE, F.col("Rank") == F.col("last_rank"))
    both = ranked.select("teamID", "yearID", "Rank", "AB", F.explode(sets).alias("belongs")).where("belongs")
    return conform(
        both,
        [("teamID", "Team ID", "string"), ("yearID", "Year", "int"), ("Rank", "Rank", "int"), ("AB", "At Bats", "int")],
    )


def first_last_teams_report_table(spark: SparkSession, folder: str) -> DataFrame:
    teams = SeasonTables(spark, folder).teams
    require_rows({"teams": teams})
    return first_last_teams(teams)


# ---- jobs of (spark, folder) ----


def first_last_teams_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and publish Rankings; return the checked rows, repeats kept.

    Repeated rows break the report's key, and then nothing is published.
    """
    contract = get_contract(CONTRACT_NAME)
    report = first_last_teams_report_table(spark, folder)
    frozen, _ = check_and_publish(
        report, contract, published_folder(spark), order_by=["Year", "Team ID"], strict=False
    )
    return with_field_names(frozen, contract)


def ranked_teams_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return ranked_teams_rows(SeasonTables(spark, folder).teams)


def year_last_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return year_last_rank(SeasonTables(spark, folder).teams)


def first_place_teams_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_place_teams(SeasonTables(spark, folder).teams)


def last_place_teams_job(spark: SparkSession, folder: str) -> DataFrame:
    return last_place_teams(SeasonTables(spark, folder).teams)


# ---- expected-result SQL (DuckDB dialect, tables registered under their names) ----

RANKED_TEAMS_ROWS_SQL = """
SELECT yearID, teamID, "Rank", AB FROM teams WHERE "Rank" IS NOT NULL AND AB IS NOT NULL
"""

YEAR_LAST_RANK_SQL = f"""
SELECT yearID, max("Rank") AS last_rank FROM ({RANKED_TEAMS_ROWS_SQL}) GROUP BY yearID
"""

FIRST_PLACE_TEAMS_SQL = f"""
SELECT teamID, yearID, "Rank", AB FROM ({RANKED_TEAMS_ROWS_SQL}) WHERE "Rank" = 1
"""

LAST_PLACE_TEAMS_SQL = f"""
SELECT t.teamID, t.yearID, t."Rank", t.AB
FROM ({RANKED_TEAMS_ROWS_SQL}) t JOIN ({YEAR_LAST_RANK_SQL}) m
  ON t.yearID = m.yearID AND t."Rank" = m.last_rank
"""

RANKINGS_SQL = f"""
SELECT teamID AS Team_ID, yearID AS Year, "Rank", AB AS At_Bats
FROM ({FIRST_PLACE_TEAMS_SQL} UNION ALL {LAST_PLACE_TEAMS_SQL})
"""
