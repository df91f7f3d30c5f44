"""Profiles of the source tables: NULL counts, row counts, repeated keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.operators.aggregates import duplicate_keys, null_count_rows, row_count_rows
from seasonbook.sources.tables import SEASON_TABLES, TABLE_SCHEMAS, SeasonTables

TEAM_SEASON_KEY = ["yearID", "teamID"]
PITCHING_STINT_KEY = ["playerID", "yearID", "stint"]


def null_counts_by_column(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, nulls, rows) for every column of every table.

    Each table is read in one pass: a single global aggregate with one
    ``count_if`` per column, unpivoted afterwards.
    """
    parts = [null_count_rows(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for every table."""
    return reduce(DataFrame.unionByName, [row_count_rows(df, name) for name, df in tables.items()])


def duplicate_team_seasons(teams: DataFrame) -> DataFrame:
    """(yearID, teamID, rows) of team seasons held by more than one row."""
    return duplicate_keys(teams, TEAM_SEASON_KEY).withColumn("rows", F.col("rows").cast("bigint"))


def duplicate_pitching_stints(pitching: DataFrame) -> DataFrame:
    """(playerID, yearID, stint, rows) of pitching stints held by more than one row."""
    return duplicate_keys(pitching, PITCHING_STINT_KEY).withColumn("rows", F.col("rows").cast("bigint"))


def distinct_player_seasons(appearances: DataFrame) -> DataFrame:
    """One (playerID, yearID) per player-season with any appearance."""
    return appearances.select("playerID", "yearID").distinct()


def _season_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    tables = SeasonTables(spark, folder)
    return {name: tables[name] for name in SEASON_TABLES}


# ---- jobs of (spark, folder) ----


def null_counts_by_column_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_counts_by_column(_season_tables(spark, folder))


def table_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_row_counts(_season_tables(spark, folder))


def duplicate_team_seasons_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_team_seasons(SeasonTables(spark, folder).teams)


def duplicate_pitching_stints_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_pitching_stints(SeasonTables(spark, folder).pitching)


def distinct_player_seasons_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_player_seasons(SeasonTables(spark, folder).appearances)


# ---- expected-result SQL (DuckDB dialect, tables registered under their names) ----

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in SEASON_TABLES
)

DUPLICATE_TEAM_SEASONS_SQL = """
SELECT yearID, teamID, count(*) AS rows FROM teams GROUP BY yearID, teamID HAVING count(*) > 1
"""

DUPLICATE_PITCHING_STINTS_SQL = """
SELECT playerID, yearID, stint, count(*) AS rows FROM pitching
GROUP BY playerID, yearID, stint HAVING count(*) > 1
"""

DISTINCT_PLAYER_SEASONS_SQL = "SELECT DISTINCT playerID, yearID FROM appearances"


def null_counts_by_column_sql(columns_by_table: dict[str, list[str]]) -> str:
    """Expected-result SQL for :func:`null_counts_by_column` over the given table schemas."""
    parts = []
    for table, columns in columns_by_table.items():
        for column in columns:
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
                f'count(*) FILTER (WHERE "{column}" IS NULL) AS nulls, count(*) AS rows FROM {table}'
            )
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_BY_COLUMN_SQL = null_counts_by_column_sql(
    {name: TABLE_SCHEMAS[name].names for name in SEASON_TABLES}
)
