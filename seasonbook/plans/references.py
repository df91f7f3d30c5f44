"""Source rows that refer to a player, season or team missing from another table.

The reports join their sources, and a join drops such rows without a word.
``unmatched_source_rows`` names them, so that a gap in a source table can be told
from a player who really did not appear.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.sources.tables import SeasonTables

PLAYER = ["playerID"]
TEAM_SEASON = ["yearID", "teamID"]
STINT = ["playerID", "yearID", "teamID"]
#: (sources, target, columns that must agree)
REFERENCES = [
    (["appearances"], "teams", TEAM_SEASON),
    (["salaries", "pitching", "allstar_full"], "appearances", STINT),
    (["pitching_post"], "pitching", STINT),
    (["hall_of_fame"], "appearances", PLAYER),
]
#: Hall of Fame entries of other categories never played.
HALL_OF_FAME_PLAYERS = "Player"


def _unmatched(tables, sources: list[str], target: str, keys: list[str]) -> DataFrame:
    """Rows are counted per combination first, so a hot key reaches the join as one row."""

    def counted(name: str) -> DataFrame:
        rows = tables[name]
        if name == "hall_of_fame":
            rows = rows.where(F.col("category") == HALL_OF_FAME_PLAYERS)
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(name))

    missing = reduce(DataFrame.unionByName, map(counted, sources)).join(
        tables[target].select(*keys).distinct(), keys, "left_anti"
    )
    columns = {"playerID": "string", "yearID": "int", "teamID": "string"}
    shown = [F.col(c) if c in keys else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()]
    return missing.select("source", F.lit(target).alias("target"), *shown, "rows")


def unmatched_source_rows(tables) -> DataFrame:
    """(source, target, playerID, yearID, teamID, rows): combinations of ``source`` that ``target`` lacks.

    ``tables`` maps a table name to its DataFrame.  NULL matches nothing.
    Columns that a reference does not use are NULL.
    """
    return reduce(DataFrame.unionByName, (_unmatched(tables, *reference) for reference in REFERENCES))


# ---- jobs of (spark, folder) ----


def unmatched_source_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_source_rows(SeasonTables(spark, folder))


# ---- expected-result SQL (DuckDB dialect, tables registered under their names) ----


def _stint_sql(source: str, target: str) -> str:
    return f"""
SELECT '{source}' AS source, '{target}' AS target, playerID, yearID, teamID, count(*) AS rows FROM {source} s
WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.playerID = s.playerID AND t.yearID = s.yearID AND t.teamID = s.teamID)
GROUP BY playerID, yearID, teamID
"""


UNMATCHED_SOURCE_ROWS_SQL = f"""
SELECT 'appearances' AS source, 'teams' AS target, CAST(NULL AS VARCHAR) AS playerID, yearID, teamID, count(*) AS rows
FROM appearances s WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.yearID = s.yearID AND t.teamID = s.teamID)
GROUP BY yearID, teamID
UNION ALL {_stint_sql("salaries", "appearances")}
UNION ALL {_stint_sql("pitching", "appearances")}
UNION ALL {_stint_sql("allstar_full", "appearances")}
UNION ALL {_stint_sql("pitching_post", "pitching")}
UNION ALL
SELECT 'hall_of_fame', 'appearances', playerID, NULL, NULL, count(*) FROM hall_of_fame s
WHERE category = 'Player' AND NOT EXISTS (SELECT 1 FROM appearances t WHERE t.playerID = s.playerID)
GROUP BY playerID
"""
