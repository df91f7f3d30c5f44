"""How many teammate steps separate each player from the Hall of Fame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.sources.tables import SeasonTables

#: Stands for all unidentified players, so it links nobody.
PLACEHOLDER_PLAYER = "unassgn01"
TEAM_SEASON = ["yearID", "teamID"]


def teammate_steps(appearances: DataFrame, hall_of_fame: DataFrame) -> DataFrame:
    """(playerID, steps): the fewest teammate steps from each player to an inductee, NULL where no chain leads to one.

    The search goes from players to their team seasons and on to the players
    there, so teammates are never listed in pairs.  A team season is met once: all
    its players are known afterwards, and its rows leave the search.  Each step is
    checkpointed, so a lost executor repeats one step at most.
    """
    rosters = appearances.where(F.col("playerID") != PLACEHOLDER_PLAYER).select("playerID", *TEAM_SEASON).distinct().checkpoint()
    players = rosters.select("playerID").distinct()
    inductees = hall_of_fame.where("inducted = 'Y'").select("playerID")
    steps = 0
    latest = players.join(inductees, "playerID", "left_semi").withColumn("steps", F.lit(steps)).checkpoint()
    found, unmet = latest, rosters
    while not latest.isEmpty():
        steps += 1
        reached = unmet.join(latest, "playerID", "left_semi").select(*TEAM_SEASON, F.lit(True).alias("reached")).distinct()
        marked = unmet.join(reached, TEAM_SEASON, "left").checkpoint()
        # Players of earlier steps have no rows left, so only the latest ones can turn up again.
        met = marked.where("reached").select("playerID").distinct()
        latest = met.join(latest, "playerID", "left_anti").withColumn("steps", F.lit(steps)).checkpoint()
        found = found.unionAll(latest)
        unmet = marked.where("reached IS NULL").drop("reached")
    return players.join(found, "playerID", "left")


def teammate_steps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Teammate steps to the Hall of Fame for every player."""
    tables = SeasonTables(spark, folder)
    return teammate_steps(tables.appearances, tables.hall_of_fame)
