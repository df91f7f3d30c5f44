"""What an All-Star selection is worth: each player's pay up to it and the next one after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonbook.sources.tables import SeasonTables

PLAYER_SEASON = ["playerID", "yearID"]


def season_pay(salaries: DataFrame) -> DataFrame:
    """(playerID, yearID, pay): all that a player earned in a season; exact copies count once, and seasons with only NULLs have no pay."""
    return salaries.distinct().groupBy(*PLAYER_SEASON).agg(F.sum("salary").alias("pay")).where("pay IS NOT NULL")


def allstar_pay_change(allstar: DataFrame, salaries: DataFrame) -> DataFrame:
    """Every selected player season with the latest known pay, the next one after it, and their ratio.

    Selections and pays of a player are put in one line of seasons, so each finds
    its neighbours in a single pass, and no selection meets all of the player's pays.
    """
    selected = allstar.select(*PLAYER_SEASON, F.lit(True).alias("selected"), F.lit(None).cast("long").alias("pay"))
    paid = season_pay(salaries).select(*PLAYER_SEASON, F.lit(False).alias("selected"), "pay")
    seasons = selected.unionAll(paid).groupBy(*PLAYER_SEASON).agg(F.max("selected").alias("selected"), F.max("pay").alias("pay"))
    line = Window.partitionBy("playerID").orderBy("yearID")
    known = F.when(F.col("pay").isNotNull(), F.struct("yearID", "pay"))
    latest = F.last(known, ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.first(known, ignorenulls=True).over(line.rowsBetween(1, Window.unboundedFollowing))
    return (
        seasons.select(*PLAYER_SEASON, "selected", latest.alias("latest"), following.alias("following"))
        .where("selected")
        .select(
            *PLAYER_SEASON,
            F.col("latest.yearID").alias("pay_year"),
            F.col("latest.pay").alias("pay"),
            F.col("following.yearID").alias("next_pay_year"),
            F.col("following.pay").alias("next_pay"),
            F.try_divide(F.col("following.pay").cast("double"), F.col("latest.pay").cast("double")).alias("pay_ratio"),
        )
    )


def allstar_pay_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pay around every All-Star selection."""
    tables = SeasonTables(spark, folder)
    return allstar_pay_change(tables.allstar_full, tables.salaries)


ALLSTAR_PAY_CHANGE_SQL = """
WITH pays AS (
    SELECT playerID, yearID, sum(salary)::BIGINT AS pay FROM (SELECT DISTINCT * FROM salaries) GROUP BY ALL HAVING pay IS NOT NULL
), selected AS (SELECT DISTINCT playerID, yearID FROM allstar_full), around AS (SELECT s.playerID, s.yearID,
    (SELECT max(p.yearID) FROM pays p WHERE p.playerID = s.playerID AND p.yearID <= s.yearID) AS pay_year,
    (SELECT arg_max(p.pay, p.yearID) FROM pays p WHERE p.playerID = s.playerID AND p.yearID <= s.yearID) AS pay,
    (SELECT min(p.yearID) FROM pays p WHERE p.playerID = s.playerID AND p.yearID > s.yearID) AS next_pay_year,
    (SELECT arg_min(p.pay, p.yearID) FROM pays p WHERE p.playerID = s.playerID AND p.yearID > s.yearID) AS next_pay
FROM selected s)
SELECT *, next_pay::DOUBLE / nullif(pay, 0) AS pay_ratio FROM around
"""
