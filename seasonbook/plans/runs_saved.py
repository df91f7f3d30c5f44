"""Pitchers of all eras compared by the earned runs they saved against their league's average."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.sources.tables import SeasonTables

LEAGUE_SEASON = ["yearID", "lgID"]


def career_runs_saved(pitching: DataFrame) -> DataFrame:
    """Outs, earned runs, expected runs, runs saved and ERA index (above 100 is better than average) of every pitcher's career.

    An average pitcher of the league season gives up its earned runs per out.
    Exact copies count once.  Lines are added up per pitcher and league season
    first, and the league's totals come from these.
    """
    seasons = pitching.distinct().groupBy("playerID", *LEAGUE_SEASON).agg(F.sum("IPouts").alias("IPouts"), F.sum("ER").alias("ER"))
    leagues = seasons.groupBy(*LEAGUE_SEASON).agg(
        F.coalesce(F.try_divide(F.sum("ER").cast("double"), F.sum("IPouts").cast("double")), F.lit(0.0)).alias("rate")
    )
    careers = (
        seasons.join(leagues, LEAGUE_SEASON)
        .groupBy("playerID")
        .agg(F.sum("IPouts").alias("IPouts"), F.sum("ER").alias("ER"), F.sum(F.col("IPouts") * F.col("rate")).alias("expected"))
    )
    return careers.select(
        "playerID",
        "IPouts",
        "ER",
        F.col("expected").alias("expected_ER"),
        F.round(F.col("expected") - F.col("ER"), 8).alias("runs_saved"),
        F.try_divide(100 * F.col("expected"), F.col("ER").cast("double")).alias("era_index"),
    )


def career_runs_saved_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs saved by every pitcher."""
    return career_runs_saved(SeasonTables(spark, folder).pitching)


CAREER_RUNS_SAVED_SQL = """
WITH lines AS (SELECT DISTINCT * FROM pitching),
rates AS (SELECT yearID, lgID, coalesce(sum(ER)::DOUBLE / nullif(sum(IPouts), 0), 0) AS rate FROM lines GROUP BY ALL),
careers AS (
    SELECT playerID, sum(IPouts)::BIGINT AS IPouts, sum(ER)::BIGINT AS ER, sum(l.IPouts * rate) AS expected_ER
    FROM lines l JOIN rates USING (yearID, lgID) GROUP BY playerID
)
SELECT playerID, IPouts, ER, expected_ER, round(expected_ER - ER, 8) AS runs_saved, 100 * expected_ER / nullif(ER, 0) AS era_index FROM careers
"""
