"""Season totals of pitchers, and the pitching feed without re-deliveries.

The reports average ERAs as stored, one value per line, so a short relief
stint weighs as much as a full season.  ``pitcher_season_totals`` puts the
innings-weighted season ERA (27 earned runs per 27 outs) next to that plain
mean, so readers of the reports can see how far apart the two are.

The pitching feed delivers some lines again later with the same ``feed_id``
and values, and repeats some exactly.  ``feed_latest_lines`` keeps one row
per ``feed_id``, its latest delivery, for consumers that must not count a
line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.operators.aggregates import exact_era_mean
from seasonbook.sources.tables import SeasonTables

# Outs in a nine-inning game: ERA is earned runs per 27 outs.
OUTS_PER_GAME = 27


def pitcher_season_totals(pitching: DataFrame) -> DataFrame:
    """(playerID, yearID, stints, IPouts, ER, season_era, mean_line_era) per pitcher-season.

    ``season_era`` = 27 * sum(ER) / sum(IPouts), NULL when no outs were
    recorded; ``mean_line_era`` is the plain mean of the stored ERAs, the
    figure the reports use.  Every row counts, repeats included.
    """
    return pitching.groupBy("playerID", "yearID").agg(
        F.count(F.lit(1)).alias("stints"),
        F.sum("IPouts").cast("bigint").alias("IPouts"),
        F.sum("ER").cast("bigint").alias("ER"),
        F.try_divide(F.lit(OUTS_PER_GAME) * F.sum("ER").cast("double"), F.sum("IPouts").cast("double")).alias(
            "season_era"
        ),
        exact_era_mean("ERA").alias("mean_line_era"),
    )


def feed_latest_lines(feed: DataFrame) -> DataFrame:
    """One row per ``feed_id``: the delivery with the latest ``loaded_at``.

    Rows equal in ``feed_id`` and ``loaded_at`` are copies, so the choice
    among them does not matter.  ``max_by`` keeps the whole row in one
    aggregate with partial aggregation before the shuffle; a feed id that
    arrives many times reaches the shuffle as one row per task.
    """
    others = [c for c in feed.columns if c != "feed_id"]
    latest = feed.groupBy("feed_id").agg(F.max_by(F.struct(*others), F.col("loaded_at")).alias("line"))
    return latest.select("feed_id", *[F.col(f"line.{c}").alias(c) for c in others])


# ---- jobs of (spark, folder) ----


def pitcher_season_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return pitcher_season_totals(SeasonTables(spark, folder).pitching)


def feed_latest_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed_latest_lines(SeasonTables(spark, folder).pitching_feed)


# ---- expected-result SQL (DuckDB dialect, tables registered under their names) ----

PITCHER_SEASON_TOTALS_SQL = """
SELECT playerID, yearID, count(*) AS stints, CAST(sum(IPouts) AS BIGINT) AS IPouts,
       CAST(sum(ER) AS BIGINT) AS ER,
       27 * CAST(sum(ER) AS DOUBLE) / NULLIF(CAST(sum(IPouts) AS DOUBLE), 0) AS season_era,
       CAST(sum(TRY_CAST(round(ERA * 1000000) AS BIGINT)) AS DOUBLE) / count(ERA) / 1000000.0 AS mean_line_era
FROM pitching GROUP BY playerID, yearID
"""

FEED_LATEST_LINES_SQL = """
SELECT DISTINCT feed_id, loaded_at, yearID, playerID, teamID, stint, W, L, IPouts, ER, ERA
FROM (SELECT *, max(loaded_at) OVER (PARTITION BY feed_id) AS latest FROM pitching_feed)
WHERE loaded_at = latest
"""
