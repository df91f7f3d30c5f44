"""Hall of Fame pitchers who played in All-Star games.

Per inducted player: the induction year (earliest 'Y' election), the number
of All-Star games played over the whole career, and the mean regular-season
ERA over every pair of an All-Star row and a pitching row of the same player
and season.  Repeats on either side of a pair add weight, innings do not.

Both sides of the pairing are aggregated per player-season before they are
joined (games on one side, ERA parts and row count on the other), so the
pairs are counted, never built: a season with g games and p pitching rows
adds g times its ERA sum and g*p pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.contracts.model import get_contract
from seasonbook.operators.aggregates import combined_era_mean, era_parts
from seasonbook.operators.filters import keep_equal
from seasonbook.operators.shaping import conform
from seasonbook.plans.publishing import check_and_publish, with_field_names
from seasonbook.sources.guards import require_rows
from seasonbook.sources.tables import SeasonTables
from seasonbook.workspace import published_folder

CONTRACT_NAME = "HallOfFameAllStarPitchers"
KEYS = ["playerID", "yearID"]
# The election outcome that counts as an induction; compared exactly.
INDUCTED = "Y"
# The All-Star flag of a player who took part in the game.
PLAYED = 1


def inducted_rows(hall_of_fame: DataFrame) -> DataFrame:
    """(playerID, yearID) of election rows whose ``inducted`` is exactly 'Y'."""
    return keep_equal(hall_of_fame, "inducted", INDUCTED).select("playerID", "yearID")


def induction_years(hall_of_fame: DataFrame) -> DataFrame:
    """(playerID, induction_year): the earliest induction of each person."""
    return (
        inducted_rows(hall_of_fame)
        .where(F.col("playerID").isNotNull())
        .groupBy("playerID")
        .agg(F.min("yearID").alias("induction_year"))
    )


def allstar_played_rows(allstar_full: DataFrame) -> DataFrame:
    """(playerID, yearID) of All-Star selections with GP = 1, repeats kept."""
    return keep_equal(allstar_full, "GP", PLAYED).select("playerID", "yearID")


def allstar_games(allstar_full: DataFrame) -> DataFrame:
    """(playerID, yearID, games): All-Star games played per player-season."""
    return allstar_played_rows(allstar_full).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("games"))


def pitching_era_totals(pitching: DataFrame) -> DataFrame:
    """Per player-season of pitching: the additive ERA parts and the row count."""
    return pitching.groupBy(*KEYS).agg(*era_parts("ERA"), F.count(F.lit(1)).alias("rows"))


def allstar_careers(allstar_full: DataFrame, pitching: DataFrame) -> DataFrame:
    """(playerID, all_star_count, avg_era, pairs) for every player with All-Star games.

    All-Star games per player-season are left-joined to that season's pitching
    totals and summed per player in one aggregate, so the All-Star table is
    read and shuffled once for both the career count and the ERA over pairs.
    A season without pitching adds games but no pairs.
    """
    seasons = allstar_games(allstar_full).join(pitching_era_totals(pitching), KEYS, "left")
    return (
        seasons.where(F.col("playerID").isNotNull())
        .groupBy("playerID")
        .agg(
            F.sum("games").cast("bigint").alias("all_star_count"),
            combined_era_mean(weight=F.col("games")).alias("avg_era"),
            F.coalesce(F.sum(F.col("games") * F.col("rows")), F.lit(0)).cast("bigint").alias("pairs"),
        )
    )


def allstar_year_era(allstar_full: DataFrame, pitching: DataFrame) -> DataFrame:
    """(playerID, avg_era, pairs): mean ERA over All-Star x pitching pairs."""
    return (
        allstar_careers(allstar_full, pitching)
        .where(F.col("pairs") > 0)
        .select("playerID", "avg_era", "pairs")
    )


def inductee_allstar_counts(hall_of_fame: DataFrame, allstar_full: DataFrame) -> DataFrame:
    """(playerID, all_star_count): career All-Star games of each inductee."""
    counts = (
        allstar_played_rows(allstar_full)
        .groupBy("playerID")
        .agg(F.count(F.lit(1)).alias("all_star_count"))
    )
    return counts.join(induction_years(hall_of_fame), "playerID", "left_semi")


def hof_allstar_pitchers(
    hall_of_fame: DataFrame, allstar_full: DataFrame, pitching: DataFrame
) -> DataFrame:
    """The HallOfFameAllStarPitchers report (display names).

    Inductees joined to their All-Star careers with at least one pair; both
    sides are per-player aggregates, hash-partitioned on the player already.
    """
    careers = allstar_careers(allstar_full, pitching).where(F.col("pairs") > 0)
    joined = induction_years(hall_of_fame).join(careers, "playerID")
    return conform(
        joined,
        [
            ("playerID", "Player", "string"),
            ("avg_era", "ERA", "double"),
            ("all_star_count", "# All Star Appearances", "bigint"),
            ("induction_year", "Hall of Fame Induction Year", "int"),
        ],
    )


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = SeasonTables(spark, folder)
    return tables.hall_of_fame, tables.allstar_full, tables.pitching


def hof_allstar_pitchers_report_table(spark: SparkSession, folder: str) -> DataFrame:
    hall_of_fame, allstar_full, pitching = _inputs(spark, folder)
    require_rows({"hall_of_fame": hall_of_fame, "allstar_full": allstar_full, "pitching": pitching})
    return hof_allstar_pitchers(hall_of_fame, allstar_full, pitching)


# ---- jobs of (spark, folder) ----


def hof_allstar_pitchers_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and publish HallOfFameAllStarPitchers; return the checked rows."""
    contract = get_contract(CONTRACT_NAME)
    report = hof_allstar_pitchers_report_table(spark, folder)
    frozen, _ = check_and_publish(
        report, contract, published_folder(spark), order_by=["Player"], strict=False
    )
    return with_field_names(frozen, contract)


def inducted_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return inducted_rows(SeasonTables(spark, folder).hall_of_fame)


def induction_years_job(spark: SparkSession, folder: str) -> DataFrame:
    return induction_years(SeasonTables(spark, folder).hall_of_fame)


def allstar_played_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return allstar_played_rows(SeasonTables(spark, folder).allstar_full)


def allstar_year_era_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = SeasonTables(spark, folder)
    return allstar_year_era(tables.allstar_full, tables.pitching)


def inductee_allstar_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = SeasonTables(spark, folder)
    return inductee_allstar_counts(tables.hall_of_fame, tables.allstar_full)


# ---- expected-result SQL (DuckDB dialect, tables registered under their names) ----

INDUCTED_ROWS_SQL = "SELECT playerID, yearID FROM hall_of_fame WHERE inducted = 'Y'"

INDUCTION_YEARS_SQL = """
SELECT playerID, min(yearID) AS induction_year
FROM hall_of_fame WHERE inducted = 'Y' AND playerID IS NOT NULL GROUP BY playerID
"""

ALLSTAR_PLAYED_ROWS_SQL = "SELECT playerID, yearID FROM allstar_full WHERE GP = 1"

ALLSTAR_YEAR_ERA_SQL = """
SELECT a.playerID,
       CAST(sum(TRY_CAST(round(p.ERA * 1000000) AS BIGINT)) AS DOUBLE) / count(p.ERA) / 1000000.0 AS avg_era,
       count(*) AS pairs
FROM allstar_full a JOIN pitching p ON a.playerID = p.playerID AND a.yearID = p.yearID
WHERE a.GP = 1 AND a.playerID IS NOT NULL
GROUP BY a.playerID
"""

INDUCTEE_ALLSTAR_COUNTS_SQL = f"""
SELECT a.playerID, count(*) AS all_star_count
FROM allstar_full a
WHERE a.GP = 1 AND a.playerID IN (SELECT playerID FROM ({INDUCTION_YEARS_SQL}))
GROUP BY a.playerID
"""

HALL_OF_FAME_ALLSTAR_PITCHERS_SQL = f"""
WITH years AS ({INDUCTION_YEARS_SQL}),
     counts AS (SELECT playerID, count(*) AS n FROM allstar_full WHERE GP = 1 GROUP BY playerID),
     era AS ({ALLSTAR_YEAR_ERA_SQL})
SELECT y.playerID AS Player, e.avg_era AS ERA, c.n AS All_Star_Appearances,
       y.induction_year AS Hall_of_Fame_Induction_Year
FROM years y JOIN counts c ON y.playerID = c.playerID JOIN era e ON y.playerID = e.playerID
"""
