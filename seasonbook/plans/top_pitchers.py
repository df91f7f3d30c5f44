"""The ten best regular-season pitchers of every season among post-season
participants, each row carrying the cohort's four means.

1. Rows with a NULL ERA, W or L are dropped from both inputs.
2. A regular-season row is eligible when its season, player and team reached
   the post-season (a left-semi join, so several rounds do not multiply it).
3. Per season and player: mean ERA and win ratio (summed wins over summed
   decisions, NULL for a 0-0 record) on each side; the post-season side uses
   every team of the player.  ERAs are summed exactly (in millionths), so a
   tie between equal means is a tie on every run and cluster size.
4. Players are numbered within their season by regular ERA, then ratio (both
   ascending, NULL ratio first), then player id, and the first k are kept.
   Spark plans the cut as a ``WindowGroupLimit`` before the shuffle, so each
   task sends at most k rows per season.
5. The four metrics are averaged over each season's kept players, every
   player weighing the same, and repeated on each of the cohort's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.contracts.model import get_contract
from seasonbook.operators.aggregates import mean_and_win_ratio, metrics_from_totals, pitching_totals
from seasonbook.operators.filters import keep_complete
from seasonbook.operators.joins import attach_group_means, semi_join
from seasonbook.operators.ranking import number_in_order, top_k_per_group
from seasonbook.operators.shaping import conform
from seasonbook.plans.publishing import check_and_publish, with_field_names
from seasonbook.sources.guards import require_rows
from seasonbook.sources.tables import SeasonTables
from seasonbook.workspace import published_folder

CONTRACT_NAME = "Pitching"
LINE_COLUMNS = ["yearID", "playerID", "teamID", "ERA", "W", "L"]
STINT_KEYS = ["yearID", "playerID", "teamID"]
PLAYER_SEASON = ["yearID", "playerID"]
TOP_K = 10


def rank_order() -> list:
    """Regular ERA ascending, then win ratio ascending with NULL first, then player id."""
    return [F.col("era").asc(), F.col("win_ratio").asc_nulls_first(), F.col("playerID").asc()]


def complete_rows(pitching_lines: DataFrame) -> DataFrame:
    """(yearID, playerID, teamID, ERA, W, L) of rows with ERA, W and L all present."""
    return keep_complete(pitching_lines.select(*LINE_COLUMNS), ["ERA", "W", "L"])


def postseason_stints_distinct(pitching_post: DataFrame) -> DataFrame:
    """Distinct (yearID, playerID, teamID) that reached the post-season with complete records."""
    return complete_rows(pitching_post).select(*STINT_KEYS).distinct()


def eligible_regular_rows(pitching: DataFrame, pitching_post: DataFrame) -> DataFrame:
    """Complete regular-season rows for the team a pitcher took to the post-season."""
    return semi_join(complete_rows(pitching), postseason_stints_distinct(pitching_post), STINT_KEYS)


def regular_stint_totals(pitching: DataFrame) -> DataFrame:
    """Additive totals of complete regular-season rows per season, player and team."""
    return pitching_totals(complete_rows(pitching), STINT_KEYS)


def regular_pitcher_metrics(pitching: DataFrame, pitching_post: DataFrame) -> DataFrame:
    """(yearID, playerID, era, win_ratio, rows) over the eligible regular rows.

    The regular rows are totalled per stint (season, player, team) before the
    eligibility semi-join, so the join and its shuffle see one row per stint
    and distinct post-season stint, never the raw lines of a hot key.
    """
    eligible = semi_join(
        regular_stint_totals(pitching), postseason_stints_distinct(pitching_post), STINT_KEYS
    )
    return metrics_from_totals(eligible, PLAYER_SEASON)


def post_pitcher_metrics(pitching_post: DataFrame) -> DataFrame:
    """(yearID, playerID, era, win_ratio, rows) over all complete post-season rows."""
    return mean_and_win_ratio(complete_rows(pitching_post), PLAYER_SEASON)


def pitcher_year_rank(pitching: DataFrame, pitching_post: DataFrame) -> DataFrame:
    """(yearID, playerID, era, win_ratio, rank): the full numbering of each season.

    Numbered with a range-partitioned sort rather than a window, so a season
    with very many pitchers is spread over many tasks; the season count is
    small, which keeps the span table broadcastable.
    """
    metrics = regular_pitcher_metrics(pitching, pitching_post).drop("rows")
    return number_in_order(metrics, ["yearID"], rank_order())


def top_regular_pitchers(pitching: DataFrame, pitching_post: DataFrame, k: int = TOP_K) -> DataFrame:
    """The first ``k`` of every season with their post-season era and ratio."""
    metrics = regular_pitcher_metrics(pitching, pitching_post).drop("rows")
    top = top_k_per_group(metrics, ["yearID"], rank_order(), k)
    post = post_pitcher_metrics(pitching_post).select(
        *PLAYER_SEASON, F.col("era").alias("post_era"), F.col("win_ratio").alias("post_win_ratio")
    )
    return top.join(post, PLAYER_SEASON).select(
        "yearID", "playerID", "rank", "era", "win_ratio", "post_era", "post_win_ratio"
    )


def top_cohort_means(pitching: DataFrame, pitching_post: DataFrame, k: int = TOP_K) -> DataFrame:
    """(yearID, four means, pitchers) over each season's top ``k``.

    The means are taken over the cohort in player order, the same values the
    Pitching report repeats on each row.
    """
    top = top_regular_pitchers(pitching, pitching_post, k)
    means = {
        "era": "avg_era",
        "win_ratio": "avg_win_ratio",
        "post_era": "avg_post_era",
        "post_win_ratio": "avg_post_win_ratio",
    }
    with_means = attach_group_means(top, ["yearID"], means, order=["playerID"])
    return with_means.groupBy("yearID").agg(
        *[F.first(name).alias(name) for name in means.values()],
        F.count(F.lit(1)).alias("pitchers"),
    )


def top_pitchers(pitching: DataFrame, pitching_post: DataFrame, k: int = TOP_K) -> DataFrame:
    """The Pitching report (display names).

    Unordered: the published file and the report job order the rows by Year
    and Player where they hand them out, so materialising the report needs
    no global sort.
    """
    top = top_regular_pitchers(pitching, pitching_post, k)
    with_means = attach_group_means(
        top,
        ["yearID"],
        {
            "era": "cohort_era",
            "win_ratio": "cohort_ratio",
            "post_era": "cohort_post_era",
            "post_win_ratio": "cohort_post_ratio",
        },
        order=["playerID"],
    )
    return conform(
        with_means,
        [
            ("yearID", "Year", "int"),
            ("playerID", "Player", "string"),
            ("cohort_era", "Regular Season ERA", "double"),
            ("cohort_ratio", "Regular Season Win/Loss", "double"),
            ("cohort_post_era", "Post-season ERA", "double"),
            ("cohort_post_ratio", "Post-season Win/Loss", "double"),
        ],
    )


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tables = SeasonTables(spark, folder)
    return tables.pitching, tables.pitching_post


def top_pitchers_report_table(spark: SparkSession, folder: str) -> DataFrame:
    pitching, pitching_post = _inputs(spark, folder)
    require_rows({"pitching": pitching, "pitching_post": pitching_post})
    return top_pitchers(pitching, pitching_post)


# ---- jobs of (spark, folder) ----


def top_pitchers_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and publish Pitching (rows in Year, Player order); return the rows."""
    contract = get_contract(CONTRACT_NAME)
    report = top_pitchers_report_table(spark, folder)
    frozen, _ = check_and_publish(
        report, contract, published_folder(spark), order_by=["Year", "Player"], strict=False
    )
    return with_field_names(frozen, contract).orderBy("Year", "Player")


def complete_pitching_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return complete_rows(SeasonTables(spark, folder).pitching)


def complete_post_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return complete_rows(SeasonTables(spark, folder).pitching_post)


def postseason_stints_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    return postseason_stints_distinct(SeasonTables(spark, folder).pitching_post)


def eligible_regular_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return eligible_regular_rows(*_inputs(spark, folder))


def regular_pitcher_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return regular_pitcher_metrics(*_inputs(spark, folder))


def post_pitcher_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return post_pitcher_metrics(SeasonTables(spark, folder).pitching_post)


def pitcher_year_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return pitcher_year_rank(*_inputs(spark, folder))


def top10_regular_pitchers_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_regular_pitchers(*_inputs(spark, folder), k=TOP_K)


def top_cohort_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_cohort_means(*_inputs(spark, folder), k=TOP_K)


# ---- expected-result SQL (DuckDB dialect, tables registered under their names) ----

COMPLETE_PITCHING_ROWS_SQL = """
SELECT yearID, playerID, teamID, ERA, W, L FROM pitching
WHERE ERA IS NOT NULL AND W IS NOT NULL AND L IS NOT NULL
"""

COMPLETE_POST_ROWS_SQL = """
SELECT yearID, playerID, teamID, ERA, W, L FROM pitching_post
WHERE ERA IS NOT NULL AND W IS NOT NULL AND L IS NOT NULL
"""

POSTSEASON_STINTS_DISTINCT_SQL = f"""
SELECT DISTINCT yearID, playerID, teamID FROM ({COMPLETE_POST_ROWS_SQL})
"""

ELIGIBLE_REGULAR_ROWS_SQL = f"""
SELECT r.* FROM ({COMPLETE_PITCHING_ROWS_SQL}) r
WHERE EXISTS (SELECT 1 FROM ({COMPLETE_POST_ROWS_SQL}) p
              WHERE p.yearID = r.yearID AND p.playerID = r.playerID AND p.teamID = r.teamID)
"""


# Exact mean ERA: whole-millionth sums, one division (equal means compare equal).
EXACT_ERA_MEAN_SQL = (
    "CAST(sum(TRY_CAST(round(ERA * 1000000) AS BIGINT)) AS DOUBLE) / count(ERA) / 1000000.0"
)


def _metrics_sql(source: str) -> str:
    return f"""
SELECT yearID, playerID, {EXACT_ERA_MEAN_SQL} AS era,
       CAST(sum(W) AS DOUBLE) / NULLIF(CAST(sum(W) + sum(L) AS DOUBLE), 0) AS win_ratio,
       count(*) AS rows
FROM ({source}) GROUP BY yearID, playerID
"""


REGULAR_PITCHER_METRICS_SQL = _metrics_sql(ELIGIBLE_REGULAR_ROWS_SQL)
POST_PITCHER_METRICS_SQL = _metrics_sql(COMPLETE_POST_ROWS_SQL)

PITCHER_YEAR_RANK_SQL = f"""
SELECT yearID, playerID, era, win_ratio,
       CAST(row_number() OVER (PARTITION BY yearID
            ORDER BY era ASC, win_ratio ASC NULLS FIRST, playerID ASC) AS INTEGER) AS rank
FROM ({REGULAR_PITCHER_METRICS_SQL})
"""

TOP10_REGULAR_PITCHERS_SQL = f"""
SELECT r.yearID, r.playerID, r.rank, r.era, r.win_ratio,
       p.era AS post_era, p.win_ratio AS post_win_ratio
FROM ({PITCHER_YEAR_RANK_SQL}) r
JOIN ({POST_PITCHER_METRICS_SQL}) p ON r.yearID = p.yearID AND r.playerID = p.playerID
WHERE r.rank <= 10
"""

TOP_COHORT_MEANS_SQL = f"""
SELECT yearID, avg(era ORDER BY playerID) AS avg_era, avg(win_ratio ORDER BY playerID) AS avg_win_ratio,
       avg(post_era ORDER BY playerID) AS avg_post_era,
       avg(post_win_ratio ORDER BY playerID) AS avg_post_win_ratio,
       count(*) AS pitchers
FROM ({TOP10_REGULAR_PITCHERS_SQL}) GROUP BY yearID
"""

TOP_PITCHERS_SQL = f"""
SELECT t.yearID AS Year, t.playerID AS Player,
       c.avg_era AS Regular_Season_ERA, c.avg_win_ratio AS Regular_Season_Win_Loss,
       c.avg_post_era AS Post_season_ERA, c.avg_post_win_ratio AS Post_season_Win_Loss
FROM ({TOP10_REGULAR_PITCHERS_SQL}) t JOIN ({TOP_COHORT_MEANS_SQL}) c ON t.yearID = c.yearID
ORDER BY Year, Player
"""
