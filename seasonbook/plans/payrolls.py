"""What teams pay for their results, and how salaries are spread within a role.

``team_payroll_results`` sets every team's payroll beside its wins and losses and
compares it with the mean of its league that season.

``role_salary_distribution`` gives the salary quartiles behind the role means.
They are exact and need no task that holds a whole season: the pairs are counted
per salary, the counts are summed up over lanes of neighbouring salaries, and
each quartile is read off where the running count passes its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonbook.functions.baseball import FIELDING_ROLE, PITCHING_ROLE
from seasonbook.operators.joins import attach_group_means
from seasonbook.plans.salary_by_role import KEYS, SALARY_ROLE_PAIRS_SQL, role_counts_by_season, salary_means_by_year_role
from seasonbook.sources.tables import SeasonTables

TEAM_SEASON = ["yearID", "teamID"]
GROUP = ["yearID", "role"]
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
#: Salaries are whole units, so a lane of this width holds at most so many different ones.
LANE_WIDTH = 65_536


def team_payroll_results(teams: DataFrame, salaries: DataFrame) -> DataFrame:
    """Payroll, players, payroll relative to the league's mean, and cost per win of every team season with salaries.

    Exact copies of a row count once.  Both quotients are NULL where the payroll
    is NULL or the divisor is 0.
    """
    payrolls = (
        salaries.distinct()
        .groupBy(*TEAM_SEASON)
        .agg(F.sum("salary").alias("payroll"), F.count_distinct("playerID").alias("players"))
    )
    results = teams.select(*TEAM_SEASON, "lgID", "W", "L", "Rank").distinct().join(payrolls, TEAM_SEASON)
    # A league has a few teams a season, so the mean is taken over a small group.
    compared = attach_group_means(results, ["yearID", "lgID"], {"payroll": "league_payroll"})
    payroll = F.col("payroll").cast("double")
    return compared.select(
        *TEAM_SEASON,
        "lgID",
        "W",
        "L",
        "Rank",
        "payroll",
        "players",
        F.try_divide(payroll, F.col("league_payroll")).alias("payroll_ratio"),
        F.try_divide(payroll, F.col("W").cast("double")).alias("cost_per_win"),
    )


def salary_counts(salaries: DataFrame, appearances: DataFrame) -> DataFrame:
    """(yearID, role, salary, n): how many salary-role pairs hold each salary."""
    paid = salaries.where(F.col("salary").isNotNull()).groupBy(*KEYS, "salary").agg(F.count(F.lit(1)).alias("times"))
    roles = F.array(
        F.struct(F.lit(FIELDING_ROLE).alias("role"), F.col("n_fielding").alias("n")),
        F.struct(F.lit(PITCHING_ROLE).alias("role"), F.col("n_pitching").alias("n")),
    )
    return (
        paid.join(role_counts_by_season(appearances), KEYS)
        .select("yearID", "salary", "times", F.explode(roles).alias("r"))
        .where("r.n > 0")
        .groupBy("yearID", F.col("r.role").alias("role"), "salary")
        .agg(F.sum(F.col("times") * F.col("r.n")).alias("n"))
    )


def role_salary_distribution(salaries: DataFrame, appearances: DataFrame) -> DataFrame:
    """(yearID, role, q1, median, q3, avg_salary, pairs) over the salary-role pairs.

    Quartiles are interpolated between the two neighbouring salaries.  NULL
    salaries are skipped; a group without any other has 0 pairs and NULLs.
    """
    counts = salary_counts(salaries, appearances).withColumn("lane", F.floor(F.col("salary") / LANE_WIDTH))
    earlier = Window.partitionBy(*GROUP).orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = (
        counts.groupBy(*GROUP, "lane")
        .agg(F.sum("n").alias("lane_n"))
        .select(*GROUP, "lane", F.coalesce(F.sum("lane_n").over(earlier), F.lit(0)).alias("offset"))
    )
    means = salary_means_by_year_role(salaries, appearances)
    in_lane = Window.partitionBy(*GROUP, "lane").orderBy("salary").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        counts.withColumn("end", F.sum("n").over(in_lane))
        .join(lanes, [*GROUP, "lane"])
        .withColumn("end", F.col("end") + F.col("offset"))
        .join(means.select(*GROUP, "pairs"), GROUP)
    )

    def salary_at(place: Column) -> Column:
        """The salary at a place of the group's ascending order, from 0."""
        return F.max(F.when((place < F.col("end")) & (place >= F.col("end") - F.col("n")), F.col("salary")))

    def quantile(share: float) -> Column:
        place = share * (F.col("pairs") - 1)
        low = salary_at(F.floor(place)).cast("double")
        return low + (salary_at(F.ceil(place)) - low) * F.max(place - F.floor(place))

    quartiles = placed.groupBy(*GROUP).agg(*(quantile(share).alias(name) for name, share in QUARTILES.items()))
    return means.join(quartiles, GROUP, "left").select(*GROUP, *QUARTILES, "avg_salary", "pairs")


# ---- jobs of (spark, folder) ----


def team_payroll_results_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = SeasonTables(spark, folder)
    return team_payroll_results(tables.teams, tables.salaries)


def role_salary_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = SeasonTables(spark, folder)
    return role_salary_distribution(tables.salaries, tables.appearances)


# ---- expected-result SQL (DuckDB dialect, tables registered under their names) ----

TEAM_PAYROLL_RESULTS_SQL = """
WITH payrolls AS (
    SELECT yearID, teamID, CAST(sum(salary) AS BIGINT) AS payroll, count(DISTINCT playerID) AS players
    FROM (SELECT DISTINCT * FROM salaries) GROUP BY yearID, teamID),
results AS (SELECT yearID, teamID, t.lgID, W, L, "Rank", payroll, players
    FROM (SELECT DISTINCT * FROM teams) t JOIN payrolls USING (yearID, teamID))
SELECT yearID, teamID, lgID, W, L, "Rank", payroll, players,
       payroll / NULLIF(avg(payroll) OVER (PARTITION BY yearID, lgID), 0) AS payroll_ratio,
       CAST(payroll AS DOUBLE) / NULLIF(W, 0) AS cost_per_win
FROM results
"""

ROLE_SALARY_DISTRIBUTION_SQL = f"""
SELECT yearID, role, quantile_cont(CAST(salary AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(salary AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(salary AS DOUBLE), 0.75) AS q3,
       CAST(sum(salary) AS DOUBLE) / NULLIF(count(salary), 0) AS avg_salary, count(salary) AS pairs
FROM ({SALARY_ROLE_PAIRS_SQL}) GROUP BY yearID, role
"""
