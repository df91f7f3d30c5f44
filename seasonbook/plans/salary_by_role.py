"""Mean salary per season for infield players and for pitchers.

Every appearance row is labelled Pitching or Fielding; every salary row is
paired with every labelled row of the same player and season, and the pairs
are averaged per season and role.  The pairing deliberately keeps its fan-out:
m salary rows and n labelled rows of a player-season weigh the salary m*n times.

The plan never materialises the pairs.  Salaries are summed and counted per
player-season, labelled rows are counted per player-season and role, and the
two small aggregates are joined one to a few.  Partial aggregation runs before
each shuffle, so a placeholder player that owns a tenth of all appearance rows
reaches the shuffle as one row per task and season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.contracts.model import get_contract
from seasonbook.functions.baseball import FIELDING_ROLE, PITCHING_ROLE, ROLES, appearance_role
from seasonbook.operators.aggregates import pivot_values
from seasonbook.operators.joins import replicate_evenly
from seasonbook.operators.shaping import conform
from seasonbook.plans.publishing import check_and_publish, with_field_names
from seasonbook.sources.guards import require_rows
from seasonbook.sources.tables import SeasonTables
from seasonbook.workspace import published_folder

CONTRACT_NAME = "AverageSalaries"
KEYS = ["playerID", "yearID"]


def appearance_roles(appearances: DataFrame) -> DataFrame:
    """Every appearance row with its role label (NULL when no rule matches)."""
    return appearances.select("playerID", "yearID", "teamID", appearance_role().alias("role"))


def role_counts(appearances: DataFrame) -> DataFrame:
    """(playerID, yearID, role, n): labelled appearance rows per player-season and role."""
    return (
        appearance_roles(appearances)
        .where(F.col("role").isNotNull())
        .groupBy("playerID", "yearID", "role")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def role_counts_by_season(appearances: DataFrame) -> DataFrame:
    """(playerID, yearID, n_fielding, n_pitching): labelled rows per player-season.

    Grouped on the join key alone, so the join with the salary totals needs
    no further shuffle of either side.
    """
    role = F.col("role")
    return (
        appearance_roles(appearances)
        .where(role.isNotNull())
        .groupBy(*KEYS)
        .agg(
            F.count_if(role == FIELDING_ROLE).alias("n_fielding"),
            F.count_if(role == PITCHING_ROLE).alias("n_pitching"),
        )
    )


def salary_totals(salaries: DataFrame) -> DataFrame:
    """(playerID, yearID, salary_sum, salary_n): non-NULL salaries per player-season."""
    return salaries.groupBy(*KEYS).agg(
        F.sum("salary").alias("salary_sum"), F.count("salary").alias("salary_n")
    )


def salary_role_pairs(salaries: DataFrame, appearances: DataFrame) -> DataFrame:
    """One row per (salary row, labelled appearance row) of the same player-season.

    Labelled rows are counted per player-season and role first, and the salary
    rows are joined to the counts.  Each joined row is then repeated by its
    count, which yields exactly the bag of pairs; a player with very many of
    them is spread over all tasks.
    """
    joined = salaries.select("playerID", "yearID", "salary").join(role_counts(appearances), KEYS)
    return replicate_evenly(joined, "n").select("playerID", "yearID", "salary", "role")


def salary_means_by_year_role(salaries: DataFrame, appearances: DataFrame) -> DataFrame:
    """(yearID, role, avg_salary, pairs) over the salary-role pairs.

    ``pairs`` counts pairs with a non-NULL salary; ``avg_salary`` is NULL when
    there are none.  Sums are exact integers and divided once at the end.
    """
    joined = salary_totals(salaries).join(role_counts_by_season(appearances), KEYS)
    by_role = joined.select(
        "yearID",
        "salary_sum",
        "salary_n",
        F.explode(
            F.array(
                F.struct(F.lit(FIELDING_ROLE).alias("role"), F.col("n_fielding").alias("n")),
                F.struct(F.lit(PITCHING_ROLE).alias("role"), F.col("n_pitching").alias("n")),
            )
        ).alias("r"),
    ).where(F.col("r.n") > 0)
    return by_role.groupBy("yearID", F.col("r.role").alias("role")).agg(
        F.try_divide(
            F.sum(F.col("salary_sum").cast("decimal(38,0)") * F.col("r.n")).cast("double"),
            F.sum(F.col("salary_n") * F.col("r.n")).cast("double"),
        ).alias("avg_salary"),
        F.sum(F.col("salary_n") * F.col("r.n")).cast("bigint").alias("pairs"),
    )


def salary_by_role(salaries: DataFrame, appearances: DataFrame) -> DataFrame:
    """The AverageSalaries report: Year, Fielding, Pitching (display names).

    Both role columns always exist; a season lacking a role holds NULL there,
    which the report's contract then rejects.
    """
    wide = pivot_values(
        salary_means_by_year_role(salaries, appearances), ["yearID"], "role", ROLES, "avg_salary"
    )
    return conform(
        wide, [("yearID", "Year", "int"), ("Fielding", "Fielding", "double"), ("Pitching", "Pitching", "double")]
    )


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tables = SeasonTables(spark, folder)
    return tables.salaries, tables.appearances


def salary_by_role_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report from the tables of ``folder`` after checking neither input is empty."""
    salaries, appearances = _inputs(spark, folder)
    require_rows({"salaries": salaries, "appearances": appearances})
    return salary_by_role(salaries, appearances)


# ---- jobs of (spark, folder) ----


def salary_by_role_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and publish AverageSalaries; return the checked rows.

    The file is published only when every contract check passes.
    """
    contract = get_contract(CONTRACT_NAME)
    report = salary_by_role_report_table(spark, folder)
    frozen, _ = check_and_publish(
        report, contract, published_folder(spark), order_by=["Year"], strict=False
    )
    return with_field_names(frozen, contract)


def appearance_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    return appearance_roles(SeasonTables(spark, folder).appearances)


def salary_role_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return salary_role_pairs(*_inputs(spark, folder))


def salary_means_by_year_role_job(spark: SparkSession, folder: str) -> DataFrame:
    return salary_means_by_year_role(*_inputs(spark, folder))


# ---- expected-result SQL (DuckDB dialect, tables registered under their names) ----

_ROLE_SQL = """
    CASE WHEN G_P > (G_1B + G_2B + G_3B + G_SS) THEN 'Pitching'
         WHEN (G_1B + G_2B + G_3B + G_SS) > 0 THEN 'Fielding' END
"""

APPEARANCE_ROLES_SQL = f"""
SELECT playerID, yearID, teamID, {_ROLE_SQL} AS role FROM appearances
"""

SALARY_ROLE_PAIRS_SQL = f"""
WITH roles AS (SELECT playerID, yearID, {_ROLE_SQL} AS role FROM appearances)
SELECT s.playerID, s.yearID, s.salary, r.role
FROM salaries s JOIN roles r ON s.playerID = r.playerID AND s.yearID = r.yearID
WHERE r.role IS NOT NULL
"""

SALARY_MEANS_BY_YEAR_ROLE_SQL = f"""
WITH pairs AS ({SALARY_ROLE_PAIRS_SQL})
SELECT yearID, role, CAST(sum(salary) AS DOUBLE) / NULLIF(count(salary), 0) AS avg_salary,
       count(salary) AS pairs
FROM pairs GROUP BY yearID, role
"""

AVERAGE_SALARIES_SQL = f"""
WITH pairs AS ({SALARY_ROLE_PAIRS_SQL})
SELECT CAST(yearID AS INTEGER) AS Year,
       CAST(sum(CASE WHEN role = 'Fielding' THEN salary END) AS DOUBLE)
           / NULLIF(count(CASE WHEN role = 'Fielding' THEN salary END), 0) AS Fielding,
       CAST(sum(CASE WHEN role = 'Pitching' THEN salary END) AS DOUBLE)
           / NULLIF(count(CASE WHEN role = 'Pitching' THEN salary END), 0) AS Pitching
FROM pairs GROUP BY yearID
"""
