"""Contract checks of the four reports, and the run of all four reports.

A check job returns its findings as rows ``(check, column, violations)``;
``strict`` raises :class:`ContractViolation` naming the failed checks instead.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.contracts.checks import contract_findings, failed_findings
from seasonbook.contracts.model import Contract, get_contract
from seasonbook.errors import ContractViolation
from seasonbook.plans import first_last_teams, hof_allstar, salary_by_role, top_pitchers
from seasonbook.plans.publishing import check_and_publish
from seasonbook.sources.report_csv import read_report_csv
from seasonbook.workspace import fresh_folder, published_folder

# The four reports in the order a full run builds them:
# (contract name, report builder of (spark, folder), publish sort order).
REPORTS: list[tuple[str, Callable[[SparkSession, str], DataFrame], list[str]]] = [
    (salary_by_role.CONTRACT_NAME, salary_by_role.salary_by_role_report_table, ["Year"]),
    (hof_allstar.CONTRACT_NAME, hof_allstar.hof_allstar_pitchers_report_table, ["Player"]),
    (top_pitchers.CONTRACT_NAME, top_pitchers.top_pitchers_report_table, ["Year", "Player"]),
    (first_last_teams.CONTRACT_NAME, first_last_teams.first_last_teams_report_table, ["Year", "Team ID"]),
]


def check_report(
    report: DataFrame,
    contract_name: str,
    strict: bool = False,
    contracts: dict[str, Contract] | None = None,
) -> DataFrame:
    """Findings of ``report`` against the named contract, as a lazy DataFrame.

    The findings need one job over the report (its NULL and key checks); an
    unknown contract name raises before any work.  With ``strict`` the
    findings are computed at once and a failure raises.  ``contracts`` is a
    registry from :func:`load_contracts`; the packaged one by default.
    """
    contract = get_contract(contract_name, contracts)
    findings = contract_findings(report, contract)
    if strict:
        failed = failed_findings(findings.collect())
        if failed:
            raise ContractViolation(contract.name, failed)
    return findings


def validate_salary_by_role(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Findings of AverageSalaries; with ``strict`` a failed check raises."""
    report = salary_by_role.salary_by_role_report_table(spark, folder)
    return check_report(report, salary_by_role.CONTRACT_NAME, strict)


def validate_hof_allstar_pitchers(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Findings of HallOfFameAllStarPitchers; with ``strict`` a failed check raises."""
    report = hof_allstar.hof_allstar_pitchers_report_table(spark, folder)
    return check_report(report, hof_allstar.CONTRACT_NAME, strict)


def validate_top_pitchers(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Findings of Pitching; with ``strict`` a failed check raises."""
    report = top_pitchers.top_pitchers_report_table(spark, folder)
    return check_report(report, top_pitchers.CONTRACT_NAME, strict)


def validate_first_last_teams(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Findings of Rankings; with ``strict`` a failed check raises."""
    report = first_last_teams.first_last_teams_report_table(spark, folder)
    return check_report(report, first_last_teams.CONTRACT_NAME, strict)


def validate_all_reports(
    spark: SparkSession, folder: str, contracts: dict[str, Contract] | None = None
) -> DataFrame:
    """Findings of all four reports, each tagged with its contract name.

    Every report is checked even when an earlier one fails; nothing is
    published.  The four checks run as one job.
    """
    # Building a report probes its inputs; the four builds are independent.
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        built = list(pool.map(lambda entry: entry[1](spark, folder), REPORTS))
    parts = [
        check_report(report, name, contracts=contracts).select(F.lit(name).alias("report"), "*")
        for (name, _, _), report in zip(REPORTS, built)
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


FINDINGS_BY_REPORT_SCHEMA = "report string, check string, column string, violations bigint"


def published_reports_recheck(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """Run all reports, then read each published file back typed and check it again.

    A CSV round trip turns empty fields into NULL and keeps no non-NULL
    guarantee, so the files consumers read get their own check.  One row per
    finding of every published report, tagged with its contract name; reports
    the run did not publish are absent.
    """
    output_folder = fresh_folder(spark, "recheck") if output_folder is None else output_folder
    status = run_all_reports(spark, folder, output_folder).collect()
    parts = [
        check_report(read_report_csv(spark, row.published, get_contract(row.report)), row.report).select(
            F.lit(row.report).alias("report"), "*"
        )
        for row in status
        if row.status == "published"
    ]
    if not parts:
        return spark.createDataFrame([], FINDINGS_BY_REPORT_SCHEMA)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


RUN_SCHEMA = (
    "report string, step int, status string, rows bigint, failed_checks string, published string, "
    "seconds double"
)


def run_all_reports(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    strict: bool = False,
    contracts: dict[str, Contract] | None = None,
) -> DataFrame:
    """Build, check and publish the four reports in order; stop at the first failure.

    Returns one status row per report: ``published``, ``failed`` (a check
    failed, nothing was written) or ``not_run`` (an earlier report failed),
    with the wall-clock seconds each report took.
    With ``strict`` the first failure raises :class:`ContractViolation`.
    """
    output_folder = published_folder(spark) if output_folder is None else output_folder
    statuses = []
    stopped = False
    for step, (name, build, order_by) in enumerate(REPORTS, start=1):
        if stopped:
            statuses.append((name, step, "not_run", None, None, None, None))
            continue
        started = time.perf_counter()
        frozen, outcome = check_and_publish(
            build(spark, folder), get_contract(name, contracts), output_folder, order_by, strict=strict
        )
        if outcome.passed:
            rows = frozen.count()
            took = time.perf_counter() - started
            statuses.append((name, step, "published", rows, None, outcome.published, took))
        else:
            failed = ";".join(f"{c}({col})={v}" for c, col, v in outcome.failed)
            statuses.append((name, step, "failed", None, failed, None, time.perf_counter() - started))
            stopped = True
    return spark.createDataFrame(statuses, RUN_SCHEMA)


# ---- expected-result SQL (DuckDB dialect, tables registered under their names) ----


def findings_sql(report_sql: str, columns: list[tuple[str, str]], key: list[str]) -> str:
    """Expected-result SQL of the findings of a report that has exactly the contract's schema.

    ``columns`` pairs each display label with the report SQL's column name;
    the name and type checks then find nothing by construction.
    """
    schema_rows = [f"('columns', '{label}', 0)" for label, _ in columns]
    schema_rows += [f"('types', '{label}', 0)" for label, _ in columns]
    nulls = [
        f"SELECT 'not_null' AS \"check\", '{label}' AS \"column\", "
        f'count(*) FILTER (WHERE "{name}" IS NULL) AS violations FROM r'
        for label, name in columns
    ]
    names = dict(columns)
    key_list = ", ".join(f'"{names[k]}"' for k in key)
    unique = (
        f"SELECT 'unique_key' AS \"check\", '{','.join(key)}' AS \"column\", "
        f"(SELECT count(*) FROM r) - (SELECT count(*) FROM (SELECT DISTINCT {key_list} FROM r)) AS violations"
    )
    values = ", ".join(schema_rows)
    return (
        f"WITH r AS ({report_sql}) "
        f'SELECT "check", "column", CAST(violations AS BIGINT) AS violations FROM ('
        f'SELECT * FROM (VALUES {values}) AS v("check", "column", violations) UNION ALL '
        + " UNION ALL ".join(nulls + [unique])
        + ")"
    )


VALIDATE_SALARY_BY_ROLE_SQL = findings_sql(
    salary_by_role.AVERAGE_SALARIES_SQL,
    [("Year", "Year"), ("Fielding", "Fielding"), ("Pitching", "Pitching")],
    ["Year"],
)

VALIDATE_HOF_ALLSTAR_PITCHERS_SQL = findings_sql(
    hof_allstar.HALL_OF_FAME_ALLSTAR_PITCHERS_SQL,
    [
        ("Player", "Player"),
        ("ERA", "ERA"),
        ("# All Star Appearances", "All_Star_Appearances"),
        ("Hall of Fame Induction Year", "Hall_of_Fame_Induction_Year"),
    ],
    ["Player"],
)

VALIDATE_TOP_PITCHERS_SQL = findings_sql(
    top_pitchers.TOP_PITCHERS_SQL,
    [
        ("Year", "Year"),
        ("Player", "Player"),
        ("Regular Season ERA", "Regular_Season_ERA"),
        ("Regular Season Win/Loss", "Regular_Season_Win_Loss"),
        ("Post-season ERA", "Post_season_ERA"),
        ("Post-season Win/Loss", "Post_season_Win_Loss"),
    ],
    ["Year", "Player"],
)

VALIDATE_FIRST_LAST_TEAMS_SQL = findings_sql(
    first_last_teams.RANKINGS_SQL,
    [("Team ID", "Team_ID"), ("Year", "Year"), ("Rank", "Rank"), ("At Bats", "At_Bats")],
    ["Team ID", "Year"],
)

VALIDATE_ALL_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, * FROM ({sql})"
    for name, sql in [
        (salary_by_role.CONTRACT_NAME, VALIDATE_SALARY_BY_ROLE_SQL),
        (hof_allstar.CONTRACT_NAME, VALIDATE_HOF_ALLSTAR_PITCHERS_SQL),
        (top_pitchers.CONTRACT_NAME, VALIDATE_TOP_PITCHERS_SQL),
        (first_last_teams.CONTRACT_NAME, VALIDATE_FIRST_LAST_TEAMS_SQL),
    ]
)

# Findings of the reports a full run publishes: those before the first report
# with a failed check.
PUBLISHED_REPORTS_RECHECK_SQL = f"""
WITH f AS ({VALIDATE_ALL_REPORTS_SQL}),
     steps AS (SELECT * FROM (VALUES ('{salary_by_role.CONTRACT_NAME}', 1), ('{hof_allstar.CONTRACT_NAME}', 2),
                                     ('{top_pitchers.CONTRACT_NAME}', 3), ('{first_last_teams.CONTRACT_NAME}', 4))
               AS s(report, step)),
     first_failed AS (SELECT coalesce(min(s.step), 5) AS step FROM f JOIN steps s ON f.report = s.report
                      WHERE f.violations > 0)
SELECT f.report, f."check", f."column", f.violations
FROM f JOIN steps s ON f.report = s.report
WHERE s.step < (SELECT step FROM first_failed)
"""
