"""Job-level behaviour: running all reports, strict checks and empty inputs."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from seasonbook.errors import ContractViolation, EmptyInputError, UnknownContractError
from seasonbook.plans import exports, salary_by_role, validation
from seasonbook.sources.tables import SEASON_TABLES, read_season_table, table_path


def write_tables(spark, source, scratch, overrides=None):
    """A new folder of season tables: those of ``source``, with ``overrides`` replacing some."""
    overrides = overrides or {}
    path = os.path.join(scratch, f"tables-{uuid.uuid4().hex[:8]}")
    for name in SEASON_TABLES:
        df = overrides.get(name)
        if df is None:
            df = read_season_table(spark, source, name)
        df.write.parquet(table_path(path, name))
    return path


@pytest.fixture
def folder(spark, data_root, scratch):
    """A copy of the sf0.001 tables."""
    return write_tables(spark, os.path.join(data_root, "sf0.001"), scratch)


def test_run_all_reports_publishes_in_order(spark, folder, scratch):
    out = os.path.join(scratch, f"published-{uuid.uuid4().hex[:8]}")
    status = {r.report: r for r in validation.run_all_reports(spark, folder, output_folder=out).collect()}
    assert [status[n].step for n in ("AverageSalaries", "HallOfFameAllStarPitchers", "Pitching", "Rankings")] == [1, 2, 3, 4]
    assert all(r.status == "published" for r in status.values())
    assert sorted(os.listdir(out)) == ["AverageSalaries", "HallOfFameAllStarPitchers", "Pitching", "Rankings"]


def test_run_all_reports_stops_at_first_failed_check(spark, folder, scratch):
    # a salary season whose only pitching salary is NULL breaks AverageSalaries
    salaries = read_season_table(spark, folder, "salaries")
    salaries = salaries.withColumn("salary", F.when(F.col("yearID") == 2010, None).otherwise(F.col("salary")))
    folder = write_tables(spark, folder, scratch, {"salaries": salaries})
    out = os.path.join(scratch, f"published-{uuid.uuid4().hex[:8]}")
    status = {r.report: r for r in validation.run_all_reports(spark, folder, output_folder=out).collect()}
    assert status["AverageSalaries"].status == "failed"
    assert "not_null" in status["AverageSalaries"].failed_checks
    assert {status[n].status for n in ("HallOfFameAllStarPitchers", "Pitching", "Rankings")} == {"not_run"}
    assert not os.path.exists(out) or os.listdir(out) == []
    with pytest.raises(ContractViolation):
        validation.run_all_reports(spark, folder, output_folder=out, strict=True)


def test_validate_queries_and_strict_mode(spark, folder):
    findings = validation.validate_salary_by_role(spark, folder)
    assert findings.columns == ["check", "column", "violations"]
    assert findings.where("violations > 0").count() == 0
    report = salary_by_role.salary_by_role_report_table(spark, folder)
    repeated = report.union(report)
    with pytest.raises(ContractViolation, match="unique_key"):
        validation.check_report(repeated, "AverageSalaries", strict=True)
    with pytest.raises(UnknownContractError):
        validation.check_report(report, "Averages")
    every = validation.validate_all_reports(spark, folder)
    assert every.columns == ["report", "check", "column", "violations"]
    assert {r.report for r in every.collect()} == {"AverageSalaries", "HallOfFameAllStarPitchers", "Pitching", "Rankings"}


def test_empty_input_fails_the_report(spark, folder, scratch):
    empty = read_season_table(spark, folder, "salaries").limit(0)
    folder = write_tables(spark, folder, scratch, {"salaries": empty})
    with pytest.raises(EmptyInputError, match="salaries"):
        salary_by_role.salary_by_role_report(spark, folder)
    with pytest.raises(EmptyInputError):
        exports.require_non_empty_salaries(spark, folder)


def test_require_non_empty_passes_all_null_rows(spark, folder, scratch):
    salaries = read_season_table(spark, folder, "salaries")
    nulls = salaries.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in salaries.schema.fields]).limit(1)
    folder = write_tables(spark, folder, scratch, {"salaries": nulls})
    assert exports.require_non_empty_salaries(spark, folder).count() == 1


def test_strict_validation_job_raises_on_repeated_teams(spark, folder, scratch):
    teams = read_season_table(spark, folder, "teams")
    repeated = teams.union(teams.where(F.col("Rank") == 1).limit(1))
    folder = write_tables(spark, folder, scratch, {"teams": repeated})
    findings = {(r.check, r.column): r.violations for r in validation.validate_first_last_teams(spark, folder).collect()}
    assert findings[("unique_key", "Team ID,Year")] >= 1
    with pytest.raises(ContractViolation, match="unique_key"):
        validation.validate_first_last_teams(spark, folder, strict=True)
