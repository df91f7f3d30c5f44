"""Jobs around sources and sinks: the empty-input guard, CSV folder export,
single-file publishing and the typed read of a published report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonbook.contracts.model import get_contract
from seasonbook.plans import first_last_teams, salary_by_role
from seasonbook.plans.publishing import with_field_names
from seasonbook.sinks.csv_folder import write_csv_folder
from seasonbook.sinks.single_csv import publish_single_csv
from seasonbook.sources.guards import require_non_empty
from seasonbook.sources.report_csv import read_report_csv
from seasonbook.sources.tables import SeasonTables
from seasonbook.workspace import fresh_folder


def require_non_empty_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """The salaries table unchanged; raises EmptyInputError when it has no rows."""
    return require_non_empty(SeasonTables(spark, folder).salaries, "salaries")


def report_csv_folder_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export AverageSalaries as a CSV folder, then read it back with contract types."""
    contract = get_contract(salary_by_role.CONTRACT_NAME)
    report = salary_by_role.salary_by_role_report_table(spark, folder)
    target = write_csv_folder(report, fresh_folder(spark, "export-AverageSalaries"), replace=True)
    return with_field_names(read_report_csv(spark, target, contract), contract)


def report_single_csv_publish(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """Publish Rankings as one file and read it back with the contract's types.

    This job exercises the sink alone: it publishes the report as built,
    repeats included, without the contract gate of the full report run, so
    by default it writes to a folder of its own rather than the folder of
    checked reports.
    """
    contract = get_contract(first_last_teams.CONTRACT_NAME)
    report = first_last_teams.first_last_teams_report_table(spark, folder)
    output_folder = fresh_folder(spark, "single-file") if output_folder is None else output_folder
    target = publish_single_csv(report, output_folder, contract.name, ["Year", "Team ID"])
    return with_field_names(read_report_csv(spark, target, contract), contract)


def published_report_typed_read(spark: SparkSession, folder: str) -> DataFrame:
    """Publish AverageSalaries as one file, then read it with the contract's schema."""
    contract = get_contract(salary_by_role.CONTRACT_NAME)
    report = salary_by_role.salary_by_role_report_table(spark, folder)
    target = publish_single_csv(report, fresh_folder(spark, "typed-read"), contract.name, ["Year"])
    return with_field_names(read_report_csv(spark, target, contract), contract)
