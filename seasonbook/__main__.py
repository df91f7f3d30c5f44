"""Command line: run the season reports and jobs on a folder of season tables.

    zip -r seasonbook.zip seasonbook
    spark-submit --py-files seasonbook.zip seasonbook/__main__.py reports \\
        --tables hdfs:///data/seasons --output hdfs:///shared/reports
    python -m seasonbook validate --tables /data/seasons
    python -m seasonbook profile --tables /data/seasons
    python -m seasonbook ingest-feed --landing ... --table ... --checkpoint ...
    python -m seasonbook era-by-year --landing ... --snapshot ... --checkpoint ...

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings given to ``spark-submit`` apply; shuffle partitions are sized from
the input unless ``--no-sizing`` is passed.  Commands that write need
``spark.checkpoint.dir`` (a folder every node can reach) or an explicit
output folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seasonbook", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    reports = sub.add_parser("reports", help="build, check and publish the four reports in order")
    reports.add_argument("--tables", required=True, help="folder holding the season tables")
    reports.add_argument("--output", help="folder to publish into (default: <checkpoint dir>/published)")
    reports.add_argument("--lenient", action="store_true", help="report a failed check instead of raising")
    reports.add_argument("--contracts", help="contract JSON file (default: the packaged contracts)")

    validate = sub.add_parser("validate", help="check the four reports and list every finding")
    validate.add_argument("--tables", required=True)
    validate.add_argument("--all", action="store_true", help="list passing checks as well")
    validate.add_argument("--contracts", help="contract JSON file (default: the packaged contracts)")

    profile = sub.add_parser("profile", help="NULL counts, row counts and repeated keys of the tables")
    profile.add_argument("--tables", required=True)

    ingest = sub.add_parser("ingest-feed", help="append newly landed feed files to a table")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--max-files-per-trigger", type=int)

    era = sub.add_parser("era-by-year", help="update and republish the running mean ERA per season")
    era.add_argument("--landing", required=True)
    era.add_argument("--snapshot", required=True)
    era.add_argument("--checkpoint", required=True)
    era.add_argument("--max-files-per-trigger", type=int)

    for command in (ingest, era):
        command.add_argument("--max-file-age", default="36500d", help="skip files dated this much before the newest one")
    for command in (reports, validate, profile):
        command.add_argument("--no-sizing", action="store_true", help="keep the session's shuffle settings")
    return parser


def _print_all(table: DataFrame) -> None:
    """Every row, tab-separated under the column names, fetched a partition at a time."""
    print(*table.columns, sep="\t")
    for row in table.toLocalIterator():
        print(*("NULL" if value is None else value for value in row), sep="\t")


def _size(spark: SparkSession, tables: str) -> None:
    from seasonbook.sizing import apply_settings, input_bytes, recommended_settings

    cores = spark.sparkContext.defaultParallelism
    apply_settings(spark, recommended_settings(input_bytes(spark, tables), cores))


def _contracts(path: str | None):
    from seasonbook.contracts.model import load_contracts

    return None if path is None else load_contracts(path)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"seasonbook-{args.command}").getOrCreate()
    if getattr(args, "tables", None) and not args.no_sizing:
        _size(spark, args.tables)

    if args.command == "reports":
        from seasonbook.plans.validation import run_all_reports

        status = run_all_reports(
            spark, args.tables, args.output, strict=not args.lenient, contracts=_contracts(args.contracts)
        )
        _print_all(status)
        return 0 if status.where("status != 'published'").isEmpty() else 1
    if args.command == "validate":
        from seasonbook.plans.validation import validate_all_reports

        findings = validate_all_reports(spark, args.tables, _contracts(args.contracts))
        failing = findings.where("violations > 0")
        _print_all((findings if args.all else failing).orderBy("report", "check", "column"))
        return 0 if failing.isEmpty() else 1
    if args.command == "profile":
        from seasonbook.plans import profiling
        from seasonbook.sources.tables import SEASON_TABLES, SeasonTables

        tables = SeasonTables(spark, args.tables)
        frames = {name: tables[name] for name in SEASON_TABLES}
        _print_all(profiling.table_row_counts(frames))
        _print_all(profiling.null_counts_by_column(frames).where("nulls > 0"))
        _print_all(profiling.duplicate_team_seasons(tables.teams))
        _print_all(profiling.duplicate_pitching_stints(tables.pitching))
        return 0
    if args.command == "ingest-feed":
        from seasonbook.streaming import ingest_feed

        table = ingest_feed(spark, args.landing, args.table, args.checkpoint, args.max_files_per_trigger, args.max_file_age)
        print(f"{args.table}: {table.count()} rows")
        return 0
    if args.command == "era-by-year":
        from seasonbook.streaming import running_era_by_year

        means = running_era_by_year(
            spark, args.landing, args.snapshot, args.checkpoint, args.max_files_per_trigger, args.max_file_age
        )
        _print_all(means.orderBy("yearID"))
        return 0
    return 2


if __name__ == "__main__":
    sys.exit(main())
