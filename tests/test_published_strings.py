"""Feed files of any age, unchanged strings in published reports, and large weighted means."""

import os
import time

import pytest
from pyspark.sql import functions as F

from seasonbook.contracts.model import get_contract
from seasonbook.operators.ranking import number_in_order, number_within_group
from seasonbook.plans.salary_by_role import salary_means_by_year_role
from seasonbook.sinks.single_csv import publish_single_csv
from seasonbook.sources.report_csv import read_report_csv
from seasonbook.streaming import ingest_feed, running_era_by_year
from seasonbook.streaming.feed import FEED_SCHEMA


def land(spark, landing, era, days_old):
    """Made-up feed lines of one season, dated back."""
    row = spark.range(5).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA))
    row.withColumns({"yearID": F.lit(2000), "ERA": F.lit(era)}).coalesce(1).write.mode("append").parquet(landing)
    then = time.time() - days_old * 86_400
    for name in os.listdir(landing):
        if name.startswith("part-") and os.path.getmtime(os.path.join(landing, name)) > time.time() - 60:
            os.utime(os.path.join(landing, name), (then, then))


def test_files_with_old_dates_arrive(spark, tmp_path):
    landing, table, snapshot = (str(tmp_path / name) for name in ("landing", "table", "snapshot"))
    land(spark, landing, 1.0, 1)
    ingest_feed(spark, landing, table, str(tmp_path / "a"))
    running_era_by_year(spark, landing, snapshot, str(tmp_path / "b"))
    land(spark, landing, 3.0, 11)
    assert ingest_feed(spark, landing, table, str(tmp_path / "a")).count() == 10
    assert running_era_by_year(spark, landing, snapshot, str(tmp_path / "b")).first().avg_ERA == 2.0


def test_a_new_checkpoint_publishes_the_newest_snapshot(spark, tmp_path):
    snapshot = str(tmp_path / "snapshot")
    for number, era in enumerate((1.0, 9.0)):
        landing = str(tmp_path / f"landing{number}")
        land(spark, landing, era, 0)
        assert running_era_by_year(spark, landing, snapshot, str(tmp_path / f"c{number}")).first().avg_ERA == era


def test_strings_are_published_unchanged(spark, tmp_path):
    report = spark.createDataFrame(
        [(" A", 1, 1, 5), ("B ", 1, 2, None), ("", 2, 1, 5), ("C\nD", 2, 2, 5)], get_contract("Rankings").schema(nullable=True)
    )
    path = publish_single_csv(report, str(tmp_path), "Rankings")
    back = read_report_csv(spark, path, get_contract("Rankings"))
    assert sorted(map(str, back.collect())) == sorted(map(str, report.collect()))


@pytest.mark.parametrize("text", ["Year,Fielding,Pitching\n2001,abc,3.0\n", "Year,Pitching,Fielding\n2001,1.0,3.0\n"])
def test_a_malformed_report_fails_before_it_is_used(spark, tmp_path, text):
    path = tmp_path / "AverageSalaries"
    path.write_text(text)  # made up: a bad number, and swapped columns
    with pytest.raises(Exception, match="(?i)malformed|header"):
        read_report_csv(spark, str(path), get_contract("AverageSalaries"))


def test_large_salary_sums_do_not_overflow(spark):
    salaries = spark.range(300_000).select(F.lit("a").alias("playerID"), F.lit(2000).alias("yearID"), F.lit(10**11).alias("salary"))
    games = {"G_P": 0, "G_1B": 1, "G_2B": 0, "G_3B": 0, "G_SS": 0}
    appearances = spark.range(1000).select(
        F.lit("a").alias("playerID"), F.lit(2000).alias("yearID"), F.lit("T").alias("teamID"), *(F.lit(n).alias(name) for name, n in games.items())
    )
    assert salary_means_by_year_role(salaries, appearances).first().avg_salary == 1e11


def test_numbering_with_other_columns_and_without_exchange_reuse(spark):
    table = spark.range(200_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("k"), F.col("id").alias("other"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = number_in_order(table, ["g"], [F.col("k")])
        expected = number_within_group(table, ["g"], [F.col("k")])
        assert numbered.exceptAll(expected).isEmpty() and numbered.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
