import os
import uuid

import pytest
from pyspark.sql import functions as F

from seasonbook.errors import EmptyInputError
from seasonbook.plans.season_store import latest_load, load_season_tables, read_stored_table
from seasonbook.sources.tables import TABLE_SCHEMAS
from tests.conftest import rows


@pytest.fixture
def salaries(spark):
    lines = [
        (2000, "T", "L", "a", 5),
        (2000, "T", "L", "a", 5),
        (2000, "t ", "L", "a", 5),
        (2000, "T", "L", "b", None),
        (2000, "T", "L", "b", None),
        (2001, "T", "L", None, -1),
        (2001, "T", "L", "c", 0),
    ]
    return spark.createDataFrame(lines, TABLE_SCHEMAS["salaries"])


@pytest.fixture
def store(scratch):
    return os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")


def test_copies_are_dropped_and_unusable_rows_set_aside_with_their_reasons(spark, salaries, store):
    summary = load_season_tables({"salaries": salaries}, store)
    assert rows(summary) == [("salaries", 2000, 5, 2, 0, 3), ("salaries", 2001, 2, 0, 1, 1)]
    loaded = read_stored_table(spark, store, "salaries")
    assert loaded.schema == salaries.schema
    assert rows(loaded) == rows(salaries.where("playerID IS NOT NULL").distinct())
    aside = spark.read.parquet(f"{latest_load(spark, store)}/salaries_set_aside").collect()
    assert [sorted(row.reasons) for row in aside] == [["playerID is missing", "salary is below 0"]]


def test_one_season_is_read_without_the_others(spark, salaries, store):
    load_season_tables({"salaries": salaries}, store)
    season = read_stored_table(spark, store, "salaries").where("yearID = 2001")
    assert {os.path.basename(os.path.dirname(path)) for path in season.inputFiles()} == {"yearID=2000", "yearID=2001"}
    files = season.select(F.input_file_name()).distinct().collect()
    assert [os.path.basename(os.path.dirname(path)) for (path,) in files] == ["yearID=2001"]
    assert "PartitionFilters: [isnotnull(yearID" in season._jdf.queryExecution().toString()


def test_a_new_load_takes_the_place_of_the_last_and_a_failed_one_does_not(spark, salaries, store):
    first = rows(load_season_tables({"salaries": salaries}, store))
    assert rows(load_season_tables({"salaries": salaries}, store)) == first
    load_season_tables({"salaries": salaries.where("yearID = 2000")}, store)
    assert read_stored_table(spark, store, "salaries").where("yearID = 2001").isEmpty()
    with pytest.raises(EmptyInputError):
        load_season_tables({"salaries": salaries.limit(0)}, store)
    assert read_stored_table(spark, store, "salaries").count() == 3
