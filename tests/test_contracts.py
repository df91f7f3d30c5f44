import json

import pytest
from pyspark.sql import functions as F

from seasonbook.contracts import contract_findings, get_contract, load_contracts, validate
from seasonbook.errors import ContractViolation, UnknownContractError, UnsupportedTypeError

SCHEMA = "Year int, Fielding double, Pitching double"


@pytest.fixture
def valid(spark):
    return spark.createDataFrame([(2000, 1.0, 2.0), (2001, 3.0, 4.0)], SCHEMA)


def failed(df):
    contract = get_contract("AverageSalaries")
    return sorted((r.check, r.column, r.violations) for r in contract_findings(df, contract).collect() if r.violations)


def test_valid_table_passes(valid):
    assert failed(valid) == []
    findings = validate(valid, get_contract("AverageSalaries"))
    assert sorted((r.check, r.column) for r in findings) == [
        ("columns", "Fielding"), ("columns", "Pitching"), ("columns", "Year"),
        ("not_null", "Fielding"), ("not_null", "Pitching"), ("not_null", "Year"),
        ("types", "Fielding"), ("types", "Pitching"), ("types", "Year"),
        ("unique_key", "Year"),
    ]


def test_column_order_is_ignored(valid):
    assert failed(valid.select("Pitching", "Year", "Fielding")) == []


def test_missing_extra_and_renamed_columns(valid):
    assert failed(valid.drop("Pitching")) == [("columns", "Pitching", 1)]
    assert failed(valid.withColumn("extra", F.lit(1))) == [("columns", "extra", 1)]
    assert failed(valid.withColumnRenamed("Year", "year")) == [
        ("columns", "Year", 1), ("columns", "year", 1), ("unique_key", "Year", 1),
    ]


def test_nulls_are_counted_but_nan_passes(spark, valid):
    with_null = valid.union(spark.createDataFrame([(2002, None, 1.0), (2003, None, 1.0)], SCHEMA))
    assert failed(with_null) == [("not_null", "Fielding", 2)]
    with_nan = valid.union(spark.createDataFrame([(2002, float("nan"), 1.0)], SCHEMA))
    assert failed(with_nan) == []


def test_type_names_must_match_exactly(valid):
    assert failed(valid.withColumn("Year", F.col("Year").cast("bigint"))) == [("types", "Year", 1)]


def test_repeated_and_null_keys(spark, valid):
    repeated = valid.union(valid.where("Year = 2000"))
    assert failed(repeated) == [("unique_key", "Year", 1)]
    two_null_keys = valid.union(spark.createDataFrame([(None, 1.0, 1.0), (None, 2.0, 2.0)], SCHEMA))
    assert failed(two_null_keys) == [("not_null", "Year", 2), ("unique_key", "Year", 1)]


def test_empty_table_passes(valid):
    assert failed(valid.limit(0)) == []


def test_strict_validation_names_failed_checks(spark, valid):
    bad = valid.union(valid)
    with pytest.raises(ContractViolation) as info:
        validate(bad, get_contract("AverageSalaries"))
    assert ("unique_key", "Year", 2) in info.value.findings
    assert "unique_key" in str(info.value)


def test_composite_key_label(spark):
    contract = get_contract("Rankings")
    df = spark.createDataFrame(
        [("A", 2000, 1, 10), ("A", 2000, 1, 10), ("A", 2001, 1, 10)], "`Team ID` string, Year int, Rank int, `At Bats` int"
    )
    got = {(r.check, r.column): r.violations for r in contract_findings(df, contract).collect()}
    assert got[("unique_key", "Team ID,Year")] == 1
    assert got[("columns", "At Bats")] == 0


def test_unknown_contract_and_type(tmp_path):
    with pytest.raises(UnknownContractError):
        get_contract("NoSuchReport")
    path = tmp_path / "contracts.json"
    path.write_text(
        json.dumps({"Dated": {"expected_columns": ["d"], "expected_types": {"d": "date"}, "key_columns": ["d"]}})
    )
    contract = get_contract("Dated", load_contracts(str(path)))
    with pytest.raises(UnsupportedTypeError):
        contract.schema()


def test_contract_schema_and_field_names():
    contract = get_contract("HallOfFameAllStarPitchers")
    assert [f.dataType.simpleString() for f in contract.schema().fields] == ["string", "double", "bigint", "int"]
    assert list(contract.field_names().values()) == [
        "Player", "ERA", "All_Star_Appearances", "Hall_of_Fame_Induction_Year",
    ]
