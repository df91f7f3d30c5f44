import os
import uuid

import pytest
from py4j.protocol import Py4JJavaError

from seasonbook.contracts import get_contract
from seasonbook.errors import ContractViolation, EmptyInputError, PublishError, SourceConnectionError
from seasonbook.plans.publishing import check_and_publish
from seasonbook.sinks import publish_single_csv, write_csv_folder
from seasonbook.sinks.filesystem import HadoopPaths
from seasonbook.sources.guards import require_non_empty, require_rows
from seasonbook.sources.report_csv import read_report_csv
from tests.conftest import rows

RANKINGS = "`Team ID` string, Year int, Rank int, `At Bats` int"


@pytest.fixture
def folder(scratch):
    path = os.path.join(scratch, f"out-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


@pytest.fixture
def rankings(spark):
    return spark.createDataFrame(
        [("B", 2001, 3, 10), ("A", 2000, 1, None), ("A", 2000, 1, None), ("C", 2000, 2, 7)], RANKINGS
    )


def test_single_file_publish_keeps_other_files(spark, folder, rankings):
    with open(os.path.join(folder, "Other"), "w") as handle:
        handle.write("kept\n")
    with open(os.path.join(folder, "Rankings"), "w") as handle:
        handle.write("old\n")
    target = publish_single_csv(rankings, folder, "Rankings", ["Year", "Team ID"])
    assert sorted(os.listdir(folder)) == ["Other", "Rankings"]
    assert open(os.path.join(folder, "Other")).read() == "kept\n"
    lines = open(os.path.join(folder, "Rankings")).read().splitlines()
    assert lines[0] == "Team ID,Year,Rank,At Bats"
    assert lines[1:] == ["A,2000,1,", "A,2000,1,", "C,2000,2,7", "B,2001,3,10"]
    back = read_report_csv(spark, target, get_contract("Rankings"))
    assert rows(back) == rows(rankings)


def test_a_copied_file_takes_the_place_of_an_older_one(spark, folder):
    for name, text in (("new", "new\n"), ("Rankings", "an older, longer file\n")):
        with open(os.path.join(folder, name), "w") as handle:
            handle.write(text)
    HadoopPaths(spark).copy_onto(os.path.join(folder, "new"), os.path.join(folder, "Rankings"))
    assert open(os.path.join(folder, "Rankings")).read() == "new\n"


def test_csv_folder_export_round_trip(spark, folder, rankings):
    target = os.path.join(folder, "export")
    write_csv_folder(rankings.repartition(3), target)
    with pytest.raises(Exception):
        write_csv_folder(rankings, target)  # an existing folder is kept unless replacing is asked for
    write_csv_folder(rankings.repartition(2), target, replace=True)
    parts = [n for n in os.listdir(target) if n.startswith("part-")]
    assert parts
    for name in parts:
        with open(os.path.join(target, name)) as handle:
            first = handle.readline().strip()
        assert first == "Team ID,Year,Rank,At Bats"
    assert rows(read_report_csv(spark, target, get_contract("Rankings"))) == rows(rankings)


def test_typed_read_fails_on_malformed_line(spark, folder):
    path = os.path.join(folder, "AverageSalaries")
    with open(path, "w") as handle:
        # a made-up report file with one unparsable number
        handle.write("Year,Fielding,Pitching\n2000,1.5,2.5\n2001,abc,3.0\n")
    with pytest.raises(Py4JJavaError):
        read_report_csv(spark, path, get_contract("AverageSalaries")).collect()


def test_typed_read_empty_field_is_null(spark, folder):
    path = os.path.join(folder, "AverageSalaries")
    with open(path, "w") as handle:
        handle.write("Year,Fielding,Pitching\n2000,,2.5\n")
    assert rows(read_report_csv(spark, path, get_contract("AverageSalaries"))) == [(2000, None, 2.5)]


def test_failed_check_publishes_nothing(spark, folder, rankings):
    with open(os.path.join(folder, "Rankings"), "w") as handle:
        handle.write("old\n")
    contract = get_contract("Rankings")
    frozen, outcome = check_and_publish(rankings, contract, folder, strict=False)
    assert not outcome.passed and outcome.published is None
    assert ("unique_key", "Team ID,Year", 1) in outcome.failed
    assert open(os.path.join(folder, "Rankings")).read() == "old\n"
    assert sorted(os.listdir(folder)) == ["Rankings"]
    with pytest.raises(ContractViolation):
        check_and_publish(rankings, contract, folder, strict=True)
    assert frozen.count() == 4


def test_passing_check_publishes_one_file(spark, folder):
    report = spark.createDataFrame([(2001, 1.0, 2.0), (2000, 3.0, 4.0)], "Year int, Fielding double, Pitching double")
    _, outcome = check_and_publish(report, get_contract("AverageSalaries"), folder, ["Year"])
    assert outcome.passed
    assert os.listdir(folder) == ["AverageSalaries"]
    assert open(outcome.published).read().splitlines() == ["Year,Fielding,Pitching", "2000,3.0,4.0", "2001,1.0,2.0"]


def test_staging_failure_raises(spark, folder, rankings):
    blocked = os.path.join(folder, "not-a-folder")
    with open(blocked, "w") as handle:
        handle.write("x")
    with pytest.raises(PublishError):
        publish_single_csv(rankings, blocked, "Rankings")


def test_empty_inputs_raise(spark):
    empty = spark.createDataFrame([], "a int")
    full = spark.createDataFrame([(None,)], "a int")
    assert require_non_empty(full, "full") is full
    with pytest.raises(EmptyInputError):
        require_non_empty(empty, "empty")
    with pytest.raises(EmptyInputError, match="second"):
        require_rows({"first": full, "second": empty})
    require_rows({"first": full})


def test_jdbc_errors_are_told_apart(spark):
    from seasonbook.sources.jdbc import (
        JdbcSource,
        KeyRanges,
        classify_failure,
        extract_sql,
        read_extract,
    )
    from seasonbook.errors import SourceQueryError

    with pytest.raises(SourceConnectionError):
        JdbcSource.from_env(environ={})
    # a made-up address and login for the test; no such database exists
    source = JdbcSource.from_env(
        "DB", {"DB_URL": "jdbc:nosuchdriver://nowhere/db", "DB_USER": "u", "DB_PASSWORD": "secret"}
    )
    assert source.options() == {"url": "jdbc:nosuchdriver://nowhere/db", "user": "u", "password": "secret"}
    assert extract_sql("pitching", ["yearID", "ERA"], "ERA IS NOT NULL") == (
        "(SELECT yearID, ERA FROM pitching WHERE ERA IS NOT NULL) extract"
    )
    assert KeyRanges("yearID", 1871, 2017, 8).options() == {
        "partitionColumn": "yearID", "lowerBound": "1871", "upperBound": "2017", "numPartitions": "8",
    }
    with pytest.raises(SourceConnectionError):
        read_extract(spark, source, "pitching", ["yearID"])
    from seasonbook.sources.jdbc import read_subquery

    with pytest.raises(SourceConnectionError):
        read_subquery(spark, source, "(SELECT yearID FROM pitching WHERE ERA IS NOT NULL) p")
    assert classify_failure(RuntimeError("java.sql.SQLSyntaxErrorException: Table 'x' doesn't exist")) is SourceQueryError
    assert classify_failure(RuntimeError("SQLState: 08001 connection failed")) is SourceConnectionError
