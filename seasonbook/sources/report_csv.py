"""Read a published report back with the types its contract declares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonbook.contracts.model import Contract


# Stands for NULL while parsing; a control character that no report holds.
NO_TEXT = "\x01"


def read_report_csv(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    """Read a CSV report (file or folder of parts) with the contract's schema.

    The schema comes from the contract, never from inference; unknown type
    names raise before any read.  Every field is parsed once before this
    returns, so a field that does not parse as its type, or a header that does
    not name the contract's columns in order, fails even if the caller only
    counts rows.  Empty fields read as NULL, quoted empty ones as empty strings,
    and strings keep their blanks and line breaks.
    """
    report = (
        spark.read.schema(contract.schema(nullable=True))
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("nullValue", NO_TEXT)
        .csv(path)
    )
    report.write.format("noop").mode("overwrite").save()
    return report
