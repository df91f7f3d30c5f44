"""Contract checks that report every finding as rows of a DataFrame.

Findings are ``(check, column, violations)``:

* ``columns``: 0 when a contract column exists under exactly that name
  (case-sensitive), else 1; every extra table column gets 1.
* ``types``: for each contract column present, 0 when its type name equals
  the contract's exactly (``int`` does not satisfy ``bigint``), else 1.
* ``not_null``: for every table column, the number of NULLs.  NaN and empty
  strings are values.
* ``unique_key``: rows minus distinct key values, NULL counting as a value.

The name and type checks read the schema and need no data.  The NULL and
key checks share one two-level aggregate: group on the key (partial
aggregation collapses repeated keys before the shuffle), then sum the group
counts.  All findings come out of that one plan, the schema findings as
literals beside the aggregate's results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonbook.contracts.model import Contract
from seasonbook.errors import ContractViolation
from seasonbook.functions.names import quoted


def _schema_findings(df: DataFrame, contract: Contract) -> list[tuple[str, str, int]]:
    present = df.columns
    dtypes = dict(df.dtypes)
    rows = [("columns", c, 0 if c in present else 1) for c in contract.columns]
    rows += [("columns", c, 1) for c in present if c not in contract.columns]
    rows += [
        ("types", c, 0 if dtypes[c] == contract.types[c] else 1)
        for c in contract.columns
        if c in present
    ]
    return rows


def _finding(check: str, column: str, violations: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check"),
        F.lit(column).alias("column"),
        violations.cast("bigint").alias("violations"),
    )


def contract_findings(df: DataFrame, contract: Contract) -> DataFrame:
    """All findings of ``df`` against ``contract``, one row per check and column."""
    columns = df.columns
    keys = [k for k in contract.key if k in columns]
    null_counts = [F.count_if(quoted(c).isNull()).alias(f"__null{i}") for i, c in enumerate(columns)]
    grouped = df.groupBy(*[quoted(k) for k in keys]).agg(F.count(F.lit(1)).alias("__rows"), *null_counts)
    totals = grouped.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("__rows"),
        F.count(F.lit(1)).alias("__groups"),
        *[F.coalesce(F.sum(f"__null{i}"), F.lit(0)).alias(f"__null{i}") for i in range(len(columns))],
    )
    if len(keys) == len(contract.key):
        key_violations = F.col("__rows") - F.col("__groups")
    else:
        key_violations = F.lit(1)
    entries = [_finding(check, column, F.lit(n)) for check, column, n in _schema_findings(df, contract)]
    entries += [_finding("not_null", c, F.col(f"__null{i}")) for i, c in enumerate(columns)]
    entries.append(_finding("unique_key", ",".join(contract.key), key_violations))
    return totals.select(F.explode(F.array(*entries)).alias("f")).select("f.check", "f.column", "f.violations")


def failed_findings(findings) -> list[tuple[str, str, int]]:
    """The findings with violations above 0, as plain tuples."""
    return [(r["check"], r["column"], r["violations"]) for r in findings if r["violations"] > 0]


def validate(df: DataFrame, contract: Contract, strict: bool = True) -> list:
    """Run every check in one job and return the collected findings.

    With ``strict``, raise :class:`ContractViolation` naming the failed checks.
    Only the findings (a few rows per column) reach the Spark driver.
    """
    findings = contract_findings(df, contract).collect()
    failed = failed_findings(findings)
    if strict and failed:
        raise ContractViolation(contract.name, failed)
    return findings
