"""Check a report against its contract, then publish it, as one unit of work.

The report is materialised once as a Parquet table in the shared folder, so
the rows that pass the checks are exactly the rows written, the report is
computed only once, and a lost executor does not force it to be rebuilt from
its sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from seasonbook.contracts.checks import failed_findings, validate
from seasonbook.contracts.model import Contract
from seasonbook.errors import ContractViolation
from seasonbook.functions.names import quoted
from seasonbook.sinks.single_csv import publish_single_csv
from seasonbook.workspace import fresh_folder


@dataclass
class PublishOutcome:
    contract: str
    findings: list = field(default_factory=list)
    published: str | None = None

    @property
    def failed(self) -> list[tuple[str, str, int]]:
        return failed_findings(self.findings)

    @property
    def passed(self) -> bool:
        return not self.failed


def materialise(df: DataFrame, name: str = "report") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage with one computation of ``df`` (a reliable
    ``checkpoint`` would compute it twice unless it were cached first).
    """
    path = fresh_folder(df.sparkSession, f"materialised-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def check_and_publish(
    report: DataFrame,
    contract: Contract,
    folder: str,
    order_by: Sequence[str] = (),
    strict: bool = True,
) -> tuple[DataFrame, PublishOutcome]:
    """Materialise, check and (when every check passes) publish ``report``.

    Returns the materialised report and the outcome.  A failed check publishes
    nothing and leaves an older published file in place; with ``strict`` it
    then raises :class:`ContractViolation`.
    """
    frozen = materialise(report, contract.name)
    findings = validate(frozen, contract, strict=False)
    outcome = PublishOutcome(contract.name, findings)
    if outcome.failed:
        if strict:
            raise ContractViolation(contract.name, outcome.failed)
        return frozen, outcome
    outcome.published = publish_single_csv(frozen, folder, contract.name, order_by)
    return frozen, outcome


def with_field_names(report: DataFrame, contract: Contract) -> DataFrame:
    """Rename the contract's display labels to plain identifiers."""
    names = contract.field_names()
    return report.select(*[quoted(c).alias(names.get(c, c)) for c in report.columns])
