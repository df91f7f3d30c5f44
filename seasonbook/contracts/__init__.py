"""Report contracts and the checks run against them before publishing."""

from seasonbook.contracts.checks import contract_findings, failed_findings, validate
from seasonbook.contracts.model import Contract, get_contract, load_contracts

__all__ = [
    "Contract",
    "get_contract",
    "load_contracts",
    "contract_findings",
    "failed_findings",
    "validate",
]
