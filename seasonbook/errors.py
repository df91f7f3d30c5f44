"""Error types that keep the failure causes of a run apart."""


class SeasonbookError(Exception):
    """Base class of every error the package raises on purpose."""


class EmptyInputError(SeasonbookError):
    """A source table or extract holds no rows."""


class SourceConnectionError(SeasonbookError):
    """The source could not be reached (address, driver, network, credentials)."""


class SourceQueryError(SeasonbookError):
    """The source was reached but rejected the extract (bad table, column or SQL)."""


class UnknownContractError(SeasonbookError, ValueError):
    """A report contract name that the registry does not hold."""


class UnsupportedTypeError(SeasonbookError, ValueError):
    """A contract names a column type that reports may not use."""


class ContractViolation(SeasonbookError):
    """A report failed one or more contract checks.

    ``findings`` holds the failing (check, column, violations) tuples.
    """

    def __init__(self, contract_name, findings):
        self.contract_name = contract_name
        self.findings = list(findings)
        names = ", ".join(f"{check}({column})={count}" for check, column, count in self.findings)
        super().__init__(f"report {contract_name!r} failed its contract: {names}")


class PublishError(SeasonbookError):
    """Staging or renaming a published file failed."""


class WorkspaceUnsetError(SeasonbookError):
    """No shared folder is configured for checkpoints and published output."""
