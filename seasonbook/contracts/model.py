"""The contract a published report must meet: names, types and a unique key.

Contracts are stored as JSON, one entry per report name, with
``expected_columns``, ``expected_types`` and ``key_columns``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from importlib import resources

from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from seasonbook.errors import UnknownContractError, UnsupportedTypeError
from seasonbook.functions.names import field_name

# Type names a contract may use, as Spark prints them in DataFrame.dtypes.
CONTRACT_TYPES: dict[str, DataType] = {
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "bigint": LongType(),
}


@dataclass(frozen=True)
class Contract:
    name: str
    columns: tuple[str, ...]
    types: dict[str, str] = field(hash=False)
    key: tuple[str, ...]

    @classmethod
    def from_dict(cls, name: str, spec: dict) -> Contract:
        return cls(
            name=name,
            columns=tuple(spec["expected_columns"]),
            types=dict(spec["expected_types"]),
            key=tuple(spec["key_columns"]),
        )

    def schema(self, nullable: bool = False) -> StructType:
        """The contract as a ``StructType``; unknown type names raise."""
        fields = []
        for column in self.columns:
            type_name = self.types[column]
            if type_name not in CONTRACT_TYPES:
                raise UnsupportedTypeError(
                    f"contract {self.name!r} gives column {column!r} the unsupported type {type_name!r}"
                )
            fields.append(StructField(column, CONTRACT_TYPES[type_name], nullable))
        return StructType(fields)

    def field_names(self) -> dict[str, str]:
        """Display label -> plain identifier, for tables that avoid spaces in names."""
        return {c: field_name(c) for c in self.columns}


def load_contracts(path: str | None = None) -> dict[str, Contract]:
    """Read a contract registry from ``path``, or the package's report contracts."""
    if path is None:
        text = resources.files("seasonbook.contracts").joinpath("report_contracts.json").read_text()
    else:
        with open(path, encoding="utf-8") as handle:
            text = handle.read()
    return {name: Contract.from_dict(name, spec) for name, spec in json.loads(text).items()}


def get_contract(name: str, registry: dict[str, Contract] | None = None) -> Contract:
    """Look up one contract by report name; an unknown name raises."""
    registry = load_contracts() if registry is None else registry
    if name not in registry:
        raise UnknownContractError(f"no contract named {name!r}; known: {sorted(registry)}")
    return registry[name]
