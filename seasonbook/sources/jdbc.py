"""Extracts from a relational database over JDBC.

The address and credentials come from the environment, never from code.  The
projection and filter run inside the database (the extract is sent as a
``dbtable`` subquery), and the read is split into parallel key ranges so that
each Spark task holds its own connection and pulls one slice.  A failed
connection, a rejected query and an empty result raise different errors.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seasonbook.errors import EmptyInputError, SourceConnectionError, SourceQueryError

DEFAULT_ENV_PREFIX = "SEASONBOOK_DB"
DEFAULT_FETCH_SIZE = 10_000

# Markers of a failure to reach the database, as they appear in JDBC errors.
# SQLSTATE class 08 is "connection exception"; 28 is "invalid authorization".
_CONNECTION_MARKERS = (
    "No suitable driver",
    "ClassNotFoundException",
    "Communications link failure",
    "Connection refused",
    "UnknownHostException",
    "SQLNonTransientConnectionException",
    "SQLTransientConnectionException",
    "SQLInvalidAuthorizationSpecException",
    "Access denied",
    "SQLState: 08",
    "SQLSTATE: 08",
    "SQLState: 28",
    "SQLSTATE: 28",
)


@dataclass(frozen=True)
class JdbcSource:
    """Where a database lives and how to log in."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None

    @classmethod
    def from_env(cls, prefix: str = DEFAULT_ENV_PREFIX, environ: Mapping[str, str] | None = None) -> JdbcSource:
        """Read ``<prefix>_URL``, ``_USER``, ``_PASSWORD`` and ``_DRIVER`` from the environment."""
        environ = os.environ if environ is None else environ
        url = environ.get(f"{prefix}_URL")
        if not url:
            raise SourceConnectionError(f"{prefix}_URL is not set: no database address")
        return cls(
            url=url,
            user=environ.get(f"{prefix}_USER"),
            password=environ.get(f"{prefix}_PASSWORD"),
            driver=environ.get(f"{prefix}_DRIVER"),
        )

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        for key in ("user", "password", "driver"):
            value = getattr(self, key)
            if value:
                opts[key] = value
        return opts


@dataclass(frozen=True)
class KeyRanges:
    """Split a read into ``partitions`` strides of ``column`` between two bounds.

    Rows outside the bounds land in the first or last slice and rows with a
    NULL key in the first, so the bounds shape the split but never drop rows.
    """

    column: str
    lower: int
    upper: int
    partitions: int

    def options(self) -> dict[str, str]:
        return {
            "partitionColumn": self.column,
            "lowerBound": str(self.lower),
            "upperBound": str(self.upper),
            "numPartitions": str(max(1, self.partitions)),
        }


def extract_sql(table: str, columns: Sequence[str], where: str | None = None, alias: str = "extract") -> str:
    """The extract as a parenthesised, aliased subquery for the ``dbtable`` option."""
    select = ", ".join(columns) if columns else "*"
    condition = f" WHERE {where}" if where else ""
    return f"(SELECT {select} FROM {table}{condition}) {alias}"


def classify_failure(exc: BaseException) -> type[Exception]:
    """Map a JDBC failure to :class:`SourceConnectionError` or :class:`SourceQueryError`."""
    text = f"{type(exc).__name__}: {exc}"
    if any(marker in text for marker in _CONNECTION_MARKERS):
        return SourceConnectionError
    return SourceQueryError


def _load(spark: SparkSession, options: dict[str, str], what: str) -> DataFrame:
    try:
        return spark.read.format("jdbc").options(**options).load()
    except Exception as exc:
        error = classify_failure(exc)
        raise error(f"reading {what} failed: {str(exc).splitlines()[0][:500]}") from exc


def key_bounds(spark: SparkSession, source: JdbcSource, table: str, column: str, where: str | None = None) -> tuple[int, int] | None:
    """Smallest and largest ``column`` value of the extract, computed by the database."""
    query = extract_sql(table, [f"MIN({column}) AS lo", f"MAX({column}) AS hi"], where, alias="bounds")
    row = _load(spark, {**source.options(), "dbtable": query}, f"bounds of {table}.{column}").first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_subquery(
    spark: SparkSession,
    source: JdbcSource,
    subquery: str,
    ranges: KeyRanges | None = None,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    require_rows: bool = True,
) -> DataFrame:
    """Read a raw, parenthesised and aliased subquery such as ``(SELECT ...) t``.

    The database runs the whole subquery; ``ranges`` splits the read on one
    of its columns.  Errors are classified like :func:`read_extract`.
    """
    options = {**source.options(), "dbtable": subquery, "fetchsize": str(fetch_size)}
    if ranges is not None:
        options.update(ranges.options())
    df = _load(spark, options, subquery)
    if require_rows:
        _require_rows(df, subquery)
    return df


def _require_rows(df: DataFrame, what: str) -> None:
    try:
        empty = df.isEmpty()
    except Exception as exc:
        raise classify_failure(exc)(f"reading {what} failed: {str(exc).splitlines()[0][:500]}") from exc
    if empty:
        raise EmptyInputError(f"the extract {what} returned no rows")


def read_extract(
    spark: SparkSession,
    source: JdbcSource,
    table: str,
    columns: Sequence[str],
    where: str | None = None,
    ranges: KeyRanges | None = None,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    require_rows: bool = True,
) -> DataFrame:
    """Read ``SELECT columns FROM table WHERE where`` from the database.

    With ``ranges`` the read runs as parallel key-range queries.  With
    ``require_rows`` an empty result raises :class:`EmptyInputError`.
    """
    return read_subquery(spark, source, extract_sql(table, columns, where), ranges, fetch_size, require_rows)


def read_extract_in_ranges(
    spark: SparkSession,
    source: JdbcSource,
    table: str,
    columns: Sequence[str],
    key: str,
    partitions: int,
    where: str | None = None,
    fetch_size: int = DEFAULT_FETCH_SIZE,
) -> DataFrame:
    """Like :func:`read_extract`, with bounds of ``key`` asked from the database first."""
    bounds = key_bounds(spark, source, table, key, where)
    if bounds is None:
        raise EmptyInputError(f"the extract of {table} returned no rows")
    ranges = KeyRanges(key, bounds[0], bounds[1] + 1, partitions)
    return read_extract(spark, source, table, columns, where, ranges, fetch_size)


# The complete-record extract of regular-season pitching lines.
PITCHING_EXTRACT_COLUMNS = ["yearID", "playerID", "teamID", "ERA", "W", "L"]
PITCHING_EXTRACT_WHERE = "ERA IS NOT NULL AND W IS NOT NULL AND L IS NOT NULL"


def pitching_extract(spark: SparkSession, source: JdbcSource | None = None, partitions: int = 8) -> DataFrame:
    """Complete regular-season pitching lines, read in parallel season ranges."""
    source = JdbcSource.from_env() if source is None else source
    return read_extract_in_ranges(
        spark, source, "pitching", PITCHING_EXTRACT_COLUMNS, "yearID", partitions, PITCHING_EXTRACT_WHERE
    )
