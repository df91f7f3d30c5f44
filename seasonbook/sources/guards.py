"""Input guards run before a report is built."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from seasonbook.errors import EmptyInputError


def require_non_empty(df: DataFrame, name: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`EmptyInputError` if it has no rows.

    ``isEmpty`` runs a job that stops at the first row, so the probe costs one
    small task no matter how large the table is.
    """
    if df.isEmpty():
        raise EmptyInputError(f"{name} is empty: it holds no rows")
    return df


def require_rows(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`EmptyInputError` naming every table in ``tables`` with no rows.

    Each probe stops at the first row it finds, so it reads one small slice
    of a table however large the table is.  The probes are independent jobs
    and are submitted together.
    """
    names = list(tables)
    if len(names) > 1:
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            found_empty = list(pool.map(lambda name: tables[name].isEmpty(), names))
    else:
        found_empty = [tables[name].isEmpty() for name in names]
    empty = [name for name, is_empty in zip(names, found_empty) if is_empty]
    if empty:
        raise EmptyInputError(f"empty input: {', '.join(empty)} hold(s) no rows")
