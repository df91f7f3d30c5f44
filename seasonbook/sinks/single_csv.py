"""Publish a report as exactly one named CSV file inside a shared folder.

The rows are written by one task into a staging folder of their own, the one
part file is renamed onto ``<folder>/<name>``, and the staging folder this call
created is removed.  Other files in the folder are never touched.  Meant for
report-sized tables; large tables belong in :func:`write_csv_folder`.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from seasonbook.errors import PublishError
from seasonbook.functions.names import quoted
from seasonbook.sinks.csv_folder import WRITE_OPTIONS
from seasonbook.sinks.filesystem import HadoopPaths

# Names Spark's committers leave next to data files.
MARKER_PREFIXES = ("_", ".")


def publish_single_csv(
    df: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[str] = (),
) -> str:
    """Publish ``df`` as ``<folder>/<name>`` with a header line and return its path.

    With ``order_by`` the rows are written in that order.  Raise
    :class:`PublishError` when staging does not produce exactly one data file
    or the rename fails; an older file of the same name is replaced only once
    the new one is staged, in one rename.  The staging folder is removed on
    every path.
    """
    paths = HadoopPaths(df.sparkSession)
    folder = folder.rstrip("/")
    staging = f"{folder}/_staging-{name}-{uuid.uuid4().hex}"
    target = f"{folder}/{name}"

    # One shuffle into one partition, sorted there: the single writing task
    # sees every row anyway, and a global sort would add a sampling job.
    single = df.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*[quoted(c) for c in order_by])
    try:
        single.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(staging)
    except Exception as exc:
        _discard(paths, staging)
        raise PublishError(f"staging {name!r} in {staging} failed: {exc}") from exc

    try:
        if not paths.exists(staging):
            raise PublishError(f"staging folder {staging} was not created")
        parts = [n for n in paths.list_names(staging) if not n.startswith(MARKER_PREFIXES)]
        if len(parts) != 1:
            raise PublishError(f"expected one data file in {staging}, found {len(parts)}: {parts}")
        try:
            paths.replace(f"{staging}/{parts[0]}", target)
        except Exception as exc:
            raise PublishError(f"could not move the staged file onto {target}: {exc}") from exc
        paths.drop_checksum(target)
    finally:
        _discard(paths, staging)
    return target


def _discard(paths: HadoopPaths, staging: str) -> None:
    """Remove the staging folder this publish created, if it exists."""
    try:
        if paths.exists(staging):
            paths.delete(staging, recursive=True)
    except Exception:
        pass
