"""Write a report as a folder of CSV part files with a header line in each."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Strings keep the blanks around them.
WRITE_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_folder(df: DataFrame, path: str, replace: bool = False) -> str:
    """Write ``df`` to ``path`` as one CSV part file per partition, each with a header.

    Every task writes its own part, so the write scales with the data; the
    Hadoop output committer publishes the parts when the job succeeds.  Works
    for any Hadoop URI, object stores included.  By default an existing
    ``path`` is an error; with ``replace`` its previous content is replaced,
    which a caller should ask for only on a folder it owns.
    """
    df.write.mode("overwrite" if replace else "errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path
