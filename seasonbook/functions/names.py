"""Column-name helpers for display names that hold spaces, '#', '/' or '-'."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even one with dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def field_name(display_name: str) -> str:
    """Turn a display label into a plain identifier.

    Runs of characters other than letters and digits become one underscore and
    leading or trailing underscores are dropped, so ``'# All Star Appearances'``
    becomes ``'All_Star_Appearances'`` and ``'Post-season Win/Loss'`` becomes
    ``'Post_season_Win_Loss'``.
    """
    return re.sub(r"[^0-9A-Za-z]+", "_", display_name).strip("_")
