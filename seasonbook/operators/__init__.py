"""Reusable DataFrame-to-DataFrame operators.

Operators take column names as parameters, do no I/O and create no session,
so the same code runs on Parquet, JDBC extracts or small test tables.
"""

from seasonbook.operators.aggregates import (
    combined_era_mean,
    duplicate_keys,
    era_parts,
    mean_and_win_ratio,
    metrics_from_totals,
    pitching_totals,
    null_count_rows,
    pivot_values,
    row_count_rows,
)
from seasonbook.operators.filters import keep_complete, keep_equal
from seasonbook.operators.joins import attach_group_means, replicate_rows, rows_at_group_max, semi_join, split_counts
from seasonbook.operators.ranking import number_in_order, number_within_group, top_k_per_group
from seasonbook.operators.shaping import conform, union_all

__all__ = [
    "combined_era_mean",
    "duplicate_keys",
    "era_parts",
    "mean_and_win_ratio",
    "metrics_from_totals",
    "pitching_totals",
    "null_count_rows",
    "pivot_values",
    "row_count_rows",
    "keep_complete",
    "keep_equal",
    "attach_group_means",
    "replicate_rows",
    "rows_at_group_max",
    "semi_join",
    "split_counts",
    "number_in_order",
    "number_within_group",
    "top_k_per_group",
    "conform",
    "union_all",
]
