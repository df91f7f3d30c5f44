"""Column expressions shared by the reports: all built-in Spark functions."""

from seasonbook.functions.baseball import appearance_role, era_units, exact_mean, infield_games, win_ratio
from seasonbook.functions.names import field_name, quoted

__all__ = ["appearance_role", "era_units", "exact_mean", "infield_games", "win_ratio", "field_name", "quoted"]
