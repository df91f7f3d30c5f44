"""Baseball-specific column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Infield positions whose games count against pitcher games.
INFIELD_GAME_COLUMNS = ("G_1B", "G_2B", "G_3B", "G_SS")
PITCHER_GAME_COLUMN = "G_P"
PITCHING_ROLE = "Pitching"
FIELDING_ROLE = "Fielding"
ROLES = (FIELDING_ROLE, PITCHING_ROLE)


def infield_games(columns=INFIELD_GAME_COLUMNS) -> Column:
    """Sum of infield games; NULL when any of the counts is NULL."""
    total = F.col(columns[0])
    for name in columns[1:]:
        total = total + F.col(name)
    return total


def appearance_role(pitcher_games: Column | None = None, infield: Column | None = None) -> Column:
    """Label an appearance row by its pitcher and infield game counts.

    'Pitching' when pitcher games exceed infield games, else 'Fielding' when
    there are infield games, else NULL.  The first matching rule wins, so a
    tie with infield games is 'Fielding', a NULL pitcher count with infield
    games is 'Fielding', and a NULL infield count gives no label.
    """
    pitcher_games = F.col(PITCHER_GAME_COLUMN) if pitcher_games is None else pitcher_games
    infield = infield_games() if infield is None else infield
    return F.when(pitcher_games > infield, F.lit(PITCHING_ROLE)).when(
        infield > 0, F.lit(FIELDING_ROLE)
    )


# ERAs are summed in whole millionths: integer sums are exact in any order.
ERA_UNITS = 1_000_000


def era_units(era: Column) -> Column:
    """An ERA as a whole number of millionths; NULL when that form is not exact.

    NULL for NULL, NaN, infinities and values that do not round-trip (more
    than six decimals), so callers can tell exact inputs from the rest.
    """
    scaled = F.round(era * F.lit(float(ERA_UNITS))).try_cast("bigint")
    return F.when(scaled.cast("double") / F.lit(float(ERA_UNITS)) == era, scaled)


def exact_mean(units_total: Column, count: Column) -> Column:
    """Mean from a whole-millionth total: one correctly rounded division.

    Equal means give bit-equal doubles however the rows were split across
    tasks, so rankings on ties stay deterministic at any cluster size.
    NULL when ``count`` is 0.
    """
    return F.try_divide(units_total.cast("double"), count.cast("double")) / F.lit(float(ERA_UNITS))


def win_ratio(wins: Column, losses: Column) -> Column:
    """wins / (wins + losses) as a double; NULL for a record with no decisions.

    ``try_divide`` keeps a 0-0 record from raising under ANSI mode.
    """
    return F.try_divide(wins.cast("double"), (wins + losses).cast("double"))
