import os
from collections import defaultdict

from seasonbook.plans.teammates import teammate_steps, teammate_steps_job
from seasonbook.sources.tables import SeasonTables


def test_steps_follow_team_seasons_and_the_placeholder_links_nobody(spark):
    # a-b, b-c, ... share one team season each; x and y only share one with unidentified players.
    chain = [(player, 2000 + i + k, "T") for i, player in enumerate("abcdefg") for k in (0, 1)]
    others = [("x", 1990, "T"), ("y", 1990, "T"), ("unassgn01", 1990, "T"), ("unassgn01", 2000, "T"), ("a", 2000, "T")]
    appearances = spark.createDataFrame(chain + others, "playerID string, yearID int, teamID string")
    elections = spark.createDataFrame([("a", "Y"), ("a", "Y"), ("g", "y"), ("c", "N"), (None, "Y"), ("z", "Y")], "playerID string, inducted string")
    assert dict(teammate_steps(appearances, elections).collect()) == {**{p: i for i, p in enumerate("abcdefg")}, "x": None, "y": None}
    nobody = teammate_steps(appearances, elections.limit(0)).collect()
    assert len(nobody) == 9 and {row.steps for row in nobody} == {None}


def test_steps_equal_a_search_from_player_to_player(spark, data_root):
    folder = os.path.join(data_root, "odd")
    tables = SeasonTables(spark, folder)
    teams, seasons = defaultdict(set), defaultdict(set)
    for player, *season in tables.appearances.select("playerID", "yearID", "teamID").where("playerID <> 'unassgn01'").collect():
        teams[tuple(season)].add(player)
        seasons[player].add(tuple(season))
    latest = {row.playerID for row in tables.hall_of_fame.where("inducted = 'Y'").collect()} & set(seasons)
    steps, step = dict.fromkeys(latest, 0), 0
    while latest:
        step += 1
        latest = {mate for player in latest for season in seasons[player] for mate in teams[season]} - set(steps)
        steps |= dict.fromkeys(latest, step)
    assert dict(teammate_steps_job(spark, folder).collect()) == {player: steps.get(player) for player in seasons}
