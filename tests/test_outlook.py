import os

import pandas as pd
import pytest

from seasonbook.plans.outlook import careers, hall_of_fame_outlook
from seasonbook.plans.publishing import materialise
from seasonbook.sources.tables import SeasonTables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    found = SeasonTables(spark, os.path.join(data_root, "sf0.01"))
    return materialise(careers(found.appearances, found.pitching, found.salaries, found.allstar_full)), found.hall_of_fame


def test_career_tables_are_exchanged_once_and_copies_count_once(spark, data_root, tables):
    found = SeasonTables(spark, os.path.join(data_root, "sf0.01"))
    sources = [found.appearances, found.pitching, found.salaries, found.allstar_full]
    plan = careers(*sources)._jdf.queryExecution().executedPlan().toString()
    # One for each table but salaries, whose yearly means take three more.
    assert plan.count("Exchange hashpartitioning(") == 7
    twice = careers(*(table.unionAll(table) for table in sources))
    keys = ["playerID", "last_season", "games", "outs", "best_pay", "selections"]
    assert sorted(twice.select(keys).collect()) == sorted(tables[0].select(keys).collect())


def test_inductees_score_higher_and_scores_are_probabilities(tables):
    career_table, elections = tables
    scores = hall_of_fame_outlook(career_table, elections).toPandas().merge(career_table.select("playerID", "last_season").toPandas())
    assert len(scores) == career_table.count() and scores.score.between(0, 1).all()
    finished = scores[scores.last_season <= scores.last_season.max() - 5]
    inducted = int(finished.inducted.sum())
    pairs = inducted * (len(finished) - inducted)
    assert (finished.score.rank()[finished.inducted].sum() - inducted * (inducted + 1) / 2) / pairs >= 0.9
    assert 0.8 <= finished.score.mean() / finished.inducted.mean() <= 1.25


def test_own_election_has_no_influence_on_the_score(spark, tables):
    career_table, elections = tables
    before = hall_of_fame_outlook(career_table, elections).toPandas().set_index("playerID")
    player = before.index[before.inducted][0]
    after = hall_of_fame_outlook(career_table, elections.where(f"playerID <> '{player}'")).toPandas().set_index("playerID")
    assert before.inducted[player] and not after.inducted[player]
    assert after.score[player] == pytest.approx(before.score[player], rel=1e-6)
    assert not pd.Series.equals(before.score.sort_index(), after.score.sort_index())


def test_without_elections_every_score_is_zero(tables):
    career_table, elections = tables
    scores = hall_of_fame_outlook(career_table, elections.limit(0))
    assert scores.where("score <> 0 OR score IS NULL OR inducted").isEmpty()
    assert hall_of_fame_outlook(career_table.limit(0), elections).isEmpty()
