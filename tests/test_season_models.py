"""Chances of final places against all possible ends of a season, and team strengths against the conditions of an optimum."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from homefield.operators import projection, strength
from homefield.plans import drivers
from homefield.plans.context import matches

MATCHES = "league string, season_start int, home_team string, away_team string, home_goals int, away_goals int, result string"
FIXTURES = "fixture_id bigint, home_team string, away_team string, odds_h double, odds_d double, odds_a double"


def _exact_chances(table, games):
    """Chances by going through all results; ``table`` holds points and goal difference."""
    chances = {team: np.zeros(3) for team in table}
    for results in product(range(3), repeat=len(games)):
        points, weight = {team: own[0] for team, own in table.items()}, 1.0
        for (home, away, p), result in zip(games, results):
            weight *= p[result]
            points[home] += (3, 1, 0)[result]
            points[away] += (0, 1, 3)[result]
        order = sorted(table, key=lambda t: (-points[t], -table[t][1], t))
        for place, team in enumerate(order):
            chances[team] += weight * np.array([place == 0, place < 2, place >= len(order) - 3])
    return chances


@pytest.mark.parametrize("teams_of_a_task", [1, 2, 128])
def test_chances_equal_all_possible_ends(spark, monkeypatch, teams_of_a_task):
    monkeypatch.setattr(projection, "_TEAMS", teams_of_a_task)
    # made-up league of six, and one of two teams without fixtures
    m = spark.createDataFrame([("L", 2025, "a", "b", 2, 0, "H"), ("L", 2025, "c", "d", 1, 1, "D"), ("L", 2025, "e", "f", 0, 1, "A"), ("L", 2025, "f", "a", 1, 0, "H"),
                               ("M", 2025, "x", "y", 1, 0, "H"), ("L", 2024, "a", "z", 0, 1, "A")], MATCHES).withColumn("match_date", F.lit("2025-09-01").cast("date"))
    fixtures = spark.createDataFrame([(1, "b", "a", 9.0, 9.0, 9.0), (2, "b", "a", 2.0, 4.0, 4.0), (3, "c", "b", None, 3.0, 3.0), (4, "a", "z", 2.0, 4.0, 4.0),
                                      (5, "d", "e", 4.0, 4.0, 2.0), (6, "f", "c", 2.0, 4.0, 4.0)], FIXTURES).withColumn("kickoff_date", F.lit("2026-02-01").cast("date"))
    table = {"a": (3, 1), "b": (0, -2), "c": (1, 0), "d": (1, 0), "e": (0, -1), "f": (6, 2)}
    games = [("b", "a", (.5, .25, .25)), ("c", "b", (.5, .25, .25)), ("d", "e", (.25, .25, .5)), ("f", "c", (.5, .25, .25))]
    found = {(r.league, r.team): r for r in projection.season_outcome_odds(m, fixtures).collect()}
    for team, chances in _exact_chances(table, games).items():
        assert tuple(found["L", team])[3:] == pytest.approx(chances, abs=0.02)
    assert {team: found["L", team].remaining for team in table} == {"a": 1, "b": 2, "c": 2, "d": 1, "e": 1, "f": 1}
    assert tuple(found["M", "x"])[2:] == (0, 1, 1, 1) and tuple(found["M", "y"])[2:] == (0, 0, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chances_add_up(spark, folder):
    root = data_dir(folder)
    odds = drivers.season_outcome_odds(spark, root).toPandas()
    table = drivers.projected_final_table(spark, root).toPandas()
    both = odds.merge(table, on=["league", "team"], suffixes=("", "_table"))
    assert len(both) == len(odds) == len(table) and (both.remaining == both.remaining_table).all()
    sums = odds.groupby("league").agg(n=("team", "size"), first=("p_first", "sum"), two=("p_top_two", "sum"), three=("p_bottom_three", "sum"))
    assert np.allclose(sums[["first", "two", "three"]], np.minimum(sums[["n"]].to_numpy(), [1, 2, 3]), atol=1e-9)


def _check_optimum(rows, found):
    """The loss has no slope at the fitted values; being convex, it has its only minimum there."""
    attack, defence = found.set_index("team").attack, found.set_index("team").defence
    home = np.exp(found.home_effect.iloc[0] + rows.home_team.map(attack) - rows.away_team.map(defence))
    away = np.exp(rows.away_team.map(attack) - rows.home_team.map(defence))
    level = rows.away_goals.sum() / away.sum()
    over_home, over_away = home * level - rows.home_goals, away * level - rows.away_goals
    assert abs(over_home.sum()) < 1e-6 and abs(attack.sum()) < 1e-8 and abs(defence.sum()) < 1e-8
    scored = over_home.groupby(rows.home_team).sum().add(over_away.groupby(rows.away_team).sum(), fill_value=0)
    conceded = over_away.groupby(rows.home_team).sum().add(over_home.groupby(rows.away_team).sum(), fill_value=0)
    assert np.allclose(attack + scored, 0, atol=1e-6) and np.allclose(defence - conceded, 0, atol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_strengths_are_the_optimum(spark, folder):
    rows = matches(spark, data_dir(folder)).select("league", "season_start", "home_team", "away_team", "home_goals", "away_goals").toPandas()
    found = dict(list(drivers.team_strength_model(spark, data_dir(folder)).toPandas().groupby(["league", "season_start"])))
    seasons = {key: own for key, own in rows.groupby(["league", "season_start"]) if own.home_goals.sum() and own.away_goals.sum()}
    assert set(found) == set(seasons) and len(seasons) > 50
    for key, own in seasons.items():
        assert set(found[key].team) == {*own.home_team, *own.away_team}
        _check_optimum(own, found[key])


def test_separate_groups_share_their_levels(spark):
    rng = np.random.default_rng(5)
    rows = [("G", 2020, f"{group}{i}", f"{group}{j}", int(rng.poisson(1 + group)), int(rng.poisson(1.2)), "") for group in range(3) for i in range(4) for j in range(4) if i != j]
    goalless = [("N", 2020, "p", "q", 0, 3, "")]
    m = spark.createDataFrame(rows + goalless, MATCHES)
    found = strength.team_strength_model(m).toPandas()
    assert set(found.league) == {"G"} and len(found) == 12
    _check_optimum(m.where("league = 'G'").toPandas(), found)
