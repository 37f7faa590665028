"""Attack, defence and home advantage in goals, from one penalised Poisson model per league season.

A side's expected goals are exp(level + attack - defence of the opponent), with
one level for home sides and one for away sides. Teams that no chain of matches
links, such as the regional groups of one division, share nothing but these two
levels. So each group is fitted in a task of its own, and a large division is
never one task's work: the groups report slope and curvature of their best fit
in the two levels, and Newton steps on the sums find the levels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefield.operators.elo import team_components
from homefield.session import materialize

SEASON = ["league", "season_start"]
#: Newton steps end when no unknown moves by more than this.
TOLERANCE = 1e-10
_MAX_STEPS = 100


def _fit(rows: pd.DataFrame, levels: np.ndarray, free: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Teams, the unknowns at the optimum, and slope and curvature of the loss there.

    The unknowns are the levels of home and away sides, then all attacks, then all defences. The levels stay as given unless ``free``.
    """
    n = len(rows)
    teams, codes = np.unique(np.concatenate([rows["home_team"], rows["away_team"]]).astype(object), return_inverse=True)
    scoring, facing = codes, np.concatenate([codes[n:], codes[:n]])
    x, each = np.zeros((2 * n, 2 + 2 * len(teams))), np.arange(2 * n)
    x[:n, 0] = x[n:, 1] = 1
    x[each, 2 + scoring] += 1
    x[each, 2 + len(teams) + facing] -= 1
    goals = np.concatenate([rows["home_goals"], rows["away_goals"]]).astype(float)
    penalty = np.repeat([0.0, 1.0], [2, 2 * len(teams)])
    loss = lambda b: penalty @ b**2 / 2 + np.exp(x @ b).sum() - goals @ x @ b
    b, moving = np.concatenate([levels, np.zeros(2 * len(teams))]), slice(0 if free else 2, None)
    for _ in range(_MAX_STEPS):
        expected = np.exp(x @ b)
        slope, curvature = x.T @ (expected - goals) + penalty * b, (x.T * expected) @ x + np.diag(penalty)
        step = np.zeros_like(b)
        step[moving] = np.linalg.solve(curvature[moving, moving], slope[moving])
        if np.abs(step).max() < TOLERANCE:
            break
        now = loss(b)
        while loss(b - step) > now + 1e-9 * abs(now):
            step /= 2
        b = b - step
    return teams, b, slope, curvature


def _strengths(rows: pd.DataFrame) -> pd.DataFrame:
    """Attack and defence of each team of a group; a group that is alone in its season fits the levels too."""
    first = rows.iloc[0]
    teams, b, _, _ = _fit(rows, np.array([first["home_level"], first["away_level"]]), free=first["n_groups"] == 1)
    return pd.DataFrame({"league": first["league"], "season_start": first["season_start"], "team": teams, "attack": b[2:2 + len(teams)],
                         "defence": b[2 + len(teams):], "home_effect": b[0] - b[1]})


def _level_slopes(rows: pd.DataFrame) -> pd.DataFrame:
    """Slope and curvature in the two levels of a group's loss, its teams being at their optimum for the given levels."""
    first = rows.iloc[0]
    _, _, slope, curvature = _fit(rows, np.array([first["home_level"], first["away_level"]]), free=False)
    own = curvature[:2, :2] - curvature[:2, 2:] @ np.linalg.solve(curvature[2:, 2:], curvature[2:, :2])
    return pd.DataFrame({"league": [first["league"]], "season_start": first["season_start"], "g_home": slope[0], "g_away": slope[1],
                         "h_home": own[0, 0], "h_both": own[0, 1], "h_away": own[1, 1]})


def _common_levels(games: DataFrame, levels: DataFrame) -> DataFrame:
    """The levels of league seasons with several groups; a step takes one pass over their matches."""
    det = F.col("h_home") * F.col("h_away") - F.col("h_both") ** 2
    bounded = lambda step: F.greatest(F.lit(-1.0), F.least(F.lit(1.0), step))
    for _ in range(_MAX_STEPS):
        slopes = games.join(levels, SEASON).groupBy(*SEASON, "component").applyInPandas(
            _level_slopes, "league string, season_start int, g_home double, g_away double, h_home double, h_both double, h_away double")
        sums = slopes.groupBy(*SEASON).agg(*[F.sum(c).alias(c) for c in slopes.columns[2:]])
        steps = sums.select(*SEASON, bounded((F.col("h_away") * F.col("g_home") - F.col("h_both") * F.col("g_away")) / det).alias("home_step"),
                            bounded((F.col("h_home") * F.col("g_away") - F.col("h_both") * F.col("g_home")) / det).alias("away_step"))
        moved = materialize(levels.join(steps, SEASON), "levels")
        levels = moved.select(*SEASON, "n_groups", (F.col("home_level") - F.col("home_step")).alias("home_level"),
                              (F.col("away_level") - F.col("away_step")).alias("away_level"))
        largest = moved.agg(F.max(F.greatest(F.abs("home_step"), F.abs("away_step")))).first()[0]
        if largest is None or largest < TOLERANCE:
            break
    return levels


def team_strength_model(matches: DataFrame) -> DataFrame:
    """``league, season_start, team, attack, defence, home_effect`` of every team and league season.

    The fit minimises half the sum of squares of all attacks and defences plus the Poisson loss of both sides' goals.
    A league season in which all home sides or all away sides together scored nothing has no optimum and is left out.
    """
    groups = team_components(matches, tuple(SEASON))
    games = materialize(matches.select(*SEASON, "home_team", "away_team", "home_goals", "away_goals")
                        .join(groups.withColumnRenamed("team", "home_team"), [*SEASON, "home_team"]), "games")
    counted = groups.groupBy(*SEASON).agg(F.count_distinct("component").alias("n_groups"))
    usual = games.groupBy(*SEASON).agg(F.avg("home_goals").alias("home"), F.avg("away_goals").alias("away"))
    levels = materialize(usual.where("home > 0 and away > 0").join(counted, SEASON).select(
        *SEASON, "n_groups", F.log("home").alias("home_level"), F.log("away").alias("away_level")), "levels")
    several = levels.where("n_groups > 1")
    found = levels.where("n_groups = 1").unionByName(_common_levels(games, several)) if several.limit(1).count() else levels
    return games.join(found, SEASON).groupBy(*SEASON, "component").applyInPandas(
        _strengths, "league string, season_start int, team string, attack double, defence double, home_effect double")
