"""Points per match and the team-per-match view.

Points come from the result code (win 3, draw 1, loss 0), never from the
goals, so a corrected result always moves the points with it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefield.functions.names import norm
from homefield.sources.match_files import MATCH_KEY


def scope_matches(matches: DataFrame, leagues: list[str] | None = None, excluded_seasons: list[int] | None = None,
                  first_date: datetime.date | None = None, last_date: datetime.date | None = None,
                  team: str | None = None) -> DataFrame:
    """Matches of some leagues, seasons, dates (both ends included) or of one team, home or away.

    Conditions left out don't restrict; an empty list of leagues keeps none.
    The team may be spelled in any way that normalises to its name.
    """
    if leagues is not None:
        matches = matches.filter(F.col("league").isin(leagues))
    if excluded_seasons:
        matches = matches.filter(~F.col("season_start").isin(excluded_seasons))
    if first_date is not None:
        matches = matches.filter(F.col("match_date") >= F.lit(first_date))
    if last_date is not None:
        matches = matches.filter(F.col("match_date") <= F.lit(last_date))
    if team is not None:
        name = matches.sparkSession.range(1).select(norm(F.lit(team)).alias("name")).first().name
        matches = matches.filter((F.col("home_team") == name) | (F.col("away_team") == name))
    return matches


def home_points(result: Column) -> Column:
    return F.when(result == "H", 3).when(result == "D", 1).when(result == "A", 0)


def away_points(result: Column) -> Column:
    return F.when(result == "A", 3).when(result == "D", 1).when(result == "H", 0)


def with_points(matches: DataFrame) -> DataFrame:
    """Add ``home_pts``, ``away_pts``, ``delta``, ``goal_diff`` and ``home_win``."""
    r = F.col("result")
    return matches.withColumns({
        "home_pts": home_points(r),
        "away_pts": away_points(r),
        "delta": home_points(r) - away_points(r),
        "goal_diff": F.col("home_goals") - F.col("away_goals"),
        "home_win": r == "H",
    })


def match_points(matches: DataFrame) -> DataFrame:
    """Points, points difference, goal difference and home-win flag per match."""
    return with_points(matches).select(*MATCH_KEY, "home_pts", "away_pts", "delta", "goal_diff", "home_win")


def team_matches(matches: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Two rows per match, one per side: the time series of every team.

    Built with ``inline`` over a two-element array, so the match table is
    scanned once and no union or shuffle is needed. ``extra`` columns of the
    match are carried onto both rows.
    """
    extra = extra or []
    r = F.col("result")
    home = F.struct(
        F.col("home_team").alias("team"), F.col("away_team").alias("opponent"), F.lit("home").alias("side"),
        F.col("home_goals").alias("goals_for"), F.col("away_goals").alias("goals_against"),
        (r == "H").cast("int").alias("win"), (r == "D").cast("int").alias("draw"),
        (r == "A").cast("int").alias("loss"))
    away = F.struct(
        F.col("away_team").alias("team"), F.col("home_team").alias("opponent"), F.lit("away").alias("side"),
        F.col("away_goals").alias("goals_for"), F.col("home_goals").alias("goals_against"),
        (r == "A").cast("int").alias("win"), (r == "D").cast("int").alias("draw"),
        (r == "H").cast("int").alias("loss"))
    rows = matches.select("league", "season_start", "match_date", *[F.col(c) for c in extra],
                          F.inline(F.array(home, away)))
    return rows.withColumn("points", 3 * F.col("win") + F.col("draw"))


TEAM_MATCH_COLUMNS = ["league", "season_start", "match_date", "team", "opponent", "side",
                      "goals_for", "goals_against", "win", "draw", "loss", "points"]
