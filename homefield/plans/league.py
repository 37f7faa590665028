"""Registered analyses of the match table: ingestion, tables and home advantage.

Each function takes a session and a feed folder and returns a DataFrame.
Those that also write tables take the new folder to write them to; without
one, the tables go to a fresh folder below the session's shared storage (see
``session.state_path``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homefield.operators import advantage, ingestion, points, standings
from homefield.plans.context import priced_matches
from homefield.session import materialize, state_path
from homefield.sources import match_files
from homefield.sources.exports import export_csv


def ingest_match_files(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Validated, typed, deduplicated match table, with its quarantine and audit (see ``ingestion.ingest``)."""
    return ingestion.ingest(match_files.read_match_lines(spark, root), folder or state_path(spark, "match-ingest"))


def match_points(spark: SparkSession, root: str) -> DataFrame:
    return points.match_points(priced_matches(spark, root))


def team_matches(spark: SparkSession, root: str) -> DataFrame:
    return points.team_matches(priced_matches(spark, root)).select(*points.TEAM_MATCH_COLUMNS)


def home_advantage_by_league(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Home advantage per league plus an all-leagues row, exported as CSV with a league-and-season variant."""
    m = priced_matches(spark, root)
    result = materialize(advantage.home_advantage(m, ["league"], total=True), "home_advantage")
    out = folder or state_path(spark, "home-advantage-study")
    export_csv(result, f"{out}/home_advantage_by_league")
    export_csv(advantage.home_advantage(m, ["league", "season_start"], total=False),
               f"{out}/home_advantage_by_league_season")
    return result


def season_trends(spark: SparkSession, root: str) -> DataFrame:
    return advantage.season_trends(priced_matches(spark, root))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return advantage.dataset_summary(priced_matches(spark, root))


def season_standings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """League tables of all seasons, also exported as one stacked CSV table."""
    result = materialize(standings.season_standings(priced_matches(spark, root)), "season_standings")
    export_csv(result, f"{folder or state_path(spark, 'league-tables')}/season_standings")
    return result


def all_time_standings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All-time league tables, also exported as CSV."""
    result = materialize(standings.all_time_standings(priced_matches(spark, root)), "all_time_standings")
    export_csv(result, f"{folder or state_path(spark, 'league-tables')}/all_time_standings")
    return result


def home_away_points(spark: SparkSession, root: str) -> DataFrame:
    return standings.home_away_points(priced_matches(spark, root))


def team_home_ppg(spark: SparkSession, root: str) -> DataFrame:
    return standings.team_home_ppg(priced_matches(spark, root))


def bottom_per_season(spark: SparkSession, root: str) -> DataFrame:
    return standings.bottom_per_season(priced_matches(spark, root))


def top_bottom_teams(spark: SparkSession, root: str) -> DataFrame:
    return standings.top_bottom_teams(priced_matches(spark, root))


def promotion_outliers(spark: SparkSession, root: str) -> DataFrame:
    return standings.promotion_outliers(priced_matches(spark, root))


def home_points_share(spark: SparkSession, root: str) -> DataFrame:
    return standings.home_points_share(priced_matches(spark, root))


def home_away_ppg(spark: SparkSession, root: str) -> DataFrame:
    return standings.home_away_ppg(priced_matches(spark, root))


def extreme_teams(spark: SparkSession, root: str) -> DataFrame:
    return standings.extreme_teams(priced_matches(spark, root))


def last_complete_season(spark: SparkSession, root: str) -> DataFrame:
    return standings.last_complete_season(priced_matches(spark, root))


def largest_leagues(spark: SparkSession, root: str) -> DataFrame:
    return standings.largest_leagues(priced_matches(spark, root))


def league_season_catalog(spark: SparkSession, root: str) -> DataFrame:
    return standings.league_season_catalog(priced_matches(spark, root))
