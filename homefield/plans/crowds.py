"""Registered side-feed loaders and enrichment analyses (ratings, travel, crowds)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefield.operators import crowds, effects
from homefield.plans.context import derived, feed, priced_matches
from homefield.session import materialize, state_path
from homefield.sources import feeds
from homefield.sources.exports import export_csv
from homefield.sources.match_files import MATCH_KEY

FEEDS = ["match_results", "team_ratings", "match_xg", "market_values", "stadiums", "attendance", "fixtures"]


def _aliases(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root, "name_aliases")


def resolve_team_names(spark: SparkSession, root: str) -> DataFrame:
    m = priced_matches(spark, root)
    teams = m.select(F.col("home_team").alias("team")).union(m.select(F.col("away_team").alias("team")))
    return feeds.resolve_team_names({n: feed(spark, root, n) for n in FEEDS}, _aliases(spark, root), teams)


def load_team_ratings(spark: SparkSession, root: str) -> DataFrame:
    return derived(spark, root, "load_team_ratings", lambda: feeds.load_team_ratings(feed(spark, root, "team_ratings"), _aliases(spark, root)))


def load_market_values(spark: SparkSession, root: str) -> DataFrame:
    return derived(spark, root, "load_market_values", lambda: feeds.load_market_values(feed(spark, root, "market_values"), _aliases(spark, root)))


def load_stadiums(spark: SparkSession, root: str) -> DataFrame:
    return derived(spark, root, "load_stadiums", lambda: feeds.load_stadiums(feed(spark, root, "stadiums"), _aliases(spark, root)))


def load_team_metros(spark: SparkSession, root: str) -> DataFrame:
    return derived(spark, root, "load_team_metros", lambda: feeds.load_team_metros(feed(spark, root, "team_metros"), _aliases(spark, root)))


def load_attendance(spark: SparkSession, root: str) -> DataFrame:
    return derived(spark, root, "load_attendance", lambda: feeds.load_attendance(feed(spark, root, "attendance"), _aliases(spark, root)))


def attach_ratings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Ratings of both teams per match; the share of matches with both is exported per league."""
    rated = materialize(crowds.attach_ratings(priced_matches(spark, root), load_team_ratings(spark, root)), "rated_matches")
    export_csv(crowds.rating_coverage(rated), f"{folder or state_path(spark, 'coverage')}/rating_coverage")
    return rated


def travel_distance(spark: SparkSession, root: str) -> DataFrame:
    return crowds.travel_distance(priced_matches(spark, root), load_stadiums(spark, root)).select(*MATCH_KEY, "distance_km")


def travel_effect(spark: SparkSession, root: str) -> DataFrame:
    return crowds.travel_effect(priced_matches(spark, root), load_stadiums(spark, root))


def derby_effect(spark: SparkSession, root: str) -> DataFrame:
    """Home advantage in matches between clubs of one metropolitan area, against the other matches."""
    return effects.derby_effect(priced_matches(spark, root), load_team_metros(spark, root))


def team_away_profile(spark: SparkSession, root: str) -> DataFrame:
    return crowds.team_away_profile(priced_matches(spark, root), load_stadiums(spark, root))


def crowd_matches(spark: SparkSession, root: str) -> DataFrame:
    """Results with attendance, venue, capacity and occupancy; the other columns of a match stay out of the join."""
    return derived(spark, root, "crowd_matches", lambda: crowds.stadium_occupancy(
        priced_matches(spark, root).select(*MATCH_KEY, "home_goals", "away_goals", "result"), load_attendance(spark, root), load_stadiums(spark, root)))


def stadium_occupancy(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Crowd and occupancy per match; the share of matches with attendance is exported per league."""
    crowd = crowd_matches(spark, root)
    export_csv(crowds.attendance_coverage(priced_matches(spark, root), crowd),
               f"{folder or state_path(spark, 'coverage')}/attendance_coverage")
    return crowd.select(*crowds.OCCUPANCY_COLUMNS)


def venue_crowd_percentile(spark: SparkSession, root: str) -> DataFrame:
    return crowds.venue_crowd_percentile(crowd_matches(spark, root))


def venue_crowd_index(spark: SparkSession, root: str) -> DataFrame:
    return crowds.venue_crowd_index(crowd_matches(spark, root))


def venue_crowd_contrast(spark: SparkSession, root: str) -> DataFrame:
    return crowds.venue_crowd_contrast(crowd_matches(spark, root))


def venue_terciles(spark: SparkSession, root: str) -> DataFrame:
    return crowds.venue_terciles(crowd_matches(spark, root))


def team_crowd_contrast(spark: SparkSession, root: str) -> DataFrame:
    return crowds.team_crowd_contrast(crowd_matches(spark, root))


def win_rate_wilson(spark: SparkSession, root: str) -> DataFrame:
    return crowds.win_rate_wilson(crowd_matches(spark, root))


def bootstrap_attendance_ci(spark: SparkSession, root: str) -> DataFrame:
    return crowds.bootstrap_attendance_ci(crowd_matches(spark, root))


def bootstrap_occupancy_diff(spark: SparkSession, root: str) -> DataFrame:
    return crowds.bootstrap_occupancy_diff(crowd_matches(spark, root))


def approx_attendance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return crowds.approx_attendance_quantiles(load_attendance(spark, root))


def merge_result_feeds(spark: SparkSession, root: str) -> DataFrame:
    return crowds.merge_result_feeds(priced_matches(spark, root), feed(spark, root, "attendance"), _aliases(spark, root))
