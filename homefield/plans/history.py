"""Registered jobs on the versions of matches and on the agreement of feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefield.operators import history
from homefield.operators.ingestion import check_lines
from homefield.plans.context import feed, priced_matches
from homefield.sources.feeds import resolve_feed_names
from homefield.sources.match_files import file_name, read_match_lines


def match_version_history(spark: SparkSession, root: str) -> DataFrame:
    return history.match_versions(check_lines(read_match_lines(spark, root)))


def reconcile_match_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Matches by feed: results, crowds (without files that hold no crowds) and expected goals."""
    aliases = feed(spark, root, "name_aliases")
    crowds = feed(spark, root, "attendance").filter(~file_name(F.col("source_file")).startswith("player_data")).select(
        "match_date", "home", "away", F.col("score_x").alias("home_goals"), F.col("score_y").alias("away_goals"))
    return history.reconcile_feeds(
        priced_matches(spark, root), resolve_feed_names(crowds, {"home": "home_team", "away": "away_team"}, aliases),
        resolve_feed_names(feed(spark, root, "match_xg"), {"team1": "home_team", "team2": "away_team"}, aliases))
