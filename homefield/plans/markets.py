"""Registered market analyses: prices, margins, calibration and xG points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homefield.operators import odds
from homefield.plans.context import feed, matches, priced_matches
from homefield.sources import feeds


def implied_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return odds.implied_probabilities(priced_matches(spark, root))


def consensus_odds(spark: SparkSession, root: str) -> DataFrame:
    return odds.consensus_odds(matches(spark, root))


def bookmaker_margin(spark: SparkSession, root: str) -> DataFrame:
    return odds.bookmaker_margin(priced_matches(spark, root))


def odds_movement(spark: SparkSession, root: str) -> DataFrame:
    return odds.odds_movement(matches(spark, root))


def favourite_strength(spark: SparkSession, root: str) -> DataFrame:
    return odds.favourite_strength(priced_matches(spark, root))


def expected_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    return odds.expected_vs_actual(priced_matches(spark, root))


def odds_calibration(spark: SparkSession, root: str) -> DataFrame:
    return odds.odds_calibration(priced_matches(spark, root))


def odds_binned_response(spark: SparkSession, root: str) -> DataFrame:
    return odds.odds_binned_response(priced_matches(spark, root))


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    return odds.binary_metrics(priced_matches(spark, root))


def load_match_xg(spark: SparkSession, root: str) -> DataFrame:
    return feeds.load_match_xg(feed(spark, root, "match_xg"), feed(spark, root, "name_aliases"))


def poisson_expected_points(spark: SparkSession, root: str) -> DataFrame:
    return odds.poisson_expected_points(priced_matches(spark, root), load_match_xg(spark, root))


def xpts_by_league(spark: SparkSession, root: str) -> DataFrame:
    return odds.xpts_by_league(priced_matches(spark, root), load_match_xg(spark, root))
