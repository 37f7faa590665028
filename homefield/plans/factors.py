"""Registered team-season profile and pre-match factor analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homefield.operators import profile
from homefield.plans.context import derived, priced_matches
from homefield.plans.models import rated_matches


def team_season_profile(spark: SparkSession, root: str) -> DataFrame:
    return derived(spark, root, "team_season_profile", lambda: profile.team_season_profile(priced_matches(spark, root)))


def home_bias_by_rank(spark: SparkSession, root: str) -> DataFrame:
    return profile.home_bias_by_rank(team_season_profile(spark, root))


def rank_decile_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.rank_decile_profile(team_season_profile(spark, root))


def rank_correlation(spark: SparkSession, root: str) -> DataFrame:
    return profile.rank_correlation(team_season_profile(spark, root))


def factor_table(spark: SparkSession, root: str) -> DataFrame:
    return derived(spark, root, "factor_table", lambda: profile.factor_table(priced_matches(spark, root), rated_matches(spark, root)))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation_matrix(factor_table(spark, root))


def favourite_by_rank_group(spark: SparkSession, root: str) -> DataFrame:
    return profile.favourite_by_rank_group(priced_matches(spark, root))


def strength_draw_grid(spark: SparkSession, root: str) -> DataFrame:
    return profile.strength_draw_grid(priced_matches(spark, root))


def residual_response(spark: SparkSession, root: str) -> DataFrame:
    return profile.residual_response(priced_matches(spark, root))
