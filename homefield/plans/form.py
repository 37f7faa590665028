"""Registered pre-match feature and calendar analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homefield.operators import effects, elo, form, schedule
from homefield.plans.context import priced_matches


def side_form(spark: SparkSession, root: str) -> DataFrame:
    return form.side_form(priced_matches(spark, root))


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    return form.rolling_form(priced_matches(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return form.head_to_head(priced_matches(spark, root))


def rest_days(spark: SparkSession, root: str) -> DataFrame:
    return form.rest_days(priced_matches(spark, root)).withColumnsRenamed({
        "home_rest": "rest_home", "away_rest": "rest_away",
        "home_rest_any": "rest_home_any", "away_rest_any": "rest_away_any"}).select(
        "league", "season_start", "match_date", "home_team", "away_team", "rest_home", "rest_away", "rest_diff",
        "rest_home_any", "rest_away_any", "rest_diff_any")


def prematch_ppg(spark: SparkSession, root: str) -> DataFrame:
    return form.prematch_ppg(priced_matches(spark, root))


def strength_decile(spark: SparkSession, root: str) -> DataFrame:
    return form.strength_decile(priced_matches(spark, root))


def matchday(spark: SparkSession, root: str) -> DataFrame:
    return form.matchday(priced_matches(spark, root))


def prematch_rank(spark: SparkSession, root: str) -> DataFrame:
    return form.prematch_rank(priced_matches(spark, root))


def time_series_folds(spark: SparkSession, root: str) -> DataFrame:
    return form.time_series_folds(priced_matches(spark, root))


def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    return elo.elo_ratings(priced_matches(spark, root))


def rounds_and_breaks(spark: SparkSession, root: str) -> DataFrame:
    return schedule.rounds_and_breaks(priced_matches(spark, root))


def season_round_curve(spark: SparkSession, root: str) -> DataFrame:
    return schedule.season_round_curve(priced_matches(spark, root))


def break_event_study(spark: SparkSession, root: str) -> DataFrame:
    return schedule.break_event_study(priced_matches(spark, root))


def post_break_effect(spark: SparkSession, root: str) -> DataFrame:
    return schedule.post_break_effect(priced_matches(spark, root))


def rest_effect(spark: SparkSession, root: str) -> DataFrame:
    return effects.rest_effect(priced_matches(spark, root))


def congestion_effect(spark: SparkSession, root: str) -> DataFrame:
    return effects.congestion_effect(priced_matches(spark, root))


def kickoff_effect(spark: SparkSession, root: str) -> DataFrame:
    return effects.kickoff_effect(priced_matches(spark, root))


def promoted_flags(spark: SparkSession, root: str) -> DataFrame:
    return effects.promoted_flags(priced_matches(spark, root))


def departing_flags(spark: SparkSession, root: str) -> DataFrame:
    return effects.departing_flags(priced_matches(spark, root))


def promotion_effect(spark: SparkSession, root: str) -> DataFrame:
    return effects.promotion_effect(priced_matches(spark, root))
