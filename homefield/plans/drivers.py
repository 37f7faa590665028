"""Registered analyses of all factors together."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefield.functions.names import venue_key
from homefield.operators import advantage, drivers, effects, features, form, odds, points, projection, selection, standings, strength
from homefield.operators import crowds as crowd_ops
from homefield.operators import phases as phase_ops
from homefield.plans import crowds, models, phases
from homefield.plans.context import derived, feed, matches, priced_matches
from homefield.session import materialize, state_path
from homefield.sources.exports import export_csv, exported_tables, replace_export
from homefield.sources.match_files import MATCH_COLUMNS, MATCH_KEY, by_season

#: The default scope of a study: its dates, and the running season, which is left out.
FIRST_DATE, LAST_DATE, RUNNING_SEASON = datetime.date(2021, 7, 1), datetime.date(2024, 6, 30), 2025


def _factors(spark: SparkSession, root: str) -> DataFrame:
    """Every match with all factors, built once per session."""
    m = priced_matches(spark, root)

    def part(table: DataFrame, *columns: str) -> DataFrame:
        return table.select(*MATCH_KEY, *columns)

    return derived(spark, root, "match_factors", lambda: drivers.join_factors(m, [
        part(points.match_points(m), "delta"),
        part(odds.implied_probabilities(m), "p_home", "p_draw", "x_delta"),
        part(models.rated_matches(spark, root), "elo_diff"),
        part(crowd_ops.attach_ratings(m, crowds.load_team_ratings(spark, root)), "spi_diff"),
        part(models.attach_market_values(spark, root), "value_diff"),
        part(form.rolling_form(m), "form_diff"),
        part(form.prematch_rank(m), "rank_diff"),
        part(form.rest_days(m), "rest_diff"),
        part(effects.promoted_flags(m), "promoted_side"),
        part(crowds.travel_distance(spark, root), "distance_km"),
        part(crowds.crowd_matches(spark, root), "attendance", "occupancy"),
        phases.tag_phases(spark, root)]))


def match_factor_table(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every match with all factors; written by league and season, with the share of matches that have each factor."""
    table, out = _factors(spark, root), folder or state_path(spark, "match-factors")
    table.repartition("league", "season_start").write.mode("errorifexists").partitionBy("league", "season_start").parquet(f"{out}/matches")
    export_csv(drivers.factor_coverage(table, drivers.FACTOR_COLUMNS), f"{out}/coverage")
    return table


def home_advantage_drivers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Crowd, team strength, rest and travel in one regression; the share of matches with each is exported."""
    table = _factors(spark, root)
    export_csv(drivers.factor_coverage(table, drivers.DRIVERS), f"{folder or state_path(spark, 'coverage')}/driver_coverage")
    return drivers.home_advantage_drivers(table)


def factor_response_by_season(spark: SparkSession, root: str) -> DataFrame:
    return drivers.response_by_season(_factors(spark, root))


def compare_feature_sets(spark: SparkSession, root: str) -> DataFrame:
    """Shuffled five-fold logit metrics of seven pre-match feature sets, each on its own complete rows."""
    return selection.compare_feature_sets(selection.factor_rows(_factors(spark, root)))


def crowd_effect_within_venue(spark: SparkSession, root: str) -> DataFrame:
    crowd = crowds.crowd_matches(spark, root)
    rank = crowd_ops.venue_crowd_percentile(crowd).select(*MATCH_KEY, "pct")
    factors = _factors(spark, root).select(*MATCH_KEY, "delta", "p_home")
    rows = by_season(crowd.select(*MATCH_KEY, "venue", "occupancy")).join(by_season(rank), MATCH_KEY).join(by_season(factors), MATCH_KEY)
    rows = rows.dropna(subset=["occupancy", "pct", "p_home"]).select("venue", "delta", "occupancy", "pct", "p_home")
    return drivers.crowd_effect_within_venue(materialize(rows, "crowd_effects", joined_in_place=True))  # read for the moments and for both models


def scope_matches(spark: SparkSession, root: str) -> DataFrame:
    """Three seasons of the five leagues with most matches."""
    m = priced_matches(spark, root)
    largest = m.groupBy("league").count().orderBy(F.desc("count"), "league").limit(5)
    return points.scope_matches(m, [r.league for r in largest.collect()], [RUNNING_SEASON], FIRST_DATE, LAST_DATE).select(*MATCH_COLUMNS)


def projected_final_table(spark: SparkSession, root: str) -> DataFrame:
    return projection.projected_final_table(priced_matches(spark, root), features.resolve_fixtures(feed(spark, root, "fixtures"), None))


def season_outcome_odds(spark: SparkSession, root: str) -> DataFrame:
    """Chances of the title, a top-two and a bottom-three place for every team of the running season."""
    return projection.season_outcome_odds(priced_matches(spark, root), features.resolve_fixtures(feed(spark, root, "fixtures"), None))


def team_strength_model(spark: SparkSession, root: str) -> DataFrame:
    """Attack and defence of every team, and the home effect on goals, per league season."""
    return strength.team_strength_model(priced_matches(spark, root))


def referee_home_bias(spark: SparkSession, root: str) -> DataFrame:
    """Home advantage and punishment per referee; spellings are unified on their distinct values."""
    m = points.with_points(matches(spark, root)).select(
        "league", "delta", F.col("line.referee").alias("raw"), *[f"line.{side}_{what}" for side in "ha" for what in ("fouls", "yellow", "red")])
    names = m.select("raw").dropna().distinct().withColumn("referee", venue_key(F.col("raw"))).filter("referee <> ''")
    return drivers.referee_bias(m, names)


def export_study_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The study's result tables as one set of CSV files, which takes the place of the earlier set in ``folder``."""
    m, calendar = priced_matches(spark, root), phases.load_phases(spark, root)
    summary = advantage.dataset_summary(m)
    tables = {
        "home_advantage_by_league": advantage.home_advantage(m, ["league"], total=True),
        "season_trends": advantage.season_trends(m),
        "phase_advantage": phase_ops.phase_advantage(m, calendar),
        "phase_contrasts": phase_ops.phase_contrasts(m, calendar),
        "season_standings": standings.season_standings(m),
        "all_time_standings": standings.all_time_standings(m),
        "home_away_points": standings.home_away_points(m),
        "team_home_ppg": standings.team_home_ppg(m),
        "dataset_summary": summary.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("key"), F.col(c).cast("string").alias("value")) for c in summary.columns]))),
    }
    return exported_tables(spark, replace_export(tables, folder or state_path(spark, "study-tables")), list(tables))
