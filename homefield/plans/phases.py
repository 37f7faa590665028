"""Registered disruption-phase analyses and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homefield.operators import ingestion, quality
from homefield.operators import phases as ph
from homefield.plans.context import feed, matches, priced_matches
from homefield.session import materialize, state_path
from homefield.sources import feeds, match_files
from homefield.sources.exports import export_csv
from homefield.sources.match_files import MATCH_KEY


def load_phases(spark: SparkSession, root: str) -> DataFrame:
    return feeds.load_phases(feed(spark, root, "phases"))


def tag_phases(spark: SparkSession, root: str) -> DataFrame:
    return ph.tag_phases(priced_matches(spark, root), load_phases(spark, root)).select(*MATCH_KEY, "phase")


def phase_advantage(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Home advantage per phase and per league and phase, also exported as two CSV tables."""
    result = materialize(ph.phase_advantage(priced_matches(spark, root), load_phases(spark, root)), "phase_advantage")
    out = folder or state_path(spark, "phase-study")
    export_csv(result.filter("league IS NULL").drop("league"), f"{out}/phase_advantage")
    export_csv(result.filter("league IS NOT NULL"), f"{out}/league_phase_advantage")
    return result


def phase_anova(spark: SparkSession, root: str) -> DataFrame:
    return ph.phase_anova(priced_matches(spark, root), load_phases(spark, root))


def phase_contrasts(spark: SparkSession, root: str) -> DataFrame:
    return ph.phase_contrasts(priced_matches(spark, root), load_phases(spark, root))


def season_phase_overlap(spark: SparkSession, root: str) -> DataFrame:
    return ph.season_phase_overlap(priced_matches(spark, root), load_phases(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(match_files.read_match_lines(spark, root))


def coverage_by_season(spark: SparkSession, root: str) -> DataFrame:
    return quality.coverage_by_season(matches(spark, root))


def distribution_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.distribution_summary(priced_matches(spark, root))


def scan_season_files(spark: SparkSession, root: str) -> DataFrame:
    return quality.scan_season_files(match_files.read_match_lines(spark, root))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: loaded, blank, invalid, kept, superseded and misdated lines."""
    checked = ingestion.check_lines(match_files.read_match_lines(spark, root))
    return quality.ingest_audit(checked, ingestion.latest_matches(checked))
