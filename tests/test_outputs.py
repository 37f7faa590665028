"""Tables that the jobs write beside their result: read back and compared."""

from __future__ import annotations

import pandas as pd

from compare import compare_frames, data_dir
from homefield.plans import crowds, league, phases


def _csv(spark, path, like):
    return spark.read.schema(like.schema).option("header", True).csv(str(path)).toPandas()


def test_ingest_writes_matches_quarantine_and_audit(spark, tmp_path):
    root = data_dir("odd")
    got = league.ingest_match_files(spark, root, str(tmp_path / "first"))
    again = league.ingest_match_files(spark, root, str(tmp_path / "second"))
    assert compare_frames(got.toPandas(), again.toPandas()) == []
    assert any((tmp_path / "first" / "matches").glob("league=*/season_start=*/*.parquet"))
    bad = spark.read.parquet(str(tmp_path / "first" / "quarantine")).toPandas()
    audit = spark.read.parquet(str(tmp_path / "first" / "audit")).toPandas()
    lines = spark.read.parquet(f"{root}/match_results.parquet").count()
    assert len(bad) > 0 and bad.reason.notna().all()
    assert len(bad) == audit.blank_rows.sum() + audit.invalid_rows.sum()
    assert audit.rows.sum() == lines and audit.kept_rows.sum() == got.count()


def test_ingest_reads_no_prices(spark, tmp_path):
    from homefield.operators.ingestion import check_lines
    from homefield.sources.match_files import read_match_lines
    plan = check_lines(read_match_lines(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert "date_text" in plan and "b365" not in plan and "h_shots" not in plan


def test_study_tables_are_exported_with_a_header(spark, tmp_path):
    root = data_dir("sf0.001")
    result = league.home_advantage_by_league(spark, root, str(tmp_path / "a"))
    assert compare_frames(_csv(spark, tmp_path / "a" / "home_advantage_by_league", result), result.toPandas()) == []
    seasons = pd.concat(pd.read_csv(f) for f in (tmp_path / "a" / "home_advantage_by_league_season").glob("*.csv"))
    assert seasons.n.sum() == result.filter("league IS NULL").first().n
    assert not seasons.duplicated(["league", "season_start"]).any()
    for job, name in ((league.season_standings, "season_standings"), (league.all_time_standings, "all_time_standings")):
        result = job(spark, root, str(tmp_path / name))
        assert compare_frames(_csv(spark, tmp_path / name / name, result), result.toPandas()) == []


def test_phase_tables_are_exported_apart(spark, tmp_path):
    result = phases.phase_advantage(spark, data_dir("sf0.001"), str(tmp_path / "p"))
    total, detail = result.filter("league IS NULL").drop("league"), result.filter("league IS NOT NULL")
    assert compare_frames(_csv(spark, tmp_path / "p" / "phase_advantage", total), total.toPandas()) == []
    assert compare_frames(_csv(spark, tmp_path / "p" / "league_phase_advantage", detail), detail.toPandas()) == []


def test_coverage_is_reported_per_league(spark, tmp_path):
    root = data_dir("sf0.001")
    rated = crowds.attach_ratings(spark, root, str(tmp_path / "r")).toPandas()
    report = pd.concat(pd.read_csv(f) for f in (tmp_path / "r" / "rating_coverage").glob("*.csv"))
    want = rated.spi_diff.notna().groupby(rated.league).mean()
    got = report.dropna(subset="league").set_index("league").share_rated
    assert (got - want).abs().max() < 1e-12 and len(got) == len(want)
    assert abs(report[report.league.isna()].share_rated.item() - rated.spi_diff.notna().mean()) < 1e-12

    crowd = crowds.stadium_occupancy(spark, root, str(tmp_path / "o")).toPandas()
    report = pd.concat(pd.read_csv(f) for f in (tmp_path / "o" / "attendance_coverage").glob("*.csv"))
    report = report.set_index("league")
    want = crowd.groupby("league").size().reindex(report.index).fillna(0) / rated.groupby("league").size()
    assert (report.share_with_attendance - want).abs().max() < 1e-12
