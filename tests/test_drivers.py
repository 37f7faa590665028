"""Analyses of all factors together, against plain NumPy and pandas versions."""

from __future__ import annotations

import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from homefield.operators import points
from homefield.plans import crowds, drivers
from homefield.plans.context import matches
from homefield.sources.match_files import MATCH_KEY


def _dummy_fit(x, y, k):
    """Coefficients and HC1 errors of a regression with every 0/1 column written out."""
    p = np.linalg.pinv(x.T @ x)
    coef = p @ x.T @ y
    u = y - x @ coef
    cov = len(y) / (len(y) - k) * p @ (x.T * u**2) @ x @ p
    return coef, np.sqrt(np.diag(cov))


def test_drivers_and_crowd_effect(spark):
    root = data_dir("sf0.001")
    table = drivers.match_factor_table(spark, root).toPandas()
    assert len(table) == matches(spark, root).count() and not table.duplicated(MATCH_KEY).any()
    d = table.dropna(subset=["occupancy", "spi_diff", "rest_diff", "distance_km"])
    leagues = sorted(d.league.unique())
    x = np.column_stack([np.ones(len(d)), d[["occupancy", "spi_diff", "rest_diff", "distance_km"]], *[d.league == code for code in leagues[1:]]]).astype(float)
    coef, se = _dummy_fit(x, d.delta.to_numpy(float), x.shape[1])
    found = {r.term: r for r in drivers.home_advantage_drivers(spark, root).collect()}
    for i, term in enumerate(["intercept", "occupancy", "spi_diff", "rest_diff", "distance_km", *[f"league={code}" for code in leagues[1:]]]):
        assert found[term].coef == pytest.approx(coef[i], rel=1e-6, abs=1e-9) and found[term].se == pytest.approx(se[i], rel=1e-6)

    pct = crowds.venue_crowd_percentile(spark, root).select(*MATCH_KEY, "venue", "pct").toPandas()
    d = table.merge(pct, on=MATCH_KEY).dropna(subset=["occupancy", "pct", "p_home"])
    z = [(d[c] - d[c].mean()) / d[c].std() for c in ("occupancy", "pct")]
    effects = {(r.model, r.term): r for r in drivers.crowd_effect_within_venue(spark, root).collect()}
    for model, levels in (("pooled", np.ones((len(d), 1))), ("venue", pd.get_dummies(d.venue).to_numpy(float))):
        x = np.column_stack([*z, d.p_home, levels])
        coef, se = _dummy_fit(x, d.delta.to_numpy(float), x.shape[1])
        for i, term in enumerate(["occupancy_z", "pct_z", "p_home"]):
            row = effects[model, term]
            assert (row.n, row.coef, row.se) == (len(d), pytest.approx(coef[i], rel=1e-7), pytest.approx(se[i], rel=1e-7))


def test_bins_are_drawn_in_each_season(spark):
    root = data_dir("sf0.001")
    table = drivers.match_factor_table(spark, root).toPandas()
    want = {}
    for factor, q in (("x_delta", 10), ("spi_diff", 12), ("value_diff", 10)):
        for season, d in table.dropna(subset=[factor]).groupby("season_start"):
            if d[factor].nunique() > 1:
                edges = np.unique(np.quantile(d[factor], np.arange(q + 1) / q))
                places = np.maximum(np.searchsorted(edges, d[factor], "left"), 1)
                for place, own in d.groupby(places):
                    want[factor, season, place] = (len(own), own.delta.mean(), edges[place - 1], edges[place])
    found = {(r.factor, r.season_start, r.bin): (r.n, r.mean_delta, r.lo, r.hi) for r in drivers.factor_response_by_season(spark, root).collect()}
    assert set(found) == set(want) and len(want) > 100
    assert all(found[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_scope_by_team_and_season(spark):
    m = matches(spark, data_dir("sf0.001"))
    team = m.select("home_team").orderBy("home_team").first().home_team
    found = points.scope_matches(m, team=f"  {team.upper()} ", excluded_seasons=[2020]).toPandas()
    rows = m.select(*MATCH_KEY).toPandas()
    assert len(found) == (((rows.home_team == team) | (rows.away_team == team)) & (rows.season_start != 2020)).sum() > 0
    scoped = drivers.scope_matches(spark, data_dir("sf0.001")).toPandas()
    largest = rows.groupby("league").size().reset_index(name="n").sort_values(["n", "league"], ascending=[False, True]).league[:5]
    dates = pd.to_datetime(rows.match_date)
    assert len(scoped) == (rows.league.isin(largest) & (rows.season_start != 2025) & (dates >= "2021-07-01") & (dates <= "2024-06-30")).sum() > 0


def test_projected_table(spark):
    # made-up league: a listed twice fixture, one without prices, one with an unknown team
    m = spark.createDataFrame([("L", 2025, "a", "b", 2, 0, "H"), ("L", 2025, "c", "a", 1, 1, "D"), ("L", 2024, "a", "d", 0, 1, "A")],
                              "league string, season_start int, home_team string, away_team string, home_goals int, away_goals int, result string"
                              ).withColumn("match_date", F.lit("2025-09-01").cast("date"))
    fixtures = spark.createDataFrame([(1, "b", "a", 9.0, 9.0, 9.0), (2, "b", "a", 2.0, 4.0, 4.0), (3, "c", "b", None, 3.0, 3.0), (4, "a", "d", 2.0, 4.0, 4.0)],
                                     "fixture_id bigint, home_team string, away_team string, odds_h double, odds_d double, odds_a double"
                                     ).withColumn("kickoff_date", F.lit("2026-02-01").cast("date"))
    from homefield.operators.projection import projected_final_table
    found = {r.team: tuple(r)[2:] for r in projected_final_table(m, fixtures).collect()}
    usual_home, usual_away = 2.0, 0.5
    assert found == {"a": (2, 4, 1, 1.0, 5.0, 1), "c": (1, 1, 1, usual_home, 3.0, 2), "b": (1, 0, 2, 1.75 + usual_away, 2.25, 3)}


def test_referees(spark):
    root = data_dir("sf0.001")
    m = matches(spark, root).select("league", "result", "line.*").toPandas().loc[:, lambda d: ~d.columns.duplicated()]
    m = m[m.referee.notna() & (m.referee.str.strip() != "")]
    m["referee"] = m.referee.str.lower().str.split().str.join(" ")
    m["delta"] = m.result.map({"H": 3, "D": 0, "A": -3})
    found = {(r.league, r.referee): r for r in drivers.referee_home_bias(spark, root).collect()}
    groups = dict(list(m.groupby(["league", "referee"])))
    assert set(found) == set(groups) and len(groups) > 20
    for key, own in groups.items():
        row = found[key]
        assert row.n == len(own) and row.delta_vs_league == pytest.approx(own.delta.mean() - m.delta[m.league == key[0]].mean())
        gap = (own.a_fouls - own.h_fouls).dropna()
        assert (row.foul_gap is None) if gap.empty else row.foul_gap == pytest.approx(gap.mean())
