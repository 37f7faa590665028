"""Analyses without a SQL form, checked against brute-force versions."""

from __future__ import annotations

import math

import numpy as np

from compare import data_dir, duck
from homefield.plans import factors, form
from homefield.sql import match_table_sql

START, K, HOME_EDGE = 1500.0, 20.0, 60.0


def _replay(m):
    """Plain sequential Elo over the whole match table in match order."""
    ratings, out = {}, {}
    order = m.sort_values(["match_date", "league", "season_start", "home_team", "away_team"])
    for row in order.itertuples(index=False):
        rh, ra = ratings.get(row.home_team, START), ratings.get(row.away_team, START)
        exp = 1.0 / (1.0 + 10 ** (-(rh + HOME_EDGE - ra) / 400.0))
        score = {"H": 1.0, "D": 0.5, "A": 0.0}[row.result]
        ratings[row.home_team] = rh + K * (score - exp)
        ratings[row.away_team] = ra - K * (score - exp)
        key = (row.league, row.season_start, str(row.match_date)[:10], row.home_team, row.away_team)
        out[key] = (rh, ra, exp, ratings[row.home_team], ratings[row.away_team])
    return out, ratings


def _check_elo(got, want, ratings):
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        key = (r.league, r.season_start, str(r.match_date)[:10], r.home_team, r.away_team)
        exp = want[key]
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in
                   zip((r.home_pre, r.away_pre, r.exp_home, r.home_post, r.away_post), exp))
    assert math.isclose(sum(ratings.values()), START * len(ratings), rel_tol=1e-12)


def test_elo_matches_sequential_replay(spark):
    for scale in ["sf0.001", "odd"]:
        root = data_dir(scale)
        got = form.elo_ratings(spark, root).toPandas()
        want, ratings = _replay(duck(root).sql(match_table_sql()).df())
        assert len(got) == len(want)
        for r in got.itertuples(index=False):
            key = (r.league, r.season_start, str(r.match_date)[:10], r.home_team, r.away_team)
            exp = want[key]
            assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in
                       zip((r.home_pre, r.away_pre, r.exp_home, r.home_post, r.away_post), exp))
        assert math.isclose(sum(ratings.values()), START * len(ratings), rel_tol=1e-12)


def test_correlation_matrix_matches_numpy(spark):
    root = data_dir("sf0.001")
    got = factors.correlation_matrix(spark, root).toPandas()
    sample = factors.factor_table(spark, root).select(*factors.profile.FACTORS).toPandas().dropna()
    want = np.corrcoef(sample.to_numpy(dtype=float).T)
    names = factors.profile.FACTORS
    assert len(got) == 15
    for r in got.itertuples(index=False):
        assert r.n == len(sample)
        assert math.isclose(r.r, want[names.index(r.var_a), names.index(r.var_b)], rel_tol=1e-9)
