"""LOWESS on aggregated points and the cohort comparison of away points."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from compare import data_dir, duck
from homefield.operators.smoothing import weighted_lowess
from homefield.plans import models
from homefield.sql import match_table_sql


def test_lowess_reproduces_a_line_and_resists_an_outlier():
    x = np.arange(30, dtype=float)
    y = 0.5 * x + 2.0
    np.testing.assert_allclose(weighted_lowess(x, y, np.ones(30)), y, atol=1e-9)
    spiked = y.copy()
    spiked[15] += 40.0
    fit = weighted_lowess(x, spiked, np.ones(30))
    assert abs(fit[15] - y[15]) < 0.5
    # a point with weight 2 smooths like the same point given twice
    twice = weighted_lowess(np.r_[x, 7.0], np.r_[y, y[7]], np.ones(31))
    weighted = weighted_lowess(x, y, np.where(x == 7, 2.0, 1.0))
    np.testing.assert_allclose(weighted, twice[:30], atol=1e-9)


def test_lowess_curve_points_are_group_means(spark):
    root = data_dir("sf0.001")
    got = models.lowess_curve(spark, root).toPandas()
    days = got[got["curve"] == "matchday"]
    m = duck(root).sql(match_table_sql()).df()
    assert set(days["grp"]) == set(m["league"])
    pts = {"H": 3, "D": 0, "A": -3}
    assert math.isclose(float((days["n"] * days["mean_delta"]).sum()), float(m["result"].map(pts).sum()),
                        rel_tol=1e-9)
    assert days["n"].sum() == len(m)
    assert got["smooth"].notna().all()


def test_cohort_vs_league_matches_pandas(spark):
    root = data_dir("sf0.001")
    m = duck(root).sql(match_table_sql()).df()
    chosen = sorted(m["away_team"].unique())[::7]
    got = models.cohort_vs_league(spark, root, spark.createDataFrame(pd.DataFrame({"team": chosen}))).toPandas()
    away = m.assign(pts=m["result"].map({"H": 0.0, "D": 1.0, "A": 3.0}),
                    grp=np.where(m["away_team"].isin(chosen), "cohort", "rest"))
    want = {}
    for (lg, grp), rows in away.groupby(["league", "grp"]):
        want[(lg, grp)] = (len(rows), rows["pts"].mean(), rows.groupby("home_team")["pts"].mean().mean(),
                           rows["pts"].var(ddof=1))
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        n, mean, opp, _ = want[(r.league, r.grp)]
        assert r.n == n and math.isclose(r.match_mean, mean) and math.isclose(r.opponent_mean, opp)
        if (r.league, "cohort") in want and (r.league, "rest") in want:
            c, o = want[(r.league, "cohort")], want[(r.league, "rest")]
            se = math.sqrt(c[3] / c[0] + o[3] / o[0]) if c[0] > 1 and o[0] > 1 else float("nan")
            if se > 0:
                assert math.isclose(r.welch_t, (c[1] - o[1]) / se, rel_tol=1e-9)
