"""Regressions, feature rows and the outcome model against NumPy/pandas brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from compare import data_dir, duck
from homefield.plans import crowds, form, markets, models
from homefield.sql import match_table_sql

SCALES = ["sf0.001", "odd"]
KEY = ["league", "season_start", "match_date", "home_team", "away_team"]


def _delta(m: pd.DataFrame) -> pd.DataFrame:
    pts = {"H": (3, 0), "D": (1, 1), "A": (0, 3)}
    out = m[KEY].copy()
    out["delta"] = [pts[r][0] - pts[r][1] for r in m["result"]]
    return out


def _hc1(x: np.ndarray, y: np.ndarray):
    n, k = x.shape
    p = np.linalg.pinv(x.T @ x)
    b = p @ x.T @ y
    u = y - x @ b
    cov = n / (n - k) * p @ ((x * (u ** 2)[:, None]).T @ x) @ p
    return b, np.sqrt(np.diag(cov))


def _check_terms(got: pd.DataFrame, names: list[str], coef, se, n):
    g = got.set_index("term")
    assert list(g.index) == names
    for name, c, s in zip(names, coef, se):
        assert math.isclose(g.loc[name, "coef"], c, rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(g.loc[name, "se"], s, rel_tol=1e-6, abs_tol=1e-9)
        z = c / s
        assert math.isclose(g.loc[name, "z"], z, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(g.loc[name, "p"], math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-5, abs_tol=1e-12)
    assert (g["n"] == n).all()


def _keyed(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    df["match_date"] = pd.to_datetime(df["match_date"])
    return df


@pytest.mark.parametrize("scale", SCALES)
def test_ols_robust_matches_numpy(spark, scale):
    root = data_dir(scale)
    dist = _keyed(crowds.travel_distance(spark, root).toPandas()).dropna(subset=["distance_km"])
    m = _keyed(_delta(duck(root).sql(match_table_sql()).df()))
    rows = dist.merge(m, on=KEY)
    x = np.column_stack([np.ones(len(rows)), rows["distance_km"].to_numpy(float)])
    b, se = _hc1(x, rows["delta"].to_numpy(float))
    _check_terms(models.ols_robust(spark, root).toPandas(), ["intercept", "distance_km"], b, se, len(rows))


@pytest.mark.parametrize("scale", SCALES)
def test_ols_fixed_effects_matches_numpy(spark, scale):
    root = data_dir(scale)
    rest = _keyed(form.rest_days(spark, root).toPandas()).dropna(subset=["rest_diff"])
    m = _keyed(_delta(duck(root).sql(match_table_sql()).df()))
    rows = rest.merge(m, on=KEY)
    leagues, seasons = sorted(rows["league"].unique()), sorted(rows["season_start"].unique())
    cols = [np.ones(len(rows)), rows["rest_diff"].to_numpy(float)]
    names = ["intercept", "rest_diff"]
    for lv in leagues[1:]:
        cols.append((rows["league"] == lv).to_numpy(float))
        names.append(f"league={lv}")
    for sv in seasons[1:]:
        cols.append((rows["season_start"] == sv).to_numpy(float))
        names.append(f"season_start={sv}")
    b, se = _hc1(np.column_stack(cols), rows["delta"].to_numpy(float))
    _check_terms(models.ols_fixed_effects(spark, root).toPandas(), names, b, se, len(rows))


def _newton_logit(x: np.ndarray, y: np.ndarray):
    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ b))
        h = (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(h, x.T @ (y - p))
        b = b + step
        if np.abs(step).max() < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ b))
    return b, np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)


def _glm_rows(spark, root):
    occ = _keyed(crowds.stadium_occupancy(spark, root).toPandas()).dropna(subset=["occupancy"])
    con = duck(root)
    m = _keyed(con.sql(match_table_sql()).df())
    probs = _keyed(markets.implied_probabilities(spark, root).toPandas()).dropna(subset=["p_home"])
    rows = occ.merge(probs[KEY + ["p_home"]], on=KEY).merge(m[KEY + ["result"]], on=KEY)
    z = (rows["occupancy"] - rows["occupancy"].mean()) / rows["occupancy"].std(ddof=1)
    x = np.column_stack([np.ones(len(rows)), z.to_numpy(float), rows["p_home"].to_numpy(float)])
    return rows, x, (rows["result"] == "H").to_numpy(float)


@pytest.mark.parametrize("scale", SCALES)
def test_binomial_glm_and_curve_match_newton(spark, scale):
    root = data_dir(scale)
    rows, x, y = _glm_rows(spark, root)
    b, v = _newton_logit(x, y)
    se = np.sqrt(np.diag(v))
    _check_terms(models.binomial_glm(spark, root).toPandas(), ["intercept", "z_occ", "p_home"], b, se, len(rows))

    curve = models.glm_effect_curve(spark, root).toPandas().sort_values("point")
    occ = rows["occupancy"].to_numpy(float)
    lo, hi = np.quantile(occ, 0.01), np.quantile(occ, 0.99)
    grid = np.linspace(lo, hi, 200)
    xs = np.column_stack([np.ones(200), (grid - occ.mean()) / occ.std(ddof=1), np.full(200, x[:, 2].mean())])
    eta = xs @ b
    s = np.sqrt(np.einsum("ij,jk,ik->i", xs, v, xs))
    sig = lambda e: 1 / (1 + np.exp(-e))
    assert list(curve["point"]) == list(range(1, 201))
    np.testing.assert_allclose(curve["occupancy"], grid, rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(curve["prob"], sig(eta), rtol=1e-6)
    np.testing.assert_allclose(curve["low"], sig(eta - 1.959964 * s), rtol=1e-6)
    np.testing.assert_allclose(curve["high"], sig(eta + 1.959964 * s), rtol=1e-6)


def _balanced_softmax(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton solve of 0.5 |W|^2 + sum s_i nll_i; rows (class) of [b, W], b centred."""
    n, d = x.shape
    nc = np.bincount(y, minlength=3)
    s = n / (3 * nc[y])
    z = np.hstack([np.ones((n, 1)), x])
    theta = np.zeros((3, d + 1))
    for _ in range(60):
        eta = z @ theta.T
        eta -= eta.max(1, keepdims=True)
        p = np.exp(eta)
        p /= p.sum(1, keepdims=True)
        g = ((p - np.eye(3)[y]) * s[:, None]).T @ z
        g[:, 1:] += theta[:, 1:]
        h = np.zeros((3 * (d + 1), 3 * (d + 1)))
        for a in range(3):
            for c in range(3):
                w = s * p[:, a] * ((a == c) - p[:, c])
                h[a * (d + 1):(a + 1) * (d + 1), c * (d + 1):(c + 1) * (d + 1)] = (z * w[:, None]).T @ z
            idx = np.arange(a * (d + 1) + 1, (a + 1) * (d + 1))
            h[idx, idx] += 1
        step = np.linalg.lstsq(h, g.ravel(), rcond=None)[0].reshape(3, d + 1)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    theta[:, 0] -= theta[:, 0].mean()
    return theta


def test_predict_fixtures_probabilities(spark):
    root = data_dir("sf0.001")
    got = models.predict_fixtures(spark, root).toPandas()
    fx = duck(root).sql("SELECT fixture_id FROM fixtures").df()
    assert sorted(got["fixture_id"]) == sorted(fx["fixture_id"])
    p = got[["p_home", "p_draw", "p_away"]].to_numpy(float)
    assert ((p >= 0) & (p <= 1)).all()
    np.testing.assert_allclose(p.sum(axis=1), 1.0, atol=1e-9)
    first_max = np.array(["H", "D", "A"])[np.argmax(p, axis=1)]
    assert (got["predicted"].to_numpy() == first_max).all()


def test_walk_forward_beats_class_shares(spark):
    got = models.walk_forward_metrics(spark, data_dir("sf0.001")).toPandas().set_index("fold")
    folds = got.loc[[str(k) for k in range(1, 6)]]
    assert folds["log_loss"].mean() < folds["baseline_log_loss"].mean()
    assert ((folds["accuracy"] >= 0) & (folds["accuracy"] <= 1)).all()
    assert math.isclose(got.loc["mean", "log_loss"], folds["log_loss"].mean(), rel_tol=1e-12)


def _held_out_sigmoids(x: np.ndarray, y: np.ndarray, test: np.ndarray) -> np.ndarray:
    """Probabilities by a sigmoid per class on the held-out scores of three stratified folds, averaged."""
    fold = np.empty(len(y), int)
    for c in range(3):
        fold[y == c] = np.arange((y == c).sum()) % 3
    total = np.zeros((len(test), 3))
    for f in range(3):
        theta = _balanced_softmax(x[fold != f], y[fold != f])
        p = np.empty((len(test), 3))
        for c in range(3):
            def design(rows, c=c):
                return np.column_stack([np.ones(len(rows)), rows @ theta[c, 1:] + theta[c, 0]])
            beta, _ = _newton_logit(design(x[fold == f]), (y[fold == f] == c).astype(float))
            p[:, c] = 1 / (1 + np.exp(-design(test) @ beta))
        total += p / p.sum(axis=1, keepdims=True)
    return total / 3
