"""Cross-validated feature-set comparison against per-fold NumPy Newton fits."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd

from compare import data_dir
from homefield.plans import drivers

SETS = {
    "market": "p_home", "market_rest": "p_home,rest_diff", "market_form": "p_home,form_diff", "market_rating": "p_home,spi_diff",
    "market_points": "p_home,x_delta", "all": "p_home,x_delta,rest_diff,spi_diff,form_diff,rank_diff",
    "no_odds": "rest_diff,spi_diff,form_diff,rank_diff",
}


def _newton(x, y):
    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ b))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
        b = b + step
        if np.abs(step).max() < 1e-12:
            break
    return b


def _auc(y, p):
    ranks = pd.Series(p).rank(method="average").to_numpy()
    n1 = y.sum()
    n0 = len(y) - n1
    return (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_compare_feature_sets_matches_numpy(spark):
    root = data_dir("sf0.01")
    pdf = drivers.match_factor_table(spark, root).toPandas()
    pdf["fold"] = [zlib.crc32(f"{r.league}|{r.season_start}|{r.match_date:%Y-%m-%d}|{r.home_team}|{r.away_team}".encode()) % 5
                   for r in pdf.itertuples()]
    pdf["y"] = (pdf["delta"] == 3).astype(float)
    got = drivers.compare_feature_sets(spark, root).toPandas().set_index("feature_set")
    assert sorted(got.index) == sorted(SETS)
    for label, features in SETS.items():
        feats = features.split(",")
        d = pdf.dropna(subset=["p_home", *feats])
        aucs, losses, briers = [], [], []
        for f in range(5):
            tr, te = d[d["fold"] != f], d[d["fold"] == f]
            x = np.column_stack([np.ones(len(tr))] + [tr[c].to_numpy(float) for c in feats])
            b = _newton(x, tr["y"].to_numpy(float))
            xt = np.column_stack([np.ones(len(te))] + [te[c].to_numpy(float) for c in feats])
            p = 1 / (1 + np.exp(-xt @ b))
            y = te["y"].to_numpy(float)
            q = np.clip(p, 1e-12, 1 - 1e-12)
            # matches with equal factors tie, although their differences round apart in the last digit
            aucs.append(_auc(y, np.round(p, 12)))
            losses.append(-np.mean(y * np.log(q) + (1 - y) * np.log(1 - q)))
            briers.append(np.mean((y - p) ** 2))
        row = got.loc[label]
        assert row.n == len(d)
        assert row.features == features
        assert math.isclose(row.log_loss, np.mean(losses), rel_tol=1e-7)
        assert math.isclose(row.brier, np.mean(briers), rel_tol=1e-7)
        assert math.isclose(row.auc, np.mean(aucs), rel_tol=1e-7)
