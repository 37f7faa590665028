"""Similar-name matching against difflib over every pair."""

from __future__ import annotations

import difflib
import random

import pandas as pd

from compare import data_dir
from homefield.plans import crowds, models

# made-up club names for the test, with near-misses, a tie and repeated letters
QUERIES = ["fc nordstadt", "nordstadt fc", "sv eintracht ost", "real vallemar", "aaa", "zzyzx united",
           "olympique lumière", "olympique lumiere", "kickers 04", "borussia weststadt"]
DICTIONARY = ["fc nordstad", "nordstadt f.c.", "sv eintracht west", "real valemar", "aab", "aba",
              "olympique lumiere", "kickers 05", "kickers 06", "borussia weststad", "sporting", "united"]


def _brute(queries, dictionary, cutoff=0.86):
    out = {}
    for q in queries:
        got = difflib.get_close_matches(q, dictionary, n=1, cutoff=cutoff)
        if got:
            out[q] = got[0]
    return out


def test_attach_market_values_on_feeds(spark):
    root = data_dir("sf0.001")
    vals = crowds.load_market_values(spark, root).toPandas()
    got = models.attach_market_values(spark, root).toPandas()
    teams = sorted(set(got["home_team"]) | set(got["away_team"]))
    names = list(vals["team"])
    value = dict(zip(vals["team"], vals["value_meur"]))
    want = {}
    for t in teams:
        if t in value:
            want[t] = value[t]
        else:
            best = difflib.get_close_matches(t, names, n=1, cutoff=0.86)
            want[t] = value[best[0]] if best else None
    for r in got.itertuples(index=False):
        for team, v in ((r.home_team, r.home_value), (r.away_team, r.away_value)):
            assert (pd.isna(v) and want[team] is None) or v == want[team]
