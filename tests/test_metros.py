"""Metropolitan areas: derbies against a pandas version, and the default cohort."""

import pandas as pd
import pytest

from compare import data_dir
from homefield.plans import crowds, models
from homefield.plans.context import matches
from homefield.sources import feeds


def test_areas_are_cleaned(spark):
    # made-up lines: spellings of one area, a repeated team, and nulls
    rows = [("FC  A", " Big Town "), ("fc a", "big town"), ("B", "BIG  TOWN"), ("C", None), (None, "x"), ("D", " ")]
    found = feeds.load_team_metros(spark.createDataFrame(rows, "team string, metro string"), None).collect()
    assert sorted(map(tuple, found)) == [("b", "big town"), ("fc a", "big town")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_derbies(spark, folder):
    root = data_dir(folder)
    m = matches(spark, root).select("league", "home_team", "away_team", "result").toPandas()
    metro = crowds.load_team_metros(spark, root).toPandas().set_index("team").metro
    m["home"], m["away"] = m.home_team.map(metro), m.away_team.map(metro)
    m = m.dropna(subset=["home", "away"]).assign(delta=lambda d: d.result.map({"H": 3, "D": 0, "A": -3}), derby=lambda d: d.home == d.away)
    want = dict(list(pd.concat([m, m.assign(league=None)]).groupby(["league", "derby"], dropna=False)))
    want = {(None if pd.isna(league) else league, derby): own for (league, derby), own in want.items()}
    found = {(r.league, r.derby): r for r in crowds.derby_effect(spark, root).collect()}
    assert set(found) == set(want) and (None, True) in want
    for key, own in want.items():
        row = found[key]
        assert row.n == len(own) and row.draw_share == pytest.approx((own.result == "D").mean())
        if len(own) > 1:
            assert row.mean_delta == pytest.approx(own.delta.mean()) and row.ci_high - row.ci_low == pytest.approx(2 * 1.959964 * own.delta.std() / len(own) ** .5)


def test_default_cohort_is_the_clubs_of_large_areas(spark):
    root = data_dir("sf0.01")
    metros = crowds.load_team_metros(spark, root).toPandas()
    large = set(metros.team[metros.groupby("metro").team.transform("size") >= 5])
    m = matches(spark, root).select("league", "away_team").toPandas()
    own = m[m.away_team.isin(large)].groupby("league").size().to_dict()
    assert own and {r.league: r.n for r in models.cohort_vs_league(spark, root).collect() if r.grp == "cohort"} == own
