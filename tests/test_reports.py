"""Reports checked against plain Python: audit, ANOVA, bootstrap intervals, quantiles, scope and averages."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from compare import data_dir, duck
from homefield.operators import crowds
from homefield.operators.ingestion import check_lines, latest_matches
from homefield.operators.points import scope_matches
from homefield.operators.quality import ingest_audit
from homefield.operators.smoothing import moving_average
from homefield.plans import phases
from homefield.plans.crowds import crowd_matches, load_attendance
from homefield.sources.feeds import load_phases
from homefield.sources.match_files import read_match_lines
from homefield.sql import match_table_sql

POINTS = {"H": 3, "D": 0, "A": -3}


def test_audit_counts_each_kind_of_line(spark):
    template = read_match_lines(spark, data_dir("sf0.001"))
    one, two = "X/L/2020-2021/XL1.csv", "X/L/2020-2021/XL1 (2).csv"
    early, late = datetime.datetime(2021, 1, 1), datetime.datetime(2021, 2, 1)
    # made-up lines: two matches, one of them corrected later and delivered twice, and four unusable or misdated lines
    rows = [(one, 2, early, "XL1", "01/09/2020", "a", "b", 1, 0, "H"), (one, 3, early, "XL1", "02/09/2020", "b", "a", 1, 1, "D"),
            (one, 4, early, None, None, None, None, None, None, None), (one, 5, early, "XL1", "31/02/2021", "a", "c", 1, 1, "D"),
            (one, 6, early, "XL1", "01/09/2019", "a", "c", 1, 1, "D"),
            (two, 2, late, "XL1", "01/09/2020", "A ", "b", 1, 2, "A"), (two, 2, late, "XL1", "01/09/2020", "A ", "b", 1, 2, "A"),
            (two, 3, late, "XL1", "05/09/2020", "a", "b", None, None, None)]
    names = ["source_file", "line_no", "loaded_at", "div", "date_text", "home_team", "away_team", "fthg", "ftag", "ftr"]
    lines = spark.createDataFrame([(*r, None) for r in rows], ", ".join(
        f"{n} {template.schema[n].dataType.simpleString()}" for n in names + ["time_text"]))
    checked = check_lines(lines)
    got = {r.source_file: r for r in ingest_audit(checked, latest_matches(checked)).collect()}
    counts = ["rows", "blank_rows", "invalid_rows", "kept_rows", "superseded_rows", "date_mismatch_rows"]
    assert [got[one][c] for c in counts] == [5, 1, 1, 2, 1, 1]
    assert [got[two][c] for c in counts] == [3, 0, 1, 1, 1, 0]


def test_anova_of_phases(spark):
    root = data_dir("sf0.001")
    tagged = phases.tag_phases(spark, root).toPandas().dropna(subset="phase")
    matches = duck(root).sql(match_table_sql()).df()
    key = ["league", "season_start", "match_date", "home_team", "away_team"]
    for table in (tagged, matches):
        table["match_date"] = pd.to_datetime(table["match_date"])
    delta = tagged.merge(matches, on=key).assign(delta=lambda d: d.result.map(POINTS))
    groups = [g.delta.to_numpy(float) for _, g in delta.groupby("phase")]
    n, k, grand = len(delta), len(groups), delta.delta.mean()
    between = sum(len(g) * (g.mean() - grand) ** 2 for g in groups) / (k - 1)
    within = sum(((g - g.mean()) ** 2).sum() for g in groups) / (n - k)
    got = phases.phase_anova(spark, root).first()
    assert (got.k, got.n) == (k, n) and got.f_stat == pytest.approx(between / within, rel=1e-9)
    rng = np.random.default_rng(3)
    draws = (rng.chisquare(k - 1, 400_000) / (k - 1)) / (rng.chisquare(n - k, 400_000) / (n - k))
    assert got.p_value == pytest.approx((draws > got.f_stat).mean(), abs=0.005)


def test_bootstrap_intervals_have_the_width_of_the_standard_error(spark):
    crowd = crowd_matches(spark, data_dir("sf0.01"))
    rows = crowd.select("attendance", "occupancy", "result").toPandas().assign(delta=lambda d: d.result.map(POINTS))
    edges = np.unique(np.quantile(rows.attendance, np.linspace(0, 1, 6)))
    rows["bin"] = np.searchsorted(edges[1:-1], rows.attendance, side="left") + 1
    got = crowds.bootstrap_attendance_ci(crowd).toPandas().set_index("bin")
    assert len(got) == 5
    for b, g in rows.groupby("bin"):
        r, half = got.loc[b], 1.96 * g.delta.std() / np.sqrt(len(g))
        assert r.n == len(g) and r.mean_delta == pytest.approx(g.delta.mean())
        assert r.ci_low == pytest.approx(g.delta.mean() - half, abs=0.15 * half)
        assert r.ci_high == pytest.approx(g.delta.mean() + half, abs=0.15 * half)
    low, high = rows[rows.occupancy <= 0.10].delta, rows[rows.occupancy >= 0.95].delta
    r = crowds.bootstrap_occupancy_diff(crowd).first()
    half = 1.96 * np.sqrt(low.var() / len(low) + high.var() / len(high))
    assert (r.n_a, r.n_b) == (len(low), len(high)) and r["diff"] == pytest.approx(high.mean() - low.mean())
    assert r.ci_high - r.ci_low == pytest.approx(2 * half, rel=0.15)


def test_approximate_quantiles_have_nearly_the_wanted_rank(spark):
    crowd = load_attendance(spark, data_dir("sf0.01"))
    values = crowd.toPandas().groupby("venue").attendance.apply(np.sort)
    rows = crowds.approx_attendance_quantiles(crowd, accuracy=100).toPandas()
    assert len(rows) == 5 * len(values)
    for r in rows.itertuples():
        v = values[r.venue]
        first, last = np.searchsorted(v, r.value, "left") + 1, np.searchsorted(v, r.value, "right")
        slack = len(v) / 100 + 1
        assert r.n == len(v) and first - slack <= r.q * len(v) <= last + slack


def test_overlapping_phases_are_rejected(spark):
    def calendar(second_start):
        return spark.createDataFrame([("Baseline", "01.07.2018", "10.03.2020", "x"), ("Suspension", second_start, "15.05.2020", "y")],
                                     "phase string, start_text string, end_text string, description string")
    assert load_phases(calendar("11.03.2020")).count() == 2
    with pytest.raises(ValueError, match="overlapping"):
        load_phases(calendar("10.03.2020"))


def test_scope_of_matches(spark):
    d = datetime.date
    rows = [("A", 2019, d(2019, 8, 1), "x", "y"), ("A", 2020, d(2020, 8, 1), "y", "x"), ("B", 2020, d(2020, 8, 2), "z", "x")]
    m = spark.createDataFrame(rows, "league string, season_start int, match_date date, home_team string, away_team string")
    def kept(**conditions):
        return sorted(r.match_date for r in scope_matches(m, **conditions).collect())
    dates = [r[2] for r in rows]
    assert kept() == dates
    assert kept(leagues=["A"]) == dates[:2] and kept(leagues=[]) == []
    assert kept(excluded_seasons=[2020]) == dates[:1]
    assert kept(first_date=dates[1], last_date=dates[1]) == [dates[1]]
    assert kept(team="y") == dates[:2]


def test_moving_average_equals_a_centred_window(spark):
    rng = np.random.default_rng(2)
    rows = pd.DataFrame([(g, float(x), rng.normal()) for g, n in (("a", 40), ("b", 7), ("c", 1), ("d", 27)) for x in range(n)],
                        columns=["g", "x", "y"])
    got = moving_average(spark.createDataFrame(rows), ["g"], "x", "y").toPandas().sort_values(["g", "x"])
    want = rows.groupby("g").y.transform(lambda y: y.rolling(max(3, int(len(y) * 0.25)), center=True, min_periods=1).mean())
    np.testing.assert_allclose(got.smooth, want, atol=1e-12)


def test_bootstrap_of_values_that_all_differ(spark):
    values = np.random.default_rng(3).gamma(2.0, size=6000)
    rows = spark.createDataFrame([(i % 2, float(v)) for i, v in enumerate(values)], "g int, v double").repartition(5)
    found = {r.key: r for r in crowds.bootstrap_mean_ci(rows, "v", "g").collect()}
    for g in (0, 1):
        own = values[g::2]
        se = own.std() / np.sqrt(len(own))
        assert found[g].n == 3000 and abs(found[g].mean - own.mean()) < 1e-12
        assert abs(found[g].ci_low - (own.mean() - 1.959964 * se)) < 0.3 * se
        assert abs(found[g].ci_high - (own.mean() + 1.959964 * se)) < 0.3 * se
    again = {r.key: r for r in crowds.bootstrap_mean_ci(rows.repartition(2), "v", "g").collect()}
    assert all(abs(again[g].ci_low - found[g].ci_low) < 1e-9 for g in (0, 1))
