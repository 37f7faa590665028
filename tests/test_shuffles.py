"""How often the analyses of match rows shuffle them, and that they still cover every row."""

from __future__ import annotations

import datetime

import numpy as np

from homefield.operators import  form
from homefield.plans import context
from homefield.session import MATCH_PARTS, materialize, shuffle_parts
from homefield.sources.match_files import by_season

SCHEMA = "league string, season_start int, match_date date, home_team string, away_team string, home_goals int, away_goals int, result string"


def _matches(spark, leagues=("A", "B")):
    """Made-up seasons: in each league, three teams of its own meet each other home and away."""
    rows = []
    for league in leagues:
        teams = [f"{league}{i}" for i in range(3)]
        pairs = [(h, a) for h in teams for a in teams if h != a]
        rows += [(league, 2020, datetime.date(2020, 8, 1) + datetime.timedelta(4 * i), h, a, i % 3, 1, "ADH"[i % 3]) for i, (h, a) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA)


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_factors_within_a_season_need_one_shuffle(spark):
    m = _matches(spark)
    for factor in (form.rolling_form(m), form.prematch_ppg(m), form.strength_decile(m), form.matchday(m), form.rest_days(m).select("rest_diff")):
        assert _shuffles(factor) == 1 and factor.count() == 12


def test_a_table_kept_by_season_is_not_shuffled_for_a_season(spark):
    m = materialize(_matches(spark), "matches", dealt_by=["league", "season_start"])
    for factor in (form.rolling_form(m), form.prematch_ppg(m), form.strength_decile(m), form.matchday(m), form.rest_days(m).select("rest_diff")):
        assert _shuffles(factor) == 0 and factor.count() == 12


def test_more_match_lines_are_dealt_into_more_parts(spark, tmp_path, monkeypatch):
    spark.range(1000).write.parquet(f"{tmp_path}/match_results.parquet")
    monkeypatch.setattr(context, "PART_BYTES", 100)
    context.size_parts(spark, str(tmp_path))
    try:
        parts = shuffle_parts(spark)
        assert parts > int(spark.conf.get("spark.sql.shuffle.partitions")) and by_season(_matches(spark)).rdd.getNumPartitions() == parts
        kept = by_season(materialize(_matches(spark), "matches", dealt_by=["league", "season_start"]))
        assert _shuffles(kept) == 0 and kept.count() == 12
    finally:
        spark.conf.unset(MATCH_PARTS)


def _feature_rows(spark, n=600):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, 2))
    label = np.argmax(x @ np.array([[1.0, 0.0, -1.0], [0.0, 0.5, 0.0]]) + rng.gumbel(size=(n, 3)), axis=1)
    return x, label, spark.createDataFrame([(i, float(a), float(b), int(c)) for i, ((a, b), c) in enumerate(zip(x, label))], "id int, a double, b double, label int")
