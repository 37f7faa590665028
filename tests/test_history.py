"""Versions of matches against the match table at earlier times, and feeds against plain counts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from homefield.operators.history import VALUES, reconcile_feeds
from homefield.operators.ingestion import check_lines, latest_matches
from homefield.plans import history
from homefield.plans.context import matches
from homefield.sources.match_files import MATCH_KEY, read_match_lines


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versions_give_the_match_table_of_any_time(spark, scale):
    root = data_dir(scale)
    versions = history.match_version_history(spark, root).cache()
    lines = read_match_lines(spark, root)
    times = [r.t for r in lines.select(F.col("loaded_at").alias("t")).distinct().orderBy("t").collect()]
    for t in (times[len(times) // 2], times[-1]):
        then = versions.filter((F.col("valid_from") <= F.lit(t)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(t))))
        want = latest_matches(check_lines(lines.filter(F.col("loaded_at") <= F.lit(t))))
        columns = [*MATCH_KEY, *VALUES]
        assert Counter(map(tuple, then.select(*columns).collect())) == Counter(map(tuple, want.select(*columns).collect()))
    assert versions.filter("version > 1").count() > 0


def test_feeds_are_counted_and_compared(spark):
    # made-up matches: one in all feeds with another score, one filed twice, one with an unknown team
    results = spark.createDataFrame([("d1", "a", "b", 1, 0), ("d2", "b", "a", 2, 2), ("d2", "b", "a", 2, 2)], "match_date string, home_team string, away_team string, home_goals int, away_goals int")
    crowds = spark.createDataFrame([("d1", "a", "b", 1, 1), ("d2", "b", "a", 2, 2), ("d3", "a", "x", None, 1)], results.schema)
    xg = spark.createDataFrame([("d1", "a", "b"), ("d4", "a", "b")], "match_date string, home_team string, away_team string")
    assert sorted(map(tuple, reconcile_feeds(results, crowds, xg).collect())) == [
        ("d1", "a", "b", 1, 1, 1, True, True), ("d2", "b", "a", 2, 1, 0, True, False),
        ("d3", "a", "x", 0, 1, 0, False, None), ("d4", "a", "b", 0, 0, 1, True, None)]


def test_every_match_is_reconciled(spark):
    root = data_dir("sf0.001")
    found = history.reconcile_match_feeds(spark, root).toPandas()
    assert not found.duplicated(["match_date", "home_team", "away_team"]).any()
    assert found.n_results.sum() == matches(spark, root).count() and found.n_crowds.sum() > 0 and found.n_xg.sum() > 0
