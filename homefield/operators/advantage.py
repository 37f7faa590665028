"""Home advantage: points per game at home and away and their difference.

Every summary here is one grouped aggregation over the match table
(partial aggregation on the map side, a shuffle of one row per group and
partition), optionally with a grand-total row produced by ``rollup`` in the
same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefield.functions.stats import Z95, mean_ci, normal_two_sided_p
from homefield.operators.points import with_points


def _keep_detail_and_total(rolled: DataFrame, keys: list[str]) -> DataFrame:
    """Of a rollup, keep the full-detail rows and the one grand-total row."""
    if len(keys) <= 1:
        return rolled
    detail = F.lit(True)
    all_null = F.lit(True)
    for k in keys:
        detail = detail & F.col(k).isNotNull()
        all_null = all_null & F.col(k).isNull()
    return rolled.filter(detail | all_null)


def ci_columns(mean: str, sd: str, n: str, z: float = Z95, prefix: str = "ci") -> dict[str, Column]:
    lo, hi = mean_ci(F.col(mean), F.col(sd), F.col(n), z)
    return {f"{prefix}_low": lo, f"{prefix}_high": hi}


def delta_summary(df: DataFrame, keys: list[str], value: str = "delta", mean_name: str = "mean_delta",
                  extra_aggs: list[Column] | None = None, total: bool = False, z: float = Z95) -> DataFrame:
    """n, mean, and normal interval of ``value`` per group (mean null for n < 2).

    With ``total=True`` a rollup adds the grand-total row (keys null).
    """
    grouped = df.rollup(*keys) if total else df.groupBy(*keys)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(value).alias("__mean"),
            F.stddev_samp(value).alias("__sd")] + (extra_aggs or [])
    out = _keep_detail_and_total(grouped.agg(*aggs), keys) if total else grouped.agg(*aggs)
    lo, hi = mean_ci(F.col("__mean"), F.col("__sd"), F.col("n"), z)
    return (out.withColumns({mean_name: F.when(F.col("n") >= 2, F.col("__mean")),
                             "ci_low": lo, "ci_high": hi})
            .drop("__mean", "__sd"))


def home_advantage(matches: DataFrame, keys: list[str], total: bool = True) -> DataFrame:
    """Home, away and delta points per game, goal difference, interval and tests.

    One row per group of ``keys`` and, with ``total``, one grand-total row
    with null keys. ``t_stat``, ``p_two``, ``p_one`` and ``cohens_d`` test
    mean delta against 0 (normal tails) and are null for n < 3.
    """
    m = with_points(matches)
    grouped = m.rollup(*keys) if total else m.groupBy(*keys)
    out = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("home_pts").alias("home_ppg"), F.avg("away_pts").alias("away_ppg"),
        F.avg("delta").alias("__mean"), F.stddev_samp("delta").alias("__sd"),
        F.avg("goal_diff").alias("goal_diff_mean"))
    if total:
        out = _keep_detail_and_total(out, keys)
    n, mean, sd = F.col("n"), F.col("__mean"), F.col("__sd")
    lo, hi = mean_ci(mean, sd, n)
    testable = (n >= 3) & (sd > 0)
    t = F.when(testable, mean / (sd / F.sqrt(n.cast("double"))))
    p_two = normal_two_sided_p(t)
    return (out.withColumns({
        "delta_ppg": F.when(n >= 2, mean), "ci_low": lo, "ci_high": hi,
        "t_stat": t, "p_two": p_two,
        "p_one": F.when(mean > 0, p_two / 2).otherwise(1 - p_two / 2),
        "cohens_d": F.when(testable, mean / sd)})
        .select(*keys, "n", "home_ppg", "away_ppg", "delta_ppg", "goal_diff_mean",
                "ci_low", "ci_high", "t_stat", "p_two", "p_one", "cohens_d"))


def season_trends(matches: DataFrame) -> DataFrame:
    """Per season over all leagues: points, goals and delta with its interval."""
    m = with_points(matches)
    out = m.groupBy("season_start").agg(
        F.count(F.lit(1)).alias("n"), F.avg("home_pts").alias("home_ppg"), F.avg("away_pts").alias("away_ppg"),
        F.avg("home_goals").alias("home_goals_mean"), F.avg("away_goals").alias("away_goals_mean"),
        F.avg("delta").alias("__mean"), F.stddev_samp("delta").alias("__sd"))
    lo, hi = mean_ci(F.col("__mean"), F.col("__sd"), F.col("n"))
    return out.select("season_start", "n", "home_ppg", "away_ppg", "home_goals_mean", "away_goals_mean",
                      F.when(F.col("n") >= 2, F.col("__mean")).alias("delta_ppg"),
                      lo.alias("ci_low"), hi.alias("ci_high"))


def dataset_summary(matches: DataFrame) -> DataFrame:
    """One-row overview: size, date range, leagues, seasons, teams and PPG.

    One aggregation over the match rows exploded to one row per side; every
    match appears exactly twice, so means are unchanged and counts halve.
    """
    m = with_points(matches).select("match_date", "league", "season_start", "home_pts", "away_pts",
                                    F.explode(F.array("home_team", "away_team")).alias("team"))
    out = m.agg(
        (F.count(F.lit(1)) / 2).cast("bigint").alias("matches"), F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"), F.count_distinct("league").alias("leagues"),
        F.count_distinct("season_start").alias("seasons"), F.count_distinct("team").alias("teams"),
        F.avg("home_pts").alias("home_ppg"), F.avg("away_pts").alias("away_ppg"))
    return out.withColumn("ppg_gap", F.col("home_ppg") - F.col("away_ppg"))
