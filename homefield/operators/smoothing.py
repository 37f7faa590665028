"""Robust LOWESS curves and cohort comparisons of away points.

LOWESS is fitted to aggregated points, not raw rows: matches are first
reduced to one point per (curve, group, x) with its count and mean
response (a map-side combined aggregation), then each group's points are
smoothed inside ``applyInPandas``. A group holds at most one point per
distinct x (a matchday, or an occupancy bin of width ``bin_width``), so no
task ever sees a number of rows that grows with the data. Each point's
weight in the local fits is its match count, so the curve is the count-weighted
smooth of the mean response.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homefield.functions.stats import normal_two_sided_p
from homefield.operators.points import with_points
from homefield.sources.match_files import MATCH_KEY, by_season

CURVE_SCHEMA = "curve STRING, grp STRING, x DOUBLE, n BIGINT, mean_delta DOUBLE, smooth DOUBLE"


def weighted_lowess(x: np.ndarray, y: np.ndarray, w: np.ndarray, frac: float = 2.0 / 3.0,
                    iterations: int = 3) -> np.ndarray:
    """Robust locally linear smooth of ``y`` on ``x`` with prior weights ``w``.

    The neighbourhood of each point holds the nearest points whose weights
    sum to ``frac`` of the total; tricube distance weights, then bisquare
    robustness weights from the residuals (``iterations`` passes).
    """
    order = np.argsort(x, kind="stable")
    x, y, w = x[order], y[order], w[order]
    n = len(x)
    fitted = np.empty(n)
    robust = np.ones(n)
    need = frac * w.sum()
    for _ in range(iterations + 1):
        for i in range(n):
            d = np.abs(x - x[i])
            idx = np.argsort(d, kind="stable")
            reach = np.searchsorted(np.cumsum(w[idx]), need)
            h = d[idx[min(reach, n - 1)]]
            if h <= 0:
                h = d.max() if d.max() > 0 else 1.0
            u = np.clip(d / (h * 1.000001), 0.0, 1.0)
            k = w * robust * (1 - u ** 3) ** 3
            sw = k.sum()
            if sw <= 0:
                fitted[i] = y[i]
                continue
            mx, my = (k * x).sum() / sw, (k * y).sum() / sw
            vx = (k * (x - mx) ** 2).sum()
            slope = (k * (x - mx) * (y - my)).sum() / vx if vx > 1e-12 else 0.0
            fitted[i] = my + slope * (x[i] - mx)
        res = y - fitted
        s = np.median(np.abs(res))
        if s <= 1e-12:
            break
        robust = np.clip(1 - (res / (6 * s)) ** 2, 0.0, 1.0) ** 2
    out = np.empty(n)
    out[order] = fitted
    return out


def _smooth_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("x")
    pdf["smooth"] = weighted_lowess(pdf["x"].to_numpy(float), pdf["mean_delta"].to_numpy(float),
                                    pdf["n"].to_numpy(float))
    return pdf[["curve", "grp", "x", "n", "mean_delta", "smooth"]]


def lowess_curves(points: DataFrame) -> DataFrame:
    """Smooth ``(curve, grp, x, delta)`` rows: one aggregated point per x, then LOWESS per group."""
    agg = points.groupBy("curve", "grp", "x").agg(F.count(F.lit(1)).alias("n"), F.avg("delta").alias("mean_delta"))
    return agg.groupBy("curve", "grp").applyInPandas(_smooth_group, CURVE_SCHEMA)


def moving_average(points: DataFrame, keys: list[str], x: str, y: str, frac: float = 0.25) -> DataFrame:
    """Add ``smooth``: the centred moving average of ``y`` over the points of each group ordered by ``x``.

    The window has ``k = max(3, floor(n * frac))`` points, ``k div 2`` of them
    before the point, and is cut off at the ends of the curve. Points with a
    null ``x`` or ``y`` are left out. The width differs by group, which a
    window frame can't express, so it comes from running sums at both ends.
    A group is one curve with at most one point per ``x``.
    """
    curve = Window.partitionBy(*keys)
    ordered = curve.orderBy(x)
    p = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumns({
        "__at": F.row_number().over(ordered), "__n": F.count(F.lit(1)).over(curve),
        "__sum": F.sum(y).over(ordered.rowsBetween(Window.unboundedPreceding, 0))})
    k = F.greatest(F.lit(3), F.floor(F.col("__n") * frac)).cast("int")
    p = p.withColumns({"__lo": F.greatest(F.col("__at") - F.floor(k / 2) - 1, F.lit(0)),
                       "__hi": F.least(F.col("__at") + F.floor((k - 1) / 2), F.col("__n"))})
    sums = p.select(*keys, F.col("__at").alias("__end"), F.col("__sum").alias("__s"))
    lower = sums.withColumnsRenamed({"__end": "__lo", "__s": "__below"})
    upper = sums.withColumnsRenamed({"__end": "__hi", "__s": "__upto"})
    out = p.join(upper, [*keys, "__hi"]).join(lower, [*keys, "__lo"], "left")
    mean = (F.col("__upto") - F.coalesce("__below", F.lit(0.0))) / (F.col("__hi") - F.col("__lo"))
    return out.select(*points.columns, mean.alias("smooth"))


def curve_points(matches: DataFrame, matchdays: DataFrame, occupancy: DataFrame,
                 bin_width: float = 0.01) -> DataFrame:
    """Points difference against matchday per league and against binned occupancy (all leagues)."""
    m = with_points(matches).select(*MATCH_KEY, (F.col("home_pts") - F.col("away_pts")).alias("delta"))
    by_day = by_season(m).join(by_season(matchdays.select(*MATCH_KEY, "matchday")), MATCH_KEY).select(
        F.lit("matchday").alias("curve"), F.col("league").alias("grp"), F.col("matchday").cast("double").alias("x"),
        "delta")
    occ = occupancy.filter(F.col("occupancy").isNotNull())
    by_occ = by_season(m).join(by_season(occ.select(*MATCH_KEY, "occupancy")), MATCH_KEY).select(
        F.lit("occupancy").alias("curve"), F.lit("all").alias("grp"),
        (F.round(F.col("occupancy") / bin_width) * bin_width).alias("x"), "delta")
    return by_day.unionByName(by_occ)


# ------------------------------------------------------------------ cohorts
def metro_cohort(metros: DataFrame, least_clubs: int = 5) -> DataFrame:
    """Teams of the metropolitan areas that have at least ``least_clubs`` of them."""
    large = metros.groupBy("metro").agg(F.count(F.lit(1)).alias("clubs")).filter(F.col("clubs") >= least_clubs)
    return metros.join(large, "metro", "left_semi").select("team")


def cohort_vs_league(matches: DataFrame, cohort: DataFrame) -> DataFrame:
    """Away points of a cohort of teams against the rest of each league.

    Per league and group (``cohort`` or ``rest``): away matches, the
    match-weighted mean of away points and the mean over home opponents of
    the per-opponent means; then a Welch statistic of cohort minus rest on
    match-level away points with its normal two-sided p-value.
    """
    away = with_points(matches).select("league", F.col("home_team").alias("opponent"),
                                       F.col("away_team").alias("team"), F.col("away_pts").cast("double").alias("pts"))
    tagged = away.join(cohort.select("team").withColumn("__in", F.lit(True)), "team", "left").withColumn(
        "grp", F.when(F.col("__in"), "cohort").otherwise("rest"))
    per_opp = tagged.groupBy("league", "grp", "opponent").agg(F.avg("pts").alias("__m")).groupBy("league", "grp").agg(
        F.avg("__m").alias("opponent_mean"), F.count(F.lit(1)).alias("opponents"))
    per_grp = tagged.groupBy("league", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.avg("pts").alias("match_mean"), F.var_samp("pts").alias("__v"))
    g = per_grp.join(per_opp, ["league", "grp"])
    c = g.filter(F.col("grp") == "cohort").select("league", *[F.col(x).alias(f"c_{x}") for x in ["n", "match_mean", "__v"]])
    r = g.filter(F.col("grp") == "rest").select("league", *[F.col(x).alias(f"r_{x}") for x in ["n", "match_mean", "__v"]])
    se = F.sqrt(F.col("c___v") / F.col("c_n") + F.col("r___v") / F.col("r_n"))
    t = c.join(r, "league").select("league", F.when(se > 0, (F.col("c_match_mean") - F.col("r_match_mean")) / se)
                                   .alias("welch_t"))
    t = t.withColumn("p", normal_two_sided_p(F.col("welch_t")))
    return g.drop("__v").join(t, "league", "left").select(
        "league", "grp", "n", "match_mean", "opponents", "opponent_mean", "welch_t", "p")
