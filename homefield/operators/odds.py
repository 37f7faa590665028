"""Market analyses: implied probabilities, margins, calibration and xG points.

Prices are those of the line each match kept (the ``line`` struct of the
match table). Per-match results are projections; summaries are single
grouped aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homefield.functions import odds as O
from homefield.functions.stats import Z95, clip, mean_ci
from homefield.operators.binning import with_quantile_bins
from homefield.operators.points import with_points
from homefield.sources.match_files import MATCH_KEY


def _price(prefix: str, side: str):
    return F.col("line")[f"{prefix}{side}"]


def market_triple(matches: DataFrame) -> str:
    """The preferred price triple present in the match lines' schema."""
    line_fields = matches.schema["line"].dataType.fieldNames()
    prefix = O.choose_triple(line_fields)
    if prefix is None:
        raise ValueError("no complete price triple in the match lines")
    return prefix


def with_implied(matches: DataFrame, prefix: str | None = None) -> DataFrame:
    """Add ``p_home``, ``p_draw``, ``p_away``, ``xp_home``, ``xp_away`` and ``x_delta``."""
    prefix = prefix or market_triple(matches)
    ph, pd_, pa = O.implied(_price(prefix, "h"), _price(prefix, "d"), _price(prefix, "a"))
    out = matches.withColumns({"p_home": ph, "p_draw": pd_, "p_away": pa})
    return out.withColumns({
        "xp_home": 3 * F.col("p_home") + F.col("p_draw"),
        "xp_away": 3 * F.col("p_away") + F.col("p_draw"),
    }).withColumn("x_delta", F.col("xp_home") - F.col("xp_away"))


def implied_probabilities(matches: DataFrame) -> DataFrame:
    return with_implied(matches).select(*MATCH_KEY, "p_home", "p_draw", "p_away", "xp_home", "xp_away", "x_delta")


def consensus_odds(matches: DataFrame) -> DataFrame:
    """Mean of the positive opening prices per outcome over all books, then probabilities."""
    cons = {side: O.mean_positive([_price(b, s) for b in O.OPENING_BOOKS])
            for side, s in (("cons_home", "h"), ("cons_draw", "d"), ("cons_away", "a"))}
    out = matches.withColumns(cons)
    ph, pd_, pa = O.implied(F.col("cons_home"), F.col("cons_draw"), F.col("cons_away"))
    return out.select(*MATCH_KEY, "cons_home", "cons_draw", "cons_away",
                      ph.alias("p_home"), pd_.alias("p_draw"), pa.alias("p_away"))


def bookmaker_margin(matches: DataFrame, prefix: str | None = None) -> DataFrame:
    prefix = prefix or market_triple(matches)
    h, d, a = _price(prefix, "h"), _price(prefix, "d"), _price(prefix, "a")
    _, pd_, _ = O.implied(h, d, a)
    return matches.select(*MATCH_KEY, O.overround(h, d, a).alias("margin"), pd_.alias("p_draw_market"))


def odds_movement(matches: DataFrame, opening: str = "ps", closing: str = "psc") -> DataFrame:
    """Closing minus opening home-win probability of one bookmaker."""
    po, _, _ = O.implied(_price(opening, "h"), _price(opening, "d"), _price(opening, "a"))
    pc, _, _ = O.implied(_price(closing, "h"), _price(closing, "d"), _price(closing, "a"))
    return matches.select(*MATCH_KEY, po.alias("p_home_open"), pc.alias("p_home_close"),
                          (pc - po).alias("p_move"))


def favourite_strength(matches: DataFrame) -> DataFrame:
    """``fav = p_home - p_away`` and the log ratio of clipped probabilities."""
    m = with_implied(matches)
    lo, hi = 1e-6, 1 - 1e-6
    return m.select(*MATCH_KEY, (F.col("p_home") - F.col("p_away")).alias("fav"),
                    F.log(clip(F.col("p_home"), lo, hi) / clip(F.col("p_away"), lo, hi)).alias("logit_home"))


def expected_vs_actual(matches: DataFrame) -> DataFrame:
    """Market-expected against achieved delta per league."""
    m = with_points(with_implied(matches))
    priced = F.col("x_delta").isNotNull()
    return m.groupBy("league").agg(
        F.count(F.when(priced, 1)).alias("n"), F.avg("x_delta").alias("mean_x_delta"),
        F.avg(F.when(priced, F.col("delta"))).alias("mean_delta"),
        F.count(F.lit(1)).alias("n_all"), F.avg("delta").alias("mean_delta_all"),
    ).withColumn("gap", F.col("mean_delta") - F.col("mean_x_delta")).select(
        "league", "n", "mean_x_delta", "mean_delta", "gap", "n_all", "mean_delta_all")


def odds_calibration(matches: DataFrame, q: int = 10) -> DataFrame:
    """Per quantile bin of ``p_home``: mean prediction against observed home-win rate."""
    m = with_points(with_implied(matches)).filter(F.col("p_home").isNotNull())
    b = with_quantile_bins(m, "p_home", q)
    return b.filter(F.col("bin").isNotNull()).groupBy("bin").agg(
        F.first("bin_lo").alias("lo"), F.first("bin_hi").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.avg("p_home").alias("mean_p"), F.avg(F.col("home_win").cast("double")).alias("win_rate")
    ).select(F.col("bin").cast("int").alias("bin"), "lo", "hi", "n", "mean_p", "win_rate")


def odds_binned_response(matches: DataFrame, q: int = 10) -> DataFrame:
    """Mean delta per quantile bin of ``x_delta``, with a normal interval."""
    m = with_points(with_implied(matches)).filter(F.col("x_delta").isNotNull())
    b = with_quantile_bins(m, "x_delta", q)
    out = b.filter(F.col("bin").isNotNull()).groupBy("bin").agg(
        F.first("bin_lo").alias("lo"), F.first("bin_hi").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.avg("x_delta").alias("mean_x"), F.avg("delta").alias("mean_delta"), F.stddev_samp("delta").alias("sd"))
    lo, hi = mean_ci(F.col("mean_delta"), F.col("sd"), F.col("n"))
    return out.select(F.col("bin").cast("int").alias("bin"), "lo", "hi", "n", "mean_x", "mean_delta",
                      lo.alias("ci_low"), hi.alias("ci_high"))


def binary_metrics(matches: DataFrame, buckets: int = 1024) -> DataFrame:
    """Brier score, clipped log loss and tie-aware rank AUC of ``p_home`` for home wins."""
    m = with_points(with_implied(matches)).filter(F.col("p_home").isNotNull()).select(
        F.col("p_home").alias("p"), F.col("home_win").cast("int").alias("y"))
    return score_metrics(m, [], buckets)


def score_metrics(scored: DataFrame, keys: list[str], buckets: int = 1024) -> DataFrame:
    """Per group of ``keys``: n, Brier score, clipped log loss and rank AUC of ``p`` for a 0/1 ``y``.

    AUC uses mean ranks of tied scores. Ranks come from counts per distinct
    score: a cumulative count within fixed-width score buckets (a window
    partitioned by group and bucket) plus the count of all lower buckets (a
    ``buckets``-row table per group), so no single task sees every score.
    """
    per_score = scored.groupBy(*keys, "p").agg(F.count(F.lit(1)).alias("c"), F.sum("y").alias("pos")).withColumn(
        "bucket", F.least(F.floor(F.col("p") * buckets), F.lit(buckets - 1)).cast("int"))
    bucket_tot = per_score.groupBy(*keys, "bucket").agg(F.sum("c").alias("bc"))
    below = bucket_tot.withColumn("before", F.coalesce(F.sum("bc").over(
        Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select(
        *keys, "bucket", "before")
    w = Window.partitionBy(*keys, "bucket").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.join(below, keys + ["bucket"]).withColumn(
        "lower", F.col("before") + F.coalesce(F.sum("c").over(w), F.lit(0)))
    p, c, pos = F.col("p"), F.col("c"), F.col("pos")
    q = clip(p, 1e-12, 1 - 1e-12)
    grouped = ranked.groupBy(*keys) if keys else ranked
    sums = grouped.agg(
        F.sum("c").alias("n"), F.sum("pos").alias("n1"),
        F.sum(pos * (p - 1) ** 2 + (c - pos) * p ** 2).alias("__se"),
        F.sum(pos * F.log(q) + (c - pos) * F.log(1 - q)).alias("__ll"),
        # mean rank of a tied block of scores: lower + (c + 1) / 2
        F.sum(pos * (F.col("lower") + (c + 1) / 2.0)).alias("__r1"))
    n1, n0 = F.col("n1"), F.col("n") - F.col("n1")
    auc = F.when((n1 > 0) & (n0 > 0), (F.col("__r1") - n1 * (n1 + 1) / 2.0) / (n1 * n0))
    return sums.select(*keys, "n", (F.col("__se") / F.col("n")).alias("brier"),
                       (-F.col("__ll") / F.col("n")).alias("log_loss"), auc.alias("auc"))


def poisson_outcomes(xg: DataFrame, max_goals: int = 10) -> DataFrame:
    """Win, draw and loss mass of two independent Poisson scores 0..``max_goals``.

    Pure higher-order array expressions: no explode, no UDF.
    """
    g = max_goals
    pmf = "transform(sequence(0, {g}), i -> exp(-{x}) * pow({x}, i) / factorial(i))"
    ph = pmf.format(g=g, x="xg_home")
    pa = pmf.format(g=g, x="xg_away")
    out = xg.withColumns({"__ph": F.expr(ph), "__pa": F.expr(pa)})
    draw = F.expr(f"aggregate(sequence(0, {g}), 0D, (acc, i) -> acc + __ph[i] * __pa[i])")
    home = F.expr(f"aggregate(sequence(0, {g}), 0D, (acc, i) -> acc + __ph[i] * "
                  f"aggregate(sequence(0, {g}), 0D, (s, j) -> s + IF(j < i, __pa[j], 0D)))")
    away = F.expr(f"aggregate(sequence(0, {g}), 0D, (acc, j) -> acc + __pa[j] * "
                  f"aggregate(sequence(0, {g}), 0D, (s, i) -> s + IF(i < j, __ph[i], 0D)))")
    out = out.withColumns({"p_home_win": home, "p_draw": draw, "p_away_win": away}).drop("__ph", "__pa")
    return out.withColumns({
        "xpts_home": 3 * F.col("p_home_win") + F.col("p_draw"),
        "xpts_away": 3 * F.col("p_away_win") + F.col("p_draw"),
    }).withColumn("xpts_diff", F.col("xpts_home") - F.col("xpts_away"))


XPTS_COLUMNS = ["xg_home", "xg_away", "p_home_win", "p_draw", "p_away_win", "xpts_home", "xpts_away", "xpts_diff"]


def with_xpts(matches: DataFrame, xg: DataFrame) -> DataFrame:
    """Matches that have an xG row, with Poisson outcome probabilities and expected points."""
    j = matches.join(xg.select("match_date", "home_team", "away_team", "xg_home", "xg_away"),
                     ["match_date", "home_team", "away_team"])
    return poisson_outcomes(j)


def poisson_expected_points(matches: DataFrame, xg: DataFrame) -> DataFrame:
    return with_xpts(matches, xg).select(*MATCH_KEY, *XPTS_COLUMNS)


def xpts_by_league(matches: DataFrame, xg: DataFrame) -> DataFrame:
    """Mean xG expected-points difference per league, the actual delta and the coverage."""
    x = with_points(with_xpts(matches, xg))
    per = x.groupBy("league").agg(F.count(F.lit(1)).alias("n"), F.avg("xpts_diff").alias("mean_xpts_diff"),
                                  F.avg("delta").alias("mean_delta"))
    total = matches.groupBy("league").agg(F.count(F.lit(1)).alias("__all"))
    return per.join(total, "league").select("league", "n", "mean_xpts_diff", "mean_delta",
                                            (F.col("n") / F.col("__all")).alias("coverage"))
