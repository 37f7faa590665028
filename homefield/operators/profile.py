"""Team-season home-bias profiles and factor relationships."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefield.functions.stats import mean_ci
from homefield.operators import form, odds, standings
from homefield.operators.binning import fixed_bin, with_quantile_bins, with_quantile_bins_of_few
from homefield.operators.elo import elo_ratings
from homefield.operators.points import with_points
from homefield.session import materialize
from homefield.sources.match_files import MATCH_KEY, by_season

SEASON = ["league", "season_start"]


def team_season_profile(matches: DataFrame) -> DataFrame:
    """Home and away PPG, home-bias measures, final rank and relative rank per team season."""
    hap = standings.home_away_ppg(matches).select(*SEASON, "team", F.col("home_ppg").alias("h"),
                                                  F.col("away_ppg").alias("a"))
    st = standings.season_standings(matches).select(*SEASON, "team", "position").withColumn(
        "teams", F.count(F.lit(1)).over(Window.partitionBy(*SEASON)))
    j = hap.join(st, SEASON + ["team"]).filter(F.col("h").isNotNull() & F.col("a").isNotNull())
    s = F.col("h") + F.col("a")
    j = j.select(*SEASON, "team", F.col("h").alias("home_ppg"), F.col("a").alias("away_ppg"),
                 (F.col("h") - F.col("a")).alias("diff"), F.when(s != 0, F.col("h") / s).alias("share"),
                 F.when(s != 0, (F.col("h") - F.col("a")) / s).alias("rel"), "position", "teams",
                 ((F.col("position") - 1) / F.greatest(F.col("teams") - 1, F.lit(1))).alias("rank_pct"))
    b = with_quantile_bins(j, "rank_pct", 10, prefix="rank_decile")
    return b.withColumn("rank_decile", F.col("rank_decile").cast("int")).drop("rank_decile_lo", "rank_decile_hi")


def home_bias_by_rank(profile: DataFrame, z: float = 1.96) -> DataFrame:
    edges = [i / 10 for i in range(11)]
    t = profile.withColumn("bin", fixed_bin(F.col("rank_pct"), edges)).filter(F.col("bin").isNotNull())
    out = t.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("rank_pct").alias("mean_rank_pct"),
                               F.avg("diff").alias("mean_diff"), F.stddev_samp("diff").alias("__s"),
                               F.avg("share").alias("mean_share"))
    lo, hi = mean_ci(F.col("mean_diff"), F.col("__s"), F.col("n"), z)
    return out.select(F.col("bin").cast("int").alias("bin"), "n", "mean_rank_pct", "mean_diff", lo.alias("ci_low"),
                      hi.alias("ci_high"), "mean_share")


def rank_decile_profile(profile: DataFrame) -> DataFrame:
    keyed = profile.select("rank_decile", "home_ppg", "away_ppg", "diff",
                           F.explode(F.array(F.col("league"), F.lit(None).cast("string"))).alias("league"))
    return keyed.groupBy("rank_decile", "league").agg(
        F.count(F.lit(1)).alias("n"), F.avg("home_ppg").alias("mean_home_ppg"),
        F.avg("away_ppg").alias("mean_away_ppg"), F.avg("diff").alias("mean_diff"))


def _mid_ranks(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Average-tie rank of ``value`` within ``group`` from counts per distinct value."""
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn(out, F.coalesce(F.sum("__c").over(w), F.lit(0)) + (F.col("__c") + 1) / 2.0).drop("__c")
    return df.join(ranks, [group, value])


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation; null when either side has no spread."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def rank_correlation(profile: DataFrame, min_rows: int = 20) -> DataFrame:
    """Spearman correlation of final position and H - A, overall and per league."""
    base = profile.select("position", "diff", F.explode(F.array(F.col("league"), F.lit("\u0000all"))).alias("__g"))
    r = _mid_ranks(_mid_ranks(base, "__g", "position", "__rp"), "__g", "diff", "__rd")
    out = r.groupBy("__g").agg(F.count(F.lit(1)).alias("n"), pearson(F.col("__rp"), F.col("__rd")).alias("rho"))
    out = out.withColumn("league", F.when(F.col("__g") != "\u0000all", F.col("__g")))
    return out.filter(F.col("league").isNull() | (F.col("n") >= min_rows)).select("league", "n", "rho")


def factor_table(matches: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """Pre-match factors of every match: delta, x_delta, form, Elo, rest and PPG gap.

    ``ratings`` is the output of ``elo.elo_ratings`` (computed when absent).
    """
    base = with_points(odds.with_implied(matches)).select(*MATCH_KEY, "delta", "x_delta", "p_home", "p_draw",
                                                          "home_win")
    sf = form.side_form(matches).select(*MATCH_KEY, "form_diff")
    el = (elo_ratings(matches) if ratings is None else ratings).select(*MATCH_KEY, "elo_diff")
    rd = form.rest_days(matches).select(*MATCH_KEY, "rest_diff")
    pp = form.prematch_ppg(matches).select(*MATCH_KEY, "ppg_gap")
    out = by_season(base)
    for part in (sf, el, rd, pp):
        out = out.join(by_season(part), MATCH_KEY)
    return out


FACTORS = ["delta", "elo_diff", "form_diff", "ppg_gap", "rest_diff", "x_delta"]


def correlation_matrix(factors: DataFrame, variables: list[str] = FACTORS) -> DataFrame:
    """Pearson correlation of every variable pair on rows complete in all of them."""
    variables = sorted(variables)
    sample = factors.select(*[F.col(v).cast("double").alias(v) for v in variables]).dropna()
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1:]]
    agg = sample.agg(F.count(F.lit(1)).alias("n"),
                     *[pearson(F.col(a), F.col(b)).alias(f"{a}|{b}") for a, b in pairs])
    return agg.select("n", F.inline(F.array(*[
        F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(f"`{a}|{b}`").alias("r")) for a, b in pairs]))
    ).select("var_a", "var_b", "n", "r")


def favourite_by_rank_group(matches: DataFrame) -> DataFrame:
    """Within five strength groups, delta per decile of market favouritism."""
    dec = form.strength_decile(matches)
    fav = odds.favourite_strength(matches).select(*MATCH_KEY, "fav")
    d = with_points(matches).select(*MATCH_KEY, "delta")
    t = by_season(d).join(dec, MATCH_KEY).join(by_season(fav), MATCH_KEY).filter(F.col("fav").isNotNull())
    t = materialize(t.select("decile", "fav", "delta"), "favourites", joined_in_place=True)  # read for both kinds of bins and the means
    t = with_quantile_bins(t, "decile", 5, prefix="group")
    t = with_quantile_bins_of_few(t, "fav", 10, "group", prefix="fav_bin")
    t = t.filter(F.col("group").isNotNull() & F.col("fav_bin").isNotNull())
    out = t.groupBy("group", "fav_bin").agg(F.count(F.lit(1)).alias("n"), F.avg("fav").alias("mean_fav"),
                                            F.avg("delta").alias("mean_delta"), F.stddev_samp("delta").alias("__s"))
    lo, hi = mean_ci(F.col("mean_delta"), F.col("__s"), F.col("n"))
    return out.select(F.col("group").cast("int").alias("group"), F.col("fav_bin").cast("int").alias("fav_bin"), "n",
                      "mean_fav", F.when(F.col("n") >= 2, F.col("mean_delta")).alias("mean_delta"),
                      lo.alias("ci_low"), hi.alias("ci_high"))


def strength_draw_grid(matches: DataFrame, q: int = 8) -> DataFrame:
    """Mean delta on a q x q quantile grid of pre-match PPG gap and market draw probability."""
    gap = form.prematch_ppg(matches).select(*MATCH_KEY, F.col("ppg_gap").alias("gap"))
    p = with_points(odds.with_implied(matches)).select(*MATCH_KEY, "delta", "p_draw")
    t = by_season(p).join(gap, MATCH_KEY).filter(F.col("gap").isNotNull() & F.col("p_draw").isNotNull())
    t = materialize(t.select("gap", "p_draw", "delta"), "strength_gaps", joined_in_place=True)  # read for both kinds of bins and the means
    t = with_quantile_bins(with_quantile_bins(t, "gap", q, prefix="gap_bin"), "p_draw", q, prefix="draw_bin")
    t = t.filter(F.col("gap_bin").isNotNull() & F.col("draw_bin").isNotNull())
    return t.groupBy(F.col("gap_bin").cast("int").alias("gap_bin"), F.col("draw_bin").cast("int").alias("draw_bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("delta").alias("mean_delta"))


def residual_response(matches: DataFrame, q: int = 10) -> DataFrame:
    """Delta net of the market's home probability, averaged by quantile bin of side-form difference."""
    p = with_points(odds.with_implied(matches)).select(*MATCH_KEY, "delta", "p_home").filter(
        F.col("p_home").isNotNull())
    coef = p.agg(F.regr_intercept("delta", "p_home").alias("a"), F.regr_slope("delta", "p_home").alias("b")).first()
    a, b = float(coef["a"]), float(coef["b"])
    r = p.withColumn("resid", F.col("delta") - F.lit(a) - F.lit(b) * F.col("p_home"))
    f = form.side_form(matches).select(*MATCH_KEY, "form_diff")
    t = by_season(r).join(by_season(f), MATCH_KEY).filter(F.col("form_diff").isNotNull())
    t = materialize(t.select("form_diff", "resid"), "residuals", joined_in_place=True)
    t = with_quantile_bins(t, "form_diff", q).filter(F.col("bin").isNotNull())
    return t.groupBy(F.col("bin").cast("int").alias("bin")).agg(
        F.first("bin_lo").alias("lo"), F.first("bin_hi").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.avg("form_diff").alias("mean_form"), F.avg("resid").alias("mean_resid"))
