"""Enrichment with side feeds: ratings, travel, crowds and stadium occupancy.

Dimension feeds (ratings, stadiums) are one row per team and are joined
map-side after a size check. Attendance is a fact feed and joins the match
table on the match key. Per-venue statistics partition by venue, a group
bounded by one ground's fixture list.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefield.functions.stats import Z95, clip
from homefield.operators.binning import fixed_bin, with_quantile_bins
from homefield.operators.points import with_points
from homefield.session import sized_broadcast
from homefield.sources.match_files import MATCH_KEY, by_season, file_name

EARTH_RADIUS_KM = 6371.0


def attach_ratings(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """SPI of both teams and their difference (null where a team has no rating)."""
    r = sized_broadcast(ratings.select("team", "spi"))
    out = (matches.select(*MATCH_KEY)
           .join(r.select(F.col("team").alias("home_team"), F.col("spi").alias("spi_home")), "home_team", "left")
           .join(r.select(F.col("team").alias("away_team"), F.col("spi").alias("spi_away")), "away_team", "left"))
    return out.select(*MATCH_KEY, "spi_home", "spi_away", (F.col("spi_home") - F.col("spi_away")).alias("spi_diff"))


def rating_coverage(rated: DataFrame) -> DataFrame:
    """Share of matches with both ratings, per league and overall (league null)."""
    both = (F.col("spi_home").isNotNull() & F.col("spi_away").isNotNull()).cast("double")
    return rated.rollup("league").agg(F.count(F.lit(1)).alias("matches"), F.avg(both).alias("share_rated"))


def haversine_km(lat1, lon1, lat2, lon2):
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.sin(dlat / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlon / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(h))


def travel_distance(matches: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Great-circle km from the away team's ground to the home ground (both must be known)."""
    s = sized_broadcast(stadiums.select("team", "lat", "lon"))
    j = (matches.join(s.select(F.col("team").alias("home_team"), F.col("lat").alias("__hlat"),
                               F.col("lon").alias("__hlon")), "home_team")
         .join(s.select(F.col("team").alias("away_team"), F.col("lat").alias("__alat"),
                        F.col("lon").alias("__alon")), "away_team"))
    return j.withColumn("distance_km", haversine_km(F.col("__alat"), F.col("__alon"), F.col("__hlat"), F.col("__hlon"))
                        ).drop("__hlat", "__hlon", "__alat", "__alon")


TRAVEL_EDGES = [0.0, 200.0, 500.0, 1000.0, 2000.0]


def travel_effect(matches: DataFrame, stadiums: DataFrame, edges: list[float] = TRAVEL_EDGES) -> DataFrame:
    """Delta and away points by distance class; exactly 0 km and beyond the last edge are left out."""
    t = with_points(travel_distance(matches, stadiums)).withColumn(
        "class", fixed_bin(F.col("distance_km"), edges, include_lowest=False)).filter(F.col("class").isNotNull())
    out = t.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.avg("delta").alias("mean_delta"),
                                 F.stddev_samp("delta").alias("sd"), F.avg("away_pts").alias("mean_away_pts"))
    lo = F.element_at(F.array(*[F.lit(e) for e in edges]), F.col("class"))
    hi = F.element_at(F.array(*[F.lit(e) for e in edges]), F.col("class") + 1)
    return out.select(F.col("class").cast("int").alias("class"), lo.alias("lo"), hi.alias("hi"), "n", "mean_delta",
                      "sd", (F.col("sd") / F.sqrt("n")).alias("se"), "mean_away_pts")


def team_away_profile(matches: DataFrame, stadiums: DataFrame) -> DataFrame:
    t = with_points(travel_distance(matches, stadiums))
    return t.groupBy(F.col("away_team").alias("team")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("distance_km").alias("mean_km"), F.avg("away_pts").alias("away_ppg"))


def stadium_occupancy(matches: DataFrame, attendance: DataFrame, stadiums: DataFrame,
                      quantile: float = 0.98, tolerance: float = 0.10, cap: float = 1.05) -> DataFrame:
    """Crowd, venue, capacity and occupancy for every match with attendance data.

    Capacity is the venue's listed capacity, else the home team's, else the
    venue's rounded ``quantile`` crowd; when venue and team capacities both
    exist and differ by more than ``tolerance`` of the larger, the larger
    wins. Occupancy is clipped to [0, ``cap``].
    """
    att = attendance.select("match_date", "home_team", "away_team", "attendance", "venue")
    j = matches.join(att, ["match_date", "home_team", "away_team"])
    venue_cap = stadiums.filter(F.col("capacity") > 0).groupBy("venue").agg(F.max("capacity").alias("__vcap"))
    team_cap = stadiums.select(F.col("team").alias("home_team"), F.col("capacity").alias("__tcap"))
    emp = attendance.groupBy("venue").agg(
        F.bround(F.percentile(F.col("attendance"), F.lit(quantile)), 0).alias("__ecap"))
    j = (j.join(sized_broadcast(venue_cap), "venue", "left").join(sized_broadcast(team_cap), "home_team", "left")
         .join(sized_broadcast(emp), "venue", "left"))
    v, t = F.col("__vcap").cast("double"), F.col("__tcap").cast("double")
    both_far = v.isNotNull() & t.isNotNull() & (F.abs(v - t) > tolerance * F.greatest(v, t))
    capacity = F.when(both_far, F.greatest(v, t)).otherwise(F.coalesce(v, t, F.col("__ecap").cast("double")))
    j = j.withColumn("capacity", F.when(capacity > 0, capacity))
    occ = clip(F.col("attendance") / F.col("capacity"), 0.0, cap)
    return j.withColumn("occupancy", occ).drop("__vcap", "__tcap", "__ecap")


OCCUPANCY_COLUMNS = MATCH_KEY + ["attendance", "venue", "capacity", "occupancy"]


def attendance_coverage(matches: DataFrame, crowd: DataFrame) -> DataFrame:
    """Share of matches with attendance data per league."""
    have = by_season(crowd.select(*MATCH_KEY, F.lit(1).alias("__a")))
    j = by_season(matches.select(*MATCH_KEY)).join(have, MATCH_KEY, "left")
    return j.groupBy("league").agg(F.count(F.lit(1)).alias("matches"),
                                   F.avg(F.col("__a").isNotNull().cast("double")).alias("share_with_attendance"))


def venue_crowd_percentile(crowd: DataFrame, min_n: int = 8) -> DataFrame:
    """Mid-rank percentile of each crowd among its venue's crowds."""
    w = Window.partitionBy("venue")
    ranked = crowd.withColumns({
        "__n": F.count(F.lit(1)).over(w),
        "__r": F.rank().over(w.orderBy("attendance")),
        "__t": F.count(F.lit(1)).over(Window.partitionBy("venue", "attendance")),
    })
    pct = F.when(F.col("__n") >= min_n, (F.col("__r") + (F.col("__t") - 1) / 2.0) / F.col("__n"))
    return ranked.select(*MATCH_KEY, "venue", "attendance", pct.alias("pct"))


def venue_crowd_index(crowd: DataFrame) -> DataFrame:
    """(attendance - venue median) / venue interquartile range."""
    q = crowd.groupBy("venue").agg(F.percentile(F.col("attendance"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("__q"))
    j = crowd.join(sized_broadcast(q), "venue", "left")
    iqr = F.col("__q")[2] - F.col("__q")[0]
    return j.select(*MATCH_KEY, "venue", "attendance",
                    F.when(iqr != 0, (F.col("attendance") - F.col("__q")[1]) / iqr).alias("index"))


def venue_crowd_contrast(crowd: DataFrame, low: float = 0.25, high: float = 0.75, min_n: int = 5) -> DataFrame:
    t = with_points(crowd).filter(F.col("occupancy").isNotNull())
    lo_c, hi_c = F.col("occupancy") <= low, F.col("occupancy") > high
    out = t.groupBy("venue").agg(
        F.count_if(lo_c).alias("n_low"), F.count_if(hi_c).alias("n_high"),
        F.avg(F.when(lo_c, F.col("delta"))).alias("mean_low"), F.avg(F.when(hi_c, F.col("delta"))).alias("mean_high"))
    return out.filter((F.col("n_low") >= min_n) & (F.col("n_high") >= min_n)).withColumn(
        "diff", F.col("mean_high") - F.col("mean_low"))


def venue_terciles(crowd: DataFrame, q: int = 3) -> DataFrame:
    t = with_points(crowd).filter(F.col("occupancy").isNotNull())
    b = with_quantile_bins(t, "occupancy", q, keys=["venue"]).filter(F.col("bin").isNotNull())
    return b.groupBy("venue", "bin").agg(F.first("bin_lo").alias("lo"), F.first("bin_hi").alias("hi"),
                                         F.count(F.lit(1)).alias("n"), F.avg("delta").alias("mean_delta")
                                         ).withColumn("bin", F.col("bin").cast("int"))


def team_crowd_contrast(crowd: DataFrame, low: float = 0.25, high: float = 0.75, min_n: int = 5) -> DataFrame:
    t = with_points(crowd).filter(F.col("occupancy").isNotNull())
    rows = t.select("occupancy", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_pts").alias("pts")),
        F.struct(F.col("away_team").alias("team"), F.col("away_pts").alias("pts")))))
    lo_c, hi_c = F.col("occupancy") <= low, F.col("occupancy") > high
    out = rows.groupBy("team").agg(
        F.count_if(lo_c).alias("n_low"), F.count_if(hi_c).alias("n_high"),
        F.avg(F.when(lo_c, F.col("pts"))).alias("ppg_low"), F.avg(F.when(hi_c, F.col("pts"))).alias("ppg_high"))
    return out.filter((F.col("n_low") >= min_n) & (F.col("n_high") >= min_n)).withColumn(
        "gap", F.col("ppg_high") - F.col("ppg_low"))


def win_rate_wilson(crowd: DataFrame, q: int = 12, z: float = Z95) -> DataFrame:
    t = with_points(crowd).filter(F.col("occupancy").isNotNull()).withColumn(
        "occupancy", clip(F.col("occupancy"), 0.0, 1.0))
    b = with_quantile_bins(t, "occupancy", q).filter(F.col("bin").isNotNull())
    out = b.groupBy("bin").agg(F.first("bin_lo").alias("lo"), F.first("bin_hi").alias("hi"),
                               F.count(F.lit(1)).alias("n"), F.count_if("home_win").alias("wins"))
    n, rate = F.col("n"), F.col("wins") / F.col("n")
    centre = rate + z * z / (2 * n)
    half = z * F.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))
    denom = 1 + z * z / n
    return out.select(F.col("bin").cast("int").alias("bin"), "lo", "hi", ((F.col("lo") + F.col("hi")) / 2).alias("mid"),
                      "n", "wins", rate.alias("rate"), ((centre - half) / denom).alias("wilson_low"),
                      ((centre + half) / denom).alias("wilson_high"))


def approx_attendance_quantiles(attendance: DataFrame, probs=(0.1, 0.25, 0.5, 0.75, 0.9),
                                accuracy: int = 1000) -> DataFrame:
    """Approximate per-venue crowd quantiles (rank error at most n / ``accuracy``).

    ``percentile_approx`` keeps a bounded summary per venue instead of every
    value, for histories too large for exact quantiles.
    """
    arr = F.array(*[F.lit(p) for p in probs])
    agg = attendance.groupBy("venue").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("attendance", arr, accuracy).alias("__v"))
    return agg.select("venue", "n", F.posexplode("__v").alias("__i", "value")).select(
        "venue", F.element_at(arr, F.col("__i") + 1).alias("q"), "n", F.col("value").cast("int").alias("value"))


# ------------------------------------------------------------- bootstrap
def replicate_means(df: DataFrame, value: str, key: str, replicates: int, seed: int) -> DataFrame:
    """``key, replicate, mean``: means of ``value`` per group, each over its rows drawn anew.

    In a replicate, a row counts as often as a Poisson number of mean 1 says. Equal rows are counted first, as ``c`` of
    them together count a Poisson number of mean ``c``. Each value's numbers come from its own seed, and tasks add up what
    they hold, so groups of any size and with any number of different values are spread over tasks.
    """
    counts = df.groupBy(F.col(key).alias("key"), F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    kind = df.schema[key].dataType.simpleString()

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[object, np.ndarray] = {}
        for batch in batches:
            for group, v, c in batch.itertuples(index=False):
                own = np.random.default_rng([seed, zlib.crc32(str(group).encode()), zlib.crc32(np.float64(v).tobytes())]).poisson(c, replicates)
                total = sums.setdefault(group, np.zeros((2, replicates)))
                total[0] += own
                total[1] += own * v
        for group, (n, total) in sums.items():
            yield pd.DataFrame({"key": group, "replicate": np.arange(replicates), "n": n, "total": total})

    drawn = counts.mapInPandas(draw, f"key {kind}, replicate int, n double, total double")
    return drawn.groupBy("key", "replicate").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("mean"))


def _interval(value: str, alpha: float) -> list[Column]:
    """Percentile interval over the replicates."""
    return [F.percentile(value, F.lit(q)).alias(name) for name, q in (("ci_low", alpha / 2), ("ci_high", 1 - alpha / 2))]


def bootstrap_mean_ci(df: DataFrame, value: str, key: str, replicates: int = 2000, seed: int = 7,
                      alpha: float = 0.05) -> DataFrame:
    """``key, n, mean, ci_low, ci_high``: percentile bootstrap interval of the mean of ``value`` per group ``key``."""
    rows = df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
    exact = rows.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"))
    return exact.join(replicate_means(rows, value, key, replicates, seed).groupBy("key").agg(*_interval("mean", alpha)), "key")


def bootstrap_attendance_ci(crowd: DataFrame, q: int = 5, replicates: int = 2000) -> DataFrame:
    t = with_points(crowd)
    b = with_quantile_bins(t, "attendance", q).filter(F.col("bin").isNotNull()).withColumn("bin", F.col("bin").cast("int"))
    out = bootstrap_mean_ci(b, "delta", "bin", replicates)
    return out.select(F.col("key").alias("bin"), "n", F.col("mean").alias("mean_delta"), "ci_low", "ci_high")


def bootstrap_occupancy_diff(crowd: DataFrame, empty: float = 0.10, full: float = 0.95,
                             replicates: int = 2000, seed: int = 11, alpha: float = 0.05) -> DataFrame:
    """mean(delta | occupancy >= full) - mean(delta | occupancy <= empty), bootstrapped per group."""
    g = F.when(F.col("occupancy") <= empty, "a").when(F.col("occupancy") >= full, "b")
    rows = with_points(crowd).withColumn("g", g).filter(F.col("g").isNotNull())
    means = replicate_means(rows, "delta", "g", replicates, seed)
    gaps = means.groupBy("replicate").agg((F.max(F.when(F.col("key") == "b", F.col("mean"))) - F.max(F.when(F.col("key") == "a", F.col("mean")))).alias("gap"))
    of_a, of_b = (F.when(F.col("g") == name, F.col("delta")) for name in "ab")
    # both sides are one row, also without any match
    exact = rows.agg(F.count(of_a).alias("n_a"), F.count(of_b).alias("n_b"), (F.avg(of_b) - F.avg(of_a)).alias("diff"))
    return exact.crossJoin(F.broadcast(gaps.agg(*_interval("gap", alpha))))


def merge_result_feeds(matches: DataFrame, attendance_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct union of match-table results and results carried by the attendance feed."""
    from homefield.sources.feeds import resolve_feed_names

    m = with_points(matches).select("match_date", "league", "home_team", "away_team", "delta")
    a = attendance_raw.filter(~file_name(F.col("source_file")).startswith("player_data")).filter(
        F.col("score_x").isNotNull() & F.col("score_y").isNotNull())
    a = a.withColumn("league", F.nullif(F.regexp_extract("source_file", r"attendance/([^/]+)/", 1), F.lit("")))
    a = resolve_feed_names(a, {"home": "home_team", "away": "away_team"}, aliases)
    a = a.select("match_date", "league", "home_team", "away_team",
                 F.when(F.col("score_x") > F.col("score_y"), 3).when(F.col("score_x") == F.col("score_y"), 0)
                 .otherwise(-3).alias("delta"))
    both = m.unionByName(a).dropna()
    return both.distinct()
