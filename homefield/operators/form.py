"""Pre-match features from each team's own history.

Match order is ``(match_date, league, season_start, home_team,
away_team)``; "before" never includes the match itself, so no feature can
see its own result or a later one.

Windows run over a team's (or a pair's) own rows or over one league season
-- partitions bounded by a fixture list, however many seasons there are.
Team-side values are folded back to one row per match by a grouped pivot on
the match key. Rows are dealt by league season first, which serves every
window, group and join within a season with one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefield.operators.points import team_matches, with_points
from homefield.session import materialize
from homefield.sources.match_files import MATCH_KEY, by_season

ORDER = ["match_date", "league", "season_start", "home_team", "away_team"]


def team_rows(matches: DataFrame) -> DataFrame:
    """Team-per-match rows carrying the full match key and the team's points."""
    m = matches.select(*MATCH_KEY, "home_goals", "away_goals", "result")
    r = F.col("result")
    home = F.struct(F.col("home_team").alias("team"), F.lit("home").alias("side"),
                    F.when(r == "H", 3).when(r == "D", 1).otherwise(0).alias("points"),
                    F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga"))
    away = F.struct(F.col("away_team").alias("team"), F.lit("away").alias("side"),
                    F.when(r == "A", 3).when(r == "D", 1).otherwise(0).alias("points"),
                    F.col("away_goals").alias("gf"), F.col("home_goals").alias("ga"))
    return m.select(*MATCH_KEY, F.inline(F.array(home, away)))


def fold_sides(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per match: ``home_<c>`` and ``away_<c>`` for each team-row column."""
    aggs = []
    for c in columns:
        aggs.append(F.max(F.when(F.col("side") == "home", F.col(c))).alias(f"home_{c}"))
        aggs.append(F.max(F.when(F.col("side") == "away", F.col(c))).alias(f"away_{c}"))
    return rows.groupBy(*MATCH_KEY).agg(*aggs)


def _before(partition: list[str], n: int | None = None) -> Window:
    w = Window.partitionBy(*partition).orderBy(*ORDER)
    return w.rowsBetween(Window.unboundedPreceding if n is None else -n, -1)


# Form values are means of a few points (rationals with small denominators),
# so differences that are equal in exact arithmetic can come out one ulp
# apart (1.2 - 1.25 against 0.2 - 0.25). Rounding the difference to this many
# decimals makes equal differences equal, which quantile bins and ties rely on.
DIFF_DIGITS = 12


def form_difference(home: Column, away: Column) -> Column:
    """``home - away`` with the float noise of equal differences removed."""
    return F.round(home - away, DIFF_DIGITS)


def side_form(matches: DataFrame, n: int = 5) -> DataFrame:
    """Mean points in the home team's last ``n`` home games and the away team's last ``n`` away games."""
    m = with_points(matches)
    hf = F.avg("home_pts").over(_before(["home_team"], n))
    af = F.avg("away_pts").over(_before(["away_team"], n))
    return m.select(*MATCH_KEY, hf.alias("home_form"), af.alias("away_form")).withColumn(
        "form_diff", form_difference(F.col("home_form"), F.col("away_form")))


def rolling_form(matches: DataFrame, n: int = 5, min_count: int = 2) -> DataFrame:
    """Mean points over each team's last ``n`` games (either side) within league and season."""
    w = _before(["league", "season_start", "team"], n)
    rows = team_rows(by_season(matches)).withColumn(
        "form", F.when(F.count(F.lit(1)).over(w) >= min_count, F.avg("points").over(w)))
    return fold_sides(rows, ["form"]).withColumn("form_diff", form_difference(F.col("home_form"), F.col("away_form")))


def head_to_head(matches: DataFrame, k: int = 3) -> DataFrame:
    """Mean points of today's home team over the pair's last ``k`` meetings, either ground."""
    m = with_points(matches)
    first = F.least("home_team", "away_team")
    m = m.withColumns({
        "__a": first, "__b": F.greatest("home_team", "away_team"),
        "__pa": F.when(F.col("home_team") == first, F.col("home_pts")).otherwise(F.col("away_pts")),
        "__pb": F.when(F.col("home_team") == first, F.col("away_pts")).otherwise(F.col("home_pts")),
    })
    w = _before(["__a", "__b"], k)
    mine = F.when(F.col("home_team") == F.col("__a"), F.avg("__pa").over(w)).otherwise(F.avg("__pb").over(w))
    return m.select(*MATCH_KEY, mine.alias("h2h_points"), F.count(F.lit(1)).over(w).cast("int").alias("meetings"))


def rest_days(matches: DataFrame) -> DataFrame:
    """Days since each team's previous match, within the season and over all matches."""
    season = Window.partitionBy("league", "season_start", "team").orderBy(*ORDER)
    anywhere = Window.partitionBy("team").orderBy(*ORDER)
    rows = team_rows(matches).select(*MATCH_KEY, "team", "side", F.datediff("match_date", F.lag("match_date").over(anywhere)).alias("rest_any"))
    rows = by_season(rows).withColumn("rest", F.datediff("match_date", F.lag("match_date").over(season)))
    out = fold_sides(rows, ["rest", "rest_any"])
    return out.select(*MATCH_KEY, "home_rest", "away_rest",
                      (F.col("home_rest") - F.col("away_rest")).alias("rest_diff"),
                      "home_rest_any", "away_rest_any",
                      (F.coalesce("home_rest_any", F.lit(0)) - F.coalesce("away_rest_any", F.lit(0))).alias("rest_diff_any"))


def prematch_ppg(matches: DataFrame) -> DataFrame:
    """Season-to-date PPG of both teams before the match."""
    rows = team_rows(by_season(matches)).withColumn("ppg_pre", F.avg("points").over(_before(["league", "season_start", "team"])))
    out = fold_sides(rows, ["ppg_pre"])
    return out.select(*MATCH_KEY, F.col("home_ppg_pre"), F.col("away_ppg_pre"),
                      (F.col("home_ppg_pre") - F.col("away_ppg_pre")).alias("ppg_gap"))


def strength_decile(matches: DataFrame) -> DataFrame:
    """Decile of the home team's season-to-date PPG within its league season.

    Matches are numbered by PPG (descending, ties in match order); those
    without one are in the middle.
    """
    p = prematch_ppg(matches)
    valued = Window.partitionBy("league", "season_start", F.col("home_ppg_pre").isNull())
    place = F.row_number().over(valued.orderBy(F.desc("home_ppg_pre"), *ORDER))
    decile = F.ceil(10 * place / F.count(F.lit(1)).over(valued)).cast("double")
    return p.select(*MATCH_KEY, F.when(F.col("home_ppg_pre").isNull(), 5.5).otherwise(decile).alias("decile"))


def matchday(matches: DataFrame) -> DataFrame:
    """Each team's running match number in the season; the match takes the smaller."""
    w = Window.partitionBy("league", "season_start", "team").orderBy(*ORDER)
    rows = team_rows(by_season(matches)).withColumn("no", F.row_number().over(w))
    out = fold_sides(rows, ["no"])
    return out.select(*MATCH_KEY, F.col("home_no").cast("int").alias("home_no"),
                      F.col("away_no").cast("int").alias("away_no"),
                      F.least("home_no", "away_no").cast("int").alias("matchday"))


def prematch_rank(matches: DataFrame) -> DataFrame:
    """Table position of both teams before each match date.

    The roster of a league season is every team with a match there. Each
    roster team gets its cumulative record as of every match date of the
    season, ranked per date among the roster; teams without earlier matches
    stand at zero.
    """
    season = ["league", "season_start"]
    rows = team_rows(by_season(matches))
    per_day = rows.groupBy(*season, "team", "match_date").agg(
        F.sum("points").alias("pts"), F.sum(F.col("gf") - F.col("ga")).alias("gd"), F.sum("gf").alias("gf"))
    dates = rows.select(*season, "match_date").distinct()
    roster = rows.select(*season, "team").distinct()
    days = roster.join(dates, season).join(per_day, [*season, "team", "match_date"], "left")
    running = Window.partitionBy(*season, "team").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    cum = days.select(*season, "match_date", "team", *[F.coalesce(F.sum(c).over(running), F.lit(0)).alias(f"c_{c}") for c in ("pts", "gd", "gf")])
    pos_w = Window.partitionBy(*season, "match_date").orderBy(F.desc("c_pts"), F.desc("c_gd"), F.desc("c_gf"), "team")
    positions = cum.select(*season, "match_date", "team", F.row_number().over(pos_w).alias("pos"))
    tagged = rows.select(*MATCH_KEY, "team", "side").join(positions, season + ["match_date", "team"])
    out = materialize(fold_sides(tagged, ["pos"]), "positions", joined_in_place=True)
    return out.select(*MATCH_KEY, F.col("home_pos").cast("int").alias("home_pos"),
                      F.col("away_pos").cast("int").alias("away_pos"),
                      (F.col("away_pos") - F.col("home_pos")).cast("int").alias("rank_diff"))


def match_positions(matches: DataFrame) -> DataFrame:
    """0-based place of every match in match order.

    Counts per date are accumulated over the (small) table of distinct
    dates, then numbered within each date, so no single task orders the
    whole match table.
    """
    per_date = matches.groupBy("match_date").agg(F.count(F.lit(1)).alias("__c"))
    offsets = per_date.select("match_date", F.coalesce(F.sum("__c").over(
        Window.orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    within = Window.partitionBy("match_date").orderBy(*ORDER[1:])
    return (matches.join(offsets, "match_date")
            .withColumn("position", (F.col("__before") + F.row_number().over(within) - 1).cast("bigint"))
            .drop("__before"))


def time_series_folds(matches: DataFrame, splits: int = 5) -> DataFrame:
    """Forward-chaining test folds: the last ``splits`` blocks of ``n div (splits + 1)`` rows."""
    pos = match_positions(matches.select(*MATCH_KEY))
    n = matches.count()
    t = n // (splits + 1)
    start = n - splits * t
    fold = F.when((F.lit(t) > 0) & (F.col("position") >= start),
                  (F.floor((F.col("position") - F.lit(n - (splits + 1) * t)) / F.lit(max(t, 1)))).cast("int"))
    return pos.select(*MATCH_KEY, "position", fold.alias("test_fold"))
