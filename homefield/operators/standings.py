"""League tables and team-season views.

All tables start from the team-per-match view (``team_matches``), sum per
team, then number teams inside their league season with a window over the
*aggregate* (a few dozen rows per league season), never over match rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homefield.operators.points import team_matches, with_points
from homefield.sources.match_files import MATCH_KEY, country_of, season_label

STANDING_COLUMNS = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points", "ppg"]


def _table(tm: DataFrame, keys: list[str], extra: list | None = None) -> DataFrame:
    out = tm.groupBy(*keys, "team").agg(
        F.count(F.lit(1)).alias("played"), F.sum("win").cast("bigint").alias("won"),
        F.sum("draw").cast("bigint").alias("drawn"), F.sum("loss").cast("bigint").alias("lost"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"), *(extra or []))
    out = out.withColumns({
        "goal_diff": F.col("goals_for") - F.col("goals_against"),
        "points": 3 * F.col("won") + F.col("drawn"),
    }).withColumn("ppg", F.bround(F.col("points") / F.col("played"), 3))
    order = Window.partitionBy(*keys).orderBy(F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), "team")
    return out.withColumn("position", F.row_number().over(order))


def season_standings(matches: DataFrame) -> DataFrame:
    """League table of every league and season."""
    t = _table(team_matches(matches), ["league", "season_start"])
    return t.select("league", "season_start", "team", "position", *STANDING_COLUMNS)


def all_time_standings(matches: DataFrame) -> DataFrame:
    """All-time table per league over every season a team played there."""
    t = _table(team_matches(matches), ["league"], [F.count_distinct("season_start").alias("seasons")])
    return t.select("league", "team", "position", *STANDING_COLUMNS, "seasons")


def _side_totals(matches: DataFrame) -> DataFrame:
    """Per (league, season, team): home/away games and points (0 when a side is missing).

    One pass: each match becomes a home and an away row through ``inline``.
    """
    m = with_points(matches)
    home = F.struct(F.col("home_team").alias("team"), F.lit(1).alias("hg"), F.lit(0).alias("ag"),
                    F.col("home_pts").alias("hp"), F.lit(0).alias("ap"))
    away = F.struct(F.col("away_team").alias("team"), F.lit(0).alias("hg"), F.lit(1).alias("ag"),
                    F.lit(0).alias("hp"), F.col("away_pts").alias("ap"))
    sides = m.select("league", "season_start", F.inline(F.array(home, away)))
    return sides.groupBy("league", "season_start", "team").agg(
        F.sum("hg").cast("bigint").alias("home_games"), F.sum("ag").cast("bigint").alias("away_games"),
        F.sum("hp").cast("bigint").alias("home_points"), F.sum("ap").cast("bigint").alias("away_points"))


def home_away_points(matches: DataFrame) -> DataFrame:
    """Season points split into home and away, ranked by total points."""
    t = _side_totals(matches).withColumn("total_points", F.col("home_points") + F.col("away_points"))
    order = Window.partitionBy("league", "season_start").orderBy(F.desc("total_points"), "team")
    return t.select("league", "season_start", "team", "home_points", "away_points", "total_points",
                    F.row_number().over(order).alias("position"))


def home_points_share(matches: DataFrame) -> DataFrame:
    """Share of season points won at home and away (teams with points only)."""
    t = _side_totals(matches).withColumn("total", F.col("home_points") + F.col("away_points"))
    return t.filter(F.col("total") > 0).select(
        "league", "season_start", "team", "home_points", "away_points",
        (F.col("home_points") / F.col("total")).alias("home_share"),
        (F.col("away_points") / F.col("total")).alias("away_share"))


def home_away_ppg(matches: DataFrame) -> DataFrame:
    """Home, away and overall PPG per team and season; a side without games is null."""
    t = _side_totals(matches)
    return t.select(
        "league", "season_start", "team", "home_games", "away_games",
        F.when(F.col("home_games") > 0, F.col("home_points") / F.col("home_games")).alias("home_ppg"),
        F.when(F.col("away_games") > 0, F.col("away_points") / F.col("away_games")).alias("away_ppg"),
        ((F.col("home_points") + F.col("away_points")) / (F.col("home_games") + F.col("away_games"))).alias("total_ppg"))


def team_home_ppg(matches: DataFrame) -> DataFrame:
    """Home PPG per team and season, and the unweighted league-season mean."""
    m = with_points(matches)
    t = m.groupBy("league", "season_start", F.col("home_team").alias("team")).agg(
        F.count(F.lit(1)).alias("home_games"), F.avg("home_pts").alias("home_ppg"))
    w = Window.partitionBy("league", "season_start")
    return t.withColumn("league_mean_home_ppg", F.avg("home_ppg").over(w))


def bottom_per_season(matches: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` weakest home teams of each league season (a top-k report)."""
    t = team_home_ppg(matches)
    w = Window.partitionBy("league", "season_start").orderBy("home_ppg", "team")
    return (t.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("league", "season_start", "rank", "team", "home_games", "home_ppg"))


def top_bottom_teams(matches: DataFrame, k: int = 5, min_games: int = 10) -> DataFrame:
    """Best and worst ``k`` team-seasons by home PPG with at least ``min_games`` home games."""
    t = team_home_ppg(matches).filter(F.col("home_games") >= min_games)
    tie = [F.col("season_start"), F.col("league"), F.col("team")]
    best = t.orderBy(F.desc("home_ppg"), *tie).limit(k).withColumn("kind", F.lit("best"))
    worst = t.orderBy(F.asc("home_ppg"), *tie).limit(k).withColumn("kind", F.lit("worst"))
    both = best.unionByName(worst)
    w_best = F.row_number().over(Window.partitionBy("kind").orderBy(
        F.when(F.col("kind") == "best", -F.col("home_ppg")).otherwise(F.col("home_ppg")), *tie))
    return both.select("kind", w_best.alias("rank"), "league", "season_start", "team", "home_games", "home_ppg")


def promotion_outliers(matches: DataFrame, slots: int = 2) -> DataFrame:
    """Best home team outside the top ``slots`` places and worst inside them."""
    pos = season_standings(matches).select("league", "season_start", "team", "position")
    hp = team_home_ppg(matches).select("league", "season_start", "team", "home_ppg")
    t = pos.join(hp, ["league", "season_start", "team"]).withColumn(
        "zone", F.when(F.col("position") > slots, "outside").otherwise("top"))
    order = F.when(F.col("zone") == "outside", -F.col("home_ppg")).otherwise(F.col("home_ppg"))
    w = Window.partitionBy("league", "season_start", "zone").orderBy(order, "position")
    return (t.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1)
            .select("league", "season_start", "zone", "team", "position", "home_ppg"))


def extreme_teams(matches: DataFrame, k: int = 3) -> DataFrame:
    """Teams at the extremes of total, home and away PPG per league season."""
    t = home_away_ppg(matches)
    part = Window.partitionBy("league", "season_start")
    picks = []
    for col, n in (("total_ppg", k), ("home_ppg", 1), ("away_ppg", 1)):
        hi = F.row_number().over(part.orderBy(F.desc_nulls_last(col), "team"))
        lo = F.row_number().over(part.orderBy(F.asc_nulls_last(col), "team"))
        picks.append((F.col(col).isNotNull() & ((hi <= n) | (lo <= n))))
    flagged = t.withColumn("__pick", picks[0])
    flagged = flagged.withColumn("__pick", F.col("__pick") | picks[1]).withColumn("__pick", F.col("__pick") | picks[2])
    return flagged.filter("__pick").select("league", "season_start", "team", "total_ppg", "home_ppg", "away_ppg")


def last_complete_season(matches: DataFrame) -> DataFrame:
    """Matches of the year ending on the last 30 June strictly before the newest match."""
    newest = matches.agg(F.max("match_date").alias("d"))
    end = newest.select(F.when(F.make_date(F.year("d"), F.lit(6), F.lit(30)) < F.col("d"),
                               F.make_date(F.year("d"), F.lit(6), F.lit(30)))
                        .otherwise(F.make_date(F.year("d") - 1, F.lit(6), F.lit(30))).alias("e"))
    window = end.select(F.date_add(F.add_months("e", -12), 1).alias("lo"), F.col("e").alias("hi"))
    return (matches.join(F.broadcast(window), F.col("match_date").between(F.col("lo"), F.col("hi")))
            .select(*MATCH_KEY, "home_goals", "away_goals", "result"))


def largest_leagues(matches: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` leagues with most matches per season."""
    c = matches.groupBy("season_start", "league").agg(F.count(F.lit(1)).alias("matches"))
    w = Window.partitionBy("season_start").orderBy(F.desc("matches"), "league")
    return (c.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("season_start", "rank", "league", "matches"))


def league_season_catalog(matches: DataFrame) -> DataFrame:
    """Every (league, season) present, with country, counts, dates and predecessor flag."""
    c = matches.groupBy("league", "season_start").agg(
        F.min(country_of(F.col("source_file"))).alias("country"), F.count(F.lit(1)).alias("matches"),
        F.min("match_date").alias("first_date"), F.max("match_date").alias("last_date"))
    w = Window.partitionBy("league").orderBy("season_start")
    has_prev = F.coalesce(F.lag("season_start").over(w) == F.col("season_start") - 1, F.lit(False))
    return c.select("country", "league", "season_start", season_label(F.col("season_start")).alias("season"),
                    "matches", "first_date", "last_date", has_prev.alias("has_previous"))
