"""Final tables of the running season: points so far, what prices expect from the fixtures, and the chances of the last places."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from homefield.functions.odds import implied
from homefield.operators.points import with_points
from homefield.operators.standings import season_standings
from homefield.session import materialize

#: Simulated ends of a season: the error of a probability has a standard deviation of at most 0.004.
SIMULATIONS = 16_384
#: Simulations whose leading and trailing teams are compared in one task, and teams whose points are drawn in one.
_BLOCK, _TEAMS = 1024, 128


def running_season(matches: DataFrame, fixtures: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """League tables of the newest season, its matches, and the fixtures between teams of one league.

    ``fixtures`` have normalised team names. One that is listed again counts once, in every league where both teams play.
    """
    newest = matches.agg(F.max("season_start").alias("season_start"))
    running = matches.join(F.broadcast(newest), "season_start")
    table = season_standings(running).select("league", "team", "played", "points", "goal_diff")
    latest = fixtures.groupBy("home_team", "away_team", "kickoff_date").agg(
        F.max_by(F.struct("odds_h", "odds_d", "odds_a"), "fixture_id").alias("odds"))
    home, draw, away = implied(*[F.col(f"odds.odds_{side}") for side in "hda"])
    places = table.select("league", "team")
    games = (latest.join(places.withColumnRenamed("team", "home_team"), "home_team")
             .join(places.withColumnRenamed("team", "away_team"), ["league", "away_team"])
             .select("league", "home_team", "away_team", "kickoff_date", home.alias("p_home"), draw.alias("p_draw"), away.alias("p_away")))
    return table, running, games


def projected_final_table(matches: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Every team of the newest season with its remaining fixtures, expected points and projected place.

    Fixtures count as in ``running_season``. Without prices, each side expects the mean points of that side in the league's
    matches of the season.
    """
    table, running, games = running_season(matches, fixtures)
    usual = with_points(running).groupBy("league").agg(F.avg("home_pts").alias("usual_home"), F.avg("away_pts").alias("usual_away"))
    sides = games.join(usual, "league").select("league", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.coalesce(3 * F.col("p_home") + F.col("p_draw"), "usual_home").alias("expected")),
        F.struct(F.col("away_team").alias("team"), F.coalesce(3 * F.col("p_away") + F.col("p_draw"), "usual_away").alias("expected")))))
    sums = sides.groupBy("league", "team").agg(F.count("*").alias("remaining"), F.sum("expected").alias("expected_points"))

    out = table.join(sums, ["league", "team"], "left").withColumns({
        "remaining": F.coalesce("remaining", F.lit(0).cast("long")), "expected_points": F.coalesce("expected_points", F.lit(0.0))})
    out = out.withColumn("projected_points", F.col("points") + F.col("expected_points"))
    order = Window.partitionBy("league").orderBy(F.desc(F.round("projected_points", 6)), F.desc("goal_diff"), "team")
    return out.select("league", "team", F.col("played").cast("long").alias("played"), F.col("points").cast("long").alias("points"), "remaining",
                      "expected_points", "projected_points", F.row_number().over(order).alias("projected_position"))


def _final_points(sides: pd.DataFrame) -> pd.DataFrame:
    """Leading and trailing teams among those of ``sides`` in every simulated end of the season.

    A fixture's results come from its own seed, so both of its teams see the same ones, in whichever task they are.
    A team is a number that sorts by its points, then by its place among equals.
    """
    places, team = np.unique(sides["place"], return_inverse=True)
    points = np.zeros((len(places), SIMULATIONS), np.int64)
    points[team] = sides["points"].to_numpy(np.int64)[:, None]
    for side in sides.assign(row=team).dropna(subset=["seed"]).itertuples():
        draw = np.random.default_rng(int(side.seed)).random(SIMULATIONS)
        won, drawn = draw < side.p_home, (draw >= side.p_home) & (draw < side.p_home + side.p_draw)
        points[side.row] += drawn + 3 * (won if side.at_home else ~(won | drawn))
    ends = np.sort((points << 32) - places[:, None], axis=0)
    if len(ends) > 5:
        ends = np.concatenate([ends[:3], ends[-2:]])
    blocks = range(SIMULATIONS // _BLOCK)
    return pd.DataFrame({"league": sides["league"].iloc[0], "block": list(blocks),
                         "ends": [ends[:, b * _BLOCK:(b + 1) * _BLOCK].ravel() for b in blocks]})


def _count_ends(parts: pd.DataFrame) -> pd.DataFrame:
    """How often each team ends first, in the first two and in the last three places of a block's simulations."""
    ends = np.sort(np.concatenate([part.reshape(-1, _BLOCK) for part in parts["ends"]]), axis=0)
    place = -ends & 0xFFFFFFFF
    counted = [pd.Series(rows.ravel()).value_counts().rename(name)
               for name, rows in (("first", place[-1:]), ("top_two", place[-2:]), ("bottom_three", place[:3]))]
    return pd.concat(counted, axis=1).fillna(0).astype("int64").rename_axis("place").reset_index().assign(league=parts["league"].iloc[0])


def season_outcome_odds(matches: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Every team's chances of the title, of a top-two and of a bottom-three place, from simulated ends of the newest season.

    Fixtures count as in ``running_season`` and are independent of each other. One without prices ends as the league's
    matches of the season did. Equal points are ordered by present goal difference, then by team. The teams of a large
    league are drawn in several tasks, which pass on only the teams that lead or trail among theirs.
    """
    table, running, games = running_season(matches, fixtures)
    share = lambda result: F.avg((F.col("result") == result).cast("double"))
    usual = running.groupBy("league").agg(share("H").alias("usual_home"), share("D").alias("usual_draw"))
    priced = F.col("p_home").isNotNull()
    seed = F.shiftrightunsigned(F.xxhash64("league", "home_team", "away_team", "kickoff_date"), 12)  # 52 bits stay exact as a double
    drawn = games.join(usual, "league").select(
        "league", "home_team", "away_team", seed.alias("seed"),
        F.when(priced, F.col("p_home")).otherwise(F.col("usual_home")).alias("p_home"),
        F.when(priced, F.col("p_draw")).otherwise(F.col("usual_draw")).alias("p_draw"))
    sides = drawn.select("league", "seed", "p_home", "p_draw", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.lit(True).alias("at_home")),
        F.struct(F.col("away_team").alias("team"), F.lit(False).alias("at_home")))))

    order = Window.partitionBy("league").orderBy(F.desc("goal_diff"), "team")
    # written once: the same places number the teams in the simulation and in the result
    teams = materialize(table.select("league", "team", F.col("points").cast("long").alias("points"), F.row_number().over(order).cast("long").alias("place")),
                        "places")
    rows = teams.join(sides, ["league", "team"], "left").withColumn("part", F.floor((F.col("place") - 1) / _TEAMS))
    ends = rows.groupBy("league", "part").applyInPandas(_final_points, "league string, block int, ends array<bigint>")
    counts = ends.groupBy("league", "block").applyInPandas(_count_ends, "place bigint, first bigint, top_two bigint, bottom_three bigint, league string")
    chances = counts.groupBy("league", "place").agg(*[
        (F.sum(c) / SIMULATIONS).alias(f"p_{c}") for c in ("first", "top_two", "bottom_three")])
    remaining = sides.groupBy("league", "team").agg(F.count("*").alias("remaining"))
    return (teams.join(chances, ["league", "place"], "left").join(remaining, ["league", "team"], "left")
            .na.fill(0).select("league", "team", "remaining", "p_first", "p_top_two", "p_bottom_three"))
