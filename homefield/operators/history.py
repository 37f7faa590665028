"""Versions of matches over time, and agreement between the feeds that carry matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homefield.sources.match_files import MATCH_KEY

VALUES = ["kickoff", "home_goals", "away_goals", "result"]


def match_versions(checked: DataFrame) -> DataFrame:
    """Every version of each match with the time it was valid.

    ``checked`` are lines as ``ingestion.check_lines`` gives them. Of a match's lines that landed at the same time, the last
    one counts. A line starts a version when it changes the kickoff, the goals or the result.
    """
    line = F.col("line")
    landed = checked.filter("reason IS NULL").groupBy(*MATCH_KEY, line["loaded_at"].alias("valid_from")).agg(
        F.max_by(F.struct(*VALUES), F.struct(line["source_file"], line["line_no"])).alias("values"))
    order = Window.partitionBy(*MATCH_KEY).orderBy("valid_from")
    changed = F.row_number().over(order) == 1
    changed = changed | ~F.col("values").eqNullSafe(F.lag("values").over(order))
    versions = landed.withColumn("changed", changed).filter("changed")
    return versions.select(*MATCH_KEY, F.row_number().over(order).alias("version"), *[F.col("values")[c].alias(c) for c in VALUES],
                           "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def reconcile_feeds(results: DataFrame, crowds: DataFrame, xg: DataFrame) -> DataFrame:
    """How often each feed has each match, whether its teams are known, and whether the scores differ.

    All feeds have ``match_date, home_team, away_team``. ``results`` and ``crowds`` also have ``home_goals`` and
    ``away_goals``; a score counts when both are there.
    """
    key = ["match_date", "home_team", "away_team"]
    score = F.when(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull(), F.struct("home_goals", "away_goals"))
    rows = results.select(*key, F.lit("results").alias("feed"), score.alias("score")).unionByName(
        crowds.select(*key, F.lit("crowds").alias("feed"), score.alias("score"))).unionByName(
        xg.select(*key, F.lit("xg").alias("feed")), allowMissingColumns=True)
    scored = [F.count_if((F.col("feed") == feed) & F.col("score").isNotNull()) > 0 for feed in ("results", "crowds")]
    found = rows.groupBy(*key).agg(
        *[F.count_if(F.col("feed") == feed).alias(f"n_{feed}") for feed in ("results", "crowds", "xg")],
        F.when(scored[0] & scored[1], F.min("score") != F.max("score")).alias("score_conflict"))
    teams = results.select(F.col("home_team").alias("team")).union(results.select("away_team")).distinct()
    for side in ("home", "away"):
        found = found.join(teams.select(F.col("team").alias(f"{side}_team"), F.lit(True).alias(f"{side}_known")), f"{side}_team", "left")
    known = F.col("home_known").isNotNull() & F.col("away_known").isNotNull()
    return found.select(*key, "n_results", "n_crowds", "n_xg", known.alias("known_teams"), "score_conflict")
