"""Data-quality reports over the delivered lines and the match table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefield.sources.match_files import LINE_FIELDS, file_code, file_season_start, season_bounds


def null_profile(lines: DataFrame) -> DataFrame:
    """Null count and rate of every column over all raw lines (all-null columns skipped)."""
    cols = lines.columns
    agg = lines.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = agg.select("__rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])))
    return stacked.filter(F.col("nulls") < F.col("__rows")).select(
        "column_name", "nulls", (F.col("nulls") / F.col("__rows")).alias("null_rate"))


def coverage_by_season(matches: DataFrame) -> DataFrame:
    """Per season, the share of kept lines carrying each raw column."""
    cols = [c for c in LINE_FIELDS if c not in ("source_file", "line_no", "loaded_at")]
    agg = matches.groupBy("season_start").agg(
        F.count(F.lit(1)).alias("matches"), *[F.count(F.col("line")[c]).alias(c) for c in cols])
    stacked = agg.select("season_start", "matches", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("__c")) for c in cols])))
    return stacked.select("season_start", "column_name", "matches",
                          (F.col("__c") / F.col("matches")).alias("coverage"))


def distribution_summary(matches: DataFrame) -> DataFrame:
    """Count, mean, sd, extremes, quartiles and box-plot whiskers of goal variables.

    The heavy pass is a partially aggregated histogram per (variable,
    value); all statistics are then taken from that histogram (``percentile``
    with frequencies), so no task ever holds raw values.
    """
    values = matches.select(F.inline(F.array(
        F.struct(F.lit("home_goals").alias("variable"), F.col("home_goals").cast("double").alias("v")),
        F.struct(F.lit("away_goals").alias("variable"), F.col("away_goals").cast("double").alias("v")),
        F.struct(F.lit("total_goals").alias("variable"), (F.col("home_goals") + F.col("away_goals")).cast("double").alias("v")),
        F.struct(F.lit("goal_diff").alias("variable"), (F.col("home_goals") - F.col("away_goals")).cast("double").alias("v")))))
    hist = values.groupBy("variable", "v").agg(F.count(F.lit(1)).alias("c"))
    q = F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("c"))
    stats = hist.groupBy("variable").agg(
        F.sum("c").alias("count"), (F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("mean"),
        F.sum(F.col("v") * F.col("v") * F.col("c")).alias("__ss"), F.min("v").alias("min"), F.max("v").alias("max"),
        q.alias("__q"), F.collect_list(F.struct("v", "c")).alias("__h"))
    n, mean = F.col("count"), F.col("mean")
    sd = F.when(n >= 2, F.sqrt(F.greatest(F.lit(0.0), (F.col("__ss") - n * mean * mean) / (n - 1))))
    q1, q3 = F.col("__q")[0], F.col("__q")[2]
    lo_fence, hi_fence = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    vals = F.transform("__h", lambda s: s["v"])
    return stats.select(
        "variable", "count", "mean", sd.alias("sd"), "min", q1.alias("q1"), F.col("__q")[1].alias("median"),
        q3.alias("q3"), "max",
        F.array_min(F.filter(vals, lambda v: v >= lo_fence)).alias("whisker_low"),
        F.array_max(F.filter(vals, lambda v: v <= hi_fence)).alias("whisker_high"))


def scan_season_files(lines: DataFrame, min_year: int = 2018) -> DataFrame:
    """Delivered files of seasons starting in or after ``min_year``, with their line counts."""
    files = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    out = files.select("source_file", file_code(F.col("source_file")).alias("league"),
                       file_season_start(F.col("source_file")).alias("season_start"), "lines")
    return out.filter(F.col("season_start") >= min_year)


def ingest_audit(validated: DataFrame, matches: DataFrame) -> DataFrame:
    """Per delivered file: lines loaded, blank, invalid, kept, superseded and misdated.

    ``validated`` is the output of ``validate_lines``; ``matches`` the match
    table built from it. Kept lines are the winning lines of the match
    table (a verbatim repeat counts once); other valid lines are superseded.
    """
    line = F.col("line")
    lo, hi = season_bounds(F.col("season_start"))
    per_line = validated.select(
        line["source_file"].alias("source_file"), line["loaded_at"].alias("loaded_at"),
        F.col("reason"),
        (F.col("reason").isNull() & ~F.col("match_date").between(lo, hi)).alias("__mismatch"))
    files = per_line.groupBy("source_file").agg(
        F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason") == "blank").alias("blank_rows"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "blank")).alias("invalid_rows"),
        F.count_if(F.col("reason").isNull()).alias("__valid"),
        F.count_if(F.col("__mismatch")).alias("date_mismatch_rows"))
    kept = matches.groupBy(F.col("source_file")).agg(F.count(F.lit(1)).alias("kept_rows"))
    out = files.join(kept, "source_file", "left").fillna(0, ["kept_rows"])
    return out.select(
        "source_file", file_code(F.col("source_file")).alias("league"),
        file_season_start(F.col("source_file")).alias("season_start"), "loaded_at", "rows", "blank_rows",
        "invalid_rows", "kept_rows", (F.col("__valid") - F.col("kept_rows")).alias("superseded_rows"),
        "date_mismatch_rows")
