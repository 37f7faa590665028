"""Delivered match-file lines -> one validated, deduplicated match table.

Each input row is one line of a delivered CSV file (``match_results``).
Files arrive as season archives, weekly snapshots of the running season
and legacy archives, so the same match appears in several lines and a later
delivery may correct an earlier score. The match table keeps, for every
match key ``(league, season_start, match_date, home_team, away_team)``, the
line with the greatest version ``(loaded_at, source_file, line_no)``.

Plan shape: one scan of the line table; a small distinct-name dimension
(names normalised once per spelling, broadcast when its counted size
allows); one shuffle by league season to pick each match's latest line.
No season is hot -- it has the lines of one fixture list -- so the
dedup shuffle is balanced even when one division holds a large share of
all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homefield.functions.names import name_dimension, resolve_columns
from homefield.session import SHUFFLE_PARTS, shuffle_parts, sized_broadcast
from homefield.sources.tables import MATCH_LINE_SCHEMA, read_table

MATCH_KEY = ["league", "season_start", "match_date", "home_team", "away_team"]
#: Columns of the match table in their documented order.
MATCH_COLUMNS = MATCH_KEY + ["kickoff", "home_goals", "away_goals", "result", "source_file", "loaded_at"]
#: Raw line columns carried along as the ``line`` struct of each match.
LINE_FIELDS = [f.name for f in MATCH_LINE_SCHEMA.fields]
#: The raw columns that decide whether a line is valid and which version of a match it is.
CORE_FIELDS = ["source_file", "line_no", "loaded_at", "div", "date_text", "time_text",
               "home_team", "away_team", "fthg", "ftag", "ftr"]

#: The raw columns that rank the versions of a match.
VERSION_FIELDS = ["loaded_at", "source_file", "line_no"]


# --------------------------------------------------------------------- paths
def file_name(path: Column) -> Column:
    """Last segment of a delivered file path."""
    return F.substring_index(path, "/", -1)


def file_code(path: Column) -> Column:
    """Division code in the file name: text up to the first space, '_' or '.'."""
    return F.nullif(F.regexp_extract(file_name(path), r"^([^ _.]*)", 1), F.lit(""))


def two_digit_year(yy: Column) -> Column:
    """Widen a two-digit year: 90 or more means 19yy, otherwise 20yy."""
    y = yy.cast("int")
    return F.when(y >= 90, y + 1900).otherwise(y + 2000)


def file_season_start(path: Column) -> Column:
    """Season start year from a ``YYYY-YYYY`` folder, else a legacy ``_YY-YY`` name."""
    folder = F.regexp_extract(path, r"(?s)^.*/(\d{4})-\d{4}/[^/]*$", 1)
    legacy = F.regexp_extract(file_name(path), r"_(\d{2})-\d{2}\.[^.]*$", 1)
    return (F.when(folder != "", folder.cast("int"))
            .when(legacy != "", two_digit_year(legacy)))


def country_of(path: Column) -> Column:
    """First path segment: the country folder."""
    return F.regexp_extract(path, r"^([^/]*)", 1)


# --------------------------------------------------------------------- values
def parse_day_first(text: Column) -> Column:
    """``dd/MM/yyyy`` or ``dd/MM/yy`` to a date; impossible or other text -> null."""
    t = F.trim(text)
    long_form = F.try_to_date(t, "dd/MM/yyyy")
    parts = F.regexp_extract(t, r"^(\d{2})/(\d{2})/(\d{2})$", 3)
    widened = F.concat(F.regexp_extract(t, r"^(\d{2}/\d{2}/)\d{2}$", 1),
                       two_digit_year(parts).cast("string"))
    short_form = F.when(parts != "", F.try_to_date(widened, "dd/MM/yyyy"))
    return F.when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), long_form).otherwise(short_form)


def season_bounds(season_start: Column) -> tuple[Column, Column]:
    """First and last day of a season: 1 July to 30 June of the next year."""
    return (F.make_date(season_start, F.lit(7), F.lit(1)),
            F.make_date(season_start + 1, F.lit(6), F.lit(30)))


def season_label(season_start: Column) -> Column:
    """``YY-YY`` label of a season (2019 -> 19-20, 1999 -> 99-00)."""
    return F.format_string("%02d-%02d", season_start % 100, (season_start + 1) % 100)


# --------------------------------------------------------------------- lines
def read_match_lines(spark: SparkSession, root: str) -> DataFrame:
    """The delivered match-file lines of a feed folder, with the declared schema."""
    return read_table(spark, root, "match_results")


def team_dimension(lines: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Distinct raw team spellings of the lines, resolved to canonical names."""
    raw = lines.select(F.col("home_team").alias("raw")).union(lines.select(F.col("away_team").alias("raw")))
    return name_dimension(raw, aliases)


def validate_lines(lines: DataFrame, teams: DataFrame, fields: list[str] = LINE_FIELDS) -> DataFrame:
    """Type and check every line.

    Adds the typed match fields (``league``, ``season_start``,
    ``match_date``, resolved ``home_team``/``away_team``, ``kickoff``,
    ``home_goals``, ``away_goals``, ``result``), the raw line as the struct
    ``line``, and ``reason``: null for a valid line, else ``blank`` or the
    first failed rule. ``teams`` is a resolved name dimension (see
    ``team_dimension``); hint it for broadcast before calling. ``fields``
    are the raw columns kept in ``line``: at least ``CORE_FIELDS``, and only
    these are read from the lines.
    """
    raw = lines.select(F.struct(*[F.col(c) for c in fields]).alias("line"),
                       F.col("home_team").alias("__home_raw"), F.col("away_team").alias("__away_raw"))
    typed = resolve_columns(raw, {"__home_raw": "home_team", "__away_raw": "away_team"}, teams)
    line = F.col("line")
    result = F.upper(F.trim(line["ftr"]))
    typed = typed.select(
        "line",
        F.coalesce(F.nullif(F.trim(line["div"]), F.lit("")), file_code(line["source_file"])).alias("league"),
        file_season_start(line["source_file"]).alias("season_start"),
        parse_day_first(line["date_text"]).alias("match_date"),
        "home_team", "away_team",
        F.trim(line["time_text"]).alias("kickoff"),
        line["fthg"].alias("home_goals"), line["ftag"].alias("away_goals"),
        result.alias("result"),
    )
    blank = (line["div"].isNull() & line["date_text"].isNull()
             & line["home_team"].isNull() & line["away_team"].isNull())
    reason = (F.when(blank, "blank")
              .when(F.col("match_date").isNull(), "bad_date")
              .when(F.col("home_team").isNull() | F.col("away_team").isNull(), "missing_team")
              .when(F.col("home_goals").isNull() | F.col("away_goals").isNull()
                    | (F.col("home_goals") < 0) | (F.col("away_goals") < 0), "bad_goals")
              .when(F.col("result").isNull() | ~F.col("result").isin("H", "D", "A"), "bad_result")
              .when(F.col("season_start").isNull(), "no_season")
              .when(F.col("league").isNull(), "no_league"))
    return typed.withColumn("reason", reason)


def by_season(rows: DataFrame) -> DataFrame:
    """``rows`` dealt by league season.

    Windows, groups and joins on the league, the season and any further columns then need no other shuffle. A league
    season is bounded by its fixture list. Spark merges small parts, unless the matches need more than its setting says.
    """
    spark = rows.sparkSession
    parts = shuffle_parts(spark)
    more = [parts] if parts > int(spark.conf.get(SHUFFLE_PARTS)) else []
    return rows.repartition(*more, "league", "season_start")


def latest_per_match(valid: DataFrame) -> DataFrame:
    """Keep, per match key, the line with the greatest (loaded_at, source_file, line_no).

    One aggregation on the match key over lines dealt by league season;
    ``max_by`` keeps the whole winning row, so no join back to the lines is
    needed. A season's matches come out together, which keeps later shuffles
    of them small: neighbours share most of their key.
    """
    line = F.col("line")
    version = F.struct(line["loaded_at"], line["source_file"], line["line_no"])
    payload = F.struct("kickoff", "home_goals", "away_goals", "result", "line")
    best = by_season(valid).groupBy(*MATCH_KEY).agg(F.max_by(payload, version).alias("best"))
    return best.select(
        *MATCH_KEY, "best.kickoff", "best.home_goals", "best.away_goals", "best.result",
        F.col("best.line.source_file").alias("source_file"),
        F.col("best.line.loaded_at").alias("loaded_at"),
        F.col("best.line").alias("line"),
    )


def build_match_table(lines: DataFrame, aliases: DataFrame | None, max_broadcast_names: int = 1_000_000,
                      fields: list[str] = LINE_FIELDS) -> DataFrame:
    """The match table: one row per match key with its latest valid line.

    Columns are ``MATCH_COLUMNS`` plus ``line``, the raw line that was kept
    (prices and statistics of that delivery). ``fields`` are the raw columns
    wanted in ``line``, which also gets those of the version; all others stay
    out of the shuffle.
    """
    teams = sized_broadcast(team_dimension(lines, aliases), max_broadcast_names)
    read = [f for f in LINE_FIELDS if f in fields or f in CORE_FIELDS]
    valid = validate_lines(lines, teams, read).filter(F.col("reason").isNull()).drop("reason")
    kept = [f for f in read if f in fields or f in VERSION_FIELDS]
    if kept != read:
        valid = valid.withColumn("line", F.struct(*[F.col("line")[f].alias(f) for f in kept]))
    return latest_per_match(valid)


def load_match_table(spark: SparkSession, root: str, fields: list[str] = LINE_FIELDS) -> DataFrame:
    """Build the match table from the ``match_results`` feed under ``root``, team names normalised."""
    return build_match_table(read_match_lines(spark, root), None, fields=fields)


def match_columns(matches: DataFrame) -> DataFrame:
    """Project the match table onto its documented columns."""
    return matches.select(*MATCH_COLUMNS)


def write_match_table(matches: DataFrame, path: str) -> None:
    """Write the match table to the new folder ``path``, partitioned by league and season.

    The rows are rebalanced by partition: small league seasons share a task
    and get one file each, a very large one is split over several tasks.
    """
    (matches.hint("rebalance", "league", "season_start")
     .write.mode("errorifexists").partitionBy("league", "season_start").parquet(path))
