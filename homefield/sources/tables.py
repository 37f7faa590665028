"""Explicit schemas of the delivered feeds and a reader for them.

Feeds are Parquet tables named after the feed (``<root>/<name>.parquet``).
Reading with a declared schema keeps the job independent of what a single
file happens to infer, and lets the scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _D, _L = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType()

#: Match statistics columns of a match line (home ``h_`` and away ``a_``).
STAT_COLUMNS = ["h_shots", "a_shots", "h_target", "a_target", "h_fouls", "a_fouls",
                "h_corners", "a_corners", "h_yellow", "a_yellow", "h_red", "a_red"]
#: Price triples of a match line: opening books, then closing prices.
PRICE_PREFIXES = ["b365", "bw", "iw", "ps", "wh", "vc", "max", "avg",
                  "b365c", "psc", "whc", "maxc", "avgc"]
#: Handicap and total-goals prices.
OTHER_PRICE_COLUMNS = ["ahh", "b365ahh", "b365aha", "b365_over25", "b365_under25"]

MATCH_LINE_SCHEMA = T.StructType(
    [T.StructField("source_file", _S), T.StructField("line_no", _I),
     T.StructField("loaded_at", T.TimestampType()), T.StructField("div", _S),
     T.StructField("date_text", _S), T.StructField("time_text", _S),
     T.StructField("home_team", _S), T.StructField("away_team", _S),
     T.StructField("fthg", _I), T.StructField("ftag", _I), T.StructField("ftr", _S),
     T.StructField("hthg", _I), T.StructField("htag", _I), T.StructField("htr", _S),
     T.StructField("referee", _S)]
    + [T.StructField(c, _I) for c in STAT_COLUMNS]
    + [T.StructField(f"{p}{s}", _D) for p in PRICE_PREFIXES for s in "hda"]
    + [T.StructField(c, _D) for c in OTHER_PRICE_COLUMNS]
)

SCHEMAS = {
    "match_results": MATCH_LINE_SCHEMA,
    "phases": T.StructType([T.StructField("phase", _S), T.StructField("start_text", _S),
                            T.StructField("end_text", _S), T.StructField("description", _S)]),
    "team_ratings": T.StructType([T.StructField("rating_line", _L), T.StructField("name", _S),
                                  T.StructField("league", _S), T.StructField("spi", _D),
                                  T.StructField("off", _D), T.StructField("def", _D)]),
    "match_xg": T.StructType([T.StructField("match_date", T.DateType()), T.StructField("league", _S),
                              T.StructField("team1", _S), T.StructField("team2", _S),
                              T.StructField("xg1", _D), T.StructField("xg2", _D)]),
    "market_values": T.StructType([T.StructField("source_file", _S), T.StructField("line_no", _I),
                                   T.StructField("cell_a", _S), T.StructField("cell_b", _S),
                                   T.StructField("cell_c", _S), T.StructField("value_text", _S)]),
    "stadiums": T.StructType([T.StructField("team", _S), T.StructField("stadium", _S),
                              T.StructField("capacity", _I), T.StructField("lat", _D),
                              T.StructField("lon", _D)]),
    "team_metros": T.StructType([T.StructField("team", _S), T.StructField("metro", _S)]),
    "attendance": T.StructType([T.StructField("source_file", _S), T.StructField("match_date", T.DateType()),
                                T.StructField("home", _S), T.StructField("away", _S),
                                T.StructField("attendance", _I), T.StructField("venue", _S),
                                T.StructField("score_x", _I), T.StructField("score_y", _I)]),
    "name_aliases": T.StructType([T.StructField("kind", _S), T.StructField("raw", _S),
                                  T.StructField("canonical", _S)]),
    "fixtures": T.StructType([T.StructField("fixture_id", _L), T.StructField("home", _S),
                              T.StructField("away", _S), T.StructField("kickoff_date", T.DateType()),
                              T.StructField("odds_h", _D), T.StructField("odds_d", _D),
                              T.StructField("odds_a", _D)]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed table below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
