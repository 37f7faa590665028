"""Side feeds -> clean dimension and fact tables in match-feed team names.

Small feeds (ratings, stadiums, squad values, the phase calendar) are
normalised directly. Feeds that grow with the data (attendance, expected
goals) resolve names through a distinct-spelling dimension joined back
map-side, so the Python normalisation step runs once per spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homefield.functions.names import alias_table, name_dimension, resolve_columns, venue_key
from homefield.session import sized_broadcast
from homefield.sources.match_files import file_name

#: Known phases of the disruption calendar, in calendar order.
PHASE_ORDER = ["Baseline", "Suspension", "ClosedDoors_A", "ClosedDoors_B", "Capped_Crowds", "Full_Return"]


def resolve_feed_names(df: DataFrame, columns: dict[str, str], aliases: DataFrame | None,
                       max_broadcast_names: int = 1_000_000) -> DataFrame:
    """Resolve the raw name columns of a feed through one shared name dimension."""
    raw = None
    for c in columns:
        part = df.select(F.col(c).alias("raw"))
        raw = part if raw is None else raw.union(part)
    dim = sized_broadcast(name_dimension(raw, aliases), max_broadcast_names)
    return resolve_columns(df, columns, dim)


# --------------------------------------------------------------------- phases
def load_phases(phases: DataFrame) -> DataFrame:
    """Clean, ordered, non-overlapping closed intervals of the phase calendar.

    Keeps known phase names with strictly parsed ``dd.MM.yyyy`` bounds and
    start <= end. Raises ``ValueError`` when two kept intervals overlap.
    """
    order = F.array_position(F.array(*[F.lit(p) for p in PHASE_ORDER]), F.trim(F.col("phase"))).cast("int")
    strict = r"^\d{2}\.\d{2}\.\d{4}$"
    start = F.when(F.trim("start_text").rlike(strict), F.try_to_date(F.trim("start_text"), "dd.MM.yyyy"))
    end = F.when(F.trim("end_text").rlike(strict), F.try_to_date(F.trim("end_text"), "dd.MM.yyyy"))
    out = (phases.select(F.trim("phase").alias("phase"), order.alias("phase_order"),
                         start.alias("start_date"), end.alias("end_date"),
                         F.regexp_replace(F.col("description"), r'^[\s"]+|[\s"]+$', "").alias("description"))
           .filter((F.col("phase_order") > 0) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                   & (F.col("start_date") <= F.col("end_date"))))
    check_no_overlap(out)
    return out


def check_no_overlap(phases: DataFrame) -> None:
    """Fail when two closed intervals overlap (the calendar is a handful of rows)."""
    w = Window.orderBy("start_date", "end_date")
    clash = (phases.withColumn("__prev_end", F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, -1)))
             .filter(F.col("__prev_end") >= F.col("start_date")).limit(1).collect())
    if clash:
        raise ValueError(f"overlapping phase intervals at {clash[0]['phase']}")


# --------------------------------------------------------------------- ratings
def load_team_ratings(ratings: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """One rating per team: the line with the greatest ``rating_line``."""
    named = resolve_feed_names(ratings, {"name": "team"}, aliases).filter(F.col("team").isNotNull())
    best = named.groupBy("team").agg(F.max_by(F.struct(F.trim("league").alias("league"), "spi", "off", "def"),
                                              F.col("rating_line")).alias("r"))
    return best.select("team", "r.league", "r.spi", "r.off", "r.def")


# --------------------------------------------------------------------- xG
def load_match_xg(xg: DataFrame, aliases: DataFrame) -> DataFrame:
    """Expected goals per match in match-feed league codes and team names."""
    leagues = alias_table(aliases, "league").select(F.col("name_key").alias("__league_key"),
                                                    F.col("canonical").alias("league"))
    complete = xg.filter(F.col("xg1").isNotNull() & F.col("xg2").isNotNull())
    with_league = complete.withColumn("__league_key", F.lower(F.trim("league"))).drop("league").join(
        sized_broadcast(leagues), "__league_key")
    named = resolve_feed_names(with_league, {"team1": "home_team", "team2": "away_team"}, aliases)
    keys = ["match_date", "home_team", "away_team"]
    best = named.groupBy(*keys).agg(F.max(F.struct(F.col("xg1").alias("xg_home"), F.col("xg2").alias("xg_away"),
                                                   "league")).alias("b"))
    return best.select("match_date", "b.league", "home_team", "away_team", "b.xg_home", "b.xg_away")


# --------------------------------------------------------------------- squad values
def parse_money_meur(text) -> "Column":
    """German money text to EUR millions: ``36,67 Mio. €`` -> 36.67, ``1,05 Mrd. €`` -> 1050,
    ``850 Tsd. €`` -> 0.85; anything else -> null."""
    t = F.trim(F.regexp_replace(text, "€", ""))
    m = F.regexp_extract(t, r"^([0-9.]*[0-9](?:,[0-9]+)?)\s*(Tsd\.|Mio\.|Mrd\.)?$", 1)
    unit = F.regexp_extract(t, r"^([0-9.]*[0-9](?:,[0-9]+)?)\s*(Tsd\.|Mio\.|Mrd\.)?$", 2)
    number = F.regexp_replace(F.regexp_replace(m, r"\.", ""), ",", ".").try_cast("double")
    scale = F.when(unit == "Tsd.", 0.001).when(unit == "Mrd.", 1000.0).otherwise(1.0)
    return F.when(m != "", number * scale)


def squad_team_raw(cell_a, cell_b):
    """The team cell: the longer of the first two cells, the first on a tie."""
    return F.when(F.length(F.coalesce(cell_b, F.lit(""))) > F.length(F.coalesce(cell_a, F.lit(""))), cell_b).otherwise(cell_a)


def load_market_values(values: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """One squad value in EUR millions per team; the latest (file, line) wins."""
    rows = (values.filter(F.col("value_text").isNotNull())
            .withColumn("__team_raw", squad_team_raw(F.col("cell_a"), F.col("cell_b")))
            .withColumn("value_meur", parse_money_meur(F.col("value_text")))
            .filter(F.col("value_meur").isNotNull()))
    named = resolve_feed_names(rows, {"__team_raw": "team"}, aliases).filter(F.col("team").isNotNull())
    best = named.groupBy("team").agg(F.max_by(F.struct("value_meur", "source_file"),
                                              F.struct("source_file", "line_no")).alias("b"))
    return best.select("team", "b.value_meur", "b.source_file")


# --------------------------------------------------------------------- stadiums
def load_stadiums(stadiums: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Ground, capacity and coordinates per team.

    ``capacity`` is the team's largest valid capacity, ``venue_capacity``
    the largest over every row of the same venue; the team's row with the
    largest capacity (nulls last, then smallest venue) gives venue and
    coordinates.
    """
    rows = resolve_feed_names(stadiums, {"team": "__team"}, aliases).drop("team").withColumnRenamed("__team", "team")
    rows = rows.filter(F.col("team").isNotNull()).withColumns({
        "venue": venue_key(F.col("stadium")),
        "capacity": F.when(F.col("capacity") > 0, F.col("capacity"))})
    venue_cap = rows.groupBy("venue").agg(F.max("capacity").alias("venue_capacity"))
    w = Window.partitionBy("team").orderBy(F.desc_nulls_last("capacity"), "venue")
    best = (rows.withColumn("__r", F.row_number().over(w))
            .withColumn("__team_cap", F.max("capacity").over(Window.partitionBy("team")))
            .filter(F.col("__r") == 1))
    return best.join(venue_cap, "venue", "left").select(
        "team", "venue", F.col("__team_cap").alias("capacity"), "venue_capacity", "lat", "lon")


def load_team_metros(metros: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Metropolitan area per team; of several areas the first by name stays."""
    rows = resolve_feed_names(metros, {"team": "resolved"}, aliases).select(
        F.col("resolved").alias("team"), F.nullif(venue_key(F.col("metro")), F.lit("")).alias("metro"))
    return rows.dropna().groupBy("team").agg(F.min("metro").alias("metro"))


# --------------------------------------------------------------------- attendance
def load_attendance(attendance: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """One crowd and venue per match; ``player_data`` files are skipped."""
    rows = attendance.filter(~file_name(F.col("source_file")).startswith("player_data")).filter(
        F.col("match_date").isNotNull() & F.col("home").isNotNull() & F.col("away").isNotNull()
        & F.col("attendance").isNotNull() & F.col("venue").isNotNull())
    named = resolve_feed_names(rows, {"home": "home_team", "away": "away_team"}, aliases)
    named = named.filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    named = named.withColumn("venue", venue_key(F.col("venue")))
    keys = ["match_date", "home_team", "away_team"]
    # greatest attendance, then smallest venue: the minimum of (-attendance, venue)
    best = named.groupBy(*keys).agg(F.min(F.struct((-F.col("attendance")).alias("neg"), "venue")).alias("b"))
    return best.select(*keys, (-F.col("b.neg")).alias("attendance"), F.col("b.venue").alias("venue"))


# --------------------------------------------------------------------- name audit
def team_spellings(feeds: dict[str, DataFrame]) -> DataFrame:
    """``(feed, raw)`` for every team spelling used by the feeds.

    ``feeds`` maps a feed name to its raw table; team columns are taken
    per feed (market values use their team cell, skipping date lines).
    """
    parts = []
    columns = {"match_results": ["home_team", "away_team"], "team_ratings": ["name"],
               "match_xg": ["team1", "team2"], "stadiums": ["team"], "attendance": ["home", "away"],
               "fixtures": ["home", "away"]}
    for name, df in feeds.items():
        if name == "market_values":
            rows = df.filter(F.col("value_text").isNotNull()).select(
                squad_team_raw(F.col("cell_a"), F.col("cell_b")).alias("raw"))
            parts.append(rows.select(F.lit(name).alias("feed"), "raw"))
        elif name in columns:
            for c in columns[name]:
                parts.append(df.select(F.lit(name).alias("feed"), F.col(c).alias("raw")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("raw").isNotNull()).distinct()


def resolve_team_names(feeds: dict[str, DataFrame], aliases: DataFrame, match_teams: DataFrame) -> DataFrame:
    """Every feed spelling with its resolved name and whether the match table knows it.

    ``match_teams`` is a one-column (``team``) frame of match-table teams.
    """
    spellings = team_spellings(feeds)
    dim = sized_broadcast(name_dimension(spellings.select("raw"), aliases))
    known = sized_broadcast(match_teams.select(F.col("team").alias("resolved"), F.lit(True).alias("__k")).distinct())
    out = spellings.join(dim.select("raw", "resolved"), "raw", "left").join(known, "resolved", "left")
    return out.select("feed", "raw", "resolved", F.coalesce("__k", F.lit(False)).alias("in_matches"))
