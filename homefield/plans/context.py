"""Shared inputs of the registered analyses.

Every analysis reads the feed folder it is given. The match table is built
from the raw lines once per session and folder; when the session names a
shared ``spark.checkpoint.dir`` the table is checkpointed there, so later
analyses read the written table instead of re-running ingestion, and a lost
executor never forces a replay of the whole ingestion lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homefield.functions.odds import choose_triple
from homefield.session import MATCH_PARTS, file_system, materialize
from homefield.sources.match_files import LINE_FIELDS, load_match_table
from homefield.sources.tables import SCHEMAS, read_table, table_path

#: The preferred prices of a line, and those that the outcome model reads.
PRICE_FIELDS = [f"{prefix}{side}" for prefix in (choose_triple(LINE_FIELDS), "b365") for side in "hda"]

#: Bytes of match-line files for each part that matches are dealt into: about 90,000 lines.
PART_BYTES = 4_000_000

_MATCHES: dict[tuple, DataFrame] = {}


def _stamp(spark: SparkSession, root: str, name: str = "match_results") -> tuple:
    """When a feed last changed, and its size; a folder counts with its files."""
    fs, path = file_system(spark, table_path(root, name))
    if not fs.exists(path):
        return ()
    files = [fs.getFileStatus(path), *fs.listStatus(path)]
    return max(f.getModificationTime() for f in files), sum(f.getLen() for f in files)


def size_parts(spark: SparkSession, root: str) -> None:
    """Have the matches of ``root`` dealt into as many parts as their lines need."""
    spark.conf.set(MATCH_PARTS, str(sum(_stamp(spark, root)[1:]) // PART_BYTES))


def _match_table(spark: SparkSession, root: str, fields: list[str]) -> DataFrame:
    size_parts(spark, root)
    key = (id(spark.sparkContext), spark.sparkContext.applicationId, root, _stamp(spark, root), tuple(fields))
    if key not in _MATCHES:
        _MATCHES[key] = materialize(load_match_table(spark, root, fields), "matches", dealt_by=["league", "season_start"])
    return _MATCHES[key]


def matches(spark: SparkSession, root: str) -> DataFrame:
    """The match table of the feed folder ``root`` with all raw columns (built once per session)."""
    return _match_table(spark, root, LINE_FIELDS)


def priced_matches(spark: SparkSession, root: str) -> DataFrame:
    """The match table with the market's prices as its only raw columns (built once per session).

    Most analyses need no others, and the rest of a line is several times as large as a match.
    """
    return _match_table(spark, root, PRICE_FIELDS)


_DERIVED: dict[tuple, DataFrame] = {}


def derived(spark: SparkSession, root: str, name: str, build, dealt_by: list[str] | None = None) -> DataFrame:
    """A table derived from the feeds of ``root``, built once per session.

    ``build()`` returns the DataFrame; it is written below the shared
    checkpoint folder (when configured) and the written table is reused
    until any feed of ``root`` changes. ``dealt_by`` names the columns that
    its rows are dealt by, and stay dealt by for readers.
    """
    size_parts(spark, root)
    stamps = tuple(_stamp(spark, root, feed) for feed in SCHEMAS)
    key = (id(spark.sparkContext), spark.sparkContext.applicationId, root, stamps, name)
    if key not in _DERIVED:
        _DERIVED[key] = materialize(build(), name, joined_in_place=True, dealt_by=dealt_by)
    return _DERIVED[key]


def feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw feed table of ``root``."""
    return read_table(spark, root, name)
