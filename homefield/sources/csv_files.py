"""CSV match files -> match lines, whatever their columns, encoding and delimiter.

Season files come from many years and places: columns were added and left
out over time, and some files are semicolon-separated or in a Windows code
page. A task reads one file after another (a season of one division is small)
with Python's ``csv`` reader, so a file's own header names the fields of its
lines, every line keeps its number, and a quoted value may hold delimiters,
doubled quotes and line breaks. Types are given by Spark expressions. Files are
spread over the tasks by their size.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homefield.session import file_system, state_path
from homefield.sources.exports import export_csv
from homefield.sources.tables import MATCH_LINE_SCHEMA

#: Header names (in lower case) of the fields that are not simply named alike.
HEADERS = {
    "date_text": "date", "time_text": "time", "home_team": "hometeam", "away_team": "awayteam",
    "h_shots": "hs", "a_shots": "as", "h_target": "hst", "a_target": "ast", "h_fouls": "hf", "a_fouls": "af",
    "h_corners": "hc", "a_corners": "ac", "h_yellow": "hy", "a_yellow": "ay", "h_red": "hr", "a_red": "ar",
    "b365_over25": "b365>2.5", "b365_under25": "b365<2.5",
}
DELIMITERS = [",", ";", "\t"]
#: Without these columns a file holds no matches, and ``read_match_csv_tree`` skips it.
REQUIRED = ["date_text", "home_team", "away_team", "fthg", "ftag", "ftr"]
#: What ``read_match_csv_tree`` returns of each line.
TREE_COLUMNS = ["source_file", "div", "date_text", "time_text", "home_team", "away_team", "fthg", "ftag", "ftr", "b365h", "b365d", "b365a"]
_FIELDS = [f for f in MATCH_LINE_SCHEMA.fields if f.name not in ("source_file", "line_no", "loaded_at")]
#: The bytes that Windows-1252 and ISO 8859-1 read differently.
WINDOWS_BYTES = bytes(b for b in range(0x80, 0xA0) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D))
#: Lines that a task passes on at once.
LINES_PER_BATCH = 20_000


def decode(content: bytes) -> str:
    """Text of a file: UTF-8 (with or without a byte order mark) if valid, else Windows-1252."""
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return content.decode("latin-1").translate(str.maketrans(WINDOWS_BYTES.decode("latin-1"), WINDOWS_BYTES.decode("cp1252")))


def parse_file(content: bytes) -> tuple[list[str], Iterator[tuple[int, list[str]]]]:
    """A file's header names in lower case, and its records with the number of each one's first line.

    The delimiter is the one that occurs most often in the first line; ties go to the comma.
    """
    text = decode(content)
    first = text.splitlines()[0] if text else ""
    csv.field_size_limit(len(text) + 1)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=max(DELIMITERS, key=first.count))
    header = [name.strip().lower() for name in next(reader, [])]

    def records() -> Iterator[tuple[int, list[str]]]:
        line = reader.line_num + 1
        for record in reader:
            if record:
                yield line, record
            line = reader.line_num + 1

    return header, records()


def _places(header: list[str]) -> dict[str, int]:
    """Where a file has each field of a match line."""
    found = {}
    for field in _FIELDS:
        names = [n for n in (HEADERS.get(field.name, field.name), field.name) if n in header]
        if names:
            found[field.name] = header.index(names[0])
    return found


def _files(spark: SparkSession, root: str) -> DataFrame:
    """``source_file, loaded_at, content`` of every ``*.csv`` file below ``root``."""
    fs, base = file_system(spark, root)
    prefix = fs.makeQualified(base).toUri().getPath().rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.[cC][sS][vV]").load(root))
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return files.select(F.substring_index(path, prefix, -1).alias("source_file"), F.col("modificationTime").alias("loaded_at"), "content")


def _lines(files: DataFrame, required: list[str]) -> DataFrame:
    """The records of the files that have all required columns, in the schema of ``match_results``."""
    schema = pa.schema([("source_file", pa.string()), ("line_no", pa.int32()), ("loaded_at", pa.timestamp("us", "UTC")),
                        *((f.name, pa.string()) for f in _FIELDS)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, loaded, content in zip(*(batch.column(c) for c in ("source_file", "loaded_at", "content"))):
                header, records = parse_file(content.as_py())
                places = _places(header)
                if any(c not in places for c in required):
                    continue
                while part := list(islice(records, LINES_PER_BATCH)):
                    columns = [[r[at] if at < len(r) and r[at] else None for _, r in part] if at is not None else [None] * len(part)
                               for at in (places.get(f.name) for f in _FIELDS)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(part)), pa.array([n for n, _ in part], pa.int32()),
                         pa.array([loaded.as_py()] * len(part), schema.field("loaded_at").type), *(pa.array(c, pa.string()) for c in columns)], schema=schema)

    texts = files.mapInArrow(read, "source_file string, line_no int, loaded_at timestamp, " + ", ".join(f"`{f.name}` string" for f in _FIELDS))
    typed = [F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast("double").cast(f.dataType).alias(f.name) for f in _FIELDS]
    return texts.select("source_file", "line_no", "loaded_at", *typed)


def read_match_csvs(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every ``*.csv`` file in the folders below ``root``, in the schema of ``match_results``.

    ``source_file`` is the path below ``root``, ``line_no`` the line in the
    file (2: first data line) and ``loaded_at`` the file's modification time.
    Columns are found by header name, in any order and case; unknown ones are
    left out, missing ones are null, and so is text in a number column. Files
    without any line are skipped.
    """
    return _lines(_files(spark, root), [])


def skipped_match_csvs(spark: SparkSession, root: str) -> DataFrame:
    """``source_file, missing_columns`` of the files below ``root`` that hold no matches; files of no bytes are never listed."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            missing = [[c for c in REQUIRED if c not in _places(parse_file(content.as_py())[0])] for content in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("source_file"), pa.array(missing, pa.list_(pa.string()))], ["source_file", "missing_columns"])

    return _files(spark, root).mapInArrow(check, "source_file string, missing_columns array<string>").filter(F.size("missing_columns") > 0)


def read_match_csv_tree(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Main columns of all match lines in the CSV files below ``root``, with a report of the files skipped.

    Spaces around text go, and empty text is null; lines without any value are left out. The report goes to the new
    folder ``folder`` as CSV, by default one below the session's shared storage: each skipped file with the required
    columns that it lacks.
    """
    report = skipped_match_csvs(spark, root).withColumn("missing_columns", F.array_join("missing_columns", ","))
    export_csv(report, folder or state_path(spark, "skipped-match-files"))
    lines = _lines(_files(spark, root), REQUIRED)
    values = [F.nullif(F.trim(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in _FIELDS]
    filled = F.coalesce(*[F.col(f.name).cast("string") for f in _FIELDS]).isNotNull()
    return lines.select("source_file", *values).filter(filled).select(*TREE_COLUMNS)
