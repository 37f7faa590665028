"""Match-file lines -> stored match table, quarantine and audit.

The lines are checked once and written; the three outputs are built from
that table. Only the columns that decide validity and version are read, so
prices and statistics never leave the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefield.operators.quality import ingest_audit
from homefield.session import materialize, sized_broadcast
from homefield.sources.match_files import (CORE_FIELDS, MATCH_COLUMNS, latest_per_match, match_columns,
                                           team_dimension, validate_lines, write_match_table)


def check_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed match fields and the reason why it is invalid (null: valid)."""
    return validate_lines(lines, sized_broadcast(team_dimension(lines, None)), CORE_FIELDS)


def latest_matches(checked: DataFrame) -> DataFrame:
    """The match table of checked lines: the latest valid line of every match."""
    line = F.col("line")
    version = F.struct(line["source_file"].alias("source_file"), line["line_no"].alias("line_no"),
                       line["loaded_at"].alias("loaded_at"))
    return match_columns(latest_per_match(checked.filter("reason IS NULL").withColumn("line", version)))


def ingest(lines: DataFrame, folder: str) -> DataFrame:
    """Ingest ``lines`` into the new folder ``folder`` and return the stored match table.

    Writes ``matches`` (partitioned by league and season), ``quarantine``
    (invalid and blank lines with their reason and raw fields) and ``audit``
    (line counts per delivered file). The outputs depend on the lines alone,
    so a run repeated after a stop, in another new folder, gives the same tables.
    """
    spark = lines.sparkSession
    checked = materialize(check_lines(lines), "checked_lines")
    checked.filter("reason IS NOT NULL").select("line.*", "reason").write.mode("errorifexists").parquet(
        f"{folder}/quarantine")
    table = latest_matches(checked)
    write_match_table(table, f"{folder}/matches")
    stored = spark.read.schema(table.schema).parquet(f"{folder}/matches").select(*MATCH_COLUMNS)
    ingest_audit(checked, stored).write.mode("errorifexists").parquet(f"{folder}/audit")
    return stored
