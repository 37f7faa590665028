"""Team and venue name normalisation.

Feeds spell the same club differently: case, padding, curly apostrophes,
decomposed accents and non-breaking spaces all vary. ``norm`` maps a raw
spelling to one comparable form:

1. Unicode NFKC (composes decomposed accents, folds compatibility spaces),
2. lower case,
3. the apostrophe-like marks ’ ‘ ` ´ become ',
4. every character other than a-z, 0-9, ä, ö, ü, ß, apostrophe, hyphen,
   dot and space is deleted,
5. trimmed, with runs of spaces made one.

Spark has no NFKC function, so step 1 is a vectorised pandas UDF. It is
only ever applied to a *distinct* set of spellings (a name dimension of a
few thousand rows), never to the match rows themselves; steps 2-5 are
JVM expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

#: Apostrophe-like marks folded into a plain apostrophe.
APOSTROPHES = "’‘`´"
#: Characters a normalised name may keep (besides space).
KEEP_PATTERN = r"[^a-z0-9äöüß' .\-]"


@pandas_udf(T.StringType())
def nfkc(values: pd.Series) -> pd.Series:
    """Unicode NFKC of each string; nulls stay null."""
    return values.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


def fold_name(col: Column) -> Column:
    """Steps 2-5 of ``norm`` on an already NFKC-normalised column."""
    lowered = F.translate(F.lower(col), APOSTROPHES, "''''")
    kept = F.regexp_replace(lowered, KEEP_PATTERN, "")
    return F.regexp_replace(F.trim(kept), " {2,}", " ")


def norm(col: Column) -> Column:
    """The full normalisation of a name column (NFKC included).

    Use on small, distinct sets of names; for large tables build a name
    dimension with ``name_dimension`` and join it back.
    """
    return fold_name(nfkc(col))


def venue_key(col: Column) -> Column:
    """Venue spelling key: NFKC, lower case, trimmed, space runs made one."""
    return F.regexp_replace(F.trim(F.lower(nfkc(col))), r"\s+", " ")


def alias_table(aliases: DataFrame, kind: str = "team") -> DataFrame:
    """Alias rows of one kind keyed by the normalised raw spelling.

    Returns ``(name_key, canonical)`` with one row per key; repeated rows of
    the same key agree, the smallest canonical is kept for determinism.
    """
    rows = aliases.filter(F.col("kind") == kind).select("raw", "canonical").distinct()
    if kind == "team":
        rows = rows.select(norm(F.col("raw")).alias("name_key"),
                           norm(F.col("canonical")).alias("canonical"))
    else:
        rows = rows.select(F.lower(F.trim(F.col("raw"))).alias("name_key"),
                           F.trim(F.col("canonical")).alias("canonical"))
    return rows.groupBy("name_key").agg(F.min("canonical").alias("canonical"))


def name_dimension(raw_names: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Resolve a one-column frame of raw spellings to canonical team names.

    ``raw_names`` has a single column ``raw``. The result has one row per
    distinct non-null raw value: ``raw``, ``normalised`` (``norm(raw)``) and
    ``resolved`` (the normalised canonical name of a team alias whose
    normalised raw spelling matches, else ``normalised``). Blank results
    become null.
    """
    distinct_raw = raw_names.filter(F.col("raw").isNotNull()).distinct()
    dim = distinct_raw.withColumn("normalised", F.nullif(norm(F.col("raw")), F.lit("")))
    if aliases is None:
        return dim.withColumn("resolved", F.col("normalised"))
    alias = alias_table(aliases, "team")
    return (dim.join(alias, dim["normalised"] == alias["name_key"], "left")
            .select("raw", "normalised",
                    F.nullif(F.coalesce("canonical", "normalised"), F.lit("")).alias("resolved")))


def resolve_columns(df: DataFrame, columns: dict[str, str], dimension: DataFrame) -> DataFrame:
    """Replace raw name columns by their resolved names through ``dimension``.

    ``columns`` maps a raw column of ``df`` to the output column name. The
    dimension is joined once per column; pass it through
    ``session.sized_broadcast`` so the joins stay map-side.
    """
    out = df
    for raw_col, out_col in columns.items():
        lookup = dimension.select(F.col("raw").alias(f"__raw_{out_col}"),
                                  F.col("resolved").alias(out_col))
        out = out.join(lookup, out[raw_col] == lookup[f"__raw_{out_col}"], "left").drop(f"__raw_{out_col}")
    return out
