"""Helpers to compare a Spark result with a DuckDB statement over the same feeds."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

FEEDS = ["match_results", "phases", "team_ratings", "match_xg", "market_values", "stadiums",
         "attendance", "name_aliases", "fixtures"]


def data_dir(scale: str) -> str:
    """Feed folder of one scale under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) and v.tzinfo is None else v.replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        try:
            return pd.Timestamp(a) == pd.Timestamp(b)
        except Exception:
            return str(a) == str(b)
    return str(a) == str(b)


def compare_frames(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9) -> list[str]:
    """Differences between two results as messages; empty when they agree.

    Columns must match by name and order; rows are compared as sorted lists.
    """
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"]
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row counts differ: {len(spark_pdf)} vs {len(duck_pdf)}")
    a = sorted(_rows(spark_pdf), key=_key)
    b = sorted(_rows(duck_pdf), key=_key)
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            problems.append(f"first differing row: {ra} vs {rb}")
            break
    return problems
