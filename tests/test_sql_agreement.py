"""Every analysis with a plain-SQL statement must agree with DuckDB.

Each ``homefield/plans/sql/<name>.sql`` states what the analysis ``name``
returns over the raw feed tables. The Spark job and the statement run over
the smallest scale and over the odd-rows copy (nulls, repeated rows and
repeated keys), and must give the same rows up to float tolerance.
"""

from __future__ import annotations

import importlib
from importlib import resources

import pytest

from compare import compare_frames, data_dir, duck
from homefield.sql import query_sql

PLAN_MODULES = ["league", "markets", "form", "phases", "crowds", "factors", "models"]


def _plans() -> dict:
    found = {}
    for name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"homefield.plans.{name}")
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if not attr.startswith("_"):
                found.setdefault(attr, getattr(mod, attr))
    return found


def _statements() -> list[str]:
    files = resources.files("homefield.plans.sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))


PLANS = _plans()
STATEMENTS = [n for n in _statements() if n in PLANS]


def test_every_statement_has_an_analysis():
    assert set(_statements()) <= set(PLANS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_agrees_with_sql(spark, name, scale):
    root = data_dir(scale)
    got = PLANS[name](spark, root).toPandas()
    want = duck(root).sql(query_sql(name)).df()
    assert compare_frames(got, want) == []
