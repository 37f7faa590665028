"""The match table with some of the raw columns."""

from __future__ import annotations

from compare import data_dir
from homefield.plans.context import PRICE_FIELDS, matches, priced_matches
from homefield.sources.match_files import MATCH_COLUMNS, VERSION_FIELDS


def test_priced_matches_are_the_match_table_without_other_raw_columns(spark):
    for folder in ("sf0.001", "odd"):
        table, full = priced_matches(spark, data_dir(folder)), matches(spark, data_dir(folder))
        assert set(table.schema["line"].dataType.fieldNames()) == {*PRICE_FIELDS, *VERSION_FIELDS}
        wanted = [*MATCH_COLUMNS, *[f"line.{c}" for c in PRICE_FIELDS]]
        got, want = table.select(*wanted), full.select(*wanted)
        assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
