"""Betting-price expressions: implied probabilities and margins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Opening 1X2 price columns per bookmaker, prefix of ``<book>h/d/a``.
OPENING_BOOKS = ["b365", "bw", "iw", "ps", "wh", "vc", "max", "avg"]
#: Preference order of price triples for the market probability: closing
#: Pinnacle, opening Pinnacle, Bet365, William Hill, Interwetten, VC Bet.
TRIPLE_PREFERENCE = ["psc", "ps", "b365", "wh", "iw", "vc"]


def complete_triple(h: Column, d: Column, a: Column) -> Column:
    """True when all three prices exist and are positive."""
    return h.isNotNull() & d.isNotNull() & a.isNotNull() & (h > 0) & (d > 0) & (a > 0)


def implied(h: Column, d: Column, a: Column) -> tuple[Column, Column, Column]:
    """Normalised inverse prices ``(p_home, p_draw, p_away)``; null unless complete."""
    ok = complete_triple(h, d, a)
    total = 1.0 / h + 1.0 / d + 1.0 / a
    return (F.when(ok, (1.0 / h) / total), F.when(ok, (1.0 / d) / total),
            F.when(ok, (1.0 / a) / total))


def overround(h: Column, d: Column, a: Column) -> Column:
    """Sum of inverse prices minus one; null unless complete."""
    return F.when(complete_triple(h, d, a), 1.0 / h + 1.0 / d + 1.0 / a - 1.0)


def choose_triple(columns: list[str]) -> str | None:
    """First preferred price triple whose three columns exist in a schema."""
    have = set(columns)
    for prefix in TRIPLE_PREFERENCE:
        if {f"{prefix}h", f"{prefix}d", f"{prefix}a"} <= have:
            return prefix
    return None


def mean_positive(cols: list[Column]) -> Column:
    """Mean of the non-null positive values among ``cols``; null when none."""
    arr = F.filter(F.array(*[c.cast("double") for c in cols]), lambda x: x.isNotNull() & (x > 0))
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))
