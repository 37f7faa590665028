"""Plain-SQL statements of what the jobs compute, for cross-checking.

Each ``.sql`` file beside a job states the same result in DuckDB's dialect
over the raw feed tables (registered as views under their table names).
``{norm:expr}`` marks the name normalisation, and ``{matches}`` the match
table; both are expanded here so every statement stays self-contained.
"""

from __future__ import annotations

import re
from importlib import resources


def norm_sql(expr: str) -> str:
    """DuckDB form of the team-name normalisation of ``expr``."""
    folded = f"replace(replace(replace(nfc_normalize({expr}), chr(160), ' '), chr(8239), ' '), chr(8201), ' ')"
    lowered = f"translate(lower({folded}), '’‘`´', '''''''''')"
    kept = f"regexp_replace({lowered}, '[^a-z0-9äöüß'' .\\-]', '', 'g')"
    return f"regexp_replace(trim({kept}), ' {{2,}}', ' ', 'g')"


def venue_sql(expr: str) -> str:
    """DuckDB form of the venue spelling key of ``expr``."""
    folded = f"replace(replace(replace(nfc_normalize({expr}), chr(160), ' '), chr(8239), ' '), chr(8201), ' ')"
    return f"regexp_replace(trim(lower({folded})), '\\s+', ' ', 'g')"


def _fragment(package: str, name: str) -> str | None:
    path = resources.files(package).joinpath(f"_{name}.sql")
    if not path.is_file():
        return None
    return path.read_text(encoding="utf-8")


def expand(text: str, package: str = "homefield.plans.sql") -> str:
    """Expand ``{norm:expr}``, ``{matches}`` and ``{fragment}`` markers.

    A fragment is a file ``_<fragment>.sql`` of ``package``.
    """
    def sub(m: re.Match) -> str:
        body = _fragment(package, m.group(1))
        return m.group(0) if body is None else expand(body, package)

    text = re.sub(r"\{([a-z_]+)\}", lambda m: m.group(0) if m.group(1) == "matches" else sub(m), text)
    text = re.sub(r"\{norm:([^{}]+)\}", lambda m: norm_sql(m.group(1)), text)
    text = re.sub(r"\{venue:([^{}]+)\}", lambda m: venue_sql(m.group(1)), text)
    if "{matches}" in text:
        text = text.replace("{matches}", "(" + match_table_sql() + ")")
    return text


def query_sql(name: str) -> str:
    """The plain-SQL statement of the registered analysis ``name``."""
    return read_sql("homefield.plans.sql", f"{name}.sql")


def read_sql(package: str, name: str) -> str:
    """Load ``name`` from ``package`` and expand its markers."""
    return expand(resources.files(package).joinpath(name).read_text(encoding="utf-8"))


def match_table_sql() -> str:
    raw = resources.files("homefield.sources").joinpath("match_table.sql").read_text(encoding="utf-8")
    body = "\n".join(line for line in raw.splitlines() if not line.lstrip().startswith("--"))
    return expand(body)
