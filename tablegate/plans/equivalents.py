"""Equivalent DuckDB queries used to cross-check plan results in tests.

Each plan's query is in ``sql/<plan>.sql``. Within a query, ``{{name}}`` includes
``sql/shared/<name>.sql``, and ``{{name text}}`` also substitutes ``text`` for each ``$1``.
"""

from __future__ import annotations

import re
from importlib.resources import files

from tablegate.plans.dataset import Plan

_SQL_FOLDER = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?(.*?)\}\}")


def has_equivalent_sql(plan: Plan) -> bool:
    return (_SQL_FOLDER / f"{plan.__name__}.sql").is_file()


def load_equivalent_sql(plan: Plan) -> str:
    """Load the plan's equivalent query, which expects each dataset table to be registered as a view of the same name."""
    return expand_includes(
        (_SQL_FOLDER / f"{plan.__name__}.sql").read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    """Recursively replace every ``{{name}}`` in a query with the shared SQL of that name."""

    def resolve_include(match: re.Match) -> str:
        shared_sql = (_SQL_FOLDER / "shared" / f"{match[1]}.sql").read_text(
            encoding="utf-8"
        )
        return expand_includes(shared_sql.replace("$1", match[2]))

    return _INCLUDE_PATTERN.sub(resolve_include, sql).strip()
