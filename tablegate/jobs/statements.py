"""Split a SQL script into statements. Parsing them is left to Spark.

Spark can run a whole script as a ``BEGIN ... END`` block, but that collects the result of every
query. Running statements individually keeps each query a DataFrame, so its rows are checked on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

_TOKEN = re.compile(
    r"""(?P<comment> --[^\r\n]* | /\* )
      | \b[rR](?: '[^']*' | "[^"]*" )
      | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*`
      | \w+ | \S""",
    re.VERBOSE | re.DOTALL,
)
_COMMENT_DELIMITER = re.compile(r"/\*|\*/")
_QUERY_START_TOKENS = {"select", "with", "from", "values", "table", "("}


@dataclass(frozen=True)
class Statement:
    text: str
    is_query: bool


def split_statements(script: str) -> list[Statement]:
    """Split a script on semicolons outside comments, literals and quoted identifiers. The final one is optional."""
    statements, first_token, position = [], None, 0

    def append_statement(end: int) -> None:
        if first_token is not None:
            statements.append(
                Statement(
                    script[first_token.start() : end],
                    first_token[0].lower() in _QUERY_START_TOKENS,
                )
            )

    while token := _TOKEN.search(script, position):
        position = (
            _find_comment_end(script, token.start())
            if token[0] == "/*"
            else token.end()
        )
        if token[0] == ";":
            append_statement(token.start())
            first_token = None
        elif first_token is None and not token["comment"]:
            first_token = token
    append_statement(len(script))
    return statements


def _find_comment_end(script: str, start: int) -> int:
    """Return the offset just past the block comment at ``start``. Block comments can be nested in Spark SQL."""
    depth = 0
    for delimiter in _COMMENT_DELIMITER.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if depth == 0:
            return delimiter.end()
    raise ValueError("A comment is never closed")
