"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour clarity over scalability, and the tests compare query results against them.
They live in the ``sql`` directory of their query's package and read the datasets through views of
the same names. A ``${name}`` placeholder expands to another file's SQL, in parentheses.
Statements that report per column derive the columns from the rows, so they need at least one row.
"""

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named query has reference SQL. Estimates and models have no equivalent."""
    return name in _files()


def render_statement(name: str) -> str:
    """Return the named SQL statement with its placeholders expanded recursively."""
    template = _files()[name].read_text(encoding="utf-8").strip()
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{render_statement(match[1])}\n)", template
    )
