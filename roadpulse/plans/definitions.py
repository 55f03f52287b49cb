"""Reference SQL queries that define the plans' expected output, which the tests run in DuckDB.

Each query is stored next to its plan and favours obvious correctness over performance. A ``${name}``
placeholder expands to the contents of another such file, in parentheses.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the fully expanded SQL query, which reads from views named after the input tables."""
    return expand_placeholders(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the named definition as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)
