"""Reference implementations of the queries in plain DuckDB SQL over the source tables.

Each package keeps these statements in its ``sql`` directory. They favour readability over
scalability, and the tests compare the Spark jobs against them. ``${name}`` includes another file.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Estimates and trained models have none."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load the statement in ``<name>.sql`` with all includes expanded."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Recursively replace every ``${name}`` with the contents of ``<name>.sql``."""
    template = Template(statement.strip())
    return template.substitute(
        {name: load_plain_sql(name) for name in template.get_identifiers()}
    )
