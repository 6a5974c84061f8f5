"""Reference SQL that defines the expected query results, independent of the Spark implementation."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def statement_names() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def statement(name: str) -> str:
    """Load a query's DuckDB SQL, which reads from views named after the input tables."""
    return expand_shared_subqueries(
        (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_shared_subqueries(sql: str) -> str:
    """Replace each `${name}` placeholder with the contents of `sql/shared/<name>.sql` as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{statement(f'shared/{match[1]}')})", sql
    )
