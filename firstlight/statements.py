"""Reference implementations of the exact queries in plain DuckDB SQL.

The statements are short and not designed to scale. They document the expected results and let
tests check the Spark code against a second engine. Each is stored next to its query's module and
may use the common table expressions (CTEs) in ``inputs.sql``.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_INPUTS = _PACKAGE / "inputs.sql"


def list_sql_queries() -> list[str]:
    """List the names of the queries that have reference SQL."""
    return sorted(path.stem for path in _PACKAGE.rglob("*.sql") if path != _INPUTS)


def statement(query_name: str) -> str:
    """Return a query's self-contained SQL, which reads views named after the input tables."""
    (path,) = _PACKAGE.rglob(f"{query_name}.sql")
    return prepend_input_ctes(path.read_text())


def prepend_input_ctes(sql: str) -> str:
    """Prepend the CTEs from ``inputs.sql`` to a query."""
    return f"{_INPUTS.read_text()}SELECT * FROM (\n{sql})"
