"""Reference SQL definitions that specify each query's result, without regard to performance.

Each definition lives in the `sql` directory next to its query and runs on DuckDB against the source tables. The tests
compare every query with its definition, which also documents the exact null handling and tie-breaking rules.
"""

from collections.abc import Callable
from importlib import resources


def common_terms() -> str:
    """Return the `WITH` clause of shared CTEs for the plays, the star schema tables and the parsed JSON."""
    return (resources.files(__package__) / "common_terms.sql").read_text(
        encoding="utf-8"
    )


def get_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no exact expected result."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    return f"{common_terms()}\nSELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
