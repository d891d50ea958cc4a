"""Helpers for comparing a query's result against its reference SQL."""

import math
from collections.abc import Callable

import duckdb
import pyarrow as pa

from playlake.definitions import get_sql_definition

TABLES = ["activity_log", "song_catalog", "catalog_updates", "log_lines", "song_files"]


def run_in_duckdb(
    statement: str, data_dir: str, tables: list[str] = TABLES
) -> pa.Table:
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        # Sort on doubles last, so that floating-point error can't reorder rows that differ in other columns.
        return [repr(v) for v in row if not isinstance(v, float)] + [
            f"{v:.6e}" for v in row if isinstance(v, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(a, b) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_reference_sql(
    actual: pa.Table, query: Callable, data_dir: str
) -> None:
    """Assert that the schema and rows match the reference SQL. Surrogate keys it omits must be unique and non-null."""
    expected = run_in_duckdb(get_sql_definition(query), data_dir)
    if (
        "songplay_id" in actual.column_names
        and "songplay_id" not in expected.column_names
    ):
        ids = actual["songplay_id"]
        assert (
            ids.type == pa.int64()
            and ids.null_count == 0
            and len(ids.unique()) == len(ids)
        )
        actual = actual.drop_columns("songplay_id")
    assert_tables_equal(actual, expected)
