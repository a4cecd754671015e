"""Helpers for comparing results with the reference SQL and reading job output."""

import csv
import math
from pathlib import Path
from urllib.parse import unquote

import duckdb
from pyspark.sql import DataFrame

from tillroll.schemas import TABLE_SCHEMAS


def create_database(root) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each table under ``root``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(root, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, statement: str, root) -> int:
    """Assert that column names and rows match the SQL result, and return the row count."""
    expected = create_database(root).sql(statement)
    assert actual_df.columns == list(expected.columns)
    expected_rows = expected.fetchall()
    assert_same_rows(actual_df, expected_rows)
    return len(expected_rows)


def read_csv_parts(directory) -> dict[tuple, list[list[list[str]]]]:
    """Read the rows of each CSV part file under ``directory``, grouped by partition values."""
    partitions = {}
    for path in sorted(Path(directory).rglob("part-*")):
        partition_dirs = path.relative_to(directory).parts[:-1]
        with path.open(newline="", encoding="utf-8") as file:
            key = tuple(unquote(name.rpartition("=")[2]) for name in partition_dirs)
            partitions.setdefault(key, []).append(list(csv.reader(file)))
    return partitions


def read_csv_tables(directory) -> dict[tuple, list[list[str]]]:
    """Concatenate each partition's files from ``read_csv_parts`` in order, keeping one header."""
    tables = {}
    for key, parts in read_csv_parts(directory).items():
        assert all(part[0] == parts[0][0] for part in parts)
        tables[key] = [parts[0][0], *(row for part in parts for row in part[1:])]
    return tables


def to_csv_cells(row) -> list[str]:
    """Convert a row's values to CSV cell strings, with None as an empty string."""
    return ["" if value is None else str(value) for value in row]


def get_file_mtimes(directory) -> dict[Path, int]:
    """Return the mtime of each file under ``directory``, to check that a job did not rewrite it."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return non_float_keys, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
