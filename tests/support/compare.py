"""Helpers for comparing query results as multisets, ignoring row order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _to_multiset(rows: Iterable[dict]) -> Counter:
    def normalize_value(value):
        return f"{round(value, 9) + 0.0:.8g}" if isinstance(value, float) else value

    return Counter(
        tuple((name, normalize_value(row[name])) for name in sorted(row))
        for row in rows
    )


def assert_rows_equal(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    actual_counts = _to_multiset(
        actual if isinstance(actual, list) else collect_records(actual)
    )
    expected_counts = _to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not (unexpected or missing), f"unexpected: {unexpected}\nmissing: {missing}"


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()
