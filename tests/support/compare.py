"""Order-insensitive comparison of job output with expected rows, with a tolerance for floats."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = dict(
    VARCHAR="string", INTEGER="int", BLOB="binary", TIMESTAMP="timestamp_ntz"
)


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _query_duckdb(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    conn = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
            path.stem
        )
    return conn.sql(sql)


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _query_duckdb(data_dir, sql).fetchall()


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        is_close = math.isclose(
            left, right, rel_tol=min(tolerance, 1e-9), abs_tol=tolerance
        )
        return is_close or (math.isnan(left) and math.isnan(right))
    return left == right


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    row_tuples = map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
    return sorted(
        row_tuples, key=lambda row: [str(x) for x in row if not isinstance(x, float)]
    )


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order. Non-float columns, the sort key, must distinguish rows."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r:.400} is not {expected_row!r:.400}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, tolerance: float = 1e-9
) -> None:
    expected = _query_duckdb(data_dir, sql)
    expected_dtypes = [
        (name, _to_spark_type(str(t)))
        for name, t in zip(expected.columns, expected.types)
    ]
    assert (
        result.dtypes == expected_dtypes
    ), f"{result.dtypes} are not {expected_dtypes}"
    assert_rows_equal(result, expected.fetchall(), tolerance)


def check_each_dir(data_dirs: list[str], check: Callable[[str], None]) -> None:
    """Run `check` on all directories concurrently, annotating any failure with its directory."""

    def run_check(data_dir: str) -> None:
        try:
            check(data_dir)
        except Exception as error:
            error.add_note(f"with the tables in {data_dir}")
            raise

    with ThreadPoolExecutor(len(data_dirs)) as pool:
        list(pool.map(run_check, data_dirs))


def check_against_sql(
    spark, data_dirs: list[str], job, sql: str, tolerance: float = 1e-9
) -> None:
    check_each_dir(
        data_dirs,
        lambda data_dir: assert_matches_sql(
            job(spark, data_dir), data_dir, sql, tolerance
        ),
    )
