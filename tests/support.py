"""Helpers for comparing DataFrames with each other, expected rows and DuckDB results, and for collecting metrics."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from meetmill.schemas import TABLES
from meetmill.session import session_settings


def load_duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _plain(value: object) -> object:
    if isinstance(value, Row):
        return {name: _plain(field) for name, field in value.asDict().items()}
    if isinstance(value, list):
        return [_plain(item) for item in value]
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples of Python values, converting structs to dicts and timestamps to UTC."""
    return [tuple(map(_plain, row)) for row in df.collect()]


def _sort_key(value: object) -> str:
    if isinstance(value, (tuple, list)):
        return repr([_sort_key(item) for item in value])
    if isinstance(value, datetime):
        return repr(value.timestamp())
    return f"{value:.5g}" if isinstance(value, float) else repr(value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            row, expected_row
        ), f"{row} is not {expected_row} ({len(actual_rows)} rows for {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}"


def assert_dataframes_equal(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df, collect_rows(expected_df))


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, statement: str
) -> None:
    cursor = connection.execute(statement)
    columns = [column[0] for column in cursor.description]
    assert df.columns == columns, f"{df.columns} are not {columns}"
    assert_rows_equal(df, cursor.fetchall())


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes a local session reads from files while the action runs."""

    def get_total_bytes_read() -> int:
        counters = getattr(
            spark._jvm, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(counter.getBytesRead() for counter in counters)

    bytes_before = get_total_bytes_read()
    # Vectored reads would bypass the counters, and the default 64 KB read-ahead would inflate the byte count.
    io_settings = {
        "parquet.hadoop.vectored.io.enabled": "false",
        "fs.file.impl.disable.cache": "true",
    }
    with session_settings(spark, {**io_settings, "io.file.buffer.size": "512"}):
        action()
    return get_total_bytes_read() - bytes_before


def sum_plan_metric(df: DataFrame, name: str) -> int:
    """Execute the DataFrame and sum the named Spark metric over all nodes of its physical plan."""

    def sum_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_subtree(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        metric = node.metrics().get(name)
        children = node.children()
        children_total = sum(
            sum_subtree(children.apply(index)) for index in range(children.size())
        )
        return children_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
