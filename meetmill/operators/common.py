"""DataFrame helpers shared by most operators."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    max_by,
    min_by,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

EXTRACTED = "extracted"


def filter_extracted(calls: DataFrame) -> DataFrame:
    """Return the extracted calls used in statistics, excluding test and archived calls."""
    return calls.filter(col("status") == EXTRACTED)


def join_extracted_calls(
    child_df: DataFrame, calls: DataFrame, *call_columns: Column | str
) -> DataFrame:
    """Inner join child rows to extracted calls, adding the given call columns."""
    return child_df.join(
        filter_extracted(calls).select(col("id").alias("call_id"), *call_columns),
        "call_id",
    )


def semi_join_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in ``keys``. Keys are deduplicated first, so each is shuffled only once per task."""
    return join_aggregates(df, keys.select(key).distinct(), [key], "left_semi")


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to per-key aggregates while allowing hot keys to be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, but an aggregate is
    already partitioned by its keys. Wrapping the join keys in a no-op expression hides that from the planner.
    """
    return df.join(
        aggregates.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def top_n(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``place``. Only those rows reach the single-partition window."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def latest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the maximum ``order_by`` value for each key.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key regardless of skew.
    """
    row = struct(*(name for name in df.columns if name != key))
    return df.groupBy(key).agg(max_by(row, order_by).alias("row")).select(key, "row.*")


def earliest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the minimum ``order_by`` value for each key."""
    row = struct(*(name for name in df.columns if name != key))
    return df.groupBy(key).agg(min_by(row, order_by).alias("row")).select(key, "row.*")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse the same text
    repeatedly. It does not inline the output of a generator.
    """
    return explode(array(expr))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    return spark.sql(
        f"SELECT inline(cast(array() AS array<{schema.simpleString()}>)) LIMIT 0"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def replace_rows(df: DataFrame, keys: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Delete all rows matching ``keys`` and insert ``new_rows``. Keys without new rows are simply deleted."""
    return (
        df.join(keys, keys.columns, "left_anti")
        .unionByName(new_rows)
        .select(*df.columns)
    )
