"""Extract and aggregate by fields that exist only in the raw JSON of stored calls."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_variant_get, when

from meetmill.functions.json_values import (
    allow_duplicate_keys,
    is_boolean_sql,
    is_text_sql,
    parse_json_strict,
)
from meetmill.functions.text import coalesce_string
from meetmill.schemas import VARIANT, RAW_JSON


def with_raw_json(calls: DataFrame) -> DataFrame:
    """Parse ``raw_data`` into the ``RAW_JSON`` column unless it already exists. Malformed JSON yields null."""
    if RAW_JSON in calls.columns:
        return calls
    allow_duplicate_keys(calls.sparkSession)
    return calls.withColumn(RAW_JSON, parse_json_strict(col("raw_data"), VARIANT))


def with_raw_fields(calls: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add a string column for each name and JSON path in ``paths``, such as ``{"stage": "$.crm.stage"}``.

    Strings, integers and booleans are cast to string. Other types and missing values become empty strings.
    """
    variant_columns = {
        name: try_variant_get(RAW_JSON, path, "variant") for name, path in paths.items()
    }
    extracted = with_raw_json(calls).withColumns(variant_columns)
    is_scalar = {
        name: expr(f"{is_text_sql(f'`{name}`')} OR {is_boolean_sql(f'`{name}`')}")
        for name in paths
    }
    return extracted.drop(RAW_JSON).withColumns(
        {
            name: coalesce_string(when(is_scalar[name], col(name).cast("string")))
            for name in paths
        }
    )


def calls_by_raw_fields(calls: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Return the call count and total minutes, grouped by the given raw fields."""
    return (
        with_raw_fields(
            with_raw_json(calls).select(RAW_JSON, "duration_minutes"), paths
        )
        .groupBy(*paths)
        .agg(
            count("*").alias("call_count"),
            F.sum("duration_minutes").alias("total_duration"),
        )
    )
