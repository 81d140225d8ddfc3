"""Readers for Parquet tables stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from meetmill.operators.common import empty_dataframe
from meetmill.schemas import TABLES
from meetmill.session import repartition_for_parsing
from meetmill.tables import CallTables


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning by its first column if the session is configured to."""
    return repartition_for_parsing(
        read_table(spark, data_dir, name), TABLES[name].names[0]
    )


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_calls")


def read_call_tables(spark: SparkSession, data_dir: str) -> CallTables:
    return CallTables.from_names(lambda name: read_table(spark, data_dir, name))


def read_calls_without_children(spark: SparkSession, data_dir: str) -> CallTables:
    """Read the calls table with empty child tables, for jobs that do not need child rows."""
    return CallTables.from_names(
        lambda name: empty_dataframe(spark, TABLES[name])
    )._replace(calls=read_calls(spark, data_dir))
