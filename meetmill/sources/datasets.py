"""Writers for output datasets. Each fails if the path exists and returns the dataset read back from storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Preserve null fields, strings of any length, and the microseconds that Spark's default format drops.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "maxStringLen": str(2**31 - 1),
}


def save_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def save_json(frame: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 JSON Lines."""
    frame.write.options(**JSON_OPTIONS).json(path)
    return (
        frame.sparkSession.read.schema(frame.schema).options(**JSON_OPTIONS).json(path)
    )


def save_texts(texts_df: DataFrame, path: str) -> DataFrame:
    """Write rendered texts, one per row, sorting each file by call id for data skipping in :func:`read_call_texts`."""
    return save_table(texts_df.sortWithinPartitions("call_id"), path)


def read_call_texts(spark: SparkSession, path: str, call_id: str) -> DataFrame:
    return spark.read.parquet(path).filter(col("call_id") == call_id)
