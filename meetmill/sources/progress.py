"""The progress log: a directory that records every attempt to process a call."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline, lit

from meetmill.functions.dates import parse_iso_timestamp
from meetmill.operators.common import empty_dataframe, union_all
from meetmill.operators.manifest import FAILED, PROCESSED
from meetmill.schemas import PROGRESS_LOG, TEXT, TEXT_ARRAY, build_struct, records
from meetmill.sources.filesystem import Location

PROGRESS_FILE = build_struct(
    processed_ids=TEXT_ARRAY,
    failed_ids=records(id=TEXT, title=TEXT, error=TEXT, timestamp=TEXT),
)


def read_progress_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON progress file, or a directory of them, as one row per attempt. A missing path returns no rows."""
    if not Location(spark, path).exists():
        return empty_dataframe(spark, PROGRESS_LOG)
    progress_df = spark.read.schema(PROGRESS_FILE).json(
        path, multiLine=True, mode="FAILFAST", pathGlobFilter="*.json"
    )
    processed_df = progress_df.select(
        explode("processed_ids").alias("call_id"), lit(PROCESSED).alias("outcome")
    )
    failed_df = progress_df.select(inline("failed_ids")).select(
        col("id").alias("call_id"),
        lit(FAILED).alias("outcome"),
        "title",
        "error",
        parse_iso_timestamp(col("timestamp")).alias("attempted_at"),
    )
    return union_all([processed_df, failed_df])


class ProgressLog:
    """A log that combines a directory's JSON progress files with the attempts that runs append under it.

    ``history_df`` adds attempts that are stored elsewhere.
    """

    def __init__(
        self, spark: SparkSession, log_dir: str, history_df: DataFrame | None = None
    ):
        self._spark = spark
        self._folder = log_dir
        self._appended = f"{log_dir}/attempts"
        self._earlier = [] if history_df is None else [history_df]

    def read(self) -> DataFrame:
        dfs = [read_progress_files(self._spark, self._folder), *self._earlier]
        if Location(self._spark, self._appended).exists():
            dfs.append(self._spark.read.schema(PROGRESS_LOG).parquet(self._appended))
        return union_all(dfs)

    def append(self, attempts_df: DataFrame) -> None:
        attempts_df.select(PROGRESS_LOG.names).write.parquet(
            self._appended, mode="append"
        )
