"""Physical table layouts that let Spark read only the data a query needs.

No indexes are involved. Partition pruning skips files, and within a sorted file Parquet statistics skip
row groups and pages.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    last_day,
    lit,
    unix_date,
)
from pyspark.sql.types import StructType

from meetmill.functions.dates import truncate_to_month
from meetmill.operators.common import empty_dataframe
from meetmill.operators.keys import (
    FewKeys,
    Keys,
    DistributedKeys,
    any_of,
    hash_bucket,
    isin_batched,
)
from meetmill.schemas import CALL_MONTH, DATE, INT, TEXT, build_struct
from meetmill.sources.datasets import JSON_OPTIONS
from meetmill.sources.filesystem import Location

# Config key for the target rows per bucket of a keyed table, and the default bucket size in Parquet pages.
BUCKET_ROWS = "spark.meetmill.bucketRows"
BUCKET_PAGES = 1024


class TableFolders(NamedTuple):
    """A subset of a table's data directories, with ``names`` relative to ``base``."""

    spark: SparkSession
    base: str
    names: Sequence[str]
    schema: StructType

    def load(
        self, partition_schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        # Declare partition columns explicitly, because an empty write leaves no directories for partition discovery.
        schema = StructType([*self.schema, *partition_schema])
        if not self.names:
            return empty_dataframe(self.spark, schema)
        paths = [f"{self.base}/{name}" for name in self.names]
        return self.spark.read.load(
            paths, file_format, schema, basePath=self.base, **JSON_OPTIONS
        )


@dataclass(frozen=True)
class PlainLayout:
    """An unbucketed layout. If set, ``arrange`` sorts the rows and adds the integer ``partition_by`` column, if any."""

    file_format: str = "parquet"
    arrange: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None

    def save(self, df: DataFrame, key: str | None, base_path: str, folder: str) -> str:
        """Write rows to a new directory under ``base_path`` and return the relative path to load them from."""
        writer = (self.arrange(df) if self.arrange else df).write.options(
            **JSON_OPTIONS
        )
        writer.save(
            f"{base_path}/{folder}", self.file_format, partitionBy=self.partition_by
        )
        return folder

    def saved_name(self, spark: SparkSession, base_path: str, folder: str) -> str:
        """Return the relative path that :meth:`save` returned for ``folder``."""
        return folder

    def load(self, folders: TableFolders) -> DataFrame:
        return folders.load(
            (
                build_struct(**{self.partition_by: INT})
                if self.partition_by
                else build_struct()
            ),
            self.file_format,
        )

    def find(self, folders: TableFolders, key: str, keys: Keys) -> DataFrame:
        return keys.pick(self.load(folders), key)


@dataclass(frozen=True)
class BucketedLayout:
    """A layout hash-partitioned by key, with files sorted by key and up to ``page_rows`` rows per Parquet page.

    The bucket count scales with each write's row count, so bucket size stays constant as the table grows, as does the
    cost of a key lookup: one bucket's footers and one page. With ``dated_by``, each bucket is also partitioned by the
    ``CALL_MONTH`` of that date column, so a month filter prunes all other months.
    """

    page_rows: int
    dated_by: str | None = None

    @property
    def _partitions(self) -> StructType:
        return build_struct(
            key_bucket=INT, **({CALL_MONTH: DATE} if self.dated_by else {})
        )

    def save(self, df: DataFrame, key: str, base_path: str, folder: str) -> str:
        rows_per_bucket = int(
            df.sparkSession.conf.get(BUCKET_ROWS, str(BUCKET_PAGES * self.page_rows))
        )
        num_buckets = max(math.ceil(df.count() / rows_per_bucket), 1)
        partition_cols = self._partitions.names
        folder = f"{folder}/buckets={num_buckets}"
        df = df.withColumn("key_bucket", hash_bucket(key, num_buckets))
        # Partition filters are not pushed down to Parquet. A data column lets each file check only its bucket's keys.
        df = df.withColumn(
            "bucket_label", concat("key_bucket", lit(f" of {num_buckets}"))
        )
        if self.dated_by:
            df = df.withColumn(CALL_MONTH, truncate_to_month(self.dated_by))
        # Rebalancing writes one file per small partition and splits a skewed key or month across several files.
        writer = (
            df.hint("rebalance", *partition_cols)
            .sortWithinPartitions(*partition_cols, key)
            .write
        )
        writer.option("parquet.page.row.count.limit", self.page_rows).parquet(
            f"{base_path}/{folder}", None, partition_cols
        )
        return folder

    def saved_name(self, spark: SparkSession, base_path: str, folder: str) -> str:
        return f"{folder}/{Location(spark, f'{base_path}/{folder}').last_name('buckets=*')}"

    def _load(self, folders: TableFolders, predicate: Column) -> DataFrame:
        internal_schema = build_struct(bucket_label=TEXT, buckets=INT)
        df = folders.load(StructType([*internal_schema, *self._partitions]))
        return df.filter(predicate).drop(*internal_schema.names, "key_bucket")

    def load(self, folders: TableFolders) -> DataFrame:
        return self._load(folders, lit(True))

    def find(self, folders: TableFolders, key: str, keys: Keys) -> DataFrame:
        bucket_counts = {
            name: int(re.search(r"buckets=(\d+)$", name)[1]) for name in folders.names
        }
        lookup = self._find_few if isinstance(keys, FewKeys) else self._find_many
        df = lookup(folders, bucket_counts, key, keys)
        return self._in_own_months(df, key, keys) if self.dated_by else df

    def _find_few(
        self,
        folders: TableFolders,
        bucket_counts: Mapping[str, int],
        key: str,
        keys: FewKeys,
    ) -> DataFrame:
        # Pass explicit bucket paths, because Spark would otherwise list every bucket before pruning.
        paths = (
            f"{name}/key_bucket={bucket}"
            for name, count in bucket_counts.items()
            for bucket in keys.by_bucket(count)
        )
        existing_paths = [
            name
            for name in paths
            if Location(folders.spark, f"{folders.base}/{name}").exists()
        ]
        bucket_predicates = [
            (col("bucket_label") == f"{bucket} of {count}") & isin_batched(key, values)
            for count in set(bucket_counts.values())
            for bucket, values in keys.by_bucket(count).items()
        ]
        return self._load(
            folders._replace(names=existing_paths), any_of(bucket_predicates)
        )

    def _find_many(
        self,
        folders: TableFolders,
        bucket_counts: Mapping[str, int],
        key: str,
        keys: DistributedKeys,
    ) -> DataFrame:
        target_buckets = {
            count: keys.buckets(count) for count in set(bucket_counts.values()) - {1}
        }
        bucket_predicates = (
            f"(buckets != {count} OR key_bucket IN ({', '.join(map(str, [-1, *bucket_ids]))}))"
            for count, bucket_ids in target_buckets.items()
            if len(bucket_ids) < count
        )
        return keys.pick(
            self._load(folders, expr(" AND ".join(bucket_predicates) or "true")), key
        )

    def _in_own_months(self, df: DataFrame, key: str, keys: Keys) -> DataFrame:
        """Prune to the month partitions that contain the keys, scanning only the key column to find them."""
        epoch_day_col = unix_date(CALL_MONTH)
        if not isinstance(keys, FewKeys):
            return df.filter(
                any_of(
                    [
                        epoch_day_col.eqNullSafe(start_day)
                        for [start_day] in df.select(epoch_day_col).distinct().collect()
                    ]
                )
            )
        keys_by_month = defaultdict(set)
        for start_day, value in df.select(epoch_day_col, key).distinct().collect():
            keys_by_month[start_day].add(value)
        # Also filter on the date column, so Parquet does not search other months' pages for a key.
        date_col = col(self.dated_by)
        month_predicates = []
        for start_day, values in keys_by_month.items():
            month = date_from_unix_date(lit(start_day))
            in_month = (
                date_col.isNull()
                if start_day is None
                else date_col.between(month, last_day(month))
            )
            month_predicates.append(
                col(CALL_MONTH).eqNullSafe(month) & in_month & isin_batched(key, values)
            )
        return df.filter(any_of(month_predicates))


Layout = PlainLayout | BucketedLayout

# Layouts for wide tables that contain transcripts and for narrow tables with a few short columns.
WIDE_ROWS = BucketedLayout(page_rows=64)
NARROW_ROWS = BucketedLayout(page_rows=256)
