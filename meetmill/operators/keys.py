"""Key lookups whose cost scales with the number of keys rather than the size of the table.

Small key sets become a pushed-down filter that uses Parquet page statistics. Larger sets are broadcast if they are
known to fit, which avoids shuffling the table. Anything else falls back to a regular join.
"""

import zlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit

from meetmill.operators.common import semi_join_keys

FEW_KEYS, BROADCAST_KEYS = 100, 1_000_000

# Spark pushes up to ten IN-list values down to Parquet individually. Longer lists prune pages only by min and max.
_MAX_IN_LIST_SIZE = 10


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with ``OR`` as a balanced tree, since a long chain overflows the stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def isin_batched(key: str, values: Collection[int | str]) -> Column:
    return any_of(
        [col(key).isin(*batch) for batch in batched(sorted(values), _MAX_IN_LIST_SIZE)]
    )


def hash_bucket(key: str, buckets: int) -> Column:
    """Return the hash bucket of an integer or string key. Uses CRC32 so the driver can compute the same bucket."""
    return (crc32(col(key).cast("string")) % buckets).cast("int")


@dataclass(frozen=True)
class FewKeys:
    values: Collection[int | str]

    def pick(self, df: DataFrame, key: str) -> DataFrame:
        return df.filter(isin_batched(key, self.values))

    def by_bucket(self, buckets: int) -> dict[int, list[int | str]]:
        keys_by_bucket = {}
        for value in self.values:
            keys_by_bucket.setdefault(
                zlib.crc32(str(value).encode()) % buckets, []
            ).append(value)
        return keys_by_bucket


@dataclass(frozen=True)
class DistributedKeys:
    values: DataFrame
    fit_a_broadcast: bool

    def pick(self, df: DataFrame, key: str) -> DataFrame:
        keys = self.values.toDF(key)
        matched = (
            df.join(broadcast(keys), key, "left_semi")
            if self.fit_a_broadcast
            else semi_join_keys(df, keys, key)
        )
        return matched.select(df.columns)

    def buckets(self, buckets: int) -> set[int]:
        return {
            row[0]
            for row in self.values.toDF("key")
            .select(hash_bucket("key", buckets))
            .distinct()
            .collect()
        }


Keys = FewKeys | DistributedKeys


def build_key_set(df: DataFrame, column: str, max_rows: int | None = None) -> Keys:
    """Build a key set from a column's non-null values. Pass a known upper bound as ``max_rows`` to skip the count."""
    values = df.select(column).dropna()
    max_rows = values.count() if max_rows is None else max_rows
    if max_rows <= FEW_KEYS:
        return FewKeys({row[0] for row in values.collect()})
    return DistributedKeys(values, max_rows <= BROADCAST_KEYS)


def find_hot_keys(counts: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Return keys with at least ``1 / BROADCAST_KEYS`` of the total ``count``, so the result can always be broadcast."""
    total = counts.select(F.sum(count)).scalar()
    return counts.filter(col(count) >= total / BROADCAST_KEYS).select(keys)


def skew_join(df: DataFrame, lookup_df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Inner join ``df`` to a lookup table of any size on the columns of ``hot_keys`` (see :func:`find_hot_keys`).

    Rows with a hot key use a broadcast join, and only the rest are shuffled. The choice of hot keys affects
    performance, never the result. ``df`` is scanned twice, so it should come from a materialized table.
    """
    join_keys = hot_keys.columns
    hot_keys = broadcast(hot_keys)
    hot_matches = df.join(
        broadcast(lookup_df.join(hot_keys, join_keys, "left_semi")), join_keys
    )
    return hot_matches.unionByName(
        df.join(hot_keys, join_keys, "left_anti").join(lookup_df, join_keys)
    )
