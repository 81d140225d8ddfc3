"""DataFrame utilities shared by the corpus operators."""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    lit,
    pmod,
    replace,
    split,
    when,
    xxhash64,
)

from meetmill.session import PersistFn, scratch_tables, session_settings

WHITE_SPACE = " \t\n\x0b\x0c\r"

_STEP_SETTINGS = {
    # A step's shuffle files are not read again once its result is written to a table.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so fall back to per-operator codegen above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@contextmanager
def steps(spark: SparkSession) -> Iterator[PersistFn]:
    """Configure a multi-step job and yield a function that writes a DataFrame to shared storage and reads it back.

    The scratch tables survive executor loss and are deleted when the context exits.
    """
    with session_settings(spark, _STEP_SETTINGS), scratch_tables(spark) as persist:
        yield persist


class _PickledWithCode:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickledWithCode(model))


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty tokens on ASCII whitespace. Null yields an empty array."""
    # Literal replace and split are several times faster than a regex.
    for char in WHITE_SPACE.strip(" "):
        text = replace(text, lit(char), lit(" "))
    return array_remove(split(coalesce(text, lit("")), " "), "")


def split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def trim_whitespace(text: Column) -> Column:
    """Strip surrounding ASCII whitespace. Trimming scans the whole string, so both ends are checked first."""
    is_padded = reduce(
        or_, (text.startswith(char) | text.endswith(char) for char in WHITE_SPACE)
    )
    return when(is_padded, btrim(text, lit(WHITE_SPACE))).otherwise(text)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def shard_rows(total_rows: int) -> int:
    """Return the rows per shard for a skewed group, keeping both shard size and shard count small."""
    return max(1000, math.isqrt(total_rows))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: list[str]
) -> DataFrame:
    """Left-join ``df``, which may be arbitrarily skewed on ``key``, to ``lookup_df`` (at most one row per key).

    The salt is a hash of the ``salt_by`` columns. Each lookup row is replicated only for salts that occur with its key.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_col = unique_column_name(df, "lane")
    df = df.withColumn(salt_col, pmod(xxhash64(*salt_by), lit(num_salts)))
    salted_lookup_df = df.select(key, salt_col).distinct().join(lookup_df, key)
    return df.join(salted_lookup_df, [key, salt_col], "left").drop(salt_col)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and return its output with the original columns of ``docs``, dropping any that it adds."""
    input_cols = [name for name in ("doc_id", "source", "text") if name in docs.columns]
    aliases = [
        name if name in input_cols else f"carried_{idx}"
        for idx, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
