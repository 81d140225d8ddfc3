"""Upsert, insert and delete by call id across the six tables. Functions return the new state without writing it.

A *revision* is a flattened document, or several documents of one call merged together. Each field takes the value
with the highest sequence number, so merging revisions is commutative, associative and idempotent.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    nvl2,
    regexp_replace,
    sha2,
    struct,
    when,
)

from meetmill.operators.common import earliest_per_key, replace_rows, union_all
from meetmill.schemas import CALLS
from meetmill.tables import CallTables, get_call_id_column

SEQUENCE_COLUMNS = ("load_seq", "duration_seq", "transcript_seq")

# Columns that keep their value when a document lacks the key, mapped to their sequence number columns.
_STICKY_COLUMNS = {
    "duration_minutes": "duration_seq",
    "transcript_data": "transcript_seq",
}
_OVERWRITTEN_COLUMNS = [
    name
    for name in CALLS.names
    if name not in {"id", "uuid", "created_at", "updated_at", *_STICKY_COLUMNS}
]


def merge_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest document per id, with the latest duration and transcript supplied by any of its documents."""
    merged = revisions.groupBy("id").agg(
        expr(
            f"max_by(struct({', '.join(_OVERWRITTEN_COLUMNS)}, questions), load_seq) AS document"
        ),
        *(max_by(column, seq).alias(column) for column, seq in _STICKY_COLUMNS.items()),
        *(F.max(seq).alias(seq) for seq in SEQUENCE_COLUMNS),
    )
    return merged.selectExpr("* EXCEPT (document)", "document.*")


def new_uuid(run_time: datetime) -> Column:
    """Generate a deterministic UUID from the id and first write time, so that task retries produce the same value."""
    digest = sha2(concat_ws("@", "id", lit(run_time.isoformat())), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )


def revised_calls(
    revisions: DataFrame, calls: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the rows to upsert into the calls table.

    An existing call keeps its UUID and creation time, and its duration or transcript if no document supplies one.
    """
    existing_calls = calls.select(
        "id", struct("uuid", "created_at", *_STICKY_COLUMNS).alias("stored")
    )
    existing = col("stored")
    upserts = (
        merge_revisions(revisions)
        .join(existing_calls, "id", "left")
        .withColumns(
            {
                "uuid": when(existing.isNull(), new_uuid(run_time)).otherwise(
                    existing["uuid"]
                ),
                "created_at": when(existing.isNull(), run_time).otherwise(
                    existing["created_at"]
                ),
                "updated_at": lit(run_time),
                **{
                    column: nvl2(seq, column, existing[column])
                    for column, seq in _STICKY_COLUMNS.items()
                },
            }
        )
    )
    return upserts.selectExpr(*CALLS.names, "questions", *SEQUENCE_COLUMNS)


def new_calls(revisions: DataFrame, calls: DataFrame, run_time: datetime) -> DataFrame:
    """Return the rows for an insert-only load: the earliest document of each id not already in ``calls``."""
    first_revisions = earliest_per_key(revisions, "id", "load_seq").join(
        calls, "id", "left_anti"
    )
    inserts = first_revisions.withColumns(
        {
            "uuid": new_uuid(run_time),
            "created_at": lit(run_time),
            "updated_at": lit(run_time),
        }
    )
    return inserts.selectExpr(*CALLS.names, "questions", *SEQUENCE_COLUMNS)


def load_marks(upserts: DataFrame, previous_sequences: DataFrame) -> DataFrame:
    """Return the upserted calls' sequence numbers. Values carried forward keep their previous sequence number."""
    joined = upserts.join(
        previous_sequences.select(
            "id", struct(*_STICKY_COLUMNS.values()).alias("earlier")
        ),
        "id",
        "left",
    )
    return joined.select(
        "id",
        "load_seq",
        *(
            coalesce(seq, f"earlier.{seq}").alias(seq)
            for seq in _STICKY_COLUMNS.values()
        ),
    )


def replace_calls(tables: CallTables, upserts: CallTables) -> CallTables:
    """Upsert calls by id. Their existing child rows are removed even if there are no replacements."""
    existing = tables.by_name()
    incoming = upserts.by_name()
    return CallTables.from_names(
        lambda name: replace_rows(
            existing[name],
            upserts.calls.select(col("id").alias(get_call_id_column(name))),
            incoming[name],
        )
    )


def delete_calls(tables: CallTables, ids: DataFrame) -> CallTables:
    """Remove the calls in ``ids.id``, cascading to their child rows."""
    existing = tables.by_name()
    return CallTables.from_names(
        lambda name: existing[name].join(
            ids.select(col("id").alias(get_call_id_column(name))),
            get_call_id_column(name),
            "left_anti",
        )
    )


def call_ids_by_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, id)`` for every row of the given tables."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", f"{get_call_id_column(name)} AS id")
        for name, df in tables.items()
    )


def with_child_row_counts(calls: DataFrame, tables: CallTables) -> DataFrame:
    """Add each call's row count in every child table, in a column named after that table."""
    children = tables.children()
    counts = (
        call_ids_by_table(children)
        .groupBy("id")
        .agg(*(count_if(col("table_name") == name).alias(name) for name in children))
    )
    return calls.join(counts, "id", "left").fillna(0, list(children))


def row_counts(tables: CallTables, name: str = "row_count") -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.selectExpr(f"'{table}' AS table_name", f"count(*) AS {name}")
        for table, df in tables.by_name().items()
    )


def rows_and_calls(tables: CallTables) -> DataFrame:
    """Return the row count and distinct call count of each table."""
    return union_all(
        df.agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(get_call_id_column(table)).alias("distinct_calls"),
        )
        for table, df in tables.by_name().items()
    )
