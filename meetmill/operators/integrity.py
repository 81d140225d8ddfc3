"""Checks for the unique, foreign key and not-null constraints that file-based tables do not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from meetmill.operators.common import join_aggregates, union_all
from meetmill.operators.merge import with_child_row_counts
from meetmill.tables import CALLS_TABLE, CHILD_TABLES, CallTables, get_call_id_column

UNIQUE_KEYS = {
    ("stored_calls", "duplicate_id"): ["id"],
    ("stored_calls", "duplicate_uuid"): ["uuid"],
    ("call_participants", "duplicate_speaker"): ["call_id", "speaker_id"],
}
REQUIRED_COLUMNS = {
    "stored_calls": ["id", "url", "title", "call_date", "date_formatted", "raw_data"],
    "call_participants": ["speaker_id", "name"],
    "call_topics": ["title"],
    "call_takeaways": ["takeaway"],
    "call_next_steps": ["step"],
    "call_questions": ["question"],
}
RULES = [
    *UNIQUE_KEYS,
    *((table, "orphan") for table in CHILD_TABLES),
    *((table, "null_required") for table in REQUIRED_COLUMNS),
]

# Maps each child table to the calls column that stores its row count.
STORED_COUNT_COLUMNS = {
    "call_participants": "participant_count",
    "call_topics": "topics_count",
    "call_takeaways": "key_takeaways_count",
    "call_next_steps": "next_steps_count",
    "call_questions": "questions_count",
}

# These hold nearly all of the calls table's bytes. Violation records exclude them so that checks never shuffle them.
_PAYLOAD_COLUMNS = ("raw_data", "summary_data", "participants_data", "transcript_data")


def violating_rows(tables: CallTables) -> DataFrame:
    """Return one record per rule and violating row, with the row serialized as JSON."""
    tables_by_name = tables.by_name()

    def find_violations(table: str, rule: str) -> DataFrame:
        df = tables_by_name[table]
        if rule == "null_required":
            return df.filter(
                " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS[table])
            )
        if rule == "orphan":
            call_ids = tables_by_name[CALLS_TABLE].selectExpr("id AS call_id")
            return df.dropna(subset="call_id").join(call_ids, "call_id", "left_anti")
        unique_key = UNIQUE_KEYS[table, rule]
        return join_aggregates(
            df,
            df.groupBy(unique_key).count().filter("count > 1"),
            unique_key,
            "left_semi",
        )

    return union_all(
        find_violations(table, rule)
        .drop(*_PAYLOAD_COLUMNS)
        .selectExpr(
            f"'{table}' AS table_name",
            f"'{rule}' AS rule",
            f"{get_call_id_column(table)} AS call_id",
            "to_json(struct(*), map('ignoreNullFields', 'false')) AS record",
        )
        for table, rule in RULES
    )


def violation_counts(violations: DataFrame) -> DataFrame:
    """Count the violating rows for every rule, including rules with no violations."""
    values_sql = ", ".join(f"('{table}', '{rule}')" for table, rule in RULES)
    rules = violations.sparkSession.sql(
        f"VALUES {values_sql} AS rules(table_name, rule)"
    )
    violation_flags = violations.select("table_name", "rule", lit(1).alias("row"))
    return (
        union_all([violation_flags, rules])
        .groupBy("table_name", "rule")
        .agg(count("row").alias("violations"))
    )


def count_mismatches(tables: CallTables) -> DataFrame:
    """Return each call and child table whose stored and actual row counts differ, as after a failed or duplicate load."""
    calls = with_child_row_counts(
        tables.calls.select("id", *STORED_COUNT_COLUMNS.values()), tables
    )
    stack_args = ", ".join(
        f"'{table}', bigint(coalesce({count_col}, 0)), {table}"
        for table, count_col in STORED_COUNT_COLUMNS.items()
    )
    unpivoted = calls.selectExpr(
        "id",
        f"stack({len(STORED_COUNT_COLUMNS)}, {stack_args}) AS (child_table, stored_count, actual_count)",
    )
    return unpivoted.filter("stored_count != actual_count")
