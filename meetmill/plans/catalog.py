"""Expose the six tables, three statistics views and the period summary function to Spark SQL."""

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from meetmill.operators.common import union_all
from meetmill.schemas import CALL_TABLES
from meetmill.session import run_in_parallel
from meetmill.sources.filesystem import Location
from meetmill.sources.store import CallStore
from meetmill.tables import CALLS_TABLE, CallTables, get_call_id_column

Parameters = Mapping[str, Any] | Sequence[Any] | None

SQL_NAMES = {name: "calls" if name == CALLS_TABLE else name for name in CALL_TABLES}

# Store subfolder for published snapshots, and the marker file written once the catalog points to a snapshot.
PUBLISHED, _IN_USE = "published", "_SWITCHED"
# Target bucket size for the calls table, and Spark's default maximum bucket count.
BUCKET_BYTES, MAX_BUCKETS = 1024**3, 100_000

# In these templates, {db} is the database name followed by a dot, or empty for session-scoped temporary objects.
VIEWS = {
    "call_stats": """
        SELECT trunc(call_date, 'month') AS month,
               count(*) AS total_calls,
               avg(duration_minutes) AS avg_duration_minutes,
               avg(participant_count) AS avg_participants,
               count(DISTINCT host_name) AS unique_hosts,
               count(DISTINCT company_domain) AS unique_companies
        FROM {db}calls
        WHERE status = 'extracted'
        GROUP BY ALL
        ORDER BY month DESC""",
    "participant_activity": """
        SELECT name,
               count(*) AS call_count,
               count_if(is_host) AS hosted_calls,
               min(call_date) AS first_call,
               max(call_date) AS last_call,
               avg(duration_minutes) AS avg_call_duration
        FROM {db}calls JOIN {db}call_participants ON id = call_id AND status = 'extracted'
        GROUP BY ALL""",
    "topic_frequency": """
        WITH per_call AS (
            SELECT call_id, title, count(*) AS mentions, sum(array_size(points)) AS point_count,
                   count_if(array_size(points) > 0) AS with_points
            FROM {db}call_topics
            GROUP BY ALL
        )
        SELECT title,
               sum(mentions) AS frequency,
               count(*) AS unique_calls,
               try_divide(sum(point_count), sum(with_points)) AS avg_points_per_topic
        FROM per_call LEFT SEMI JOIN {db}calls ON id = call_id AND status = 'extracted'
        GROUP BY ALL""",
}

# SQL version of the weighted summary; see meetmill.operators.periods for weights and join_aggregates for greatest().
SUMMARY_FUNCTION = """
    {db}calls_summary(start_date DATE DEFAULT NULL, end_date DATE DEFAULT NULL)
    RETURNS TABLE
    RETURN
    WITH period AS (
        SELECT id AS call_id, host_name, company_domain, duration_minutes
        FROM {db}calls
        WHERE status = 'extracted'
          AND call_date BETWEEN coalesce(start_date, call_date) AND coalesce(end_date, call_date)
    ),
    with_people AS (
        SELECT period.*, coalesce(people, 1) AS people
        FROM period
        LEFT JOIN (SELECT call_id, count(*) AS people FROM {db}call_participants GROUP BY ALL) USING (call_id)
    ),
    weighted AS (
        SELECT with_people.*, people * coalesce(topics, 1) AS weight
        FROM with_people
        LEFT JOIN (SELECT call_id, count(*) AS topics FROM {db}call_topics GROUP BY ALL) USING (call_id)
    ),
    mentions (kind, label, score, minutes) AS (
        SELECT 'host', host_name, weight, duration_minutes FROM weighted
        UNION ALL SELECT 'company', company_domain, NULL, NULL FROM period
        UNION ALL SELECT 'person', name, NULL, NULL FROM {db}call_participants LEFT SEMI JOIN period USING (call_id)
        UNION ALL SELECT 'topic', title, people, NULL FROM {db}call_topics t
                  JOIN with_people c ON t.call_id = greatest(c.call_id, c.call_id)
    ),
    tallies AS (
        SELECT kind, label, count(*) AS mentioned, sum(score) AS score, sum(score * minutes) AS weighted_minutes,
               sum(score) FILTER (WHERE minutes IS NOT NULL) AS timed
        FROM mentions
        GROUP BY kind, label
    )
    SELECT sum(mentioned) FILTER (WHERE kind = 'host') AS total_calls,
           sum(weighted_minutes) AS total_duration_minutes,
           sum(weighted_minutes) / sum(timed) AS avg_duration_minutes,
           count(label) FILTER (WHERE kind = 'person') AS unique_participants,
           count(label) FILTER (WHERE kind = 'host') AS unique_hosts,
           count(label) FILTER (WHERE kind = 'company') AS unique_companies,
           min_by(label, (-score, label)) FILTER (WHERE kind = 'host' AND label IS NOT NULL) AS most_active_host,
           min_by(label, (-score, label)) FILTER (WHERE kind = 'topic' AND label IS NOT NULL) AS most_discussed_topic
    FROM tallies
    HAVING most_active_host IS NOT NULL AND most_discussed_topic IS NOT NULL"""


def _define_views_and_function(spark: SparkSession, database: str | None) -> None:
    prefix, temp_keyword = (f"{database}.", "") if database else ("", "TEMPORARY")
    for name, query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE {temp_keyword} VIEW {prefix}{name} AS {query.format(db=prefix)}"
        )
    spark.sql(
        f"CREATE OR REPLACE {temp_keyword} FUNCTION {SUMMARY_FUNCTION.format(db=prefix)}"
    )


def register_tables(tables: CallTables) -> None:
    """Register the tables, views and ``calls_summary`` as temporary SQL objects in the current session."""
    for name, df in tables.by_name().items():
        df.createOrReplaceTempView(SQL_NAMES[name])
    _define_views_and_function(tables.calls.sparkSession, None)


def run_sql(
    spark: SparkSession, statement: str, parameters: Parameters = None
) -> DataFrame:
    """Run a SQL statement, binding ``:name`` or ``?`` parameters as values to prevent SQL injection."""
    if parameters is None:
        return spark.sql(statement)
    return spark.sql(
        statement,
        dict(parameters) if isinstance(parameters, Mapping) else list(parameters),
    )


def first_row(
    spark: SparkSession, statement: str, parameters: Parameters = None
) -> Row | None:
    return run_sql(spark, statement, parameters).first()


def _sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def _is_published_copy(spark: SparkSession, table: str, source: str) -> bool:
    """Check whether a catalog table is a published snapshot of ``source``. Raise if it exists but is not external."""
    if not spark.catalog.tableExists(table):
        return False
    metadata = spark.catalog.getTable(table)
    if metadata.tableType != "EXTERNAL":
        raise ValueError(
            f"{table} exists already, and replacing it would lose its contents"
        )
    return metadata.description == source


def _write_bucketed(
    rows: DataFrame, key: str, buckets: int, table: str, folder: str
) -> None:
    # Rebalancing and bucketing use the same hash, so each bucket gets one file, or several if a large call skews it.
    writer = (
        rows.hint("rebalance", buckets, key).write.bucketBy(buckets, key).sortBy(key)
    )
    writer.saveAsTable(table, "parquet", path=folder)


def publish(store: CallStore, database: str, buckets: int | None = None) -> None:
    """Publish a snapshot of the store to a catalog database, creating any missing objects.

    All six tables are bucketed by call id into the same number of ``buckets``, so joins and aggregations by call need
    no shuffle. They are written as staging tables and swapped in once all writes finish. Later changes appear after
    the next publish, and republishing an unchanged store is a no-op. ``USE`` the database to call ``calls_summary``.
    """
    spark = store.spark
    if not database.isidentifier():
        raise ValueError(f"{database!r} is not a plain database name")
    store.create()
    # The catalog would resolve a relative path against its warehouse directory.
    root = Location(spark, store.root).absolute()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string_literal(f'{root}/_catalog')}"
    )
    source = f"Version {store.version} of {root}"
    tables = {name: f"{database}.{SQL_NAMES[name]}" for name in SQL_NAMES}
    if not all([_is_published_copy(spark, table, source) for table in tables.values()]):
        buckets_by_size = min(
            store.size_bytes(CALLS_TABLE) // BUCKET_BYTES, MAX_BUCKETS
        )
        buckets, staging_id = (
            buckets or max(buckets_by_size, spark.sparkContext.defaultParallelism),
            uuid.uuid4().hex,
        )
        folder = f"{root}/{PUBLISHED}/{database}/{store.version:010d}-{staging_id}"
        writes = (
            partial(
                _write_bucketed,
                df,
                get_call_id_column(name),
                buckets,
                f"{tables[name]}_{staging_id}",
                f"{folder}/{name}",
            )
            for name, df in store.tables().by_name().items()
        )
        run_in_parallel(spark, writes)
        for table in tables.values():
            spark.sql(
                f"COMMENT ON TABLE {table}_{staging_id} IS {_sql_string_literal(source)}"
            )
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.sql(f"ALTER TABLE {table}_{staging_id} RENAME TO {table}")
        Location(spark, f"{folder}/{_IN_USE}").create("")
    _define_views_and_function(spark, database)
    missing = [
        table
        for table in SQL_NAMES.values()
        if not spark.catalog.tableExists(f"{database}.{table}")
    ]
    if missing:
        raise RuntimeError(f"{database} lacks the tables {', '.join(missing)}")


def published_tables(spark: SparkSession, database: str) -> CallTables:
    """Return a database's bucketed tables, for operators that join calls with their child rows."""
    return CallTables.from_names(
        lambda name: spark.table(f"{database}.{SQL_NAMES[name]}")
    )


def superseded_copies(store: CallStore) -> list[str]:
    """Return the paths of published snapshots older than their database's active snapshot."""
    superseded_paths = []
    for database in Location(store.spark, f"{store.root}/{PUBLISHED}").names():
        folder = f"{store.root}/{PUBLISHED}/{database}"
        versions = {
            f"{folder}/{name}": name.partition("-")[0]
            for name in Location(store.spark, folder).names()
        }
        activated_versions = [
            versions[path]
            for path in versions
            if Location(store.spark, f"{path}/{_IN_USE}").exists()
        ]
        superseded_paths += [
            path
            for path, version in versions.items()
            if version < max(activated_versions, default="")
        ]
    return sorted(superseded_paths)


def refresh_statistics(spark: SparkSession, database: str) -> None:
    """Update each published table's row count and size statistics in the catalog for the query planner."""
    statements = (
        f"ANALYZE TABLE {database}.{table} COMPUTE STATISTICS"
        for table in SQL_NAMES.values()
    )
    run_in_parallel(spark, (partial(spark.sql, statement) for statement in statements))


def object_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """Count the rows in each published table and view by querying it through the catalog."""
    object_kinds = {
        **dict.fromkeys(SQL_NAMES.values(), "table"),
        **dict.fromkeys(VIEWS, "view"),
    }
    return union_all(
        spark.table(f"{database}.{name}").selectExpr(
            f"'{name}' AS object_name",
            f"'{kind}' AS object_kind",
            "count(*) AS row_count",
        )
        for name, kind in object_kinds.items()
    )
