"""Incrementally update the monthly dashboard aggregates as new and corrected documents arrive.

A correction must retract its call's previous contribution. The job therefore stores a few facts per call, plus call
counts per host and month to track changes in each month's distinct hosts. Each batch looks up only its own calls and
hosts, and applies the resulting deltas to the monthly totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from meetmill.functions.dates import truncate_to_month
from meetmill.operators import documents
from meetmill.operators.common import filter_extracted, union_all
from meetmill.schemas import DATE, INT, LONG, TEXT, build_struct
from meetmill.session import PersistFn, scratch_tables
from meetmill.sources.layouts import NARROW_ROWS
from meetmill.sources.versions import Dataset, VersionedFolder
from meetmill.streaming.arrivals import (
    COMPACTION_THRESHOLD,
    BatchId,
    for_each_batch,
    start,
)

FACTS = "call_facts"
HOST_COUNTS = "host_tallies"
MONTHLY = "monthly_activity"

_FACT_SCHEMA = build_struct(
    id=LONG,
    call_date=DATE,
    status=TEXT,
    host_name=TEXT,
    duration_minutes=INT,
    load_seq=LONG,
    duration_seq=LONG,
)
_SUM_COLUMNS = ("calls", "timed_calls", "minutes", "hosts")
DATASETS = {
    FACTS: Dataset(_FACT_SCHEMA, "id", layout=NARROW_ROWS),
    HOST_COUNTS: Dataset(
        build_struct(month_and_host=TEXT, tally=LONG),
        "month_and_host",
        layout=NARROW_ROWS,
    ),
    MONTHLY: Dataset(build_struct(month=DATE, **dict.fromkeys(_SUM_COLUMNS, LONG))),
}

# The sequence column that determines which version of a call each field is taken from.
_SEQUENCE_COLUMN_BY_FIELD = {
    **dict.fromkeys(["call_date", "status", "host_name", "load_seq"], "load_seq"),
    **dict.fromkeys(["duration_minutes", "duration_seq"], "duration_seq"),
}
# The lowest possible sequence number, so any document takes precedence over a stored call.
_STORED_SEQ = -(2**63)


def _compute_deltas(facts: DataFrame, sign: int) -> DataFrame:
    return filter_extracted(facts).select(
        truncate_to_month("call_date").alias("month"),
        concat(truncate_to_month("call_date").cast("string"), "host_name").alias(
            "month_and_host"
        ),
        lit(sign).alias("calls"),
        expr(f"nvl2(duration_minutes, {sign}, 0) AS timed_calls"),
        expr(f"{sign}L * coalesce(duration_minutes, 0) AS minutes"),
    )


def _apply_deltas(
    folder: VersionedFolder, deltas: DataFrame, persist: PersistFn
) -> tuple[DataFrame, DataFrame]:
    """Return the monthly totals and the affected per-host call counts after applying ``deltas``."""
    host_deltas = persist(
        deltas.groupBy("month", "month_and_host").agg(
            *(F.sum(c).alias(c) for c in _SUM_COLUMNS[:-1])
        )
    )
    host_counts = persist(
        host_deltas.join(
            folder.lookup(HOST_COUNTS, host_deltas), "month_and_host", "left"
        )
        .withColumn("tally", zeroifnull("tally") + col("calls"))
        .withColumn(
            "hosts",
            expr("nvl2(month_and_host, int(tally > 0) - int(tally - calls > 0), 0)"),
        )
    )
    totals = (
        union_all([folder.read(MONTHLY), host_counts])
        .groupBy("month")
        .agg(*(F.sum(c).alias(c) for c in _SUM_COLUMNS))
    )
    return totals.filter("calls > 0"), host_counts.dropna(subset="month_and_host")


def _merge_fact_versions(condition: str) -> Column:
    """Return a struct of a call's latest facts across versions matching ``condition``; all null if none match."""
    field_exprs = (
        f"max_by({name}, {seq}) FILTER (WHERE {condition}) AS {name}"
        for name, seq in _SEQUENCE_COLUMN_BY_FIELD.items()
    )
    return expr(f"struct({', '.join(field_exprs)})")


def _compute_fact_changes(
    incoming_facts: DataFrame, stored_facts: DataFrame
) -> DataFrame:
    """Return the ``old`` and ``new`` facts for every call with a document in the batch."""
    versions = union_all(
        [stored_facts.withColumn("known", lit(True)), incoming_facts]
    ).groupBy("id")
    return versions.agg(
        _merge_fact_versions("known").alias("old"),
        _merge_fact_versions("true").alias("new"),
    )


def open_monthly_aggregates(calls: DataFrame, root: str) -> VersionedFolder:
    """Open the aggregates under ``root``. ``calls`` is read only to initialize them if they do not exist yet."""
    folder = VersionedFolder(calls.sparkSession, root, DATASETS)
    if not folder.version:
        facts = calls.withColumns(
            dict.fromkeys(_SEQUENCE_COLUMN_BY_FIELD.values(), lit(_STORED_SEQ))
        )
        with scratch_tables(folder.spark) as persist:
            totals, host_counts = _apply_deltas(
                folder, _compute_deltas(facts, 1), persist
            )
            folder.write({FACTS: facts, HOST_COUNTS: host_counts, MONTHLY: totals})
    return folder


def aggregate_batch(
    folder: VersionedFolder, deliveries: DataFrame, batch: BatchId
) -> None:
    """Apply one batch's deltas to the aggregates. Skip already committed batches."""
    if folder.has_batch(*batch):
        return
    flattened = documents.flatten_documents(
        documents.filter_accepted(documents.parse_documents(deliveries))
    )
    with scratch_tables(folder.spark) as persist:
        incoming_facts = persist(flattened.select(_FACT_SCHEMA.names))
        changes = persist(
            _compute_fact_changes(incoming_facts, folder.lookup(FACTS, incoming_facts))
        )
        old_facts = changes.select("old.*")
        new_facts = changes.select("id", "new.*")
        totals, host_counts = _apply_deltas(
            folder,
            _compute_deltas(old_facts, -1).union(_compute_deltas(new_facts, 1)),
            persist,
        )
        folder.write(
            {MONTHLY: totals}, {FACTS: new_facts, HOST_COUNTS: host_counts}, batch
        )


def start_monthly_activity(
    deliveries: DataFrame,
    calls: DataFrame,
    root: str,
    interval: str | None = None,
    fold_beyond: int = COMPACTION_THRESHOLD,
) -> StreamingQuery:
    """Initialize the monthly aggregates from ``calls`` and update them after each batch."""
    folder = open_monthly_aggregates(calls, root)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        aggregate_batch(folder, batch_df, batch)
        folder.fold(fold_beyond)

    return start(
        for_each_batch(deliveries, process_batch),
        f"{root}/_checkpoints/monthly",
        interval,
    )


def read_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return (
        VersionedFolder(spark, root, DATASETS)
        .read(MONTHLY)
        .selectExpr(
            "month",
            "calls AS call_count",
            "if(timed_calls > 0, minutes, NULL) AS total_duration",
            "hosts AS unique_hosts",
        )
    )
