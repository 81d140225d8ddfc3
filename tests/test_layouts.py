"""Test storage layouts: key lookups, month partition pruning, bucketing and reads that skip JSON parsing."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence, transform

from meetmill.operators import analytics, keys, listing, periods, raw_fields
from meetmill.operators.assembly import document_inputs
from meetmill.operators.common import join_extracted_calls
from meetmill.operators.keys import FewKeys, DistributedKeys, build_key_set
from meetmill.operators.search_index import index_rows
from meetmill.plans import catalog
from meetmill.plans.importing import import_documents
from meetmill.schemas import CALL_MONTH, DATE, LONG, TEXT, build_struct
from meetmill.session import session_settings
from meetmill.sources.layouts import BUCKET_ROWS, NARROW_ROWS, BucketedLayout
from meetmill.sources.parquet import read_call_tables
from meetmill.sources.store import LOAD_WATERMARKS, CallStore
from meetmill.sources.versions import Dataset, VersionedFolder
from meetmill.streaming import assembly, loading, monthly
from tests.samples import (
    NOW,
    make_call,
    make_call_tables,
    deliveries,
    document,
    make_df,
    page,
    make_payload_html,
    make_utterance,
    make_transcription,
)
from tests.support import (
    assert_rows_equal,
    assert_dataframes_equal,
    measure_bytes_read,
    sum_plan_metric,
)

NOTE_DATASETS = {
    "notes": Dataset(
        build_struct(id=LONG, day=DATE, note=TEXT),
        "id",
        layout=BucketedLayout(page_rows=8, dated_by="day"),
    ),
    "tags": Dataset(build_struct(note_id=LONG), "note_id", "notes", NARROW_ROWS),
}
# Generates 2 KB of poorly compressible synthetic text for each ``number``.
FILLER_TEXT_SQL = (
    "array_join(transform(sequence(1, 64), n -> md5(number || ' ' || n)), ' ')"
)


def make_documents_df(spark, *bodies):
    return make_df(spark, "call_documents", deliveries(*bodies))


def replicate_row(df, count):
    return df.withColumn(
        "number", explode(sequence(lit(0), lit(count - 1)))
    ).repartition(8)


def generate_calls(spark, count):
    column_exprs = {
        "id": "bigint(number)",
        "call_date": "add_months(call_date, number % 3)",
        "host_name": "md5(string(number))",
        "raw_data": f"to_json(named_struct('transcript_text', {FILLER_TEXT_SQL}))",
    }
    calls_df = replicate_row(make_df(spark, "stored_calls", [make_call(0)]), count)
    return calls_df.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    ).drop("number")


def loading_job(spark, root, count, ids):
    store = CallStore(
        spark,
        root,
        make_call_tables(spark)._replace(calls=generate_calls(spark, count)),
    )
    store.create()
    watermark_exprs = (
        "id",
        "0L AS load_seq",
        "0L AS duration_seq",
        "0L AS transcript_seq",
    )
    store.write({LOAD_WATERMARKS: spark.range(count).selectExpr(*watermark_exprs)})
    return lambda: loading.load_batch(
        store, make_documents_df(spark, *map(document, ids)), ("stream", 0), NOW
    )


def monthly_job(spark, root, count, ids):
    folder = monthly.open_monthly_aggregates(generate_calls(spark, count), root)
    return lambda: monthly.aggregate_batch(
        folder, make_documents_df(spark, *map(document, ids)), ("stream", 0)
    )


def assembly_job(spark, root, count, ids):
    transcriptions_df = replicate_row(
        make_df(
            spark, "transcriptions", [make_transcription(1, "", [make_utterance("A")])]
        ),
        count,
    ).withColumns(
        {
            "call_id": col("number").cast("string"),
            "utterances": transform(
                "utterances",
                lambda utterance: utterance.withField("text", expr(FILLER_TEXT_SQL)),
            ),
        }
    )
    pending_df = document_inputs(make_df(spark, "call_pages", []), transcriptions_df)
    folder = assembly.open_assembly(pending_df, root)
    assembly.assemble_batch(folder, pending_df, ("stream", 0), NOW)
    pages_df = make_df(
        spark,
        "call_pages",
        [page(call_id, str(call_id), make_payload_html(call_id)) for call_id in ids],
    )
    batch_df = document_inputs(pages_df, make_df(spark, "transcriptions", []))
    return lambda: assembly.assemble_batch(folder, batch_df, ("stream", 1), NOW)


# The first two stores have one bucket and rely on Parquet page skipping. The last grows from 10 to 100 buckets.
@pytest.mark.parametrize(
    ("job", "count", "settings"),
    [
        (loading_job, 2000, {}),
        (assembly_job, 2000, {}),
        (monthly_job, 20_000, {BUCKET_ROWS: "2000"}),
    ],
)
def test_small_batch_bytes_read_do_not_scale_with_store_size(
    spark, tmp_path, job, count, settings
):
    def measure_batch_bytes(size):
        with session_settings(spark, settings):
            return measure_bytes_read(
                spark,
                job(spark, str(tmp_path / str(size)), size, range(7, size, size // 10)),
            )

    bytes_read_small = measure_batch_bytes(count)
    bytes_read_large = measure_batch_bytes(10 * count)
    stored_bytes = sum(
        path.stat().st_size for path in tmp_path.glob(f"{10 * count}/**/*.parquet")
    )
    assert (
        0 < bytes_read_large < 1.5 * bytes_read_small
        and bytes_read_large < stored_bytes / 4
    )


@pytest.mark.parametrize(
    ("few", "broadcast"),
    [(100, 100), (0, 100), (0, 0)],
    ids=["filter", "broadcast", "join"],
)
def test_lookups_return_latest_rows_across_buckets_and_months(
    spark, changed_notes, monkeypatch, few, broadcast
):
    folder, latest_notes = changed_notes
    monkeypatch.setattr(keys, "FEW_KEYS", few)
    monkeypatch.setattr(keys, "BROADCAST_KEYS", broadcast)
    for lookup_ids in ([-7, 3, 3, None, 999], range(-40, 40, 3), [None]):
        ids = build_key_set(
            spark.range(1).select(
                explode(lit(list(lookup_ids)).cast("array<long>")).alias("id")
            ),
            "id",
        )
        assert isinstance(
            ids, FewKeys if few or lookup_ids == [None] else DistributedKeys
        )
        assert_rows_equal(
            folder.lookup("notes", ids).drop(CALL_MONTH),
            [latest_notes[key] for key in latest_notes.keys() & lookup_ids],
        )


@pytest.fixture(scope="module")
def changed_notes(spark, tmp_path_factory):
    """Upsert three batches of notes with different bucket counts; return the folder and the latest row per id."""
    rng, latest_notes = random.Random(7), {}
    folder = VersionedFolder(
        spark, str(tmp_path_factory.mktemp("notes")), NOTE_DATASETS
    )
    days = [
        None,
        date(1, 1, 1),
        date(2024, 2, 1),
        date(2024, 2, 29),
        date(9999, 12, 31),
    ]
    for size in (100, 35, 5):
        rows = {
            key: (key, rng.choice(days), f"of {size}")
            for key in rng.sample(range(-50, 50), size)
        }
        with session_settings(spark, {BUCKET_ROWS: "12"}):
            folder.write(
                changes={
                    "notes": spark.createDataFrame(
                        rows.values(), NOTE_DATASETS["notes"].schema
                    )
                }
            )
        latest_notes |= rows
    return folder, latest_notes


def test_bucket_count_scales_with_rows_and_lookups_prune_buckets(changed_notes):
    folder, _ = changed_notes
    assert [Path(path).name for path in folder.paths("notes")] == [
        "buckets=9",
        "buckets=3",
        "buckets=1",
    ]
    assert (
        len(
            {
                Path(path).parent.parent
                for path in folder.lookup("notes", FewKeys([3])).inputFiles()
            }
        )
        <= 3
    )


def test_small_deltas_are_compacted_without_rewriting_the_table(spark, tmp_path):
    def make_notes_df(start, end, label):
        df = spark.range(start, end).selectExpr(
            "id", "id AS number", "DATE '2024-01-01' AS day"
        )
        return df.withColumn("note", expr(f"'{label}' || {FILLER_TEXT_SQL}"))

    def upsert_and_compact(start, end, label):
        tags_df = spark.range(start, end, 2).selectExpr("id AS note_id")
        folder.write(
            changes={"notes": make_notes_df(start, end, label), "tags": tags_df}
        )
        folder.fold(beyond=2)
        label_by_id.update(dict.fromkeys(range(start, end), label))
        has_tag_by_id.update({key: (key - start) % 2 == 0 for key in range(start, end)})

    folder = VersionedFolder(spark, str(tmp_path), NOTE_DATASETS)
    label_by_id = {}
    has_tag_by_id = {}
    upsert_and_compact(0, 500, "a")
    base_paths = {name: folder.paths(name)[0] for name in NOTE_DATASETS}
    for start, label in enumerate("bcd", start=1):
        upsert_and_compact(start, start + 3, label)
    assert all(folder.paths(name)[:-1] == [base_paths[name]] for name in NOTE_DATASETS)
    assert_rows_equal(
        folder.read("tags"),
        [(key,) for key, has_tag in has_tag_by_id.items() if has_tag],
    )
    # A fully overwritten child dataset must stay correct when its parent's older deltas are compacted.
    folder.write({"tags": folder.read("tags")})
    upsert_and_compact(5, 9, "e")
    upsert_and_compact(498, 503, "f")
    assert folder.paths("notes")[:-1] == [base_paths["notes"]]
    assert_rows_equal(
        folder.read("tags"),
        [(key,) for key, has_tag in has_tag_by_id.items() if has_tag],
    )
    upsert_and_compact(100, 300, "g")
    upsert_and_compact(250, 450, "h")
    assert len(folder.paths("notes")) == len(folder.paths("tags")) == 1
    assert_rows_equal(
        folder.read("notes").selectExpr("id", "left(note, 1)"), label_by_id.items()
    )


@pytest.fixture
def store_of_a_year(spark, tmp_path):
    calls = [
        make_call(month, call_date=date(2024, month, 15), duration_minutes=month)
        for month in range(1, 13)
    ]
    store = CallStore(spark, str(tmp_path), make_call_tables(spark, stored_calls=calls))
    store.create()
    return store


def test_date_filters_prune_month_partitions(store_of_a_year):
    calls_df = store_of_a_year.calls(derived=True)
    for actual_df, expected_ids, expected_file_count in [
        (
            periods.calls_in_range(calls_df, date(2024, 3, 16), date(2024, 5, 15)),
            [4, 5],
            3,
        ),
        (listing.recent_calls(calls_df, date(2024, 12, 15), 30), [11, 12], 2),
        (listing.expired_calls(calls_df, date(2024, 3, 16), 30), [1], 2),
    ]:
        assert sum_plan_metric(actual_df, "numFiles") == expected_file_count
        assert_rows_equal(actual_df.select("id"), zip(expected_ids))


def test_stored_json_is_not_reparsed(spark, awkward_dir, tmp_path, capsys):
    store = CallStore(spark, str(tmp_path), read_call_tables(spark, awkward_dir))
    store.create()
    stages = ["ganho", 7, 10**20, 1.0, True, None, {"a": 1}]
    import_documents(
        store,
        make_documents_df(
            spark, *(document(n, crm={"stage": s}) for n, s in enumerate(stages, 50))
        ),
        NOW,
    )
    json_paths = {"stage": "$.crm.stage", "tag": "$.tags[0]"}
    for operator in (
        index_rows,
        lambda calls_df: raw_fields.calls_by_raw_fields(calls_df, json_paths),
    ):
        actual_df = operator(store.calls(derived=True))
        actual_df.explain("formatted")
        plan = capsys.readouterr().out
        assert "from_json" not in plan and "raw_data" not in plan
        assert_dataframes_equal(actual_df, operator(store.calls()))


def test_published_tables_join_without_a_shuffle(spark, data_dir, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = CallStore(session, str(tmp_path), read_call_tables(session, data_dir))
    catalog.publish(store, "bucketed", buckets=3)
    tables = catalog.published_tables(session, "bucketed")
    for child_df in tables.children().values():
        join_extracted_calls(child_df, tables.calls, "call_date").explain()
        assert len(child_df.inputFiles()) == 3
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 5 and "Exchange" not in plans
    analytics.participation_by_company(tables).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_dataframes_equal(
        join_extracted_calls(tables.topics, tables.calls),
        join_extracted_calls(store.tables().topics, store.calls()),
    )

    [first_snapshot] = tmp_path.glob(f"{catalog.PUBLISHED}/bucketed/*")
    catalog.publish(store, "bucketed")
    assert (
        list(first_snapshot.parent.iterdir()) == [first_snapshot]
        and catalog.superseded_copies(store) == []
    )
    store.write()
    catalog.publish(store, "bucketed", buckets=2)
    assert catalog.superseded_copies(store) == [str(first_snapshot)]


def test_publishing_never_replaces_a_managed_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE taken LOCATION '{tmp_path}/database'")
    spark.range(3).write.saveAsTable("taken.call_topics")
    with pytest.raises(ValueError, match="call_topics"):
        catalog.publish(CallStore(spark, str(tmp_path / "store")), "taken")
    assert spark.table("taken.call_topics").count() == 3


def test_child_deltas_are_read_when_parent_bucket_count_differs(spark, tmp_path):
    def make_changes(ids, tagged_id_range):
        notes_df = spark.range(*ids).selectExpr(
            "id", "DATE'2024-01-01' AS day", "'a' AS note"
        )
        return {
            "notes": notes_df,
            "tags": spark.range(*tagged_id_range).toDF("note_id"),
        }

    folder = VersionedFolder(spark, str(tmp_path), NOTE_DATASETS)
    with session_settings(spark, {BUCKET_ROWS: "4"}):
        folder.write(make_changes((0, 12), (0, 12)))
        folder.write(changes=make_changes((2, 12), (2, 5)))
        folder.write(changes=make_changes((4, 9), (8, 9)))
    assert_rows_equal(folder.read("tags"), zip([0, 1, 2, 3, 8]))
    assert_rows_equal(folder.lookup("tags", FewKeys({1, 3, 4, 9})), zip([1, 3]))
    # The child's deltas must still apply after a full overwrite replaces the parent's deltas.
    folder.write({"notes": folder.read("notes")})
    reopened = VersionedFolder(spark, str(tmp_path), NOTE_DATASETS)
    assert_rows_equal(
        reopened.lookup("tags", DistributedKeys(spark.range(1, 12), True)),
        zip([1, 2, 3, 8]),
    )
