"""Test job execution: pushdown and pruning, shuffles, data skew and scratch table cleanup."""

import re

import pytest
from pyspark.sql.functions import expr

from meetmill.operators import assembly, cues, documents, pages, transcripts
from meetmill.operators.common import join_aggregates
from meetmill.operators.search_index import build_postings
from meetmill.plans import processing
from meetmill.queries import analytics
from meetmill.session import (
    PARSE_PARTITIONS,
    run_in_parallel,
    scratch_tables,
    session_settings,
    repartition_for_parsing,
)
from meetmill.sources.filesystem import Location
from meetmill.sources.parquet import read_table
from tests.samples import NOW


def get_query_plan(df, capsys):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def many_files(spark, data_dir, tmp_path_factory):
    """Split each table into at least as many files as there are cores to mimic a large table."""
    folder = tmp_path_factory.mktemp("many-files")
    for name in ("call_pages", "transcriptions", "call_documents", "stored_calls"):
        df = read_table(spark, data_dir, name).repartition(
            2 * spark.sparkContext.defaultParallelism
        )
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    plan = get_query_plan(analytics.top_hosts(spark, data_dir), capsys)
    assert "EqualTo(status,extracted)" in plan and "TakeOrderedAndProject" in plan
    assert (
        "struct<duration_minutes:int,host_name:string,participant_count:int,status:string>"
        in plan
    )


@pytest.mark.parametrize(
    ("table", "operator"),
    [
        ("call_pages", cues.speaker_turns),
        ("call_pages", lambda df: pages.summary_cards(pages.page_metadata(df))),
        ("transcriptions", transcripts.speaker_stats),
        ("transcriptions", transcripts.speaker_reports),
        (
            "call_documents",
            lambda df: documents.flatten_documents(
                documents.filter_accepted(documents.parse_documents(df))
            ),
        ),
        ("stored_calls", build_postings),
    ],
)
def test_per_call_operators_parse_once_without_shuffles_or_python_udfs(
    spark, many_files, table, operator, capsys
):
    plan = get_query_plan(operator(read_table(spark, many_files, table)), capsys)
    assert (
        not re.search("Exchange|Python|Pandas|InArrow", plan)
        and plan.count("from_json(") <= 1
    )


def test_assembly_shuffles_once_after_partial_aggregation(spark, many_files, capsys):
    inputs = (
        read_table(spark, many_files, name) for name in ("call_pages", "transcriptions")
    )
    plan = get_query_plan(assembly.assemble_documents(*inputs, NOW), capsys)
    assert plan.count("Exchange") == 1 and "partial_max_by" in plan


def test_join_aggregates_splits_skewed_partitions(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(0, 40_000, numPartitions=8).withColumn(
        "key", expr("if(id % 10 > 0, 0, id)")
    )
    with session_settings(spark, skew_join_conf):
        joined_df = join_aggregates(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert len(joined_df.collect()) == 40_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_inputs_are_repartitioned_only_when_configured(spark, data_dir):
    df = read_table(spark, data_dir, "call_pages")
    assert repartition_for_parsing(df, "page_id") is df
    with session_settings(spark, {PARSE_PARTITIONS: "5"}):
        assert repartition_for_parsing(df, "page_id").rdd.getNumPartitions() == 5


def test_processing_shuffles_each_input_once_by_call_id(spark, many_files, capsys):
    pages_df, transcriptions_df = (
        read_table(spark, many_files, name) for name in ("call_pages", "transcriptions")
    )
    ready_df = spark.range(99).selectExpr(
        "string(id) AS call_id", "id AS page_id", "id + 1 AS transcription_id"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            processing._parse_inputs(
                ready_df, pages_df, transcriptions_df, NOW, with_cards=True
            ),
            capsys,
        )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#\d+, \d+\)", plan)
    assert (
        sorted(shuffle_keys) == ["call_id", "call_id", "ready_id", "ready_id"]
        and plan.count("Exchange") == 4
    )


def test_scratch_tables_are_removed_even_after_an_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(spark) as materialize:
        scratch_file = Location(spark, materialize(spark.range(1)).inputFiles()[0])
        assert scratch_file.exists()
        run_in_parallel(spark, [lambda: 1, lambda: 1 / 0])
    assert not scratch_file.exists()
