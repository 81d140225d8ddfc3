"""Queries for collaboration network analysis, topic prediction and automatic summarization."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from meetmill.operators import collaboration, summaries, topics
from meetmill.operators.common import union_all
from meetmill.schemas import SUMMARY
from meetmill.session import run_in_parallel, new_temp_path
from meetmill.sources.datasets import save_json, save_table
from meetmill.sources.parquet import read_for_parsing, read_table, read_tables


def _read_call_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return collaboration.call_attendance(
        *read_tables(spark, data_dir, "stored_calls", "call_participants")
    )


def collaboration_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per pair of participants who share a call, with their shared call count and duration."""
    return collaboration.build_collaboration_edges(
        _read_call_attendance(spark, data_dir)
    )


def collaboration_groups(
    spark: SparkSession, data_dir: str, min_shared: int = 2, share_denominator: int = 10
) -> DataFrame:
    """Find the connected components of participants who meet regularly."""
    return collaboration.groups(
        _read_call_attendance(spark, data_dir), min_shared, share_denominator
    )


def collaboration_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each participant's centrality in the collaboration network."""
    return collaboration.influence(_read_call_attendance(spark, data_dir))


def tag_call_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Train a topic model on calls before ``cutoff`` and predict a topic for each call on or after it.

    Saves the ``model``, the ``suggestions`` and their ``accuracy``.
    """
    target_dir = output_dir or new_temp_path(spark, "topic-model")
    calls = read_for_parsing(spark, data_dir, "stored_calls")
    call_topics = read_table(spark, data_dir, "call_topics")
    transcripts = topics.call_transcripts(calls)
    is_train = col("call_date") < cutoff
    model = topics.TopicModel.train(
        topics.with_labels(transcripts.filter(is_train), call_topics)
    )
    predictions = model.predict(transcripts.filter(~is_train))
    labelled = topics.with_labels(predictions, call_topics).select(
        "id", "label", "predicted_topic"
    )
    suggestions, _ = run_in_parallel(
        spark,
        [
            lambda: save_table(labelled, f"{target_dir}/suggestions"),
            lambda: model.save(f"{target_dir}/model"),
        ],
    )
    save_json(topics.tagging_accuracy(suggestions, model), f"{target_dir}/accuracy")
    return suggestions


def summarize_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Generate a purpose, takeaways, topics and next steps for every transcribed call and held-out review.

    Trains on stored and reviewed calls before ``cutoff`` and holds out reviews on or after it. Saves the ``model``,
    each field's mean ``overlap`` with the held-out reference summaries, and the transcribed calls' ``summaries``,
    which the main pipeline accepts as input.
    """
    target_dir = output_dir or new_temp_path(spark, "summaries")
    is_train = col("call_date") < cutoff
    table_names = ("transcriptions", "stored_calls", "reviewed_calls")
    transcriptions, calls, reviews = (
        read_for_parsing(spark, data_dir, name) for name in table_names
    )
    reviews = reviews.withColumnRenamed("transcript_text", "text")
    train_examples = union_all(
        [
            summaries.summarized_transcripts(calls.filter(is_train)),
            reviews.filter(is_train),
        ]
    )
    model = summaries.train_summary_model(train_examples, f"{target_dir}/model")

    def with_composite_key(df: DataFrame, source: str, id_column: str) -> DataFrame:
        return df.withColumn(
            "call_id",
            expr(f"struct('{source}' AS source, string({id_column}) AS call_id)"),
        )

    holdout_reviews = with_composite_key(
        reviews.filter(~is_train), "review", "review_id"
    )
    transcripts = with_composite_key(
        summaries.latest_transcripts(transcriptions), "transcription", "call_id"
    )
    predictions = summaries.summarize_texts(
        union_all([transcripts, holdout_reviews]), model
    )
    save_json(
        summaries.mean_overlaps(predictions.join(holdout_reviews, "call_id")),
        f"{target_dir}/overlap",
    )
    predictions = predictions.select("call_id.*", *SUMMARY.names)
    call_summaries = predictions.filter("source = 'transcription'").select(
        "call_id", struct(SUMMARY.names).alias("summary_data")
    )
    save_table(call_summaries, f"{target_dir}/summaries")
    return predictions
