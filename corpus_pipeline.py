"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables.
All stages but the last preserve the input columns. No stage truncates long texts, and empty input yields empty
output. ``meetmill.llm.packing.build_sequences`` converts the final stage's output into padded training rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from meetmill.llm.frames import trim_whitespace, apply_preserving_columns
from meetmill.llm.jaccard_join import drop_near_duplicates
from meetmill.llm.line_dedup import deduplicate_lines
from meetmill.llm.mixing import assign_cyclic_weights, plan_mix, materialize_mix
from meetmill.llm.quality_classifier import score_quality, train_quality_model
from meetmill.llm.queries import SOURCE_WEIGHTS, packed_chunks, read_corpus_table
from meetmill.session import materialize, scratch_tables

MIN_RETAINED_FRACTION = 0.25


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``sf_dir``. Null texts and texts with no words are dropped.

    Rows are scored independently, regardless of id or duplicates. A score of exactly 0.5 passes.
    """
    model = train_quality_model(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter("predicted = 1")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents with too little text remaining.

    A document is dropped if it loses lines and retains no words or less than ``MIN_RETAINED_FRACTION`` of its
    characters. These are mostly near-duplicates that the next stage could no longer detect. The first occurrence of a
    line is kept, ordered by id with nulls first. Duplicate rows get the same result, and null text stays null.
    """
    has_enough_text = (trim_whitespace(col("text")) != "") & (
        length("text") >= MIN_RETAINED_FRACTION * col("whole")
    )

    def deduplicate_and_filter(df: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_lines(df.withColumn("whole", length("text")))
        return deduplicated_df.filter((col("lines_removed") == 0) | has_enough_text)

    return _recompute_char_count(apply_preserving_columns(docs, deduplicate_and_filter))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row, with the smallest id, per near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs).dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Upsampled copies keep the original id.

    Null is treated as its own source, texts with no words are never sampled, duplicate rows count separately, and ties
    are broken by a hash of id and text. Word budgets are allocated in blocks, down to single words for very small mixes.
    """
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return _recompute_char_count(
        apply_preserving_columns(
            docs, lambda df: materialize_mix(plan_mix(df, weights))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each chunk with its token ``ids`` and its position in a packed sequence.

    Duplicate rows are numbered in the ``copy`` column. Null or empty text yields only the end token.
    """
    return packed_chunks(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage for the next to read."""
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "packed-corpus")
