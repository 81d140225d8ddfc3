"""Predefined queries that run the corpus operators on ``documents``, ``labels``, ``pages`` and ``embeddings``."""

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    explode,
    get,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
)

from meetmill.llm.frames import steps
from meetmill.llm.html_extraction import extract_main_text
from meetmill.llm.jaccard_join import find_near_duplicate_groups
from meetmill.llm.language_id import identify_languages, train_language_model
from meetmill.llm.line_dedup import deduplicate_lines
from meetmill.llm.mixing import assign_cyclic_weights, plan_mix_counts
from meetmill.llm.packing import pack_chunks
from meetmill.llm.quality_classifier import score_quality, train_quality_model
from meetmill.llm.tokenizing import tokenize_and_chunk
from meetmill.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rules_df
from meetmill.llm.warc_reading import read_archives, resolve_revisits
from meetmill.llm.warc_writing import write_archives
from meetmill.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    quantize_vector,
    scaled_deviation,
    whiten,
)
from meetmill.queries import RUN_TIME
from meetmill.session import materialize, new_temp_path, repartition_for_parsing
from meetmill.sources.parquet import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
SOURCE_WEIGHTS = (3, 1, 2)
GRID_STEPS, WHITENED_COMPONENTS = 256, 4
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return repartition_for_parsing(df, df.columns[0])


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of five folds from training."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", _assign_fold(5) == 0
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out the labels of one of three folds from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _assign_fold(3) == 1
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def _tokenizer_file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in the packed 2,048-token sequences, with a checksum instead of its token ids."""
    chunks = tokenize_and_chunk(
        docs, _tokenizer_file(tokenizer_dir), END_ID, SEQUENCE_LENGTH
    )
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(
        chunk_metadata, SEQUENCE_LENGTH, ["doc_id", "start", "ids_crc32"]
    )


def packed_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Like :func:`packing_layout`, but include the ``ids`` that ``build_sequences`` needs to build training rows.

    Duplicate rows are tokenized once, then numbered in the ``copy`` column and packed independently.
    """
    distinct_docs = docs.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    chunks = (
        tokenize_and_chunk(
            distinct_docs,
            _tokenizer_file(tokenizer_dir),
            END_ID,
            SEQUENCE_LENGTH,
            ["copies"],
        )
        .withColumn("ids_crc32", crc32("ids"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    return pack_chunks(
        chunks, SEQUENCE_LENGTH, ["doc_id", "copy", "start", "ids_crc32"]
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return packing_layout(read_corpus_table(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of earlier lines in the corpus."""
    return deduplicate_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document word counts for a mix 1.5 times the corpus size, cycling source weights 3, 1, 2."""
    docs = read_corpus_table(spark, data_dir)
    return plan_mix_counts(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = RUN_TIME,
) -> DataFrame:
    """Write all pages to WARC and summarize each record read back. Revisits use their original response's payload."""
    archive_dir = output_dir or new_temp_path(spark, "archives")
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, captured_at
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = read_archives(spark, archive_dir, archives).withColumns(payload_cols)
    records = records.select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        "file_path",
        "offset",
        *payload_cols
    )
    return resolve_revisits(
        materialize(records, "archive-records"), list(payload_cols)
    ).selectExpr(
        "page_id", *payload_cols, "record_type", "original_page_id AS refers_to"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each valid embedding on the top four components, and report its deviation and the fit metrics.

    Vectors are quantized and deduplicated before fitting so that duplicates do not bias the components.
    """
    valid_embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_valid_vector(col("embedding"))
    )
    vectors = valid_embeddings.select(
        "vec_id", quantize_vector(col("embedding"), GRID_STEPS).alias("embedding")
    )
    with steps(spark) as persist:
        distinct = persist(vectors.select("embedding").distinct()).dropna()
        model = fit_whitening(distinct, WHITENED_COMPONENTS)
        error = identity_error(distinct, model)
        deviation = scaled_deviation(col("embedding"), distinct)
    whitened = whiten(vectors.withColumn("deviation", deviation), model)
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.moments.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(error).alias("identity_error"),
    )
