"""End-to-end tests of the pipeline stages, using a generated corpus plus synthetic test cases."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from meetmill.llm.packing import build_sequences
from meetmill.llm.queries import END_ID, TOKENIZER_FILE, read_corpus_table
from meetmill.session import materialize
from tests.llm.corpora import apply_random_edits, generate_text, table, words

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "lines_removed",
    "component_id",
    "size",
    "taken",
    "length",
]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(os.path.dirname(data_dir), "sf0.001")


@pytest.fixture(scope="module")
def results(spark, folder):
    rng = random.Random(18)
    first, second, third = (
        generate_text(rng, 150, "th er on an in the of and") for _ in range(3)
    )
    extra_docs = {
        1000: f"{first}\n{second}",
        1001: f"{first}\n{second}",
        1002: f"{third}\n{apply_random_edits(rng, first, 1)}",
        1003: apply_random_edits(rng, f"{first} {second}", 2),
        1004: " ".join(f"{word}$$$" for word in third.split()),
        1005: None,
        None: generate_text(rng, 150, "th er on an in the of and"),
    }
    docs = read_corpus_table(spark, folder).union(
        table(spark, extra_docs.items(), DOCS_SCHEMA)
    )
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def texts(rows) -> dict:
    return {row["doc_id"]: row["text"] for row in rows}


def test_each_filter_drops_expected_documents(results):
    quality_filtered, line_deduped, doc_deduped = (
        texts(results[name]) for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert [
        sorted(set(retained_docs) & set(range(1000, 1006)))
        for retained_docs in (quality_filtered, line_deduped, doc_deduped)
    ] == [
        [1000, 1001, 1002, 1003],
        [1000, 1002, 1003],
        [1000, 1002],
    ]
    assert (
        doc_deduped[1000] == quality_filtered[1000]
        and doc_deduped[1002] == quality_filtered[1002].split("\n")[0]
        and doc_deduped[None] == quality_filtered[None]
    )


def test_quality_filter_matches_labels(spark, folder, results):
    retained_docs = texts(results["quality_classifier"])
    labels = read_corpus_table(spark, folder, "labels")
    assert all(
        (row["doc_id"] in retained_docs) == row["quality"] for row in labels.collect()
    )


def test_stages_preserve_input_columns(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        for row in results[name]:
            assert row.__fields__ == results["input"][0].__fields__ and {
                row[column] for column in CONFLICTING_COLUMNS
            } == {"mine"}
    assert all(row["n_chars"] == len(row["text"]) for row in results["source_mixing"])


def test_mix_meets_word_budget_and_is_fully_packed(results):
    stage_outputs = (results["near_duplicates"], results["source_mixing"])
    words_before, words_after = (
        sum(len(words(row["text"])) for row in rows) for rows in stage_outputs
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    first_chunks = [chunk for chunk in results["packing"] if chunk["start"] == 0]
    assert len(first_chunks) == len(results["source_mixing"])
    assert sum(chunk["length"] for chunk in results["packing"]) == sum(
        chunk["doc_tokens"] for chunk in first_chunks
    )


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(os.path.join(folder, name)).empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_training_sequences_can_be_reconstructed_from_output_alone(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    texts_by_id = texts(read_corpus_table(spark, folder).collect())
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in build_sequences(packed).collect()
    }
    reconstructed = defaultdict(list)
    for chunk in packed.drop("ids").orderBy("start").collect():
        ids = sequences[chunk["sequence_id"]][chunk["offset"] :][: chunk["length"]]
        reconstructed[
            chunk["doc_id"], chunk["doc_tokens"], chunk["copy"]
        ] += ids.tolist()
    assert all(
        len(ids) == num_tokens and ids[-1] == END_ID
        for (_, num_tokens, _), ids in reconstructed.items()
    )
    assert {copy for *_, copy in reconstructed} == {1, 2}
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    for (doc_id, *_), ids in reconstructed.items():
        original_token_iter = iter(
            tokenizer.encode(texts_by_id[doc_id], add_special_tokens=False).ids
        )
        assert all(token in original_token_iter for token in ids[:-1])


def test_removes_near_duplicate_fragments_and_duplicate_rows(spark, folder):
    rng = random.Random(19)
    shared_text = "\n".join(generate_text(rng, 30) for _ in range(10))
    unique_text = generate_text(rng, 20)
    rows = [
        (1, shared_text),
        (1, shared_text),
        (2, f"{shared_text}\n{generate_text(rng, 12)}"),
        (3, f"{shared_text.splitlines()[0]}\n{unique_text}"),
    ]
    line_deduped = materialize(
        corpus_pipeline.drop_repeated_lines(
            spark, table(spark, rows, DOCS_SCHEMA), folder
        ),
        "lines",
    )
    doc_deduped = corpus_pipeline.keep_one_of_each_group(spark, line_deduped, folder)
    assert sorted(doc_deduped.select("doc_id", "text").collect()) == [
        (1, shared_text),
        (3, unique_text),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, name, stage):
    long_text = generate_text(random.Random(20), 30_000, "th er on an in the of and")
    rows = [
        (None, None),
        (1, ""),
        (2, " \n"),
        (3, long_text, None, "a"),
        (3, long_text, None, "a"),
        (4, long_text, "en", None),
    ]
    result = stage(spark, table(spark, rows, DOCS_SCHEMA), folder)
    doc_id_counts = Counter(
        row["doc_id"]
        for row in (
            result.filter("start = 0") if name == "packing" else result
        ).collect()
    )
    assert (
        doc_id_counts
        == {
            "quality_classifier": {3: 2, 4: 1},
            "line_dedup": {None: 1, 1: 1, 2: 1, 3: 2},
            "near_duplicates": {None: 1, 1: 1, 2: 1, 3: 1},
            "source_mixing": {3: 4, 4: 2},
            "packing": {None: 1, 1: 1, 2: 1, 3: 2, 4: 1},
        }[name]
    )
