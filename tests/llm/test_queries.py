"""Test the built-in queries on generated tables, checking parity with SQL and accuracy on held-out documents."""

import html
import re

import duckdb
import pytest
from pyspark.sql.functions import avg, expr

from meetmill.llm import queries, queries_sql
from meetmill.llm.queries import read_corpus_table
from tests.support import assert_matches_sql


def compute_match_rate(df, condition: str) -> float:
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.duplicate_groups, queries_sql.DUPLICATE_GROUPS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["url verdicts", "duplicate groups", "archived pages"],
)
def test_query_matches_sql(spark, data_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    assert_matches_sql(query(spark, data_dir), connection, statement)


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).join(
        read_corpus_table(spark, data_dir), "doc_id"
    )
    assert compute_match_rate(predictions.filter("held_out"), "lang_pred = lang") > 0.98


def test_quality_classifier_recall_on_held_out_documents(spark, data_dir):
    predictions = queries.document_quality(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    for label in (0, 1):
        assert (
            compute_match_rate(
                predictions.filter(f"held_out AND quality = {label}"),
                "predicted = quality",
            )
            > 0.95
        )


def test_page_texts_extracts_article_content(spark, data_dir):
    html_by_page = dict(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "html").collect()
    )
    for page_id, _, text, length in queries.page_texts(spark, data_dir).collect():
        article = re.search(
            "<article>(.*)</article>", html_by_page.pop(page_id), re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        assert text == "\n".join(filter(None, blocks)) and length == len(text)
    assert not html_by_page
