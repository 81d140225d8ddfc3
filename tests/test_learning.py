"""Tests for topic prediction and summarization, evaluated on held-out calls."""

import json
import os
import random
import re
from collections import Counter, defaultdict
from datetime import date
from statistics import mean

from pyspark.sql.functions import broadcast, col

from meetmill.operators import keys, notes, summaries
from meetmill.operators.topics import TopicModel, call_transcripts, with_labels
from meetmill.queries import insights
from meetmill.schemas import SUMMARY
from meetmill.session import session_settings
from meetmill.sources.parquet import read_calls, read_table
from tests.samples import make_call, make_df
from tests.support import assert_rows_equal, assert_dataframes_equal, sum_plan_metric

CUTOFF_DATE = date(2025, 1, 1)


def test_topic_predictions_beat_majority_class_baseline(spark, data_dir, tmp_path):
    predictions = insights.tag_call_topics(spark, data_dir, str(tmp_path))
    transcripts = with_labels(
        call_transcripts(read_calls(spark, data_dir)),
        read_table(spark, data_dir, "call_topics"),
    )
    train_counts = Counter(
        row["label"]
        for row in transcripts.dropna().collect()
        if row["call_date"] < CUTOFF_DATE
    )
    classes = sorted(train_counts, key=lambda label: (-train_counts[label], label))[:10]
    rows = predictions.collect()
    eval_rows = [row for row in rows if row["label"] in classes]
    accuracy = mean(row["label"] == row["predicted_topic"] for row in eval_rows)
    assert {row["predicted_topic"] for row in rows} <= set(classes)
    assert accuracy > mean(row["label"] == classes[0] for row in eval_rows) + 0.5
    [report] = (tmp_path / "accuracy").glob("*.json")
    assert json.loads(report.read_text()) == {
        "calls": len(rows),
        "judged_calls": len(eval_rows),
        "accuracy": accuracy,
    }

    unlabelled = transcripts.filter(col("call_date") >= CUTOFF_DATE).select(
        "id", "text"
    )
    assert_dataframes_equal(
        TopicModel.load(str(tmp_path / "model")).predict(unlabelled).drop("text"),
        predictions.drop("label"),
    )


def test_topic_model_handles_single_class_and_empty_training_set(spark):
    examples = spark.sql(
        "VALUES ('preço', 'Vendas'), ('de a', NULL) AS examples(text, label)"
    )
    assert_rows_equal(
        TopicModel.train(examples).predict(examples).select("predicted_topic"),
        [("Vendas",)] * 2,
    )
    assert_rows_equal(
        TopicModel.train(examples.limit(0)).predict(examples).select("predicted_topic"),
        [(None,)] * 2,
    )


def word_overlap_f1(predicted, reference):
    """Return the F1 score between two lists of texts, using distinct words of four or more characters."""
    pred_words, ref_words = (
        {word.rstrip("s") for word in re.findall(r"\w{4,}", " ".join(texts).lower())}
        for texts in (predicted, reference)
    )
    return 2 * len(pred_words & ref_words) / max(len(pred_words) + len(ref_words), 1)


def train_and_summarize(train_df, test_df):
    """Train a model on ``train_df`` and return the rows of ``test_df`` joined to their generated summaries."""
    test_df = test_df.selectExpr(
        "id AS call_id",
        "regexp_replace(text, 'Speaker [A-Z]+: ', '') AS text",
        "summary_data",
    )
    return (
        summaries.summarize_texts(test_df, summaries.train_summary_model(train_df))
        .join(test_df, "call_id")
        .collect()
    )


def test_summaries_beat_lead_sentences_baseline(spark, data_dir):
    is_labelled = "transcript_data.transcript_text != '' AND get(summary_data.topics, 0).title IS NOT NULL"
    calls = read_calls(spark, data_dir).filter(is_labelled)
    is_train = col("call_date") < CUTOFF_DATE
    rows = train_and_summarize(
        *(
            summaries.summarized_transcripts(calls.filter(split))
            for split in (is_train, ~is_train)
        )
    )

    model_scores, baseline_scores = [], []
    for row in rows:
        stored, predicted = row["summary_data"], [
            row["purpose"] or "",
            *row["key_takeaways"],
            *row["next_steps"],
        ]
        assert len(set(predicted)) == len(predicted) and all(
            sentence in row["text"] for sentence in predicted
        )
        reference = [
            stored["purpose"] or "",
            *(stored["key_takeaways"] or []),
            *(stored["next_steps"] or []),
        ]
        model_scores.append(word_overlap_f1(predicted, reference))
        baseline_scores.append(
            word_overlap_f1(
                re.split(r"(?<=[.!?])\s+", row["text"])[: len(predicted)], reference
            )
        )
    assert mean(model_scores) > 1.25 * mean(baseline_scores)
    assert (
        mean(
            row["topics"][0][0] == row["summary_data"]["topics"][0][0]
            for row in rows
            if row["topics"]
        )
        > 0.7
    )


def test_multilabel_topic_precision_and_recall_on_reviewed_calls(spark, data_dir):
    reviews = spark.read.parquet(
        os.path.join(data_dir, os.pardir, "sf0.1", "reviewed_calls.parquet")
    ).repartition(8)
    reviews = reviews.selectExpr(
        "review_id AS id", "transcript_text AS text", "summary_data", "call_date"
    )
    num_predicted = num_expected = true_positives = 0
    for row in train_and_summarize(
        reviews.filter(col("call_date") < CUTOFF_DATE),
        reviews.filter(col("call_date") >= CUTOFF_DATE),
    ):
        if row["text"] and row["summary_data"] and row["summary_data"]["topics"]:
            predicted, expected = (
                {t["title"] for t in summary["topics"] if t}
                for summary in (row, row["summary_data"])
            )
            num_predicted = num_predicted + len(predicted)
            num_expected = num_expected + len(expected)
            true_positives = true_positives + len(predicted & expected)
    assert true_positives > 0.7 * num_predicted and true_positives > 0.7 * num_expected


def test_summary_model_learns_rare_topics_and_words(spark):
    def make_example(call_id, text, *titles):
        return make_call(
            call_id,
            text,
            summary_data={
                "topics": [{"title": title, "points": [text]} for title in titles]
            },
        )

    filler = " ".join(f"w{number}" for number in range(40_000))
    train_rows = [
        make_example(n, f"hoje tema{n % 30}", f"Tema {n % 30}") for n in range(60)
    ]
    train_rows += [
        make_example(60, filler, "Tema 0"),
        make_example(61, filler, "Tema 0"),
        make_example(62, "hoje zepelim", None, "Raro"),
    ]
    model = summaries.train_summary_model(
        summaries.summarized_transcripts(make_df(spark, "stored_calls", train_rows))
    )
    texts = spark.sql(
        "VALUES ('a', 'Hoje, o zepelim.'), ('b', 'Vimos tema29. Depois tema7.') AS texts(call_id, text)"
    )
    assert_rows_equal(
        summaries.summarize_texts(texts, model).select(
            "call_id", "topics.title", "topics.points"
        ),
        [
            ("a", ["Raro"], [["Hoje, o zepelim."]]),
            ("b", ["Tema 29", "Tema 7"], [["Vimos tema29."], ["Depois tema7."]]),
        ],
    )


def test_topic_model_uses_words_beyond_top_40k(spark):
    filler = " ".join(f"w{number}" for number in range(40_000))
    rows = [(f"{filler} zebra", "A"), (f"{filler} zepelim", "B")]
    examples = spark.createDataFrame(rows, "text string, label string")
    predictions = TopicModel.train(examples).predict(
        spark.sql("VALUES ('zebra'), ('zepelim') AS texts(text)")
    )
    assert_rows_equal(predictions, [("zebra", "A"), ("zepelim", "B")])


def test_every_transcribed_call_gets_a_summary(spark, awkward_dir):
    result = insights.summarize_calls(spark, awkward_dir)
    assert_dataframes_equal(
        result.select("call_id"),
        read_table(spark, awkward_dir, "transcriptions").select("call_id").distinct(),
    )
    assert_rows_equal(
        result.filter("call_id = '2'"), [("transcription", "2", None, [], [], [])]
    )


def test_held_out_summaries_overlap_with_reviewer_summaries(spark, data_dir, tmp_path):
    def tokenize_fields(summary):
        titles = [topic["title"] for topic in summary["topics"] or [] if topic]
        entries_by_field = {"purpose": [summary["purpose"]], "topic_titles": titles}
        entries_by_field |= {
            name: summary[name] or [] for name in ("key_takeaways", "next_steps")
        }
        texts = {
            name: " ".join(filter(None, entries)).lower()
            for name, entries in entries_by_field.items()
        }
        return {
            name: set(re.findall(r"[^\W_]{4,}", text)) for name, text in texts.items()
        }

    result = (
        insights.summarize_calls(spark, data_dir, str(tmp_path))
        .filter("source = 'review'")
        .drop("source")
    )
    test_df = read_table(spark, data_dir, "reviewed_calls").filter(
        col("call_date") >= CUTOFF_DATE
    )
    test_df = test_df.selectExpr(
        "string(review_id) AS call_id", "transcript_text AS text", "summary_data"
    )
    overlaps = defaultdict(list)
    for row in result.join(
        test_df.filter("text != '' AND summary_data IS NOT NULL"), "call_id"
    ).collect():
        for (name, pred_words), ref_words in zip(
            tokenize_fields(row).items(), tokenize_fields(row["summary_data"]).values()
        ):
            overlaps[name] += (
                [2 * len(pred_words & ref_words) / (len(pred_words) + len(ref_words))]
                if ref_words
                else []
            )
    means = {name: mean(values) for name, values in overlaps.items()}
    assert min(means.values()) > 0.45 and means["topic_titles"] > 0.65
    assert_rows_equal(
        spark.read.json(str(tmp_path / "overlap")).select("field", "mean_overlap"),
        means.items(),
    )

    saved_model = summaries.SummaryModel.load(spark, str(tmp_path / "model"))
    assert_dataframes_equal(
        summaries.summarize_texts(
            test_df.drop("summary_data").repartition(3), saved_model
        ),
        result,
    )
    assert (
        spark.read.parquet(str(tmp_path / "summaries")).schema["summary_data"].dataType
        == SUMMARY
    )


def test_sentence_extraction_strips_lead_in_and_preserves_negation(spark):
    def make_example(n):
        text = f"Speaker A: Falamos do item{n}. Anota aí: não pagar conta{n}, combinado. Ontem fechou plano{n}."
        summary = {
            "next_steps": [f"Pagar conta{n}"],
            "key_takeaways": [f"Plano{n} fechado ontem"],
        }
        return make_call(n, text, summary_data=summary)

    train_df = make_df(
        spark, "stored_calls", [make_example(number) for number in range(10)]
    )
    model = summaries.train_summary_model(summaries.summarized_transcripts(train_df))
    transcript = "Speaker B: Anota aí: não mudar o CRM, combinado. Falamos do tempo.\n\nSpeaker A: Ontem fechou tudo."
    result = summaries.summarize_texts(
        spark.sql("SELECT 1 AS call_id, ? AS text", [transcript]), model
    )
    assert_rows_equal(
        result.select("key_takeaways", "next_steps"),
        [(["Ontem fechou tudo."], ["não mudar o CRM"])],
    )


def test_skew_join_does_not_shuffle_hot_key_rows(spark, monkeypatch):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 10)
    words = spark.range(10_000).selectExpr(
        "id", "string(if(id % 100 = 0, id + 10, id % 3)) AS word"
    )
    hot_keys = keys.find_hot_keys(words.groupBy("word").count(), ["word"], "count")
    assert_rows_equal(hot_keys, zip("012"))
    weights = spark.sql(
        "VALUES ('0', 1), ('0', 2), ('1', 3), ('110', 4), ('unsaid', 5) AS weights(word, weight)"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = keys.skew_join(
            words, weights, spark.createDataFrame(hot_keys.toArrow())
        )
        assert sum_plan_metric(joined, "shuffleRecordsWritten") <= 100 + 5
    assert_dataframes_equal(joined, words.join(weights, "word"))


def test_bit_signature_prefilter_prunes_most_pairs_without_false_negatives(spark):
    # Synthetic word sets, some with more words than the signature has bits.
    rng = random.Random(5)
    words = [f"w{number}" for number in range(150)]
    word_sets = [
        rng.sample(words[: rng.choice([12, 150])], rng.randint(0, 10))
        for _ in range(55)
    ]
    word_sets += [rng.sample(words, size) for size in (20, 50, 70, 100, 150)]
    signatures = spark.createDataFrame(zip(word_sets), "words array<string>").select(
        notes._with_bit_signature(col("words"))
    )
    pairs = signatures.toDF("one").crossJoin(broadcast(signatures.toDF("other")))
    rows = pairs.select(
        "one.words", "other.words", notes._prefiltered_overlap(col("one"), col("other"))
    ).collect()
    for left, right, overlap in rows:
        exact = 2 * len({*left} & {*right}) / max(len(left) + len(right), 1)
        assert overlap == exact or overlap is None and exact < notes.MIN_OVERLAP
    assert sum(overlap is None for *_, overlap in rows) > len(rows) / 2
