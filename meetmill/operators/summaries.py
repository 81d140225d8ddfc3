"""Extractive call summarization, trained on stored summaries and their transcripts.

The model is stored as tables, so there is no limit on the number of topics or words. One table holds word-to-topic
weights; a call is assigned the topics with the highest total weight. Each section uses the sentences that
:mod:`meetmill.operators.notes` predicts for it. If there are none, it falls back to another table that holds, per topic
and word, the probability that the word appears in that section given that it appears in the transcript. A sentence's
score is the expected number of its words in the section, normalized by sentence length.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)

from meetmill.functions.lexemes import analyze_text, analyze_tokens, tokenize
from meetmill.functions.lists import coalesce_array
from meetmill.operators.common import (
    filter_extracted,
    join_aggregates,
    latest_per_key,
    evaluate_once,
)
from meetmill.operators.keys import find_hot_keys, skew_join
from meetmill.operators.notes import (
    extract_cues,
    long_words,
    predict_note_sentences,
    dice_coefficient,
    split_sentences,
    train_notes,
)
from meetmill.operators.transcripts import transcript_text
from meetmill.session import (
    PersistFn,
    run_in_parallel,
    materialize,
    new_temp_path,
    scratch_tables,
)
from meetmill.sources.datasets import save_table

# Sentence limit per section, in selection order. Topic points are selected last.
SECTION_SENTENCE_LIMITS = {"purpose": 1, "key_takeaways": 3, "next_steps": 2}
POINTS_PER_TOPIC, MOST_NOTES = 3, 8

# Minimum gain for a word to predict a topic. Gain is (P(topic | word) - prior) / (1 - prior), with smoothing.
MIN_GAIN = 0.15
# A call is assigned every topic with at least this fraction of its top topic's evidence.
MIN_EVIDENCE_SHARE = 0.3

# Pseudocount of negative examples per word, so that a single observation does not inflate its weight.
_SMOOTHING_COUNT = 3
# Added to each sentence's word count so that length normalization does not favor one-word sentences.
_PADDING = 4
_SCORED_SECTIONS = [*SECTION_SENTENCE_LIMITS, "points"]


class SummaryModel(NamedTuple):
    topic_words: DataFrame  # topic, word, weight
    word_chances: DataFrame  # topic, word, and a column for each section and for the topic's points
    common_words: DataFrame  # word
    common_topic_words: DataFrame  # topic, word
    cue_weights: DataFrame  # cue, and a column for each section
    fillers: DataFrame  # word
    common_cues: DataFrame  # cue

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SummaryModel:
        return cls(*(spark.read.parquet(f"{model_dir}/{name}") for name in cls._fields))


def summarized_transcripts(calls: DataFrame) -> DataFrame:
    """Return stored calls as training examples, with the transcript as ``text``."""
    return filter_extracted(calls).selectExpr(
        "id", "transcript_data.transcript_text AS text", "summary_data"
    )


def _word_set(text: Column | str) -> Column:
    return array_distinct(analyze_text(concat_ws(" ", text)))


def _topic_examples(examples: DataFrame) -> DataFrame:
    """Return each example's word sets for the transcript (``said``), each section and each distinct topic."""
    topics = col("summary_data.topics")

    def build_topic(title: Column) -> Column:
        points = flatten(
            array_compact(
                F.filter(topics, lambda entry: entry["title"] == title)["points"]
            )
        )
        return struct(title.alias("topic"), _word_set(points).alias("points"))

    titles = array_distinct(array_compact(topics["title"]))
    return examples.filter((col("text") != "") & (size(titles) > 0)).select(
        _word_set("text").alias("said"),
        *(
            _word_set(f"summary_data.{section}").alias(section)
            for section in SECTION_SENTENCE_LIMITS
        ),
        transform(titles, build_topic).alias("topics"),
    )


def _train_topics(
    examples: DataFrame, keep: PersistFn
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Compute word-to-topic weights, per-section word probabilities, and the hot join keys for both tables."""
    examples = keep(_topic_examples(examples))
    by_topic = examples.selectExpr("said", *SECTION_SENTENCE_LIMITS, "inline(topics)")
    # Set 0 holds the transcript's words; set n is their intersection with the n-th section's words.
    word_sets_sql = ", ".join(
        ["said", *(f"array_intersect(said, {section})" for section in _SCORED_SECTIONS)]
    )
    counts = keep(
        by_topic.selectExpr(
            "topic", f"posexplode(array({word_sets_sql})) AS (n, words)"
        )
        .selectExpr("topic", "n", "explode(words) AS word")
        .groupBy("topic", "word")
        .agg(
            *(
                count_if(col("n") == n).alias(name)
                for n, name in enumerate(["said", *_SCORED_SECTIONS])
            )
        )
    )
    priors = by_topic.groupBy("topic").agg(
        (count("*") / (examples.count() + 1)).alias("usual")
    )
    doc_counts = keep(
        examples.select(explode("said").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("heard"))
    )
    # Prefilter on this ratio, an upper bound on the gain for any prior. The margin allows for rounding error.
    candidates = join_aggregates(counts, doc_counts, ["word"]).filter(
        f"said / (heard + {_SMOOTHING_COUNT}) >= 0.99 * {MIN_GAIN}"
    )
    gains = join_aggregates(candidates, priors, ["topic"]).selectExpr(
        "topic",
        "word",
        "said",
        f"(said - heard * usual) / (heard + {_SMOOTHING_COUNT}) / (1 - usual) AS gain",
    )
    probabilities = counts.filter(greatest(*_SCORED_SECTIONS) > 0).selectExpr(
        "topic",
        "word",
        *(
            f"{section} / (said + {_SMOOTHING_COUNT}) AS {section}"
            for section in _SCORED_SECTIONS
        ),
    )
    weights = gains.filter(col("gain") >= MIN_GAIN).selectExpr(
        "topic", "word", f"gain * said / (said + {_SMOOTHING_COUNT}) AS weight"
    )
    return (
        weights,
        probabilities,
        find_hot_keys(doc_counts, ["word"], "heard"),
        find_hot_keys(counts, ["topic", "word"], "said"),
    )


def train_summary_model(
    examples: DataFrame, model_dir: str | None = None
) -> SummaryModel:
    """Train on all topics, sentences and words in ``(text, summary_data)`` rows; save the model to a new directory."""
    spark = examples.sparkSession
    model_dir = model_dir or new_temp_path(spark, "summary-model")
    with scratch_tables(spark) as persist:
        topic_tables, note_tables = run_in_parallel(
            spark,
            (partial(fit, examples, persist) for fit in (_train_topics, train_notes)),
        )
        outputs = zip(
            [*topic_tables, *note_tables],
            (f"{model_dir}/{name}" for name in SummaryModel._fields),
        )
        return SummaryModel(
            *run_in_parallel(
                spark, (partial(save_table, *output) for output in outputs)
            )
        )


def _analyze_sentences(calls: DataFrame) -> DataFrame:
    """Return one row per sentence with its distinct ``words`` and ``cues``, and a question flag (``asks``)."""
    sentences = calls.selectExpr(
        "text_no", "posexplode(sentences) AS (number, sentence)"
    )
    return sentences.withColumn("tokens", evaluate_once(tokenize("sentence"))).select(
        "text_no",
        "number",
        col("sentence").endswith("?").alias("asks"),
        array_distinct(analyze_tokens("tokens")).alias("words"),
        extract_cues(col("sentence"), col("tokens")).alias("cues"),
    )


def _predict_topics(sentences: DataFrame, model: SummaryModel) -> DataFrame:
    """Predict each call's topic ``titles``, highest score first. A word counts once per sentence containing it."""
    words = sentences.selectExpr("text_no", "explode(words) AS word")
    evidence = (
        skew_join(words, model.topic_words, model.common_words)
        .groupBy("text_no", "topic")
        .agg(expr("round(sum(weight), 9) AS evidence"))
    )
    # Each word maps to only a few topics, so the collected list's size is proportional to the call's transcript length.
    ranked = evidence.groupBy("text_no").agg(
        expr("sort_array(collect_list((-evidence AS rank, topic))) AS ranked")
    )
    top_topics_sql = (
        f"filter(ranked, t -> t.rank <= {MIN_EVIDENCE_SHARE} * ranked[0].rank)"
    )
    return ranked.selectExpr("text_no", f"{top_topics_sql}.topic AS titles")


def _sentence_scores(
    sentences: DataFrame, topics: DataFrame, model: SummaryModel
) -> DataFrame:
    """Return each call's sentence ``scores`` for every section, with each sentence's best topic by points score."""
    words = (
        sentences.withColumn("length", size("words"))
        .join(topics, "text_no")
        .withColumn("topic", explode("titles"))
        .selectExpr("text_no", "number", "length", "topic", "explode(words) AS word")
    )
    per_topic = (
        skew_join(words, model.word_chances, model.common_topic_words)
        .groupBy("text_no", "number", "length", "topic")
        .agg(
            *(
                expr(f"round(sum({section}) / (length + {_PADDING}), 9) AS {section}")
                for section in _SCORED_SECTIONS
            )
        )
    )
    scores = (
        per_topic.repartition("text_no")
        .groupBy("text_no", "number")
        .agg(
            expr("max(struct(points, topic)).topic AS topic"),
            *(F.max(section).alias(section) for section in _SCORED_SECTIONS),
        )
    )
    return scores.groupBy("text_no").agg(
        collect_list(struct("number", "topic", *_SCORED_SECTIONS)).alias("scores")
    )


def _top_unused_sql(section: str, limit: int, condition: str = "true") -> str:
    candidates_sql = (
        f"filter(coalesce(scores, array()), s -> s.{section} > 0 AND {condition})"
    )
    ranked_sql = f"sort_array(transform({candidates_sql}, s -> struct(-s.{section}, s.number AS number))).number"
    return f"sort_array(slice(array_except({ranked_sql}, used), 1, {limit}))"


def _select_sentences(scored: DataFrame) -> DataFrame:
    """Fill each section with its predicted notes, falling back to its top unused sentences, then add topic points."""
    selected = scored.withColumn("noted", coalesce_array("noted")).withColumn(
        "used", col("noted.number")
    )
    for section, limit in SECTION_SENTENCE_LIMITS.items():
        notes_sql = f"slice(filter(noted, n -> n.section = '{section}'), 1, {1 if section == 'purpose' else MOST_NOTES})"
        sorted_notes_sql = f"array_distinct(array_sort({notes_sql}, (a, b) -> a.number - b.number).text) AS notes"
        fallback_sql = f"if(size({notes_sql}) > 0, array(), {_top_unused_sql(section, limit)}) AS picks"
        selected = selected.selectExpr("*", sorted_notes_sql, fallback_sql).selectExpr(
            "* EXCEPT (used, notes, picks)",
            "concat(used, picks) AS used",
            f"concat(notes, transform(picks, n -> sentences[n])) AS {section}",
        )
    points_sql = f"transform({_top_unused_sql('points', POINTS_PER_TOPIC, 's.topic = title')}, n -> sentences[n])"
    topics_sql = f"transform(coalesce(titles, array()), title -> named_struct('title', title, 'points', {points_sql}))"
    return selected.selectExpr("*", f"{topics_sql} AS topics")


def summarize_texts(transcripts: DataFrame, model: SummaryModel) -> DataFrame:
    """Summarize each ``(call_id, text)`` row independently, using each sentence at most once."""
    with scratch_tables(transcripts.sparkSession) as persist:
        # The key is repeated on every word row, so use a numeric surrogate key instead of the call ID.
        text_no = monotonically_increasing_id().alias("text_no")
        calls = persist(
            transcripts.select(
                "call_id", text_no, split_sentences("text").alias("sentences")
            )
        )
        sentences = persist(_analyze_sentences(calls))
        topics = persist(_predict_topics(sentences, model))
        scores = _sentence_scores(sentences.filter("NOT asks"), topics, model)
        cues = sentences.selectExpr("text_no", "number", "explode(cues) AS cue")
        notes = predict_note_sentences(
            calls, skew_join(cues, model.cue_weights, model.common_cues), model.fillers
        )
        for predictions in (topics, scores, notes):
            calls = calls.join(predictions, "text_no", "left")
        selected = _select_sentences(calls)
        purpose_sql = "coalesce(get(purpose, 0), get(filter(sentences, s -> NOT endswith(s, '?')), 0)) AS purpose"
        return materialize(
            selected.selectExpr(
                "call_id", purpose_sql, "key_takeaways", "topics", "next_steps"
            ),
            "summaries",
        )


def latest_transcripts(transcriptions: DataFrame) -> DataFrame:
    """Return the ``text`` of the latest transcription for each ``call_id``."""
    transcripts = transcriptions.select(
        "call_id", "transcription_id", transcript_text("utterances").alias("text")
    )
    return latest_per_key(transcripts, "call_id", "transcription_id").drop(
        "transcription_id"
    )


def mean_overlaps(summaries: DataFrame) -> DataFrame:
    """Compute the mean Dice overlap per field between generated summaries and the reference ``summary_data``.

    A row is evaluated for a field only if both its ``text`` and the reference field contain words.
    """
    fields = {
        **{section: section for section in SECTION_SENTENCE_LIMITS},
        "topic_titles": "topics.title",
    }

    def compute_overlap(path: str) -> Column:
        predicted, reference = (
            long_words(concat_ws(" ", column))
            for column in (path, f"summary_data.{path}")
        )
        return when(size(reference) > 0, dice_coefficient(predicted, reference))

    eligible = summaries.filter(size(long_words("text")) > 0)
    overlaps = eligible.select(
        [compute_overlap(path).alias(name) for name, path in fields.items()]
    )
    by_field = overlaps.unpivot([], list(fields), "field", "overlap").groupBy("field")
    return by_field.agg(
        count("overlap").alias("calls"), avg("overlap").alias("mean_overlap")
    )
