"""Which sentences of a call a person would note down, learned from summaries that restate what was said.

Each entry of such a summary is traced to the sentence that it has most in common with. Naive Bayes then learns what
marks those sentences whatever their subject: how they open and close, and their words and word endings, which show the
tense. Words that note takers keep leaving out, such as a lead-in, are cut from the ends of a sentence.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    array_union,
    bit_count,
    bitwise_not,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from meetmill.functions.lexemes import tokenize
from meetmill.functions.lists import bind, coalesce_array
from meetmill.operators.common import evaluate_once
from meetmill.operators.keys import find_hot_keys
from meetmill.session import PersistFn

NOTE_SECTIONS = ("purpose", "key_takeaways", "next_steps")
SENTENCE_BREAK = r"(?U)(?<=[.!?…])\s+|\s*\n\s*"
SPEAKER_LABEL = r"(?m)^Speaker [^:\n]*: "
MIN_WORD_LENGTH = 4

# An entry restates a sentence from this overlap on, and a summary is learned from if this share of its entries do.
MIN_OVERLAP, MIN_RESTATED = 0.35, 0.5
# A word is a filler if notes keep it less often than this. A negation never is, as cutting it turns the meaning round.
MAX_FILLER_KEPT = 0.3
NEGATIONS = ("não", "nem", "nunca", "jamais", "ninguém")

# Weights are whole numbers of this fraction, so that their sums do not depend on the order of the rows.
_WEIGHT_UNIT = 1e-6
# The cue that every sentence has. It carries the odds before anything is known.
_WILDCARD = ""


def split_sentences(transcript: Column | str) -> Column:
    """A transcript's distinct sentences in order, without speaker labels."""
    spoken = regexp_replace(transcript, SPEAKER_LABEL, "")
    return array_remove(array_distinct(split(spoken, SENTENCE_BREAK)), "")


def long_words(text: Column | str) -> Column:
    return array_distinct(
        F.filter(tokenize(text), lambda word: length(word) >= MIN_WORD_LENGTH)
    )


def dice_coefficient(one: Column, other: Column) -> Column:
    """Twice the words that two sets share, over the sum of their sizes; null if both are empty."""
    return try_divide(2 * size(array_intersect(one, other)), size(one) + size(other))


def extract_cues(sentence: Column, words: Column) -> Column:
    """The distinct cues of a sentence whose tokens are ``words``."""

    def ending(word: Column) -> Column:
        return when(
            length(word) >= MIN_WORD_LENGTH, concat(lit("-"), substring(word, -3, 3))
        ).otherwise(_WILDCARD)

    opening = concat_ws("", lit("^"), get(words, 0))
    ends = [
        opening,
        concat_ws(" ", opening, get(words, 1)),
        concat(substring(sentence, -1, 1), lit("$")),
    ]
    first_verb = transform(
        F.slice(words, 2, 2),
        lambda word: concat_ws("-", opening, substring(word, -2, 2)),
    )
    return array_union(
        concat(array(lit(_WILDCARD), *ends), first_verb, transform(words, ending)),
        words,
    )


def _with_bit_signature(words: Column) -> Column:
    """A set of ``words`` with its ``size``, and 64 ``bits`` of which each word has set one."""

    def with_word(bits: Column, word: Column) -> Column:
        return bits.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), F.hash(word).bitwiseAND(63))
        )

    bits = aggregate(words, lit(0).cast("long"), with_word)
    return struct(words.alias("words"), size(words).alias("size"), bits.alias("bits"))


def _prefiltered_overlap(sentence: Column, entry: Column) -> Column:
    """The overlap of two sketched sets, or null where their bits show that it is below ``MIN_OVERLAP``."""
    # Each bit that only the entry has stands for at least one word that the sentence lacks.
    most_shared = entry["size"] - bit_count(
        entry["bits"].bitwiseAND(bitwise_not(sentence["bits"]))
    )
    is_possible = (
        try_divide(2 * most_shared, sentence["size"] + entry["size"]) >= MIN_OVERLAP
    )
    return when(is_possible, dice_coefficient(sentence["words"], entry["words"]))


def _align_sentences_to_notes(examples: DataFrame) -> DataFrame:
    """Every ``sentence`` of the examples whose summaries restate them, with the ``notes`` that came from it."""

    def source_of(entry: Column) -> Column:
        def best(overlaps: Column) -> Column:
            return (
                array_position(
                    overlaps, greatest(array_max(overlaps), lit(MIN_OVERLAP))
                )
                - 1
            )

        return bind(
            transform("said", lambda said: _prefiltered_overlap(said, entry)), best
        )

    def entries(section: str) -> Column:
        def traced(text: Column) -> Column:
            source = bind(bind(long_words(text), _with_bit_signature), source_of)
            return struct(
                lit(section).alias("section"),
                text.alias("text"),
                source.alias("source"),
            )

        listed = (
            array("summary_data.purpose")
            if section == "purpose"
            else coalesce_array(f"summary_data.{section}")
        )
        return transform(array_compact(listed), traced)

    return (
        examples.select(
            evaluate_once(split_sentences("text")).alias("sentences"), "summary_data"
        )
        .withColumn(
            "said",
            evaluate_once(
                transform(
                    "sentences",
                    lambda sentence: bind(long_words(sentence), _with_bit_signature),
                )
            ),
        )
        .withColumn("notes", evaluate_once(concat(*map(entries, NOTE_SECTIONS))))
        .filter(
            f"size(filter(notes, note -> note.source >= 0)) >= greatest({MIN_RESTATED} * size(notes), 2)"
        )
        .selectExpr("notes", "posexplode(sentences) AS (number, sentence)")
        .selectExpr("sentence", "filter(notes, note -> note.source = number) AS notes")
    )


def train_notes(
    examples: DataFrame, keep: PersistFn
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """From rows of ``text`` and ``summary_data``: each cue's weight per section, the fillers and the common cues."""
    sentences = keep(_align_sentences_to_notes(examples))
    noted = (
        array_contains("notes.section", section).alias(section)
        for section in NOTE_SECTIONS
    )
    listed = bind(
        tokenize("sentence"), lambda words: extract_cues(col("sentence"), words)
    )
    cues = sentences.select("sentence", *noted).withColumn("cue", explode(listed))
    times_noted = (count_if(section).alias(section) for section in NOTE_SECTIONS)
    counts = keep(cues.groupBy("cue").agg(count("*").alias("seen"), *times_noted))
    totals = counts.filter(col("cue") == _WILDCARD).first()

    def weight(section: str) -> Column:
        if not totals or not totals[section]:
            return lit(-1.0)
        odds = totals[section] / (totals["seen"] - totals[section] + 1)
        # Every cue starts from the usual odds, with the weight of one noted sentence.
        evidence = log((col(section) + 1) / ((col("seen") - col(section)) * odds + 1))
        return when(col("cue") == _WILDCARD, math.log(odds)).otherwise(evidence)

    def root(word: Column) -> Column:
        return substring(word, 1, MIN_WORD_LENGTH)

    fillers = (
        sentences.filter(size("notes") > 0)
        .withColumn("roots", transform(tokenize(concat_ws(" ", "notes.text")), root))
        .select("roots", explode(array_distinct(tokenize("sentence"))).alias("word"))
        .groupBy("word")
        .agg(
            (
                (count_if(array_contains("roots", root(col("word")))) + 1)
                / (count("*") + 1)
            ).alias("kept")
        )
        .filter((col("kept") < MAX_FILLER_KEPT) & ~col("word").isin(*NEGATIONS))
    )
    weights = (
        (weight(section) / _WEIGHT_UNIT).cast("long").alias(section)
        for section in NOTE_SECTIONS
    )
    return (
        counts.select("cue", *weights),
        fillers.select("word"),
        find_hot_keys(counts, ["cue"], "seen"),
    )


def _strip_fillers(noted: DataFrame, fillers: DataFrame) -> DataFrame:
    """Add each sentence's ``text``: what lies between the fillers before its first real word and after its last."""
    is_real = col("filler").isNull() & (
        (length("word") >= MIN_WORD_LENGTH) | col("word").isin(*NEGATIONS)
    )
    marked = (
        noted.select("*", posexplode(split("sentence", " ")).alias("place", "piece"))
        .withColumn("word", explode_outer(tokenize("piece")))
        .join(fillers.withColumn("filler", lit(True)), "word", "left")
        .groupBy(noted.columns)
        .agg(
            collect_list(when(is_real, col("place"))).alias("real"),
            collect_list(when(col("filler"), col("place"))).alias("filling"),
        )
    )
    return marked.selectExpr(
        *noted.columns,
        "coalesce(array_max(filter(filling, place -> place < array_min(real))) + 1, 0) AS start",
        "coalesce(array_min(filter(filling, place -> place > array_max(real))), len(sentence)) AS end",
        "btrim(array_join(slice(split(sentence, ' '), start + 1, end - start), ' '), ',;: ') AS text",
    )


def predict_note_sentences(
    calls: DataFrame, weighed_cues: DataFrame, fillers: DataFrame
) -> DataFrame:
    """Per ``text_no`` those of its ``sentences`` that are more likely noted than not, each in its likeliest section.

    ``weighed_cues`` has the weights of every cue of each sentence, by ``text_no`` and the sentence's ``number``.
    ``noted`` lists the sentences as ``(doubt, number, section, text)``, surest first.
    """

    def with_sentence(pick: Column) -> Column:
        return pick.withField("sentence", col("sentences")[pick["number"]])

    likeliest = greatest(
        *(
            struct(F.sum(name).alias("odds"), lit(name).alias("name"))
            for name in NOTE_SECTIONS
        )
    )
    noted = (
        weighed_cues.groupBy("text_no", "number")
        .agg(likeliest.alias("section"))
        .filter("section.odds > 0")
        .groupBy("text_no")
        .agg(collect_list(struct("number", "section")).alias("picks"))
        # The planner takes a list of sentences for one short text, and would broadcast the transcripts.
        .join(calls.hint("merge"), "text_no")
        .select("text_no", inline(transform("picks", with_sentence)))
    )
    note = "struct(-section.odds AS doubt, number, section.name AS section, text)"
    return (
        _strip_fillers(noted, fillers)
        .groupBy("text_no")
        .agg(expr(f"sort_array(collect_list({note})) AS noted"))
    )
