import random

import numpy as np
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meetmill.llm.batches import splitmix64
from meetmill.llm.fingerprints import (
    DRAWS,
    MIN_TERMS,
    add_fingerprints,
    build_lexicon,
    estimate_jaccard,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, generate_text, table


def hashes(*terms: str) -> np.ndarray:
    return np.array(
        sorted(map(xxhash.xxh3_64_intdigest, map(str.encode, terms))), "<u8"
    )


def test_lexicon_keeps_terms_within_idf_range(spark):
    texts = [
        f"The the only{n} {'Fifth,' * (n % 5 == 0)} {'tenth tenth' * (n % 10 == 0)}"
        for n in range(40)
    ]
    lexicon = build_lexicon(
        table(spark, enumerate([*texts, None])), min_idf=1, max_idf=3
    )
    assert lexicon.tolist() == hashes("fifth", "tenth").tolist()


def test_fingerprint_depends_on_distinct_lexicon_terms(spark):
    texts = [
        "the cat sat on a mat",
        "Mat, mat and CAT!",
        "the cat",
        "no known term",
        "not one either",
    ]
    fingerprints = add_fingerprints(
        table(spark, enumerate(texts)), hashes("cat", "mat", "dog"), min_terms=2
    )
    fingerprints = dict(fingerprints.drop("text").collect())
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints.values())) == 4
    assert fingerprints[0].split("-")[0] == xxhash.xxh64_hexdigest(
        hashes("cat", "mat").tobytes()
    )


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(13)
    texts = [generate_text(rng, length) for length in (0, 1, 5, 12, 20, 30, 400)]
    lexicon = hashes(
        *{word for text in texts for word in text.split() if len(word) % 2}
    )

    def compute_expected_digests(text: str) -> list[str]:
        terms = sorted(hashes(*set(text.split())), key=lambda term: term not in lexicon)
        terms = np.sort(
            np.array(terms[: max(MIN_TERMS, np.isin(terms, lexicon).sum())], "<u8")
        )
        digests = [xxhash.xxh64_hexdigest(terms.tobytes())]
        for seed in range(1, DRAWS + 1):
            lowest_bits = [
                int(mixed_hash) & -int(mixed_hash)
                for mixed_hash in splitmix64(terms + np.uint64(seed))
            ]
            subsets = (
                terms[[bit == target_bit for bit in lowest_bits]]
                for target_bit in sorted(set(lowest_bits))
            )
            digests += [
                xxhash.xxh32_hexdigest(subset.tobytes(), seed) for subset in subsets
            ]
        return digests

    result = add_fingerprints(
        table(spark, enumerate(texts)).coalesce(1), lexicon
    ).select("text", "fingerprint")
    assert dict(result.collect()) == {
        text: "-".join(compute_expected_digests(text)) for text in texts
    }


def test_adding_first_lexicon_term_keeps_similarity_high(spark):
    text = generate_text(random.Random(14), 200)
    pairs = table(
        spark, [(text, f"{text} cat"), (text, f"{text} bird")], "a string, b string"
    )
    result = add_fingerprints(pairs, hashes("cat"), {"one": "a", "other": "b"})
    assert (
        result.agg(F.min(estimate_jaccard(col("one"), col("other")))).first()[0] > 0.7
    )


def test_jaccard_estimate_approximates_exact_similarity(spark):
    rng = random.Random(11)
    texts = [generate_text(rng, rng.choice([40, 300, 3000])) for _ in range(60)]
    pairs = [
        (text, apply_random_edits(rng, text, len(text.split()) // words_per_edit))
        for text in texts
        for words_per_edit in (1, 4, 10**6)
    ]
    lexicon = hashes(
        *{word for pair in pairs for text in pair for word in text.split()}
    )
    result = add_fingerprints(
        table(spark, pairs, "a string, b string"), lexicon, {"one": "a", "other": "b"}
    )
    errors = []
    for a, b, estimate in result.select(
        "a", "b", estimate_jaccard(col("one"), col("other"))
    ).collect():
        assert 0 <= estimate <= 1 and (a != b or estimate == 1)
        errors.append(
            abs(
                estimate
                - len(set(a.split()) & set(b.split()))
                / len(set(a.split()) | set(b.split()))
            )
        )
    assert np.mean(errors) < 0.08


def test_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(12), 250_000)]
    docs = table(
        spark,
        [(None, text, 7) for text in texts * 2],
        "doc_id long, text string, fingerprint int",
    )
    rows = (
        add_fingerprints(docs, build_lexicon(docs))
        .select("text", "fingerprint")
        .collect()
    )
    assert (
        len(rows) == 2 * len(texts)
        and len(set(rows)) == len(texts)
        and all(fingerprint for _, fingerprint in rows)
    )
    assert dict(rows)[None] == dict(rows)[""] == dict(rows)["\n\n"]


def test_empty_table(spark):
    assert (
        add_fingerprints(table(spark, []), build_lexicon(table(spark, []))).collect()
        == []
    )
