import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from meetmill.llm import jaccard_join
from meetmill.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)
from meetmill.llm.shingles import BITMAP_WORDS, ShingleSets, overlaps
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    components,
    apply_random_edits,
    generate_text,
    table,
    words,
)
from tests.support import assert_rows_equal


def get_shingles(text: str | None) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}


def meets_jaccard_threshold(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    originals = [
        generate_text(rng, rng.choice([9, 20, 36, 70, 130, 260])) for _ in range(14)
    ]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 1 + len(text) // 250))
        for text in rng.choices(originals, k=150)
    ]
    texts += [
        " ".join(text.split()[: int(len(text.split()) * rng.uniform(0.65, 1))])
        for text in originals * 3
    ]
    template = generate_text(rng, 80)
    texts += [f"{template} {generate_text(rng, rng.randint(5, 30))}" for _ in range(30)]
    # Boundary cases: sharing 3 of 4 shingles is exactly at the threshold; 2 of 3 is just below it.
    texts += [
        "a b c d e f g h",
        "A b\tc d\ne F g",
        "p q r s t u v",
        "p q r s t u",
        "É x",
        "é X",
        "One two three FOUR",
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr("meetmill.llm.linking.TILE_MEMBERS", 4)
    shingle_sets = [get_shingles(text) for text in texts]
    labels = components(
        len(shingle_sets),
        lambda a, b: meets_jaccard_threshold(shingle_sets[a], shingle_sets[b]),
    )
    assert_rows_equal(
        find_near_duplicate_groups(table(spark, enumerate(texts))),
        zip(range(len(shingle_sets)), map(len, shingle_sets), labels),
    )


def test_pairs_match_brute_force(spark, texts):
    shingle_sets = [get_shingles(text) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs, membership = similar_pairs(table(spark, enumerate(texts)))
    assert_rows_equal(membership, enumerate(canonical_ids))
    assert_rows_equal(
        pairs,
        [
            (
                a,
                b,
                len(shingle_sets[a] & shingle_sets[b])
                / len(shingle_sets[a] | shingle_sets[b]),
            )
            for a, b in combinations(sorted(set(canonical_ids)), 2)
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ],
    )


@pytest.mark.parametrize("width", [BITMAP_WORDS, 4 * BITMAP_WORDS])
def test_bitmaps_never_underestimate_overlap(texts, width):
    bitmaps = ShingleSets(pa.array(texts).fill_null(""), 5).bitmaps(
        np.full(len(texts), width)
    )
    bitmaps = bitmaps.values.to_numpy().view(np.uint64).reshape(-1, width)
    shingle_sets = [get_shingles(text) for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        assert np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum() <= len(
            shingle_sets[a] ^ shingle_sets[b]
        )


def test_keeps_one_document_per_group_with_edge_case_rows(spark):
    long_text = generate_text(random.Random(5), 200_000)
    expected = [
        (1, long_text, 7),
        *[(3, "twice", 7)] * 2,
        (3, "same id", None),
        (None, "no id", 7),
        (5, None, 7),
    ]
    rows = [
        *expected,
        (2, f"{long_text} and more", 7),
        (4, "Twice", 7),
        (6, "same  id", 7),
    ]
    assert_rows_equal(
        drop_near_duplicates(
            table(spark, rows, "doc_id long, text string, component_id int")
        ),
        expected,
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


def test_bitmap_filter_prunes_long_texts_with_shared_paragraphs(spark, monkeypatch):
    rng = random.Random(21)
    verified_pair_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        jaccard_join,
        "overlaps",
        lambda left, right: verified_pair_count.add(len(left)) or overlaps(left, right),
    )
    paragraphs = [generate_text(rng, 250) for _ in range(30)]
    texts = [" ".join(rng.sample(paragraphs, 10)) for _ in range(150)]
    # The truncated copies have half-width bitmaps.
    texts += [
        apply_random_edits(rng, texts[0], 60),
        *(" ".join(texts[n].split()[:length]) for n, length in [(1, 1876), (2, 1875)]),
    ]
    shingle_sets = [frozenset(map(hash, get_shingles(text))) for text in texts]
    expected = components(
        len(texts),
        lambda a, b: 7 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b])),
    )
    assert_rows_equal(
        find_near_duplicate_groups(table(spark, enumerate(texts))).drop("n_shingles"),
        enumerate(expected),
    )
    assert (
        expected[-3:] == [0, 1, 152]
        and 0 < verified_pair_count.value < len(texts) ** 2 / 2 / 100
    )
