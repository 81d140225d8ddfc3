import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meetmill.llm.packing import build_sequences, pack_chunks, plan_patterns
from meetmill.llm.tokenizing import Encoder, tokenize_and_chunk
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_dataframes_equal

PIECES_SCHEMA = "doc_id long, start long, length long"


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def numbers(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer(name):
    rng = random.Random(16)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = [
        *" \t\n\x0b\r\x1c\x85\xa0\u2003\x00aeEΣİß1.'漢😀\u0301",
        "'s",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    encoder = Encoder(tokenizer.to_str())
    encoded = encoder.encode(pa.array(texts[:2000])) + encoder.encode(
        pa.array(texts[2000:])
    )
    assert list(map(numbers, encoded)) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("remembered", [0, 50, 10**6])
def test_batched_and_cached_encoding_match_tokenizer(monkeypatch, remembered):
    monkeypatch.setattr("meetmill.llm.tokenizing._REMEMBERED_WORDS", remembered)
    rng = random.Random(25)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    letters = [chr(code) for code in range(256) if chr(code).isalpha()] + ["×", "÷"]
    suffixes = ["", "", ".", ",", "?!", ";:.", "'s", ".a", "</w>"]
    vocabulary = [
        "".join(rng.choices(letters, k=rng.randint(1, 20))) + rng.choice(suffixes)
        for _ in range(9000)
    ]
    encoder = Encoder(tokenizer.to_str())
    for batch_size in (0, 900, 1, 900):
        texts = [
            " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))
            for _ in range(batch_size)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            list(map(numbers, encoder.encode(pa.array(texts, pa.string())))) == expected
        )


def test_preserves_added_token_id():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokenizer.add_tokens(["kalomine"])
    [encoded] = Encoder(tokenizer.to_str()).encode(pa.array(["a kalomine."]))
    assert (
        numbers(encoded)
        == tokenizer.encode("a kalomine.", add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**9)))
def test_patterns_assign_each_chunk_exactly_once(histogram):
    patterns = plan_patterns(histogram, 32)
    assigned_counts = Counter()
    for runs, num_sequences in patterns:
        assert (
            num_sequences > 0
            and sum(length * repeats for length, repeats in runs) <= 32
        )
        assigned_counts.update(
            {length: repeats * num_sequences for length, repeats in runs}
        )
    assert assigned_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_assigns_chunk_to_shortest_pack():
    assert set(plan_patterns({7: 2, 6: 1, 3: 2}, 10)) == {
        (((7, 1), (3, 1)), 1),
        (((6, 1), (3, 1)), 1),
        (((7, 1),), 1),
    }


def test_documents_round_trip_through_packed_sequences(spark, monkeypatch):
    monkeypatch.setattr("meetmill.llm.packing.shard_rows", lambda num_rows: 7)
    rng = random.Random(17)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(200)),
    ]
    texts += ["a " * 63, "a " * 64, generate_text(rng, 30_000)]
    docs = table(
        spark,
        [(n, text, "old") for n, text in enumerate(texts)],
        "doc_id long, text string, length string",
    )
    packed = pack_chunks(tokenize_and_chunk(docs, get_tokenizer_path(), 1, 64), 64)
    sequences = {
        row["sequence_id"]: row for row in build_sequences(packed, 64).collect()
    }
    reconstructed = defaultdict(list)
    for chunk in sorted(packed.collect()):
        assert chunk["start"] == len(reconstructed[chunk["doc_id"]])
        ids = numbers(sequences[chunk["sequence_id"]]["ids"])
        reconstructed[chunk["doc_id"]] += ids[chunk["offset"] :][: chunk["length"]]
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    assert list(reconstructed.values()) == expected
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(map(len, reconstructed.values())) > 0.99 * 64 * len(sequences)
    for row in sequences.values():
        assert len(numbers(row["ids"])) == (
            row["tokens"] if row["tokens"].bit_count() == 1 else 64
        )
    assert_dataframes_equal(
        pack_chunks(
            tokenize_and_chunk(docs.repartition(3), get_tokenizer_path(), 1, 64), 64
        ),
        packed,
    )


def test_duplicate_rows_and_null_ids_get_distinct_positions(spark):
    packed = pack_chunks(
        tokenize_and_chunk(
            table(spark, [(1, "a"), (None, "a")] * 2), get_tokenizer_path(), 1, 4
        ),
        4,
    )
    assert sorted(packed.select("sequence_id", "offset").collect()) == [
        (0, 0),
        (0, 2),
        (1, 0),
        (1, 2),
    ]


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            table(
                spark, [(1, 0, 0), (2, 0, 9), (3, 0, None), (4, 0, 8)], PIECES_SCHEMA
            ),
            8,
        )


def test_empty_table(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(table(spark, []), get_tokenizer_path(), 1)
        ).collect()
        == []
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_plan_matches_sequential_packing(lengths):
    pack_lengths = []
    for length in sorted(lengths, reverse=True):
        pack_lengths.sort()
        if pack_lengths and pack_lengths[0] + length <= 20:
            pack_lengths[0] += length
        else:
            pack_lengths.append(length)
    planned_counts = Counter()
    for runs, num_sequences in plan_patterns(Counter(lengths), 20):
        planned_counts[
            sum(length * repeats for length, repeats in runs)
        ] += num_sequences
    assert planned_counts == Counter(pack_lengths)
