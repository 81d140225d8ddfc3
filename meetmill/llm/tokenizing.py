"""Tokenize documents and split the token ids into chunks for sequence packing."""

import json
import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from meetmill.llm.batches import counts_to_offsets, split_words, iter_text_slices
from meetmill.llm.frames import broadcast_model

ID_TYPE = np.dtype("<u4")
CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

# A split pattern whose matches never contain whitespace or depend on text across a whitespace boundary.
_WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_TRAILING_PUNCTUATION = "[.,;:!?]"
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+{_TRAILING_PUNCTUATION}*$"
_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_SLICE_BYTES = 2**22
_ENCODE_BATCH_SIZE = 2000


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether encoding each whitespace-separated word is guaranteed to match encoding the whole text."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_LEVEL_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        all(
            step in _WORD_LEVEL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0] == expected_split
        and all(len(token["content"].split()) == 1 for token in config["added_tokens"])
    )


def _build_tokenizer(config: dict) -> Tokenizer:
    return Tokenizer.from_str(
        json.dumps({**config, "truncation": None, "padding": None})
    )


def _ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the token ids between each pair of consecutive offsets into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    ids, counts = [np.empty(0, ID_TYPE)], []
    for batch in batched(texts.to_pylist(), _ENCODE_BATCH_SIZE):
        batch_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(batch_ids), ID_TYPE))
        counts += map(len, batch_ids)
    return _ids_to_binary(np.concatenate(ids), counts_to_offsets(counts))


class _PlainWordEncoder:
    """Batch encoder for words of Latin-1 letters with optional trailing punctuation.

    Normalization and pre-tokenization cost more per word than the BPE merges. For these words they reduce to
    lowercasing, splitting off punctuation and mapping bytes to characters, all of which are vectorized here.
    """

    def __init__(self, config: dict):
        space_splitter = {"type": "CharDelimiterSplit", "delimiter": " "}
        self._merger = _build_tokenizer(
            {
                **config,
                "normalizer": None,
                "pre_tokenizer": space_splitter,
                "added_tokens": [],
            }
        )
        vocabulary = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        accented = "".join(map(chr, range(ord("À"), ord("ÿ") + 1)))
        [(mapped_chars, _)] = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str(accented)
        self._spelling = np.arange(256, dtype="<u2")
        self._spelling[list(accented.encode())] = list(map(ord, mapped_chars))

    @staticmethod
    def suit(config: dict) -> bool:
        """Return whether a per-word tokenizer applies only the steps reproduced here and marks the end of each word."""
        normalizer = config["normalizer"] or {}
        model = config["model"]
        return (
            {"type": "Lowercase"} in normalizer.get("normalizers", [normalizer])
            and config["pre_tokenizer"].get("pretokenizers", [])[1:]
            == [_BYTE_LEVEL_PRE_TOKENIZER]
            and model.get("end_of_word_suffix") == "</w>"
            and all(
                f"{character}</w>" in model["vocab"]
                for character in ByteLevel.alphabet()
            )
            and all("<" in token["content"] for token in config["added_tokens"])
        )

    def encode(self, words: pa.Array) -> pa.Array:
        pre_tokenized = pc.replace_substring_regex(
            pc.utf8_lower(words), f"{_TRAILING_PUNCTUATION}+", r" \0"
        )
        ids = [np.empty(0, ID_TYPE)]
        for batch in batched(
            pre_tokenized.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE
        ):
            mapped_text = (
                self._spelling[np.frombuffer(" ".join(batch).encode(), np.uint8)]
                .tobytes()
                .decode("utf-16-le")
            )
            [encoding] = self._merger.encode_batch_fast(
                [mapped_text], add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
        ids = np.concatenate(ids)
        pre_token_offsets = np.concatenate(
            [[0], np.flatnonzero(self._ends_word[ids]) + 1]
        )
        return _ids_to_binary(
            ids,
            pre_token_offsets[
                counts_to_offsets(pc.count_substring(pre_tokenized, " ").to_numpy() + 1)
            ],
        )


class Encoder:
    """Encodes texts as binary-packed token ids. When broadcast, an instance lives as long as the Python worker.

    If the tokenizer supports per-word encoding, each distinct word is encoded once and stored in a bounded cache.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_binary())

    @cached_property
    def _whole(self) -> Tokenizer:
        return _build_tokenizer(json.loads(self._definition))

    @cached_property
    def _plain(self) -> _PlainWordEncoder | None:
        config = json.loads(self._definition)
        return _PlainWordEncoder(config) if _PlainWordEncoder.suit(config) else None

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return _encode_texts(self._whole, texts).to_pylist()
        words = split_words(texts)
        ids_by_word = self._ids_of(words.vocabulary.cast(pa.string())).take(words.codes)
        ids_by_text = pa.LargeListArray.from_arrays(
            counts_to_offsets(words.counts), ids_by_word
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Arrow rebuilds a hash table of the second array on every call, so look up the cached words in this slice.
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._known_words) + np.arange(len(new_words))
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays([self._known_ids, new_ids]).take(indices)
        self._remember(new_words, new_ids)
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._plain is None:
            return _encode_texts(self._whole, words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        ids = [
            self._plain.encode(words.filter(is_plain)),
            _encode_texts(self._whole, words.filter(~is_plain)),
        ]
        return pa.concat_arrays(ids).take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        if free_slots := _REMEMBERED_WORDS - len(self._known_words):
            indices_to_cache = np.flatnonzero(
                pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
            )[:free_slots]
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(indices_to_cache)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, ids.take(indices_to_cache)]
            )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split into chunks of ``max_length`` plus a remainder.

    Returns doc_id, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens`` and ``ids``,
    packed as little-endian uint32. A null or empty text yields only the end id. Each row is a separate document, even
    if its id is null or duplicated. ``passthrough_cols`` are copied to every chunk; other columns are dropped. The
    tokenizer file, in the format of the ``tokenizers`` library, is read on the driver and broadcast.
    """
    encoder = broadcast_model(
        docs.sparkSession, Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    end_id_bytes = np.array([end_id], ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize
    docs = docs.select(col("doc_id").cast("long"), "text", *passthrough_cols)
    schema = StructType([*StructType.fromDDL(CHUNK_SCHEMA), *docs.schema[2:]])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            for first_row, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                chunks = []
                for row_index, ids in enumerate(
                    encoder.value.encode(texts), start=first_row
                ):
                    ids += end_id_bytes
                    num_tokens = len(ids) // bytes_per_id
                    for start in range(0, num_tokens, max_length):
                        chunk = ids[
                            start * bytes_per_id : (start + max_length) * bytes_per_id
                        ]
                        chunks.append(
                            (
                                row_index,
                                start,
                                len(chunk) // bytes_per_id,
                                num_tokens,
                                chunk,
                            )
                        )
                if chunks:
                    row_indices, *chunk_arrays = map(pa.array, zip(*chunks))
                    doc_ids, *passthrough_arrays = (
                        batch.drop_columns("text").take(row_indices).columns
                    )
                    yield pa.record_batch(
                        [doc_ids, *chunk_arrays, *passthrough_arrays], schema.names
                    )
        # Release unused memory, since the worker is reused for other jobs' tasks.
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(tokenize_batches, schema)
