"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from siltgate.llm import arrays, columns

_CHUNK_BYTES = 4 << 20
_WORD_CACHE_SIZE = 1_500_000
_WORDS_PER_CALL = 2_000
# The second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize into one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document's tokens. A document is split only if it exceeds
    ``capacity``: the first piece holds the remainder and all others are full. ``start`` is the
    piece's token offset in the document, and ``ids`` holds its token ids as little-endian uint32.

    A null or empty text produces one piece containing only the end id. Every row produces its own
    pieces, including duplicate rows and rows without an id. The tokenizer file is read on the driver.
    """
    # Broadcast the encoder so each worker process reuses its copy, and its word cache, across tasks.
    encoder = docs.sparkSession.sparkContext.broadcast(CachingEncoder(tokenizer_file))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_by_text_size(batches, _CHUNK_BYTES):
            ids, counts = encoder.value.encode(chunk["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            yield _split_into_pieces(chunk["doc_id"], ids, counts + 1, capacity)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(columns.doc_id(), columns.text()).mapInArrow(
        tokenize_batches, schema
    )


class CachingEncoder:
    """Tokenizer wrapper with a word cache. Produces the same ids, without adding special tokens.

    A plain byte-level tokenizer never merges a visible character with a following space, or a
    letter with a following period or comma. For such tokenizers, texts are split at these
    boundaries and each distinct word is encoded once.
    """

    def __init__(self, tokenizer_file: str):
        config_json = Path(tokenizer_file).read_text("utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_splitting(json.loads(config_json))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(
                np.int64
            )
        words, words_per_text = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        lengths = ids.value_lengths().to_numpy().astype(np.int64)
        return ids.flatten().to_numpy(), arrays.sums(lengths, words_per_text)

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._words) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            retained_size = _WORD_CACHE_SIZE // 2
            self._words, self._ids = (
                self._words[:retained_size],
                self._ids[:retained_size],
            )
        match_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices.drop_null()] = np.flatnonzero(
            match_indices.is_valid()
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        word_batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._encode_words, word_batches)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return arrays.to_list_array(np.array(encoding.ids, np.uint32), counts)


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_cross_word_tokens = any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" .,")
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or has_cross_word_tokens
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries. Return the words and the word count per text."""
    data, sizes = arrays.to_raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_boundary[1:-1] = after_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_bytes = data[spaces - 1]
    maybe_unicode_space = (prev_bytes >= 0x80) & np.isin(
        data[spaces - 2], _UNICODE_SPACE_BYTES
    )
    text_offsets = np.append(0, np.cumsum(sizes))
    is_boundary[spaces[(prev_bytes > ord(" ")) & ~maybe_unicode_space]] = is_boundary[
        text_offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.from_raw_bytes(data, np.diff(boundaries)), np.diff(
        np.searchsorted(boundaries, text_offsets)
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_indices = arrays.parent_indices(piece_counts)
    piece_indices = arrays.ranges(0, piece_counts)
    lengths = np.where(
        piece_indices == 0,
        (token_counts - (piece_counts - 1) * capacity)[doc_indices],
        capacity,
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": arrays.start_offsets(lengths)
            - arrays.start_offsets(token_counts)[doc_indices],
            "length": lengths,
            "ids": [
                piece.tobytes()
                for piece in arrays.split_sequences(ids.astype("<u4"), lengths)
            ],
        }
    )
