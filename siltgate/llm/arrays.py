"""Vectorized operations on the texts in an Arrow batch.

Variable-length sequences, such as the words of each text, are represented as a ragged array: one
flat array of values plus a ``counts`` array with the length of each sequence.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Arrays of roughly this length stay in the CPU cache across repeated passes.
CACHED_ELEMENTS = 100_000

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_OVERHEAD_BYTES = 16
# Padding value for short sequences: the first integer above the Unicode code point range.
_PADDING = 0x110000


class TokenizedTexts(NamedTuple):
    """Words of multiple texts, dictionary-encoded against a shared vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word occurrence in the texts."""
        return self.vocabulary_hashes()[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = (
        tokens if non_empty.all() else tokens.filter(non_empty)
    ).dictionary_encode()
    counts = sums(non_empty.astype(np.int64), token_lists.value_lengths().to_numpy())
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array and each value's byte length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def from_raw_bytes(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a string array from bytes and byte lengths, as returned by ``to_raw_bytes``."""
    offsets = np.append(0, np.cumsum(sizes))
    return pa.LargeStringArray.from_buffers(
        len(sizes), *map(pa.py_buffer, (offsets, data))
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened Unicode code points of all texts and the count per text."""
    concatenated = to_raw_bytes(texts)[0].tobytes().decode()
    points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    return points, pc.utf8_length(texts).to_numpy().astype(np.int64)


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence in the flat array."""
    return np.cumsum(counts) - counts


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])`` in order."""
    return np.repeat(starts - start_offsets(counts), counts) + np.arange(counts.sum())


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each sequence along the last axis. Empty sequences sum to zero."""
    totals = np.zeros((*values.shape[:-1], len(counts)), values.dtype)
    totals[..., counts > 0] = np.add.reduceat(
        values, start_offsets(counts)[counts > 0], axis=-1
    )
    return totals


def split_sequences(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Split the flat array into one view per sequence."""
    return [
        values[start:end] for start, end in pairwise([0, *np.cumsum(counts).tolist()])
    ]


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Convert the sequences to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sorted_sets(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence, returning the values and the new sequence lengths."""
    values = values.copy()
    for sequence in split_sequences(values, counts):
        sequence.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[start_offsets(counts)[counts > 0]] = True
    return values[is_first], sums(is_first.astype(np.int64), counts)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into an order-dependent 64-bit hash."""
    mixed = left * _ODD_MULTIPLIER
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD_MULTIPLIER
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` values."""
    hashes, current_width = values, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


def shingles(
    values: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and the number of shingles per sequence.

    A sequence shorter than ``width`` is padded to one shingle. An empty sequence yields none.
    """
    values = values.astype(np.uint64, copy=False)
    pad_counts = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    if pad_counts.any():
        values = np.insert(values, np.repeat(np.cumsum(counts), pad_counts), _PADDING)
    shingle_counts = np.maximum(counts + pad_counts - width + 1, 0)
    return (
        window_hashes(values, width)[
            ranges(start_offsets(counts + pad_counts), shingle_counts)
        ],
        shingle_counts,
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total weight, excluding the last row, is at most ``limit``."""
    total = max(int(weights.sum()), 1)
    starts, lengths = find_runs(start_offsets(weights) * -(-total // limit) // total)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def chunk_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so a task processes about ``max_bytes`` of text at a time."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        yield from (batch[row_slice] for row_slice in slice_by_weight(sizes, max_bytes))
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain this memory.
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so no group spans batches. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_runs(batch[key].to_numpy())[0][-1]
        if last_group_start > 0:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        elif pending and pending[-1][key][0] != batch[key][0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
