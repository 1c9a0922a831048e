"""Test the vectorised array operations against pure-Python reference implementations."""

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from siltgate.llm import arrays, blocks
from tests.llm.support import shingle_set, words

no_deadline = settings(deadline=None, database=None)
texts = st.lists(st.text("ab é😀\t\n\x0b\x1c\x00 ", max_size=12), max_size=6)


@no_deadline
@given(texts)
def test_splits_sliced_array_into_words_and_code_points(input_texts):
    column = pa.array(["cut off", *input_texts])[1:]

    tokenized = arrays.split_words(column)
    code_points = arrays.split_sequences(*arrays.code_points(column))

    decoded = arrays.to_list_array(
        tokenized.vocabulary.take(tokenized.codes), tokenized.counts
    )
    assert decoded.to_pylist() == [words(text) for text in input_texts]
    assert ["".join(map(chr, sequence)) for sequence in code_points] == input_texts


@no_deadline
@given(texts, st.integers(1, 7))
def test_hashed_shingles_preserve_intersection_sizes(input_texts, width):
    code_points = arrays.code_points(pa.array(input_texts, pa.string()))

    hashed = list(
        map(
            set,
            arrays.split_sequences(
                *arrays.sorted_sets(*arrays.shingles(*code_points, width))
            ),
        )
    )

    reference = [shingle_set(text, width) for text in input_texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, reference)
    )
    assert actual == expected


@no_deadline
@given(st.lists(st.integers(0, 5), min_size=1).map(sorted), st.integers(1, 4))
def test_rebatch_by_key_never_splits_a_group(keys, batch_size):
    batches = pa.table({"key": keys}).to_batches(batch_size)

    rebatched = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]

    assert sum(rebatched, []) == keys
    assert [key for batch in rebatched for key, _ in groupby(batch)] == sorted(
        set(keys)
    )


@no_deadline
@given(st.lists(st.integers(0, 2**64 - 1)), st.lists(st.floats(allow_nan=False)))
def test_column_serialization_round_trips(keys, values):
    columns = [np.array(keys, np.uint64), np.array(values), np.array(values) > 0]

    unpacked = blocks.unpack(pa.scalar(blocks.serialize_columns(columns)))

    assert [(c.dtype, c.tolist()) for c in unpacked] == [
        (c.dtype, c.tolist()) for c in columns
    ]
