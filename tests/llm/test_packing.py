"""Test tokenization against the underlying tokenizer, and sequence packing with a round trip."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from siltgate.llm import arrays
from siltgate.llm.packing import best_fit, pack_pieces, build_training_sequences
from siltgate.llm.tokens import (
    CachingEncoder,
    default_tokenizer_path,
    tokenize_documents,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import bag, make_df

FRAGMENTS = [*"ab1 .,'\n\té😀\x00\x1c\x85\xa0 　", "  ", "'s", " the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    path = str(Path(default_tokenizer_path()).with_name(request.param))
    return CachingEncoder(path), Tokenizer.from_file(path)


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_caching_encoder_matches_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders

    actual = arrays.split_sequences(*encoder.encode(pa.array(texts, pa.string())))

    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in actual] == expected


def test_sequences_contain_every_piece_of_every_document(spark):
    rows = [
        *((n, generate_text(n, n)) for n in range(60)),
        (60, "!\n" * 31 + "!"),
        *EDGE_CASE_ROWS,
    ]
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        for piece_index, (start, end) in enumerate(pairwise([0, *ends])):
            expected.append((doc_id, piece_index, start, ids[start:end]))

    packed = pack_pieces(
        tokenize_documents(documents(spark, rows), default_tokenizer_path(), 64), 64
    )

    assert bag(packed.select("doc_id", "piece", "start")) == bag(
        row[:3] for row in expected
    )
    unpacked = [
        (doc_id, ids.tolist())
        for row in build_training_sequences(packed).collect()
        for doc_id, ids in zip(
            row.doc_ids,
            arrays.split_sequences(np.frombuffer(row.ids, "<u4"), row.lengths),
        )
    ]
    assert bag(unpacked) == bag((row[0], row[3]) for row in expected)


@pytest.mark.parametrize(
    "lengths", [range(1, 101), range(1, 4), range(55, 60)], ids=str
)
def test_hierarchical_packing_is_close_to_global_best_fit(spark, lengths):
    sampled_lengths = random.Random(0).choices(lengths, k=3_000)
    pieces = make_df(spark, [(length,) for length in sampled_lengths], "length bigint")
    pieces = pieces.withColumns(dict.fromkeys(["item", "bin", "offset"], lit("theirs")))

    packed = pack_pieces(pieces, 100, group_size=400, fan_in=2).collect()

    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence in sequences.values():
        *offsets, total_length = accumulate((row.length for row in sequence), initial=0)
        assert [row.offset for row in sequence] == offsets and total_length <= 100
    assert bag((row.length, row.item, row.bin) for row in packed) == bag(
        pieces.drop("offset")
    )
    assert len(sequences) <= 1.03 * (
        1 + max(best_fit(sorted(sampled_lengths, reverse=True), 100)[0])
    )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit([6, 7, 3, 4, 1], 10) == ([0, 1, 1, 0, 2], [0, 0, 7, 6, 0])
    with pytest.raises(ValueError, match="11"):
        best_fit([11], 10)


def test_empty_input_returns_no_sequences(no_documents):
    assert pack_pieces(
        tokenize_documents(no_documents, default_tokenizer_path())
    ).isEmpty()
