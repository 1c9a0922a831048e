"""Test key counts and lookups across blocks, with direct and relayed shuffles."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from siltgate.llm import arrays, blocks
from tests.llm.support import documents, generate_text
from tests.support import bag


@pytest.mark.parametrize("most_direct", [4_096, 1], ids=["direct", "relayed"])
def test_count_and_lookup_return_corpus_word_counts(
    spark, small_blocks, monkeypatch, most_direct
):
    def encode(batch):
        words = arrays.split_words(batch["text"])
        return [words.hashes(), np.repeat(batch["doc_id"], words.counts)]

    def get_keys(block):
        return block[0]

    def to_table(_block_id, block, total_counts, even_counts):
        return pa.table(
            {"doc_id": block[1], "in_all": total_counts[0], "in_even": even_counts[0]}
        )

    def emit_even_doc_counts(block):
        word_hashes = block[0][block[1] % 2 == 0]
        return word_hashes, np.ones(len(word_hashes), np.int64)

    monkeypatch.setattr(blocks, "MOST_SHARDS_WITHOUT_RELAYS", most_direct)
    texts = [f"hot hot {generate_text(doc_id, 60, 'abc')}" for doc_id in range(150)]
    corpus = blocks.Blocks.of(documents(spark, enumerate(texts)), encode)

    lookups = corpus.count(get_keys), corpus.look_up(
        get_keys, corpus.sum_by_key(emit_even_doc_counts)
    )

    expected_total, expected_even = (
        Counter(" ".join(subset).split()) for subset in (texts, texts[::2])
    )
    assert bag(
        corpus.map(to_table, "doc_id long, in_all long, in_even long", *lookups)
    ) == bag(
        (doc_id, expected_total[word], expected_even[word])
        for doc_id, text in enumerate(texts)
        for word in text.split()
    )
