"""Tests for substring deduplication against a brute-force reference implementation."""

import random
from math import inf

import pytest

from siltgate.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    sliding_windows,
    words,
)
from tests.support import bag


def expected(rows, width):
    ranked_docs = [
        (inf if doc_id is None else doc_id, doc_id, words(text))
        for doc_id, text in rows
    ]
    min_rank = {}
    for rank, _, tokens in ranked_docs:
        for window in sliding_windows(tokens, width):
            min_rank[window] = min(rank, min_rank.get(window, inf))
    for rank, doc_id, tokens in ranked_docs:
        starts = [
            i
            for i, window in enumerate(sliding_windows(tokens, width))
            if min_rank[window] < rank
        ]
        removed = {i + offset for i in starts for offset in range(width)}
        boundaries = [
            i for i in range(len(tokens) + 1) if (i in removed) != (i - 1 in removed)
        ]
        remaining_words = [word for i, word in enumerate(tokens) if i not in removed]
        yield doc_id, remaining_words, list(zip(boundaries[::2], boundaries[1::2]))


def make_corpus(width):
    rng = random.Random(0)
    passage = generate_text("passage", 3 * width).split()
    texts = [
        # A passage shared by most documents, plus prefixes of it that diverge at every length.
        *(
            f"{generate_text(n, n % 7)} {' '.join(passage)} {generate_text(-n, 9)}"
            for n in range(30)
        ),
        *(
            f"{' '.join(passage[:n])}\n{generate_text(('own', n), width)}"
            for n in range(1, width + 3)
        ),
        replace_words(" ".join(passage), [width, 2 * width]),
        " ".join(passage).upper(),
        f"{generate_text('inner', width)} {generate_text('inner', width)}",
        *("la " * (width + extra) for extra in (-1, 0, 1, 200)),
        *(" ".join(rng.choices("ab", k=20)) for _ in range(10)),
    ]
    return [*zip(rng.sample(range(1_000), len(texts)), texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(("width", "group_size"), [(50, 5_000), (50, 45), (4, 3)])
def test_removes_only_windows_seen_in_earlier_documents(spark, width, group_size):
    rows = make_corpus(width)

    result = remove_duplicate_substrings(
        documents(spark, rows), width, group_size
    ).collect()

    actual = [(row.doc_id, words(row.text), row.spans) for row in result]
    assert bag(actual) == bag(expected(rows, width))


def test_preserves_whitespace_between_remaining_words(spark):
    rows = [(1, " a b\tc "), (2, "Title\n\na  b\nc end\tof it"), (3, None)]

    result_df = remove_duplicate_substrings(documents(spark, rows), window=3).select(
        "doc_id", "text"
    )

    assert bag(result_df) == bag([rows[0], (2, "Title\n\nend\tof it"), rows[2]])


def test_empty_input_returns_empty_result(no_documents):
    assert remove_duplicate_substrings(no_documents).isEmpty()
