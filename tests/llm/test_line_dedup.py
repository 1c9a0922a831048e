"""Test line deduplication against a brute-force comparison of all pairs of lines."""

import random

import pyarrow as pa
import pytest

from siltgate.llm.line_dedup import dedup_lines, drop_duplicate_lines
from siltgate.llm.minhash import MinHash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    shingle_set,
    cluster_by_similarity,
)
from tests.support import bag


def characters(line: str) -> set:
    return shingle_set(line.strip(" \t\r\x0b\x0c").lower(), 5)


def compute_expected(rows, threshold="0.8"):
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    lines = [
        (row, *line)
        for row in distinct_rows
        for line in enumerate((row[1] or "").split("\n"))
    ]
    clusters = cluster_by_similarity(
        [characters(line) for *_, line in lines], threshold
    )
    duplicates = {line[:2] for i, line in enumerate(lines) if clusters[i] != i}
    for row in rows:
        doc_lines = [] if row[1] is None else row[1].split("\n")
        removed_indices = [i for i in range(len(doc_lines)) if (row, i) in duplicates]
        deduplicated_text = "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed_indices
        )
        yield row[0], row[1] and deduplicated_text, len(doc_lines), removed_indices


def test_keeps_first_line_of_each_near_duplicate_cluster(spark, small_blocks):
    rng = random.Random(0)
    boilerplate = [generate_text(("stock", i), 30) for i in range(3)]

    def generate_line(seed):
        variant = replace_words(
            rng.choice(boilerplate), rng.sample(range(30), rng.randint(0, 4)), seed
        )
        return rng.choice(
            [
                variant,
                variant,
                generate_text(seed, 12),
                "",
                "OK",
                " ok\r",
                "Home | About",
            ]
        )

    rows = [
        (90 - n, "\n".join(generate_line((n, i)) for i in range(6))) for n in range(80)
    ] + EDGE_CASE_ROWS

    assert bag(dedup_lines(documents(spark, rows))) == bag(compute_expected(rows))


@pytest.mark.parametrize("threshold", ["0.4", "1"])
def test_lsh_bands_adapt_to_threshold(spark, threshold):
    lines = [generate_text(seed, 20) for seed in range(40)]
    rows = list(
        enumerate(
            [*lines, *(replace_words(line, range(6), line) for line in lines), lines[0]]
        )
    )

    result = dedup_lines(documents(spark, rows), float(threshold))

    assert bag(result) == bag(compute_expected(rows, threshold))


def test_uses_fewest_bands_that_meet_target_recall():
    assert MinHash.for_similarity(0.8) == MinHash()
    for similarity, rows_per_band in [
        (0.1, None),
        (0.5, None),
        (0.95, None),
        (0.8, 10),
    ]:
        tuned = MinHash.for_similarity(similarity, 0.99, rows_per_band)
        undersized = MinHash(bands=tuned.bands - 1, rows=tuned.rows)
        assert undersized.recall(similarity) < 0.99 <= tuned.recall(similarity)


def test_drops_only_documents_left_blank_by_deduplication(spark):
    docs = documents(
        spark, [(1, "Menu\nfirst"), (2, "menu\n\nsecond"), (3, "MENU\n "), (4, None)]
    )

    deduplicated = drop_duplicate_lines(docs)

    assert bag(deduplicated) == bag(
        documents(spark, [(1, "Menu\nfirst"), (2, "\nsecond"), (4, None)])
    )


@pytest.mark.parametrize("length", [5, 20, 200])
def test_lsh_banding_has_high_recall_just_above_threshold(length):
    lines = [generate_text(seed, length) for seed in range(1_500)]
    truncated = [line[: 4 - (-(len(line) - 4) * 4 // 5)] for line in lines]
    minhash = MinHash()

    original_keys, truncated_keys = minhash.band_keys(
        pa.array(lines + truncated)
    ).reshape(2, -1, minhash.bands)

    assert (original_keys == truncated_keys).any(axis=1).mean() > 0.99
    assert not (original_keys[1:] == truncated_keys[:-1]).any()


def test_empty_input_returns_no_rows(no_documents):
    assert dedup_lines(no_documents).isEmpty()
