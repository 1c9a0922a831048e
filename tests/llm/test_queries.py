"""Test the queries on the sample tables against reference implementations of their operators."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from siltgate.llm import queries
from siltgate.llm.tokens import default_tokenizer_path
from tests.llm import test_jaccard_join, test_quality, test_substring_dedup
from tests.llm.support import words
from tests.support import bag


def read(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def rows(sample_tables):
    return read(sample_tables, "documents", "doc_id", "text")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_detects_license_in_documents_with_a_notice(spark, sample_tables, rows):
    notice_pattern = re.compile(
        r"^((This work is l|L)icensed under|Released under|All rights).*$", re.M
    )

    result = queries.document_licenses(spark, sample_tables).filter(
        "license IS NOT NULL"
    )

    assert {row.doc_id for row in result.collect()} == {
        doc_id for doc_id, text in rows if notice_pattern.search(text or "")
    }


def test_documents_containing_a_benchmark_item_are_contaminated(
    spark, sample_tables, rows
):
    items = [text for (text,) in read(sample_tables, "benchmark", "text")]

    result = queries.benchmark_leaks(spark, sample_tables).filter("similarity = 1")

    expected_ids = {
        doc_id for doc_id, text in rows if any(item in (text or "") for item in items)
    }
    assert {row.doc_id for row in result.collect()} == expected_ids


def test_duplicate_passages_digest_matches_deduplicated_text(
    spark, sample_tables, rows
):
    word_counts = {doc_id: len(words(text)) for doc_id, text in rows}

    assert bag(queries.duplicate_passages(spark, sample_tables).drop("spans")) == bag(
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(remaining_words),
            digest(" ".join(remaining_words)),
        )
        for doc_id, remaining_words, _ in test_substring_dedup.expected(rows, 50)
    )


def test_secret_counts_and_digest_match_spans(spark, sample_tables):
    for row in queries.document_secrets(spark, sample_tables).collect():
        base_spans = re.findall(r"\b((assign|access|hex):\d+:\d+)", row.spans)
        kind_counts = Counter(kind for _, kind in base_spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == digest(",".join(span for span, _ in base_spans))


def test_packing_plan_covers_all_tokens_with_high_utilization(
    spark, sample_tables, rows
):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }

    plan = queries.packed_documents(spark, sample_tables).collect()

    for row in plan:
        piece = token_ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(piece, "<u4"))
    total_tokens = sum(row.length for row in plan)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens > 0.97 * 1024 * len({row.sequence_id for row in plan})


def test_deduplicated_lines_are_unique(spark, sample_tables):
    deduplicated = queries.deduplicated_lines(spark, sample_tables).collect()

    line_counts = Counter(
        line for row in deduplicated for line in (row.text or "").split("\n")
    )
    assert {count for line, count in line_counts.items() if words(line)} == {1}


def test_identifies_language_of_held_out_documents(spark, sample_tables):
    labels = dict(read(sample_tables, "documents", "doc_id", "lang"))

    held_out = (
        queries.document_languages(spark, sample_tables).filter("held_out").collect()
    )

    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if assign_fold(doc_id, 4) == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.95


def test_near_duplicates_match_brute_force(spark, sample_tables, rows):
    result = queries.near_duplicate_documents(spark, sample_tables)

    assert bag(result) == bag(test_jaccard_join.compute_expected(rows, 4, "0.85"))


def test_quality_results_match_reference_metrics_and_labels(spark, sample_tables, rows):
    labels = dict(read(sample_tables, "labels", "doc_id", "quality"))

    result = queries.document_quality(spark, sample_tables).collect()

    assert bag(row[:7] for row in result) == bag(
        (doc_id, *test_quality.compute_expected_metrics(text)) for doc_id, text in rows
    )
    eval_rows = [row for row in result if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.9


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_tables, rows):
    tokens_by_doc = {doc_id: [*words(text, lower=True), None] for doc_id, text in rows}
    unigram_counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if assign_fold(doc_id, 7) != 2
        for token in tokens
    )
    total = unigram_counts.total()

    scores = queries.document_likelihoods(spark, sample_tables).collect()

    for row in scores:
        counts = [unigram_counts[token] for token in tokens_by_doc[row.doc_id]]
        base_score = sum(
            math.log10((count + 1) / (total + len(unigram_counts) + 1))
            for count in counts
        )
        assert row[1:5] == (
            assign_fold(row.doc_id, 7) == 2,
            len(counts),
            sum(map(bool, counts)),
            total,
        )
        assert row.base_score == pytest.approx(base_score)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
