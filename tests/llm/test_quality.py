"""Test text metrics against a reference implementation, and learned rules on held-out data."""

import random
from collections import Counter

import numpy as np

from siltgate.llm import decision_list
from siltgate.llm.quality import COUNT_COLUMNS, evaluate_quality, fit_quality_rules
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_worker,
    sliding_windows,
    words,
)
from tests.support import bag, make_df

LABEL_SCHEMA = "doc_id bigint, quality bigint"


def compute_expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(trigrams := sliding_windows(tokens, 3))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_only_base_checks_apply_without_labels(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "#é|", "\n", "\r\n", " ", "😀\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(200)]
    repeated_text = f"{generate_text(1, 15)} {generate_text(1, 15)}"
    texts += [
        generate_text(0, 49),
        generate_text(0, 50),
        f"{repeated_text} {generate_text(2, 30)}",
        f"{repeated_text} {generate_text(2, 29)}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)

    result = evaluate_quality(
        docs, fit_quality_rules(docs, make_df(spark, [], LABEL_SCHEMA))
    )

    assert not uses_python_worker(result)
    assert bag(result.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")) == bag(
        (
            doc_id,
            *compute_expected_metrics(text),
            not compute_expected_metrics(text)[-1],
        )
        for doc_id, text in rows
    )


def test_learned_rules_generalize_to_unlabeled_documents(spark):
    transforms = [str.upper, lambda text: text.replace(" ", " | "), *[str] * 3]
    rows = [(n, transforms[n % 5](generate_text(n, 60 + n % 37))) for n in range(400)]
    labels = [(n, int(n % 5 > 1)) for n in range(300)] + [
        (7, None),
        (None, 0),
        (5_000, 0),
        (0, 1),
    ]
    docs = documents(spark, rows)

    rules = fit_quality_rules(
        docs, make_df(spark, labels, LABEL_SCHEMA), max_examples=200
    )

    assert len(rules.rules) == 2
    assert bag(evaluate_quality(docs, rules).select("doc_id", "kept")) == bag(
        (n, n % 5 > 1) for n in range(400)
    )


def test_pruning_keeps_conjunction_and_ignores_label_noise(spark):
    rng = np.random.default_rng(0)
    x, y, z = rng.random((3, 6_000))
    should_reject = ((x > 0.6) & (y <= 0.3)) | (z > 0.9)
    noisy_labels = should_reject ^ (rng.random(6_000) < 0.03)

    rules = decision_list.fit_decision_list(
        {"x": x[:4_000], "y": y[:4_000], "z": z[:4_000]}, noisy_labels[:4_000]
    )

    held_out = spark.createDataFrame(
        np.stack([x, y, z], axis=1)[4_000:], ["x", "y", "z"]
    )
    rejected = [
        row[0] is not None for row in held_out.select(rules.rejection()).collect()
    ]
    assert (rejected == should_reject[4_000:]).mean() > 0.99
    assert len(rules.rules) <= 4


def test_empty_input_returns_no_rows(spark, no_documents):
    rules = fit_quality_rules(no_documents, make_df(spark, [(1, 0)], LABEL_SCHEMA))

    assert evaluate_quality(no_documents, rules).isEmpty()
