"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from siltgate.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicates,
    find_similar_pairs,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    shingle_set,
    cluster_by_similarity,
    words,
)
from tests.support import bag


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    original = generate_text("original", 120)
    chain_words = generate_text("drift", 400).split()
    shared_prefix = generate_text("c", 60)
    texts = [
        # A dense cluster of variants of one text, many of them close to the threshold.
        *(
            replace_words(original, rng.sample(range(120), rng.randint(0, 5)), n % 2)
            for n in range(150)
        ),
        # A chain that spans many size buckets and in which only neighbouring texts match.
        *(" ".join(chain_words[: 30 + n * n // 4]) for n in range(38)),
        *(f"{shared_prefix} {generate_text(n, 15)}" for n in range(20)),
        # With four-word shingles, these fall exactly on the threshold and just below it.
        *(
            " ".join(generate_text("edge", 23).split()[:length])
            for length in (23, 20, 16)
        ),
        *("a b", "A\tB ", "a b c", "É e", "é e"),
    ]
    return [*zip(rng.sample(range(1_000), len(texts)), texts), *EDGE_CASE_ROWS]


def compute_expected(rows, width, threshold):
    shingle_sets = [shingle_set(words(text, lower=True), width) for _, text in rows]
    clusters = cluster_by_similarity(shingle_sets, threshold)
    cluster_sizes = Counter(clusters)
    for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters):
        member_ids = [
            other_id
            for (other_id, _), other_cluster in zip(rows, clusters)
            if other_cluster == cluster and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), cluster_sizes[
            cluster
        ]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_size"), [(4, "0.85", 8), (5, "0.8", 1024)]
)
def test_components_match_brute_force(spark, small_blocks, width, threshold, tile_size):
    rows = make_corpus()

    result = near_duplicates(documents(spark, rows), width, float(threshold), tile_size)

    assert bag(result) == bag(compute_expected(rows, width, threshold))


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    rows = sorted(make_corpus()[: -len(EDGE_CASE_ROWS)])
    shingle_sets = {
        doc_id: frozenset(shingle_set(words(text, lower=True), 4))
        for doc_id, text in rows
    }
    class_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }

    pairs, classes = find_similar_pairs(documents(spark, rows), 4, 0.85, tile_size=16)

    assert bag(pairs) == bag(
        (a, b)
        for a, b in combinations(sorted(class_ids.values()), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
    )
    duplicates = {
        (doc_id, class_ids[shingles])
        for doc_id, shingles in shingle_sets.items()
        if class_ids[shingles] != doc_id
    }
    assert set(classes.filter("doc_id != class_id").collect()) == duplicates


def test_keeps_one_unchanged_row_per_component(spark):
    text = generate_text("copied", 200)
    docs = documents(
        spark,
        [
            (3, text),
            (1, replace_words(text, [7])),
            (1, text),
            (2, "own"),
            *EDGE_CASE_ROWS,
        ],
    )

    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.dtypes == docs.dtypes
    expected_ids = [1, 2, *range(9001, 9008), 9007, None, -5]
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        expected_ids
    )


def test_empty_input_returns_no_components(no_documents):
    assert near_duplicates(no_documents).isEmpty()
