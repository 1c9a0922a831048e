"""Test benchmark leak detection against a brute-force comparison of all windows and items."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from siltgate.llm import decontamination
from siltgate.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    prepare_benchmark,
)
from siltgate.llm.simhash import HammingIndex, Tallies
from siltgate.llm.storage import store
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    uses_python_worker,
    sliding_windows,
    words,
)
from tests.support import bag, make_df

BOILERPLATE_PHRASE = "which of the following statements about this is true"
BENCHMARK_ITEMS = {
    item_id: generate_text(("item", item_id), length)
    for item_id, length in enumerate([6, 14, 30, 90])
}
BENCHMARK_ITEMS |= {
    item_id: f"{BOILERPLATE_PHRASE} {generate_text(item_id, 12)}"
    for item_id in range(4, 8)
}


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [
        *BENCHMARK_ITEMS.items(),
        (2, BENCHMARK_ITEMS[2]),
        (8, None),
        (9, ""),
        (10, "too short"),
    ]
    return prepare_benchmark(make_df(spark, rows, "item_id bigint, text string"))


def find_best_windows(text):
    shingles_by_item = {
        item_id: Counter(sliding_windows(words(item_text), 5))
        for item_id, item_text in BENCHMARK_ITEMS.items()
    }
    item_freq = Counter(
        shingle for shingles in shingles_by_item.values() for shingle in shingles
    )

    def sum_weights(shingles):
        return sum(
            n * math.ceil(8 / (1 + math.log2(item_freq[s] or 1)))
            for s, n in shingles.items()
        )

    doc_shingles = sliding_windows(words(text), 5)
    for item_id, item_shingles in shingles_by_item.items():
        if item_shingles.keys() & set(doc_shingles):
            windows = (
                Counter(doc_shingles[i : i + item_shingles.total()])
                for i in range(len(doc_shingles))
            )
            scores = [
                sum_weights(window & item_shingles) / sum_weights(item_shingles)
                for window in windows
            ]
            starts = {i for i, score in enumerate(scores) if score >= 0.8} | {
                max(doc_offset - item_offset, 0)
                for doc_offset, doc_ngram in enumerate(sliding_windows(words(text), 13))
                for item_offset, item_ngram in enumerate(
                    sliding_windows(words(BENCHMARK_ITEMS[item_id]), 13)
                )
                if doc_ngram == item_ngram
            }
            if starts:
                start = min(starts, key=lambda i: (-scores[i], i))
                yield item_id, start, scores[start]


def test_leaks_match_brute_force_without_python_workers(spark, benchmark, monkeypatch):
    def assert_native_and_store(df):
        assert not uses_python_worker(df)
        return store(df)

    passages = [
        *BENCHMARK_ITEMS.values(),
        *(
            replace_words(BENCHMARK_ITEMS[3], positions)
            for positions in ([0], [40], [88, 89], [20, 60], [9, 30, 50, 70])
        ),
        *(" ".join(BENCHMARK_ITEMS[2].split()[:length]) for length in (29, 28, 20)),
        f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[0]}",
        f"{BOILERPLATE_PHRASE} {generate_text('innocent', 12)}",
        "too short",
    ]
    texts = [
        f"{generate_text(seed, prefix_length)} {passage} {generate_text(-seed, prefix_length // 2)}"
        for seed, passage in enumerate(passages)
        for prefix_length in (0, 85, 171)
    ]
    rows = [
        *enumerate(texts),
        (0, "clean under a used id"),
        (None, BENCHMARK_ITEMS[1]),
        *EDGE_CASE_ROWS,
    ]
    monkeypatch.setattr(decontamination, "store", assert_native_and_store)

    result = find_leaks(documents(spark, rows), benchmark)

    expected = [(doc_id, list(find_best_windows(text))) for doc_id, text in rows]
    assert bag(result) == bag(
        (doc_id, bool(leaks), leaks) for doc_id, leaks in expected
    )


def test_hamming_radius_adapts_to_threshold(spark, benchmark):
    # Each copy keeps 56 of the item's 86 shingles, a Jaccard similarity of 0.48.
    copies = [
        replace_words(BENCHMARK_ITEMS[3], range(5 + n % 20, 65 + n % 20, 10), n)
        for n in range(60)
    ]

    result = find_leaks(documents(spark, enumerate(copies)), benchmark, threshold=0.45)

    assert HammingIndex.for_similarity(0.8) == HammingIndex()
    assert result.filter("contaminated").count() >= 0.9 * len(copies)


def test_detects_30_word_item_with_one_word_replaced(spark, benchmark):
    copies = [
        f"{generate_text(n, 40)} {replace_words(BENCHMARK_ITEMS[2], [n])} {generate_text(-n, 40)}"
        for n in range(30)
    ]

    result = find_leaks(documents(spark, enumerate(copies)), benchmark)

    assert bag(result.select("leaks.item_id")) == bag(([2],) for _ in copies)


def test_hamming_radius_covers_copies_at_threshold_without_13_gram_match(
    spark, benchmark
):
    # Each copy keeps 51 of the item's 86 shingles, and at most 12 consecutive words.
    copies = [
        replace_words(BENCHMARK_ITEMS[3], range(5 + n % 8, 85, 12), n)
        for n in range(60)
    ]

    result = find_leaks(
        documents(spark, enumerate(copies)), benchmark, threshold=51 / 86
    )

    assert result.filter("contaminated").count() >= 0.9 * len(copies)


def test_drop_contaminated_ignores_case_and_punctuation_and_keeps_clean_rows(
    spark, benchmark
):
    reformatted = "Q:" + BENCHMARK_ITEMS[1].upper().replace(" ", ",\n") + "?"

    result = drop_contaminated(
        documents(spark, [(9006, reformatted), *EDGE_CASE_ROWS]), benchmark
    )

    assert bag(result) == bag(documents(spark, EDGE_CASE_ROWS))


def test_detects_13_gram_match_at_any_offset(spark):
    item = generate_text("long item", 150)
    long_benchmark = prepare_benchmark(
        make_df(spark, [(0, item)], "item_id bigint, text string")
    )
    rows = [
        (
            length,
            f"{generate_text(start, prefix_length)} {' '.join(item.split()[start : start + length])}",
        )
        for length in (12, 13)
        for start in (0, 70, 137)
        for prefix_length in (0, 69, 140, 146, 290)
    ]

    result = drop_contaminated(documents(spark, rows), long_benchmark).select(
        "doc_id", "text"
    )

    assert bag(result) == bag(row for row in rows if row[0] == 12)


@pytest.mark.parametrize("width", [16, 32])
def test_packed_counters_compute_weighted_majority_per_bit(spark, width):
    rng = random.Random(width)
    features = [(rng.getrandbits(64) - 2**63, rng.randint(1, 8)) for _ in range(200)]
    counters = Tallies(width)
    sums = [
        F.sum(lanes) for lanes in counters.of_feature(col("feature"), col("weight"))
    ]

    df = make_df(spark, features, "feature bigint, weight bigint")
    (fingerprint,) = df.agg(counters.fingerprint(sums, F.sum("weight"))).first()

    votes = [sum(w if f >> bit & 1 else -w for f, w in features) for bit in range(64)]
    assert [fingerprint >> bit & 1 for bit in range(64)] == [vote > 0 for vote in votes]


@pytest.mark.parametrize("index", [HammingIndex(), HammingIndex(radius=9, blocks=4)])
def test_index_reports_each_fingerprint_within_radius_once(spark, index):
    rng = random.Random(0)
    fingerprints = [
        sum(1 << bit for bit in rng.sample(range(64), n % 22)) for n in range(600)
    ]
    signed = [(bits ^ 2**63) - 2**63 for bits in fingerprints]
    df = make_df(spark, enumerate(signed), "n bigint, p bigint")

    probes = df.withColumn("key", explode(index.keys(col("p"))))
    candidates = probes.filter(
        (col("key") % (1 << 64 // index.blocks)).isin(index.flips())
    )

    result = candidates.filter(index.reports(col("key"), col("p"))).select("n")
    assert bag(result) == bag(
        (n,) for n, p in enumerate(fingerprints) if p.bit_count() <= index.radius
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark, benchmark, no_documents):
    empty_benchmark = prepare_benchmark(
        make_df(spark, [], "item_id bigint, text string")
    )

    assert find_leaks(no_documents, benchmark).isEmpty()
    assert find_leaks(
        documents(spark, [(1, BENCHMARK_ITEMS[1])]), empty_benchmark
    ).collect() == [(1, False, [])]
