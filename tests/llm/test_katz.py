"""Test the Katz backoff language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from siltgate.llm.katz import fit_and_score, good_turing_discounts
from tests.llm.support import EDGE_CASE_ROWS, documents, words

END_TOKEN = None


def ngrams(text, order):
    """Return one n-gram per token, with up to ``order - 1`` tokens of preceding context."""
    tokens = (END_TOKEN, *words(text, lower=True), END_TOKEN)
    return [tokens[max(0, i + 1 - order) : i + 1] for i in range(1, len(tokens))]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.following = defaultdict(Counter)
        self.discounts = {}
        for n in range(1, order + 1):
            counts = Counter(
                ngram for text in texts for ngram in ngrams(text, n) if len(ngram) == n
            )
            self.discounts[n] = good_turing_discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
        self.seen = cache(self._seen)

    def _seen(self, context):
        """Return the probabilities of the words seen after a context, and its backoff weight."""
        counts = self.following[context]
        discounts = self.discounts[len(context) + 1]
        discounted = {
            word: count * discounts[min(count, 6)] for word, count in counts.items()
        }
        total = counts.total() + (discounted == dict(counts))
        lower_order_mass = (
            sum(self.probability((*context[1:], word)) for word in counts)
            if context
            else 0
        )
        probs = {word: count / total for word, count in discounted.items()}
        return probs, (1 - sum(probs.values())) / (1 - lower_order_mass)

    def probability(self, ngram):
        probs, backoff_weight = self.seen(ngram[:-1])
        return probs.get(ngram[-1]) or backoff_weight * (
            self.probability(ngram[1:]) if ngram[1:] else 1
        )


def make_corpus():
    rng = random.Random(0)
    vocabulary = [f"W{rank}" for rank in range(400)]
    weights = [1 / (rank + 1) for rank in range(400)]
    texts = (
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 40)))
        for _ in range(150)
    )
    return [
        *enumerate(texts),
        (200, "only ever this " * 9),
        *EDGE_CASE_ROWS[:4],
        *EDGE_CASE_ROWS[5:],
    ]


def sort_and_flatten(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] or 0, row[2], row[-1]))
    return [value for row in sorted_rows for value in row]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, small_blocks, order):
    rows = make_corpus()
    held_out = {doc_id: doc_id is not None and doc_id % 5 == 1 for doc_id, _ in rows}
    model = ReferenceKatzModel(
        [text for doc_id, text in rows if not held_out[doc_id]], order
    )
    unigram_counts = model.following[()]

    _, scores = fit_and_score(documents(spark, rows), col("doc_id") % 5 == 1, order)

    def compute_expected_row(doc_id, text):
        doc_ngrams = ngrams(text, order)
        counts = [unigram_counts[ngram[-1]] for ngram in doc_ngrams]
        base_score = sum(
            math.log10((c + 1) / (unigram_counts.total() + len(unigram_counts) + 1))
            for c in counts
        )
        score = sum(math.log10(model.probability(ngram)) for ngram in doc_ngrams)
        token_stats = len(doc_ngrams), sum(map(bool, counts)), unigram_counts.total()
        return doc_id, held_out[doc_id], *token_stats, base_score, score

    assert sort_and_flatten(scores.collect()) == pytest.approx(
        sort_and_flatten(compute_expected_row(*row) for row in rows)
    )
    for context in [("w0", "w1"), ("only", "ever"), ("never", "w3"), ("w3", "never")]:
        history = context[3 - order :]
        mass = sum(
            model.probability((*history, word)) for word in [*unigram_counts, "?"]
        )
        assert mass == pytest.approx(1)


def test_discounted_mass_equals_singleton_ngram_count():
    count_of_counts = [0, 1000, 300, 140, 80, 50, 35]

    discounts = good_turing_discounts(count_of_counts)

    assert discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21))
    assert sum(
        (1 - d) * c * count_of_counts[c] for c, d in enumerate(discounts)
    ) == pytest.approx(1000)


def test_fitted_model_scores_new_documents(spark):
    model, train_scores = fit_and_score(documents(spark, make_corpus()), lit(False))
    eval_rows = [
        (200, "only ever this " * 9),
        (1, "this ever only " * 9),
        EDGE_CASE_ROWS[4],
    ]

    scores = dict(
        model.score(documents(spark, eval_rows)).select("doc_id", "score").collect()
    )

    assert scores[200] == pytest.approx(
        train_scores.filter("doc_id = 200").first().score
    )
    assert -math.inf < scores[9005] < scores[1] < scores[200] - 10


def test_scores_are_zero_without_training_data(spark, no_documents):
    _, untrained_scores = fit_and_score(documents(spark, [(1, "two words")]), lit(True))

    assert untrained_scores.collect() == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert fit_and_score(no_documents, lit(False))[1].isEmpty()
