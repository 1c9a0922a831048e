"""A Katz backoff language model with corpus-wide counts stored in sharded tables.

For a word w after a context h, where h' is h without its first word (Katz, 1987)::

    P(w | h) = d(c) * c / total(h)       if (h, w) was seen c times
             = weight(h) * P(w | h')     otherwise

d is the Good-Turing discount. ``weight(h)`` is the probability mass left over by discounting after
h, divided by the mass P(. | h') assigns to words never seen after h, so every distribution sums to
exactly one. The leftover unigram mass goes to the unknown word. If discounting leaves no mass for
a context, its total is incremented by one so that no text has zero probability.

Text is split on ASCII whitespace, with A-Z lowercased, and followed by an end token, which also
serves as the context of the first word. N-grams are identified by 64-bit hashes and are never
pruned.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from siltgate.llm import arrays, columns
from siltgate.llm.blocks import LookupResult, Blocks, Columns, KeyTable

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_END_TOKEN = np.uint64(1)
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class SmoothingParams:
    """The model's smoothing parameters. ``discounts[n - 1][c]`` is d(c) for n-grams."""

    tokens: int
    vocabulary: int
    freed_tokens: float
    discounts: tuple[np.ndarray, ...]

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount factor d(c) for each n-gram count at this order."""
        return self.discounts[order - 1][np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]


@dataclass(frozen=True)
class KatzModel:
    """``counts[n - 1]`` holds n-gram counts; ``contexts[n - 2]``, context totals and weights."""

    smoothing: SmoothingParams
    counts: Sequence[KeyTable]
    contexts: Sequence[KeyTable]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents as held out, with the same output schema as ``fit_and_score``."""
        corpus = _tokenize(docs, lit(True))
        lookups = []
        for order, counts in enumerate(self.counts, 1):
            lookups.append(corpus.look_up(partial(_ngram_keys, order), counts))
            if order > 1:
                contexts = self.contexts[order - 2]
                lookups.append(corpus.look_up(partial(_context_keys, order), contexts))
        return corpus.map(
            partial(_score_block, self.smoothing), _SCORES_SCHEMA, *lookups
        )


def fit_and_score(
    docs: DataFrame, held_out: Column, order: int = 2
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the documents that are not ``held_out``, then score all documents.

    The scores have one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under an add-one
    unigram baseline) and ``score`` (log10 probability under the model).

    A null or empty text consists of only the end token. Duplicate rows are each counted, ids are
    passed through, and rows with a null ``held_out`` are used for training. With no training text,
    every token is the unknown word and all scores are 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    corpus = _tokenize(docs, held_out)
    counts = [
        corpus.sum_by_key(partial(_ngram_occurrences, n)) for n in range(1, order + 1)
    ]
    smoothing = _estimate_smoothing(counts)
    contexts, lookups = [], []
    for n, table in enumerate(counts, 1):
        lookups.append(corpus.look_up(partial(_ngram_keys, n), table))
        if n > 1:
            contexts.append(_build_context_table(corpus, smoothing, n, lookups))
            lookups.append(corpus.look_up(partial(_context_keys, n), contexts[-1]))
    scores = corpus.map(partial(_score_block, smoothing), _SCORES_SCHEMA, *lookups)
    return KatzModel(smoothing, counts, contexts), scores


def good_turing_discounts(count_freqs: Sequence[int]) -> np.ndarray:
    """Compute d(c) for c up to ``MAX_DISCOUNTED_COUNT + 1`` from the n-gram counts of counts.

    A count is not discounted if the data is too sparse to give a value between 0 and 1.
    """
    discounts = np.ones(MAX_DISCOUNTED_COUNT + 2)
    cutoff_ratio = (
        (MAX_DISCOUNTED_COUNT + 1)
        * count_freqs[MAX_DISCOUNTED_COUNT + 1]
        / max(count_freqs[1], 1)
    )
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if count_freqs[1] and count_freqs[count] and cutoff_ratio < 1:
            turing_ratio = (
                (count + 1) * count_freqs[count + 1] / (count * count_freqs[count])
            )
            if cutoff_ratio < turing_ratio < 1:
                discounts[count] = (turing_ratio - cutoff_ratio) / (1 - cutoff_ratio)
    return discounts


class _TokenizedBlock(NamedTuple):
    """A block of tokenized documents. ``lengths`` counts words, excluding the end token."""

    codes: np.ndarray
    doc_ids: np.ndarray
    id_is_null: np.ndarray
    held_out: np.ndarray
    lengths: np.ndarray
    vocabulary: np.ndarray

    def reaches(self, order: int) -> np.ndarray:
        """Return a mask of the tokens with enough context to end an n-gram of this order."""
        return arrays.ranges(0, self.lengths + 1) >= order - 2

    def trains(self, order: int) -> np.ndarray:
        """Return a mask of the n-grams of this order that belong to training documents."""
        return np.repeat(~self.held_out, self.lengths + 1)[self.reaches(order)]

    def keys(self, order: int, width: int) -> np.ndarray:
        """Hash the first ``width`` tokens of each n-gram of this order."""
        doc_starts = arrays.start_offsets(self.lengths + 2)
        tokens = np.full((self.lengths + 2).sum(), _END_TOKEN)
        tokens[arrays.ranges(doc_starts + 1, self.lengths)] = self.vocabulary[
            self.codes
        ]
        ngram_ends = arrays.ranges(doc_starts + 1, self.lengths + 1)[
            self.reaches(order)
        ]
        return arrays.window_hashes(tokens, width)[ngram_ends - (order - 1)]


def _tokenize(docs: DataFrame, held_out: Column) -> Blocks:
    def encode(batch: pa.RecordBatch) -> Columns:
        words = arrays.split_words(pc.ascii_lower(batch["text"]))
        return _TokenizedBlock(
            words.codes,
            batch["doc_id"].fill_null(0).to_numpy(),
            batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
            batch["held_out"].fill_null(False).to_numpy(zero_copy_only=False),
            words.counts,
            words.vocabulary_hashes(),
        )

    texts = docs.select(columns.doc_id(), columns.text(), held_out.alias("held_out"))
    return Blocks.of(texts, encode)


def _ngram_keys(order: int, block: Columns) -> np.ndarray:
    return _TokenizedBlock(*block).keys(order, order)


def _context_keys(order: int, block: Columns) -> np.ndarray:
    return _TokenizedBlock(*block).keys(order, order - 1)


def _ngram_occurrences(order: int, block: Columns) -> Columns:
    keys = _ngram_keys(order, block)[_TokenizedBlock(*block).trains(order)]
    return keys, np.ones(len(keys), np.int64)


def _estimate_smoothing(tables: Sequence[KeyTable]) -> SmoothingParams:
    stats = [_counts_of_counts(table) for table in tables]
    discounts = tuple(good_turing_discounts(count_freqs) for count_freqs, _ in stats)
    count_freqs, num_tokens = stats[0]
    leftover = sum(
        (1 - factor) * count * count_freqs[count]
        for count, factor in enumerate(discounts[0])
    )
    return SmoothingParams(num_tokens, sum(count_freqs), float(leftover), discounts)


def _counts_of_counts(table: KeyTable) -> tuple[list[int], int]:
    """Return a histogram of n-gram counts, with a final overflow bin, and the total count."""
    num_bins = MAX_DISCOUNTED_COUNT + 3

    def build_histogram(counts: np.ndarray) -> pa.RecordBatch:
        count_freqs = np.bincount(np.minimum(counts, num_bins - 1), minlength=num_bins)
        return pa.record_batch({"with_count": [count_freqs], "total": [counts.sum()]})

    shard_stats = table.summarize(build_histogram, "with_count array<long>, total long")
    stat_cols = [*(col("with_count")[count] for count in range(num_bins)), col("total")]
    *count_freqs, total = (
        value or 0 for value in shard_stats.agg(*map(F.sum, stat_cols)).first()
    )
    return count_freqs, total


def _build_context_table(
    corpus: Blocks,
    smoothing: SmoothingParams,
    order: int,
    lookups: Sequence[LookupResult],
) -> KeyTable:
    """Compute the total count and backoff weight of each context.

    Sums over distinct n-grams are computed from fractional contributions per occurrence, so a
    context's continuations never have to be collected in a single task.
    """

    def compute_contributions(block: Columns, *found: Columns) -> Columns:
        tokenized = _TokenizedBlock(*block)
        *lower_lookups, (counts,) = found
        is_train = tokenized.trains(order)
        counts = counts[is_train]
        lower_probs = _backoff_probabilities(
            tokenized, smoothing, order - 1, lower_lookups
        )[tokenized.reaches(order)][is_train]
        leftover = 1 - smoothing.discount(order, counts)
        return (
            tokenized.keys(order, order - 1)[is_train],
            np.ones_like(counts),
            leftover,
            lower_probs / counts,
        )

    def normalize(
        total: np.ndarray, leftover: np.ndarray, lower_seen_mass: np.ndarray
    ) -> Columns:
        total, backoff_mass = _denominator_and_backoff_mass(total, leftover)
        return total, backoff_mass / np.maximum(
            1 - lower_seen_mass, np.finfo(float).eps
        )

    return corpus.sum_by_key(compute_contributions, *lookups, finish=normalize, width=2)


def _denominator_and_backoff_mass(
    total: np.ndarray | int, leftover: np.ndarray | float
) -> tuple:
    """Return the denominator for a context's counts and the probability mass for unseen words."""
    pseudocount = leftover == 0
    return total + pseudocount, (leftover + pseudocount) / (total + pseudocount)


def _backoff_probabilities(
    tokenized: _TokenizedBlock,
    smoothing: SmoothingParams,
    order: int,
    found: Sequence[Columns],
) -> np.ndarray:
    """Compute each token's probability at this order, backing off for unseen n-grams."""
    if order == 1:
        ((counts,),) = found
        total, unknown_prob = _denominator_and_backoff_mass(
            smoothing.tokens, smoothing.freed_tokens
        )
        return np.where(
            counts > 0, smoothing.discount(1, counts) * counts / total, unknown_prob
        )
    *lower_lookups, (counts,), (totals, weights) = found
    probabilities = _backoff_probabilities(
        tokenized, smoothing, order - 1, lower_lookups
    )
    has_context = tokenized.reaches(order)
    backoff_probs = np.where(totals > 0, weights, 1) * probabilities[has_context]
    discounted_probs = (
        smoothing.discount(order, counts) * counts / np.maximum(totals, 1)
    )
    probabilities[has_context] = np.where(counts > 0, discounted_probs, backoff_probs)
    return probabilities


def _score_block(
    smoothing: SmoothingParams, _block_id: int, block: Columns, *found: Columns
) -> pa.Table:
    tokenized = _TokenizedBlock(*block)
    doc_lengths = tokenized.lengths + 1
    (unigram_counts,) = found[0]
    add_one_probs = (unigram_counts + 1) / (smoothing.tokens + smoothing.vocabulary + 1)
    katz_probs = _backoff_probabilities(
        tokenized, smoothing, len(smoothing.discounts), found
    )
    return pa.table(
        {
            "doc_id": pa.array(tokenized.doc_ids, mask=tokenized.id_is_null),
            "held_out": tokenized.held_out,
            "n_tokens": doc_lengths,
            "n_known": arrays.sums(np.minimum(unigram_counts, 1), doc_lengths),
            "train_tokens": np.full(len(doc_lengths), smoothing.tokens),
            "base_score": arrays.sums(np.log10(add_one_probs), doc_lengths),
            "score": arrays.sums(np.log10(katz_probs), doc_lengths),
        }
    )
