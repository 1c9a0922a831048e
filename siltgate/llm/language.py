"""Mixture-model language identification (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over character n-grams, which yields a likelihood for
every word. Expectation-maximisation (EM) estimates the maximum-likelihood mixture weights for each
document. Languages are then added in descending order of weight, and the subset with the highest
likelihood is selected after applying a penalty for each additional language.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size, struct

from siltgate.llm import arrays, columns

UNDETERMINED = "und"

# N-grams are hashed into a fixed number of buckets, so a model takes 1 MB per language.
HASH_BUCKET_BITS = 18
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (1, 2, 3, 4)
_UNSEEN_MASS = 0.01
# Prevents a single word, such as a name or loanword, from ruling out a language.
_LIKELIHOOD_FLOOR = 1e-4
_EM_TOLERANCE = 1e-3
_MAX_EM_ITERATIONS = 100
_CHUNK_BYTES = 2 << 20
_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang string, share double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Alphabetically sorted languages and their log probabilities per n-gram hash bucket."""

    languages: Sequence[str]
    log_probabilities: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from n-gram counts per ``lang``, for at most ``MAX_LANGUAGES`` languages.

    Rows with no language label or no letters are ignored. Duplicate rows are counted each time.
    """
    labelled_df = docs.select(col("lang").cast("string"), columns.text()).dropna(
        subset=["lang"]
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The documents name more than {MAX_LANGUAGES} languages")
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, cell long, n double"
    )
    totals = (
        partial_counts_df.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), 1 << HASH_BUCKET_BITS), np.float32)
    language_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[language_indices.to_numpy(), totals["cell"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    discounted_probs = (1 - _UNSEEN_MASS) * counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, np.log(discounted_probs + _UNSEEN_MASS / (1 << HASH_BUCKET_BITS))
    )


def predict_language(
    spark: SparkSession, model: LanguageModel, penalty: float = 2.0
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``mixture`` for the ``text`` column.

    ``mixture`` lists the selected languages in descending order of word share, with ties broken
    alphabetically, and ``lang_pred`` is the top language. ``score`` is the product of that
    language's share, its posterior against the unselected languages, and the fraction of words that
    score above a uniform baseline in any language, so unknown scripts score low. Each additional
    language must improve the log likelihood by ``penalty`` times the log of the word count.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Rows are scored independently, without a shuffle.
    """
    languages = list(model.languages)
    broadcast_log_probs = spark.sparkContext.broadcast(model.log_probabilities)
    chunk_bytes = 4 * _CHUNK_BYTES // max(len(languages), 4)

    def predict(texts: pa.Array) -> pa.Array:
        chunks = arrays.chunk_by_text_size(
            [pa.record_batch({"text": texts})], chunk_bytes
        )
        predictions = [
            _predict_batch(chunk["text"], languages, broadcast_log_probs.value, penalty)
            for chunk in chunks
        ]
        return pa.concat_arrays(predictions)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a downstream filter.
    return arrow_udf(predict, _RESULT_SCHEMA).asNondeterministic()(columns.text())


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose detected language scores at least ``min_score``.

    Texts that are null or have no letters are always dropped. If the model has no languages, all
    other rows are kept so that an unlabelled corpus is not filtered out entirely.
    """
    if not model.languages:
        return docs.filter(columns.text().rlike(r"\p{L}"))
    prediction = predict_language(docs.sparkSession, model).alias("found")
    is_accepted = (size("found.mixture") > 0) & (col("found.score") >= min_score)
    return (
        docs.select(struct("*").alias("row"), prediction)
        .filter(is_accepted)
        .select("row.*")
    )


class _NgramFeatures(NamedTuple):
    """Character n-gram features for a batch of texts.

    Attributes:
        codes: Vocabulary index of each word that contains a letter.
        counts: Number of such words per text.
        ngrams: For each n-gram order, the hash buckets and n-gram count of each distinct word.
    """

    codes: np.ndarray
    counts: np.ndarray
    ngrams: list[tuple[np.ndarray, np.ndarray]]


def _extract_ngram_features(texts: pa.Array) -> _NgramFeatures:
    words = arrays.split_words(texts)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", ""
    )
    padded = pc.binary_join_element_wise(" ", letters.cast(pa.string()), " ", "")
    code_points, lengths = arrays.code_points(padded)
    ngrams = []
    for order in _NGRAM_ORDERS:
        hashes, counts = arrays.shingles(code_points, lengths, order)
        buckets = arrays.combine_hashes(hashes, order) >> np.uint64(
            64 - HASH_BUCKET_BITS
        )
        ngrams.append((buckets.view(np.int64), counts))
    word_mask = has_letter[words.codes]
    return _NgramFeatures(
        words.codes[word_mask],
        arrays.sums(word_mask.astype(np.int64), words.counts),
        ngrams,
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(1 << HASH_BUCKET_BITS))
    for chunk in arrays.chunk_by_text_size(batches, _CHUNK_BYTES):
        features = _extract_ngram_features(chunk["text"])
        labels = chunk["lang"].dictionary_encode()
        word_labels = np.repeat(labels.indices.to_numpy(), features.counts)
        for label, language in enumerate(labels.dictionary.to_pylist()):
            word_codes = features.codes[word_labels == label]
            for buckets, counts in features.ngrams:
                frequencies = np.repeat(
                    np.bincount(word_codes, minlength=len(counts)), counts
                )
                totals[language] += np.bincount(
                    buckets, frequencies, 1 << HASH_BUCKET_BITS
                )
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        label = pa.repeat(language, len(buckets))
        yield pa.record_batch({"lang": label, "cell": buckets, "n": counts[buckets]})


def _predict_batch(
    texts: pa.Array, languages: list[str], log_probabilities: np.ndarray, penalty: float
) -> pa.Array:
    features = _extract_ngram_features(texts)
    shares = np.zeros((len(texts), len(languages) + 1))
    scores = np.zeros(len(texts))
    is_scorable = (features.counts > 0) & bool(languages)
    if is_scorable.any():
        word_counts = features.counts[is_scorable]
        likelihoods, above_baseline = _word_likelihoods(features, log_probabilities)
        weights, confidence = _select_mixtures(likelihoods, word_counts, penalty)
        confidence *= (
            arrays.sums(above_baseline.astype(np.int32), word_counts) / word_counts
        )
        shares[is_scorable, 1:] = weights.T
        scores[is_scorable] = np.minimum(weights.max(axis=0) * confidence, 1)

    labels = pa.array([UNDETERMINED, *languages])
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    in_mixture = shares > 0
    components = pa.StructArray.from_arrays(
        [labels.take(order[in_mixture]), shares[in_mixture]], names=["lang", "share"]
    )
    fields = [
        labels.take(order[:, 0]),
        scores,
        arrays.to_list_array(components, in_mixture.sum(axis=1)),
    ]
    return pc.make_struct(*fields, field_names=["lang_pred", "score", "mixture"])


def _word_likelihoods(
    features: _NgramFeatures, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-language word likelihoods and a mask of words above the uniform baseline.

    Likelihoods are relative to each word's most likely language, which also determines the mask.
    """
    log_likelihoods = sum(
        arrays.sums(log_probabilities.take(buckets, axis=1), n)
        for buckets, n in features.ngrams
    )
    # The baseline treats all n-grams as equally likely and excludes the two padding spaces.
    baseline = -(sum(n for _, n in features.ngrams) - 2) * np.log(1 << HASH_BUCKET_BITS)
    max_log_likelihood = log_likelihoods.max(axis=0)
    # The n-gram orders cover the same characters, so average their evidence instead of summing it.
    relative = (
        np.exp((log_likelihoods - max_log_likelihood) / len(_NGRAM_ORDERS))
        + _LIKELIHOOD_FLOOR
    )
    return (
        relative.take(features.codes, axis=1),
        (max_log_likelihood > baseline)[features.codes],
    )


def _select_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's weights for its best language subset, and the top language's posterior."""
    monolingual_scores = arrays.sums(np.log(likelihoods), word_counts).astype(float)
    best_scores = monolingual_scores.max(axis=0)
    best_weights = (
        np.arange(len(monolingual_scores))[:, None] == monolingual_scores.argmax(axis=0)
    ).astype(float)
    full_weights, upper_bound = _run_em(
        likelihoods, word_counts, np.ones_like(best_weights)
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    for subset_size in range(2, len(monolingual_scores) + 1):
        cost = (subset_size - 1) * penalty * np.log1p(word_counts)
        # The likelihood of the full mixture is an upper bound for any subset of languages.
        can_improve = upper_bound - cost > best_scores
        if not can_improve.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        weights, log_likelihood = _run_em(
            active_likelihoods,
            word_counts[can_improve],
            ranks[:, can_improve] < subset_size,
        )
        penalized_scores = log_likelihood - cost[can_improve]
        improved = penalized_scores > best_scores[can_improve]
        improved_idx = np.flatnonzero(can_improve)[improved]
        best_scores[improved_idx], best_weights[:, improved_idx] = (
            penalized_scores[improved],
            weights[:, improved],
        )

    primary_scores = np.take_along_axis(
        monolingual_scores, best_weights.argmax(axis=0)[None], axis=0
    )
    unselected_odds = np.where(
        best_weights > 0, 0, np.exp(np.minimum(monolingual_scores - primary_scores, 0))
    )
    return best_weights, 1 / (1 + unselected_odds.sum(axis=0))


def _run_em(
    likelihoods: np.ndarray, word_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit mixture weights with EM and return them with each text's log likelihood.

    Weights start uniform over the languages in ``language_mask``. Each text stops updating once it
    converges, so its result does not depend on the other texts in the batch.
    """

    def mix_likelihoods(
        shares: np.ndarray, word_likelihoods: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        return (np.repeat(shares, sizes, axis=1) * word_likelihoods).sum(axis=0)

    weights = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
    active_idx = np.arange(len(word_counts))
    active_likelihoods = likelihoods
    for _ in range(_MAX_EM_ITERATIONS):
        previous, sizes = weights.take(active_idx, axis=1), word_counts[active_idx]
        updated = previous * arrays.sums(
            active_likelihoods / mix_likelihoods(previous, active_likelihoods, sizes),
            sizes,
        )
        updated /= updated.sum(axis=0)
        weights[:, active_idx] = updated
        unconverged = np.abs(updated - previous).max(axis=0) > _EM_TOLERANCE
        if not unconverged.any():
            break
        if not unconverged.all():
            active_idx = active_idx[unconverged]
            active_likelihoods = active_likelihoods.compress(
                np.repeat(unconverged, sizes), axis=1
            )
    return weights, arrays.sums(
        np.log(mix_likelihoods(weights, likelihoods, word_counts)), word_counts
    )
