"""Quality filtering on text statistics: two fixed thresholds, then rules learned from labels.

Statistics and rules are built-in column expressions, so evaluation is one pass with no shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from siltgate.llm import columns, decision_list
from siltgate.llm.columns import let
from siltgate.llm.decision_list import DecisionList
from siltgate.llm.storage import broadcast_if_small

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_COLUMNS = (
    "mean_word_length",
    "symbol_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "dup_line_share",
    "repeat_share",
    "distinct_word_share",
)
FEATURE_COLUMNS = ("n_words", *RATIO_COLUMNS)

_REPEAT_WINDOW = 3


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS`` and ``RATIO_COLUMNS`` for each input row.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words
    covered by a repeated word trigram. All statistics are 0 for null or empty text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def safe_divide(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_upper_case": count_matches(r"\p{Lu}"),
        "n_digits": count_matches(r"\p{Nd}"),
        "n_punctuation": count_matches(r"\p{P}"),
    }
    ratios = {
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "symbol_share": safe_divide("n_symbols", "word_chars"),
        "upper_case_share": safe_divide("n_upper_case", "word_chars"),
        "digit_share": safe_divide("n_digits", "word_chars"),
        "punctuation_share": safe_divide("n_punctuation", "word_chars"),
        "dup_line_share": safe_divide("n_dup_lines", "n_lines"),
        "repeat_share": safe_divide("n_repeat_words", "n_words"),
        "distinct_word_share": safe_divide("n_distinct_words", "n_words"),
    }
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{columns.WHITESPACE_CHARS}]")
    )
    return (
        docs.select(columns.doc_id(), columns.text())
        .withColumns({"words": columns.words(text), "lines": non_blank_lines})
        .select(
            "doc_id",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            *(ratios[name].alias(name) for name in RATIO_COLUMNS),
        )
    )


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Fit a decision list on text statistics to detect documents labelled with ``quality`` 0.

    Samples at most ``max_examples`` labelled documents by ID hash. Null labels and labels with no
    matching document are ignored. If a document has several labels, the lowest is used.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels = (
        labels.select(columns.doc_id(), "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("bad"))
        .join(docs.select(columns.doc_id()).distinct(), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    sampled_labels = broadcast_if_small(sampled_labels, max_examples)
    sampled_docs = docs.select(columns.doc_id(), "text").join(
        sampled_labels, "doc_id", "left_semi"
    )
    examples = compute_text_statistics(sampled_docs).join(sampled_labels, "doc_id")
    rows = examples.orderBy(sample_key, *FEATURE_COLUMNS).limit(max_examples).collect()
    features = {
        name: np.array([row[name] for row in rows], float) for name in FEATURE_COLUMNS
    }
    return decision_list.fit_decision_list(
        features, np.array([row["bad"] for row in rows], bool)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's text statistics plus ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed`` is true if the text violates either fixed threshold, as null or empty text
    does. ``rejected_by`` is the first matching learned rule, and ``kept`` is true if neither
    applies. Rows with null or duplicate IDs are preserved.
    """
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        compute_text_statistics(docs)
        .withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
        .withColumn("rejected_by", rules.rejection())
        .withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return struct(ngram_text.alias("spelled"), start.alias("at"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            neighbours = (
                get(sorted_ngrams, index + offset)["spelled"] for offset in (-1, 1)
            )
            return ngram["spelled"].isin(*neighbours)

        starts = F.filter(sorted_ngrams, is_duplicate)["at"]
        positions = transform(
            starts, lambda start: sequence(start, start + _REPEAT_WINDOW - 1)
        )
        return size(array_distinct(flatten(positions)))

    ngrams = transform(columns.indices(size(words) - _REPEAT_WINDOW + 1), build_ngram)
    return let(sort_array(ngrams), count_covered_words)
