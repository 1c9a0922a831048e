"""Detect licences using the Dice coefficient between sets of word bigrams.

A licence may span a whole document, a paragraph, a line or a sentence, so each of these passages is
compared. Dice is 2|P & T| / (|P| + |T|) for a passage P and a template T. Their overlap is bounded
by |T| and by the number of passage bigrams in the template vocabulary. These bounds prune nearly
every pair, so the intersection is only computed for the remainder.

A passage cannot overlap a template more than its document does. A document is therefore only split
into passages if it has enough overlap with some template, and its passages are only compared with
those candidate templates.

A licence is not always delimited from the surrounding text, so runs of consecutive lines and
sentences in these documents are compared too. When runs overlap, only the best match is kept,
because part of one licence often resembles another.

The scan is a single projection of built-in functions, with the templates embedded as literals, and
requires no shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    ceil,
    concat,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from siltgate.functions.literals import typed_literal, create_literal_df
from siltgate.llm import columns
from siltgate.llm.columns import let
from siltgate.llm.license_templates import TEMPLATES

# Stripped before matching because the holder and years vary between copies of a licence.
_COPYRIGHT_NOTICE = r"(?im)^[^\p{L}\n]{0,8}(copyright|\(c\)|©)[ (c)©]{0,8}\d{4}.{0,120}?(?=all rights reserved|$)"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_BREAK = r"[.!?|]\s"
_TEMPLATE_TYPE = "array<struct<license string, bigrams array<long>, length int>>"
_RUNS_TYPE = (
    "array<struct<negated_dice double, negated_end int, license string, start int>>"
)


def detect_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``dice`` and ``licenses`` for each input row.

    ``templates`` holds (licence name, text) pairs. Each passage is matched to the most similar
    template that meets the threshold. ``licenses`` lists the licences matched by any passage, while
    ``license`` and ``dice`` describe the best match, or are null if there is none. Ties are broken
    alphabetically. Matching ignores case, punctuation, comment markers, copyright notices and the
    "licence"/"license" spelling difference.

    Texts that are null or shorter than two words never match. IDs are passed through, including
    nulls and duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    compiled = _compile_templates(docs.sparkSession, templates)
    vocabulary = sorted(
        {bigram for template in compiled for bigram in template["bigrams"]}
    )
    catalog = typed_literal(compiled, _TEMPLATE_TYPE)

    def filter_to_vocab(bigrams: Column) -> Column:
        return array_distinct(F.filter(bigrams, lambda bigram: bigram.isin(vocabulary)))

    def match_passages(text: Column, candidates: Column) -> Column:
        def match_bigrams(bigrams: Column) -> Column:
            size = F.size(bigrams)
            return let(
                filter_to_vocab(bigrams),
                lambda vocab_bigrams: _best_match(
                    vocab_bigrams, size, candidates, threshold
                ),
            )

        bigram_sets = transform(
            _split_passages(text),
            lambda passage: array_distinct(_hash_bigrams(passage)),
        )
        runs = _resolve_overlapping_runs(
            _find_matching_runs(text, filter_to_vocab, candidates, threshold)
        )
        matches = concat(transform(bigram_sets, match_bigrams), runs)
        return when(F.size(candidates) > 0, matches).otherwise(array())

    def match_document(text: Column) -> Column:
        candidates = let(
            filter_to_vocab(_hash_bigrams(text)),
            lambda bigrams: _candidate_templates(bigrams, catalog, threshold),
        )
        return let(candidates, lambda candidates: match_passages(text, candidates))

    passage_matches = let(_normalize_text(columns.text()), match_document)
    matches = sort_array(F.filter(passage_matches, lambda match: match.isNotNull()))
    top_match = get("matches", 0)
    return docs.select(columns.doc_id(), matches.alias("matches")).select(
        "doc_id",
        top_match["license"].alias("license"),
        (-top_match["negated_dice"]).alias("dice"),
        sort_array(array_distinct("matches.license")).alias("licenses"),
    )


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute template bigrams with the same expressions used for documents."""
    records = [{"license": name, "text": text} for name, text in templates]
    templates_df = create_literal_df(spark, records, "license string, text string")
    bigrams = _hash_bigrams(_normalize_text(columns.text()))
    fields = array_distinct(bigrams).alias("bigrams"), F.size(bigrams).alias("length")
    return [row.asDict() for row in templates_df.select("license", *fields).collect()]


def _normalize_text(text: Column) -> Column:
    return regexp_replace(
        regexp_replace(text, _COPYRIGHT_NOTICE, ""), "(?i)licenc", "licens"
    )


def _split_passages(text: Column) -> Column:
    blocks = array_distinct(concat(split(text, "\n"), split(text, _PARAGRAPH_BREAK)))
    sentences = flatten(transform(blocks, lambda block: split(block, _SENTENCE_BREAK)))
    return array_distinct(concat(sentences, blocks, array(text)))


def _boundary_offsets(text: Column) -> Column:
    """Return the word offset of each line or sentence start, followed by the total word count."""

    def flag_first_word(segment: Column) -> Column:
        return transform(columns.normalized_words(segment), lambda _, i: i == 0)

    start_flags = flatten(
        transform(split(text, rf"\n|{_SENTENCE_BREAK}"), flag_first_word)
    )
    offsets = transform(
        array_append(start_flags, True), lambda is_boundary, i: when(is_boundary, i)
    )
    return F.filter(offsets, lambda offset: offset.isNotNull())


def _find_matching_runs(
    text: Column,
    filter_to_vocab: Callable[[Column], Column],
    catalog: Column,
    threshold: float,
) -> Column:
    """Find the best-matching run starting at each line or sentence, preferring the longest on ties.

    Run length is capped at the point where a full template plus unrelated words can still match.
    """
    max_length = ceil(array_max(catalog["length"]) * (2 - threshold) / threshold).cast(
        "int"
    )

    def search(bigrams: Column, boundaries: Column) -> Column:
        def find_best_run(start: Column, boundary_idx: Column) -> Column:
            def match_candidates(candidates: Column) -> Column:
                def score_run(end: Column) -> Column:
                    def match_bigrams(run_bigrams: Column) -> Column:
                        return _best_match(
                            run_bigrams, F.size(run_bigrams), candidates, threshold
                        )

                    def add_offsets(match: Column) -> Column:
                        run = struct(
                            match["negated_dice"], -end, match["license"], start
                        )
                        return when(match.isNotNull(), run)

                    run_bigrams = array_distinct(
                        F.slice(bigrams, start + 1, end - start - 1)
                    )
                    return let(let(run_bigrams, match_bigrams), add_offsets)

                next_boundaries = F.slice(boundaries, boundary_idx + 2, max_length + 1)
                ends = F.filter(
                    next_boundaries, lambda end: end - start - 1 <= max_length
                )
                return when(
                    F.size(candidates) > 0, array_min(transform(ends, score_run))
                )

            # Skip runs whose first segment has no vocabulary bigrams: they score higher without it.
            segment_bigrams = filter_to_vocab(
                F.slice(bigrams, start + 1, boundaries[boundary_idx + 1] - start)
            )
            window_bigrams = filter_to_vocab(F.slice(bigrams, start + 1, max_length))
            candidates = let(
                window_bigrams,
                lambda vocab_bigrams: _candidate_templates(
                    vocab_bigrams, catalog, threshold
                ),
            )
            return when(F.size(segment_bigrams) > 0, let(candidates, match_candidates))

        runs = transform(F.slice(boundaries, 1, F.size(boundaries) - 1), find_best_run)
        return F.filter(runs, lambda run: run.isNotNull()).cast(_RUNS_TYPE)

    return let(
        _hash_bigrams(text),
        lambda bigrams: let(
            _boundary_offsets(text), lambda boundaries: search(bigrams, boundaries)
        ),
    )


def _resolve_overlapping_runs(runs: Column) -> Column:
    """Return the matches for runs sorted by start, keeping the higher score when two overlap."""

    def merge_run(acc: Column, run: Column) -> Column:
        last = get(acc, F.size(acc) - 1)
        is_disjoint = last.isNull() | (run["start"] >= -last["negated_end"])
        replaced = array_append(F.slice(acc, 1, F.size(acc) - 1), run)
        return (
            when(is_disjoint, array_append(acc, run))
            .when(run["negated_dice"] < last["negated_dice"], replaced)
            .otherwise(acc)
        )

    disjoint_runs = aggregate(runs, array().cast(_RUNS_TYPE), merge_run)
    return transform(disjoint_runs, lambda run: run.dropFields("negated_end", "start"))


def _hash_bigrams(passage: Column) -> Column:
    def hash_word_pairs(words: Column) -> Column:
        starts = columns.indices(F.size(words) - 1)
        return transform(starts, lambda i: xxhash64(words[i], words[i + 1]))

    return let(columns.normalized_words(passage), hash_word_pairs)


def _candidate_templates(
    vocab_bigrams: Column, catalog: Column, threshold: float
) -> Column:
    """Return the templates a passage could match, given its document's in-vocabulary bigrams."""

    def is_candidate(template: Column) -> Column:
        def meets_threshold(overlap: Column) -> Column:
            total_size = greatest(overlap + F.size(template["bigrams"]), lit(1))
            return 2 * overlap / total_size >= threshold

        overlap = F.size(array_intersect(vocab_bigrams, template["bigrams"]))
        return meets_threshold(F.size(vocab_bigrams)) & let(overlap, meets_threshold)

    return F.filter(catalog, is_candidate)


def _best_match(
    vocab_bigrams: Column, passage_size: Column, catalog: Column, threshold: float
) -> Column:
    """Return a passage's best template match, or null if none meets the threshold.

    ``passage_size`` is its distinct bigram count. ``vocab_bigrams`` must include all of its bigrams
    that occur in any template.
    """

    def compute_dice(overlap: Column, template_size: Column) -> Column:
        return 2 * overlap / greatest(passage_size + template_size, lit(1))

    def passes_size_filter(template: Column) -> Column:
        template_size = F.size(template["bigrams"])
        return (
            compute_dice(least(F.size(vocab_bigrams), template_size), template_size)
            >= threshold
        )

    def score_template(template: Column) -> Column:
        overlap = F.size(array_intersect(vocab_bigrams, template["bigrams"]))
        similarity = compute_dice(overlap, F.size(template["bigrams"]))
        return struct(
            (-similarity).alias("negated_dice"), template["license"].alias("license")
        )

    scored = transform(F.filter(catalog, passes_size_filter), score_template)
    top_match = array_min(
        F.filter(scored, lambda match: match["negated_dice"] <= -threshold)
    )
    return when(
        compute_dice(F.size(vocab_bigrams), F.size(vocab_bigrams)) >= threshold,
        top_match,
    )
