"""Remove long substrings duplicated from earlier documents, using a partitioned word suffix tree.

The tree is built as independent subtrees (Mansour, Allam, Skiadopoulos and Kalnis, 2011): a prefix
is extended until the suffixes that start with it fit in memory. An internal node at the depth of
the minimum match length is a duplicate, and its leaves are the occurrences. Duplicates at adjacent
positions merge into maximal spans, so the tree does not need to be built any deeper.

Two optimizations keep the tree small. Each suffix is represented by the hashes of four prefixes of
increasing length instead of by its words. Suffixes that provably diverge before that depth are
pruned: equal windows have the same minimum shingle hash, their *anchor*, so a window whose anchor
is not an anchor in any other document cannot be a duplicate.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from siltgate.llm import arrays, columns
from siltgate.llm.columns import WHITESPACE_CHARS, ROW_KEY, let
from siltgate.llm.storage import store

# Each suffix is labelled with the hashes of the first eighth, quarter, half and all of its window.
_PREFIX_DIVISORS = {"eighth": 8, "quarter": 4, "half": 2, "whole": 1}
_CHUNK_BYTES = 4 << 20
_SAMPLES_PER_GROUP = 64
# Within a group, this many bits are enough to distinguish the branches above the full-window nodes.
_BRANCH_BITS = 10


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, group_size: int = 5_000
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the removed ``spans`` for each input row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is in a run of ``window`` words that also occurs in the input text of a document with a smaller
    id. Spans give the ``start`` and exclusive ``end`` of the removed words, whose trailing
    whitespace is removed too. Subtrees are built in groups of about ``group_size`` suffixes.

    Duplicates within a document, or between rows with the same id, are kept. A text with nothing
    to remove, including a null text, is returned unchanged with no spans.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    keyed_df = docs.select(columns.doc_id(), *columns.row_key(), "text")
    annotated_df = keyed_df.join(
        _find_shared_anchor_ranges(keyed_df, window), ROW_KEY, "left"
    )
    # Give every row a unique key so that heavily duplicated rows do not skew later stages.
    annotated_df = store(
        annotated_df.withColumn("variant", monotonically_increasing_id())
    )
    candidates_df, unmatched_df = (
        annotated_df.filter(f"ranges {test}") for test in ("IS NOT NULL", "IS NULL")
    )

    spans, text = col("spans"), col("text")
    deduplicated_text = let(
        regexp_extract_all(
            text, lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"), 0
        ),
        lambda words: array_join(
            columns.remove_ranges(words, spans.start, spans.end), ""
        ),
    )
    return (
        candidates_df.join(
            _find_duplicate_spans(candidates_df, window, group_size), ROW_KEY, "left"
        )
        .unionByName(unmatched_df, allowMissingColumns=True)
        .select(
            "doc_id",
            when(spans.isNull(), text).otherwise(deduplicated_text).alias("text"),
            coalesce(spans, array()).alias("spans"),
        )
    )


def _find_duplicate_spans(
    candidates_df: DataFrame, window: int, group_size: int
) -> DataFrame:
    texts_df = candidates_df.select(*ROW_KEY, columns.text(), "ranges")
    leaf_schema = "rank long, variant long, position int"
    suffix_schema = ", ".join(
        [leaf_schema, *(f"{label} long" for label in _PREFIX_DIVISORS)]
    )
    suffixes_df = texts_df.mapInArrow(partial(_extract_suffixes, window), suffix_schema)
    partitioned_df = (
        _partition_suffixes(suffixes_df, group_size)
        .repartition("group")
        .sortWithinPartitions("group")
    )
    leaves_df = partitioned_df.mapInArrow(_find_duplicate_leaves, leaf_schema)
    positions_df = leaves_df.groupBy(ROW_KEY).agg(
        sort_array(collect_list("position")).alias("positions")
    )
    spans = _merge_windows(col("positions"), window).alias("spans")
    return positions_df.select(*ROW_KEY, spans)


def _find_shared_anchor_ranges(df: DataFrame, window: int) -> DataFrame:
    """Return each document's ``ranges`` of windows that share an anchor with another document."""
    schema = "rank long, variant long, anchor long, first int, count int"
    texts_df = df.select(*ROW_KEY, columns.text())
    anchors_df = store(texts_df.mapInArrow(partial(_extract_anchors, window), schema))
    flagged_df = anchors_df.groupBy("anchor").agg(
        (F.min("rank") < F.max("rank")).alias("is_shared")
    )
    shared_df = store(flagged_df.filter("is_shared").select("anchor"))
    ranges = collect_set(struct("first", "count")).alias("ranges")
    ranges_df = (
        anchors_df.join(shared_df, "anchor", "left_semi").groupBy(ROW_KEY).agg(ranges)
    )
    return store(ranges_df)


def _extract_anchors(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each run of consecutive windows with the same anchor."""
    shingle_size = -(-window // 3)
    for chunk in arrays.chunk_by_text_size(batches, _CHUNK_BYTES):
        words = arrays.split_words(chunk["text"])
        min_hashes = arrays.window_hashes(words.hashes(), shingle_size)
        covered = shingle_size
        while covered < window:
            step = min(covered - shingle_size + 1, window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        window_counts = np.maximum(words.counts - window + 1, 0)
        anchors = min_hashes[
            arrays.ranges(arrays.start_offsets(words.counts), window_counts)
        ]
        doc_indices = arrays.parent_indices(window_counts)
        run_starts, run_lengths = arrays.find_runs(doc_indices, anchors)
        output = {
            "anchor": anchors[run_starts].view(np.int64),
            "first": (
                run_starts
                - arrays.start_offsets(window_counts)[doc_indices[run_starts]]
            ).astype(np.int32),
            "count": run_lengths.astype(np.int32),
        }
        yield pa.record_batch(
            {name: chunk[name].take(doc_indices[run_starts]) for name in ROW_KEY}
            | output
        )


def _extract_suffixes(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_by_text_size(batches, _CHUNK_BYTES // 4):
        words = arrays.split_words(chunk["text"])
        hashes = words.hashes()
        starts, counts = (
            field.to_numpy() for field in chunk["ranges"].flatten().flatten()
        )
        doc_indices = np.repeat(
            arrays.parent_indices(chunk["ranges"].value_lengths().to_numpy()), counts
        )
        positions = arrays.ranges(starts, counts)
        word_offsets = arrays.start_offsets(words.counts)[doc_indices] + positions
        output = {name: chunk[name].take(doc_indices) for name in ROW_KEY}
        output["position"] = positions.astype(np.int32)
        for label, divisor in _PREFIX_DIVISORS.items():
            prefix_length = -(-window // divisor)
            fingerprints = arrays.window_hashes(hashes, prefix_length)[word_offsets]
            output[label] = arrays.combine_hashes(fingerprints, divisor).view(np.int64)
        yield pa.record_batch(output)


def _partition_suffixes(suffixes_df: DataFrame, group_size: int) -> DataFrame:
    """Assign each suffix to a ``group`` by its shortest prefix that is not skewed.

    If even the full window is skewed, that node's leaves are salted across several groups, and
    ``earliest`` carries the rank of the node's first document to each of them.
    """
    skewed_df, total_suffixes = _find_skewed_prefixes(suffixes_df, group_size)
    for label in _PREFIX_DIVISORS:
        suffixes_df = suffixes_df.join(
            skewed_df.toDF(label, f"{label}_node"), label, "left"
        )

    node = col("whole_node")
    salt = pmod(xxhash64(*ROW_KEY, "position"), ceil(node["leaves"] / group_size))
    unskewed_prefixes = (
        when(col(f"{label}_node").isNull(), col(label)) for label in _PREFIX_DIVISORS
    )
    partition_key = coalesce(*unskewed_prefixes, xxhash64("whole", salt))
    branches = lit(0).cast("long")
    for label in list(_PREFIX_DIVISORS)[:-1]:
        branch = shiftrightunsigned(label, 64 - _BRANCH_BITS)
        branches = shiftleft(branches, _BRANCH_BITS) + branch
    return suffixes_df.select(
        node["earliest"].alias("earliest"),
        *ROW_KEY,
        "position",
        pmod(xxhash64(partition_key), lit(total_suffixes // group_size + 1)).alias(
            "group"
        ),
        "whole",
        branches.alias("branches"),
    )


def _find_skewed_prefixes(
    suffixes_df: DataFrame, group_size: int
) -> tuple[DataFrame, int]:
    """Return the prefix labels with more than ``group_size`` leaves, and the total suffix count.

    The counts only affect partitioning, so they are estimated from a sample. The earliest document
    containing a skewed window affects the results, so it is computed exactly.
    """
    sample_interval = -(-group_size // _SAMPLES_PER_GROUP)
    sample_df = store(
        suffixes_df.filter(
            pmod(F.hash(*ROW_KEY, "position"), lit(sample_interval)) == 0
        )
    )
    skewed_df = store(
        sample_df.select("rank", explode(array(*_PREFIX_DIVISORS)).alias("label"))
        .groupBy("label")
        .agg(
            (count("*") * sample_interval).alias("leaves"),
            F.min("rank").alias("earliest"),
        )
        .filter(col("leaves") > group_size)
    )
    is_earlier_match = (col("whole") == col("label")) & (col("rank") < col("earliest"))
    earlier_df = suffixes_df.join(skewed_df, is_earlier_match).select(
        "label", "leaves", "rank"
    )
    node = F.min(struct("earliest", "leaves")).alias("node")
    return (
        store(skewed_df.union(earlier_df).groupBy("label").agg(node)),
        sample_df.count() * sample_interval,
    )


def _find_duplicate_leaves(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the leaves of each full-window node, excluding those in the node's earliest document.

    A subtree is represented by its sorted leaves and the longest common prefix (LCP) of each
    adjacent pair. A new node starts wherever the LCP is shorter than the full window.
    """
    for subtrees in arrays.rebatch_by_key(batches, "group"):
        branches, window_hashes = (
            subtrees["branches"].to_numpy(),
            subtrees["whole"].to_numpy(),
        )
        order = np.lexsort((window_hashes, branches))
        levels = (
            branches >> _BRANCH_BITS * height
            for height in reversed(range(len(_PREFIX_DIVISORS) - 1))
        )
        paths = np.stack([*levels, window_hashes])[:, order]
        branch_depth = np.cumprod(paths[:, 1:] == paths[:, :-1], axis=0).sum(axis=0)
        is_node_start = np.append(True, branch_depth < len(_PREFIX_DIVISORS))
        earliest = subtrees["earliest"].fill_null(subtrees["rank"]).to_numpy()[order]
        min_ranks = np.minimum.reduceat(earliest, np.flatnonzero(is_node_start))
        is_duplicate = (
            subtrees["rank"].to_numpy()[order] > min_ranks[np.cumsum(is_node_start) - 1]
        )
        yield subtrees.select([*ROW_KEY, "position"]).take(order[is_duplicate])


def _merge_windows(positions: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into spans. ``positions`` must be in ascending order."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions,
            lambda pos, i: coalesce(
                F.abs(get(positions, i + step) - pos) > window, lit(True)
            ),
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + window).alias("end")),
    )
