"""Remove exact and near-duplicate lines across the corpus.

MinHash band keys are computed for every line and counted across the corpus. Only lines that share a
key with another line are materialised as rows. After exact duplicates are collapsed, ``linking``
clusters the lines in each band bucket by exact Jaccard similarity, and the first line of each
cluster is kept.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from siltgate.functions.literals import schema_to_ddl
from siltgate.llm import arrays, columns, linking
from siltgate.llm.blocks import Blocks, Columns
from siltgate.llm.columns import ROW_KEY
from siltgate.llm.linking import Jaccard, SimilarityLinker
from siltgate.llm.minhash import MinHash
from siltgate.llm.storage import store, store_bucketed, temporary_folder

_CANDIDATE_LINE_SCHEMA = "rank long, variant long, line int, text string, buckets array<long>, sizes array<long>"
_SET_SUMMARY_SCHEMA = "size long, shared long, bitmap array<long>"


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, minhash: MinHash | None = None
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``removed_lines`` per input row.

    Lines are split on line feeds and numbered from 0. Two lines are linked if the Jaccard
    similarity of their character shingles meets the threshold. Unless ``minhash`` is provided, the
    bands are sized for 99.7% recall at the threshold; identical lines are always linked. In each
    connected component, the earliest line from the document with the smallest ID is kept.

    Blank lines are always kept. A null text stays null and has zero lines. Rows with the same ID
    and text are treated as one document and get the same result; different texts with the same ID
    are ordered deterministically.
    """
    deduped_df = _apply_line_dedup(docs, threshold, minhash)
    return deduped_df.select("row.doc_id", "text", "n_lines", "removed_lines")


def drop_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, minhash: MinHash | None = None
) -> DataFrame:
    """Remove duplicate lines from ``text`` and drop rows that become blank as a result."""
    deduped_df = _apply_line_dedup(docs, threshold, minhash)
    should_keep = (size("removed_lines") == 0) | col("text").rlike(
        f"[^{columns.WHITESPACE_CHARS}]"
    )
    row = col("row").withField("text", col("text")).alias("row")
    return deduped_df.filter(should_keep).select(row).select("row.*")


def _apply_line_dedup(
    docs: DataFrame, threshold: float, minhash: MinHash | None
) -> DataFrame:
    similarity = Jaccard.at_least(threshold)
    minhash = minhash or MinHash.for_similarity(threshold)
    removals_df = _find_duplicate_lines(
        _find_candidate_lines(docs, minhash), similarity, minhash
    )
    lines, removed = col("lines"), col("removed")
    remaining = columns.remove_ranges(
        lines, removed, transform(removed, lambda i: i + 1)
    )
    return (
        columns.with_row_key(docs)
        .join(removals_df, ROW_KEY, "left")
        .withColumn("lines", split("row.text", "\n"))
        .select(
            "row",
            coalesce(array_join(remaining, "\n"), "row.text").alias("text"),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            coalesce(removed, array()).alias("removed_lines"),
        )
    )


def _find_candidate_lines(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each line occurrence that shares an LSH bucket with another.

    ``buckets`` lists the shared buckets and ``sizes`` gives the number of occurrences in each.
    """
    texts_df = docs.select(*columns.row_key(), columns.text())
    with temporary_folder(docs.sparkSession) as temp_dir:
        corpus = Blocks.of(texts_df, partial(_compute_band_keys, minhash), temp_dir)
        key_counts = corpus.count(lambda block: block[0])
        return store(
            corpus.map(
                partial(_filter_shared_buckets, minhash),
                _CANDIDATE_LINE_SCHEMA,
                key_counts,
            )
        )


def _find_duplicate_lines(
    candidates_df: DataFrame, similarity: Jaccard, minhash: MinHash
) -> DataFrame:
    """Return the line numbers to remove per document: all but the first line of each cluster."""
    line_key = [*ROW_KEY, "line"]
    occurrences = count("*")
    # Skip buckets that contain only exact copies of this line, as there is nothing to compare.
    candidate_buckets = zip_with(
        first("buckets"), first("sizes"), lambda b, n: when(n > occurrences, b)
    )
    distinct_df = candidates_df.groupBy(xxhash64("text").alias("node")).agg(
        F.min(struct(*line_key)).alias("first"),
        array_compact(candidate_buckets).alias("buckets"),
        when(array_max(first("sizes")) > occurrences, first("text"))
        .otherwise("")
        .alias("text"),
        # Prefer the most frequent line as leader, since it is the most likely to match the others.
        (-occurrences).alias("priority"),
    )
    sets_df = distinct_df.mapInArrow(
        partial(_add_set_summaries, minhash),
        f"{schema_to_ddl(distinct_df)}, {_SET_SUMMARY_SCHEMA}",
    )
    sets_df = store_bucketed(sets_df.withColumnRenamed("text", "content"), "node")
    members_df = sets_df.select(
        "node",
        "priority",
        explode("buckets").alias("bucket"),
        col("size").alias("rest"),
        lit(False).alias("visitor"),
    )
    roots_df = SimilarityLinker(sets_df, minhash.shingle_sets, similarity).groups(
        members_df
    )

    clusters = sets_df.join(roots_df, "node", "left").groupBy(coalesce("root", "node"))
    first_lines_df = clusters.agg(F.min("first").alias("first")).select("first.*")
    duplicates_df = candidates_df.select(line_key).join(
        first_lines_df, line_key, "left_anti"
    )
    removed = sort_array(collect_set("line")).alias("removed")
    return store(duplicates_df.groupBy(ROW_KEY).agg(removed))


def _compute_band_keys(minhash: MinHash, batch: pa.RecordBatch) -> Columns:
    """Return the band keys, line numbers and text of non-blank lines.

    Per-document line counts and row keys follow, to map each line back to its document.
    """
    line_lists = pc.split_pattern(batch["text"], "\n")
    lines = line_lists.flatten()
    line_counts = line_lists.value_lengths().to_numpy()
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    lines = lines.filter(is_nonblank)
    return [
        minhash.band_keys(lines),
        arrays.ranges(0, line_counts)[is_nonblank].astype(np.int32),
        *arrays.to_raw_bytes(lines),
        arrays.sums(is_nonblank.astype(np.int64), line_counts),
        *(batch[name].to_numpy() for name in ROW_KEY),
    ]


def _filter_shared_buckets(
    minhash: MinHash, _id: int, block: Columns, counted: Columns
) -> pa.Table:
    (band_keys, line_numbers, text_bytes, lengths, line_counts, rank, variant), (
        bucket_sizes,
    ) = (block, counted)
    shared_counts = (bucket_sizes > 1).reshape(-1, minhash.bands).sum(axis=1)
    candidate_idx = np.flatnonzero(shared_counts)
    doc_idx = arrays.parent_indices(line_counts)[candidate_idx]
    return pa.table(
        {
            "rank": rank[doc_idx],
            "variant": variant[doc_idx],
            "line": line_numbers[candidate_idx],
            "text": arrays.from_raw_bytes(text_bytes, lengths)
            .take(candidate_idx)
            .cast(pa.string()),
            "buckets": arrays.to_list_array(
                band_keys[bucket_sizes > 1].view(np.int64), shared_counts[candidate_idx]
            ),
            "sizes": arrays.to_list_array(
                bucket_sizes[bucket_sizes > 1], shared_counts[candidate_idx]
            ),
        }
    )


def _add_set_summaries(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_by_text_size(batches, arrays.CACHED_ELEMENTS):
        shingles, sizes = minhash.shingle_sets(chunk["text"])
        summary = {
            "size": sizes,
            "shared": sizes,
            "bitmap": linking.build_bitmaps(shingles, sizes),
        }
        yield pa.record_batch(dict(zip(chunk.column_names, chunk.columns)) | summary)
