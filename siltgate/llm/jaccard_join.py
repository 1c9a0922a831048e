"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Shingle frequencies are first counted over the whole corpus. With each document's shingles sorted
rarest first, two similar documents must share a shingle in their prefixes (prefix filter) and be
close in size (length filter). Documents are therefore only compared within *tiles*, keyed by
prefix shingle and size band, and documents with too many unique shingles are skipped. Within each
tile, ``linking`` bounds overlaps with bitmaps and then intersects sorted arrays. Identical sets
are deduplicated before the join.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from siltgate.llm import arrays, columns, linking
from siltgate.llm.blocks import Blocks, Columns
from siltgate.llm.columns import ROW_KEY
from siltgate.llm.linking import TILE_SIZE, Jaccard, SimilarityLinker
from siltgate.llm.storage import store, store_bucketed, temporary_folder
from siltgate.operators.skew import join_per_key

_PROFILE_SCHEMA = (
    "doc_id long, rank long, variant long, size long, digest binary, "
    "shared long, priority double, prefix array<long>, bitmap array<long>, content binary"
)
_SET_COLUMNS = ("size", "shared", "priority", "prefix", "bitmap", "content")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds the 64-bit
    hashes of its distinct shingles; a text shorter than one shingle counts as a single shingle.
    Documents are linked if their similarity reaches the threshold, and ``component_id`` is the
    smallest id in the connected component.

    A text with no words has an empty set and is never linked. Rows with the same id are evaluated
    on their own text, and duplicate rows are linked to each other. ``component_id`` is null only
    if all ids in the component are null.
    """
    components = _assign_components(
        docs, shingle_words, Jaccard.at_least(threshold), tile_size
    )
    return components.select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        col("documents").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep one unchanged row with the smallest id per component. Duplicate rows are kept once."""
    components = _assign_components(
        docs, shingle_words, Jaccard.at_least(threshold), tile_size
    )
    duplicate_keys = store(
        components.filter(col("first") != _document_key()).select(ROW_KEY)
    )
    distinct_rows = columns.with_row_key(docs).dropDuplicates(ROW_KEY)
    return distinct_rows.join(duplicate_keys, ROW_KEY, "left_anti").select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_size: int = TILE_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    Identical sets form a class, identified by its smallest id. The first DataFrame holds pairs of
    ``class_id`` and ``other_id``; the second maps each candidate ``doc_id`` to its ``class_id``.
    The pair count is quadratic in the size of a near-duplicate group; ``near_duplicates`` needs
    far fewer pairs.
    """
    similarity = Jaccard.at_least(threshold)
    profiles, sets = _build_profiles_and_sets(docs, shingle_words, similarity)
    pairs = SimilarityLinker(sets, _decode_sets, similarity, tile_size).links(
        _assign_buckets(sets, similarity)
    )
    for side in "ab":
        classes = sets.select(
            col("node").alias(side), col("first.doc_id").alias(f"id_{side}")
        )
        pairs = join_per_key(pairs, classes, [side], "inner")
    classes = sets.select("digest", col("first.doc_id").alias("class_id"))
    candidates = profiles.filter(col("digest").isNotNull())
    return (
        pairs.selectExpr(
            "least(id_a, id_b) AS class_id", "greatest(id_a, id_b) AS other_id"
        ),
        join_per_key(candidates, classes, ["digest"], "inner").select(
            "doc_id", "class_id"
        ),
    )


def _document_key() -> Column:
    return struct(*ROW_KEY, "doc_id")


def _build_profiles_and_sets(
    docs: DataFrame, width: int, similarity: Jaccard
) -> tuple[DataFrame, DataFrame]:
    """Build a profile for each row and one ``node`` for each distinct candidate set."""
    texts = docs.select(columns.doc_id(), *columns.row_key(), columns.text())
    with temporary_folder(docs.sparkSession) as temp_dir:
        corpus = Blocks.of(texts, _encode_batch, temp_dir)
        frequencies = corpus.count(lambda block: _build_shingle_sets(width, block)[0])
        profiles = corpus.map(
            partial(_build_profiles, width, similarity), _PROFILE_SCHEMA, frequencies
        )
        profiles = store(profiles.withColumn("node", monotonically_increasing_id()))
    by_digest = profiles.filter(col("digest").isNotNull()).groupBy("digest")
    distinct_sets = by_digest.agg(
        F.min("node").alias("node"),
        F.min(_document_key()).alias("first"),
        count("*").alias("documents"),
        *(first(name).alias(name) for name in _SET_COLUMNS),
    )
    return profiles, store_bucketed(distinct_sets.repartition("node"), "node")


def _assign_components(
    docs: DataFrame, width: int, similarity: Jaccard, tile_size: int
) -> DataFrame:
    """Return each row's set ``size`` and its component's ``first`` row and ``documents`` count."""
    profiles, sets = _build_profiles_and_sets(docs, width, similarity)
    roots = SimilarityLinker(sets, _decode_sets, similarity, tile_size).groups(
        _assign_buckets(sets, similarity)
    )
    with_roots = sets.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    agg_exprs = [F.min("first").alias("first"), F.sum("documents").alias("documents")]
    components = store(with_roots.groupBy("root").agg(*agg_exprs))
    by_digest = store(
        with_roots.select("digest", "root").join(components, "root").drop("root")
    )
    doc_cols = ["doc_id", *ROW_KEY, "size"]
    singletons = profiles.filter(col("digest").isNull())
    return (
        profiles.join(by_digest, "digest")
        .select(*doc_cols, "first", "documents")
        .union(singletons.select(*doc_cols, _document_key(), lit(1)))
    )


def _encode_batch(batch: pa.RecordBatch) -> Columns:
    words = arrays.split_words(pc.ascii_lower(batch["text"]))
    id_is_null = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    keys = (batch[name].to_numpy() for name in ROW_KEY)
    return [words.codes, words.vocabulary_hashes(), words.counts, id_is_null, *keys]


def _build_shingle_sets(width: int, block: Columns) -> tuple[np.ndarray, np.ndarray]:
    codes, vocabulary, counts, *_ = block
    return arrays.sorted_sets(*arrays.shingles(vocabulary[codes], counts, width))


def _build_profiles(
    width: int, similarity: Jaccard, _block_id: int, block: Columns, counted: Columns
) -> pa.Table:
    """Compute each document's set size, plus the columns the join needs for candidates."""
    *_, id_is_null, rank, variant = block
    (frequencies,), (shingles, sizes) = counted, _build_shingle_sets(width, block)
    num_shared = arrays.sums((frequencies > 1).astype(np.int64), sizes)
    prefix_lengths = num_shared - similarity.least_overlap(sizes) + 1
    is_candidate = (sizes > 0) & (prefix_lengths > 0)

    mask = np.repeat(is_candidate, sizes)
    full_sets = arrays.split_sequences(shingles[mask], sizes[is_candidate])
    # A shingle unique to one document counts towards its set size, but never towards an overlap.
    mask &= frequencies > 1
    shingles = shingles[mask]
    frequencies = frequencies[mask]
    num_shared = num_shared[is_candidate]
    rarest_first = shingles[
        np.lexsort((frequencies, arrays.parent_indices(num_shared)))
    ].view(np.int64)
    prefixes = rarest_first[
        arrays.ranges(arrays.start_offsets(num_shared), prefix_lengths[is_candidate])
    ]
    features = pa.table(
        {
            "digest": pa.array(map(xxhash.xxh3_128_digest, full_sets), pa.binary()),
            "shared": num_shared,
            # The document whose shingles are most frequent is likely the source of the copies.
            "priority": -arrays.sums(np.log(frequencies), num_shared)
            / sizes[is_candidate],
            "prefix": arrays.to_list_array(prefixes, prefix_lengths[is_candidate]),
            "bitmap": linking.build_bitmaps(shingles, num_shared),
            "content": pa.array(
                map(bytes, arrays.split_sequences(shingles, num_shared)), pa.binary()
            ),
        }
    ).take(pa.array(np.cumsum(is_candidate) - 1, mask=~is_candidate))
    doc_ids = pa.array(rank, mask=id_is_null)
    doc_cols = {"doc_id": doc_ids, "rank": rank, "variant": variant, "size": sizes}
    return pa.table(doc_cols | {name: features[name] for name in features.column_names})


def _assign_buckets(sets: DataFrame, similarity: Jaccard) -> DataFrame:
    """Bucket each set by prefix shingle, in its own size band and as a ``visitor`` one band lower.

    Each band spans the maximum size ratio between similar sets, plus a small epsilon.
    """
    band = floor(
        log("size") / (math.log(similarity.denominator / similarity.numerator) + 1e-9)
    )
    return (
        sets.select("*", posexplode("prefix").alias("at", "shingle"))
        .withColumn("visitor", explode(lit([False, True])))
        .withColumn("bucket", xxhash64("shingle", band - col("visitor").cast("long")))
        .withColumn("rest", col("shared") - col("at"))
    )


def _decode_sets(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_lengths = arrays.to_raw_bytes(contents)
    return data.view(np.uint64), byte_lengths // 8
