"""Cluster sets by exact Jaccard similarity, given buckets of candidate sets.

The connected components are the same as those from verifying every pair in every bucket. Pairs that
are already connected are skipped, so a bucket of n near-duplicates takes about n comparisons:

1. Each bucket member is compared with the bucket's leader. If many members remain outside the
   bucket's largest component (flagged as ``outsider``), a new leader is selected from among them.
2. The remaining outsiders are paired with their bucket's members in bounded-size tiles and pruned
   with a bitmap filter. Each element flips one hashed bit in its set's bitmap. The Hamming distance
   between two bitmaps is at most the size of the sets' symmetric difference, which bounds their
   overlap (Sandes, Teodoro and Melo, 2020). In large buckets the best candidates are verified first.
3. Every pair that passes the filter and is not yet connected is verified.

Verification intersects the two sorted arrays, so no link is based on an estimate.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from siltgate.llm import arrays
from siltgate.llm.components import find_component_roots
from siltgate.llm.storage import store
from siltgate.operators.skew import join_per_key

Numbers = np.ndarray | Column

BITMAP_BITS = 1024
TILE_SIZE = 256

_MEMBER_COLUMNS = ["bucket", "node", "priority", "rest", "visitor"]
_PAIR_SCHEMA = "a long, b long"
_SET_SUMMARY_COLUMNS = ["size", "shared", "bitmap"]
_LARGE_BUCKET_SIZE = 32
# Keep selecting new leaders while each round leaves less than this fraction of the outsiders.
_PROGRESS_THRESHOLD = 0.9
_PAIR_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class Jaccard:
    """A Jaccard threshold, stored as a fraction to avoid rounding errors at the boundary."""

    numerator: int
    denominator: int

    @classmethod
    def at_least(cls, threshold: float) -> "Jaccard":
        """Create a rational threshold from a decimal value."""
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        return cls(*Fraction(threshold).limit_denominator(10_000).as_integer_ratio())

    def met(self, overlap: Numbers, total_size: Numbers) -> Numbers:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return overlap * self.denominator >= (total_size - overlap) * self.numerator

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of this size needs to meet the threshold."""
        return -(-size * self.numerator // self.denominator)


def build_bitmaps(elements: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build an XOR bitmap for each set of hashed elements."""
    flip_counts = np.zeros(len(counts) * BITMAP_BITS, np.uint8)
    bit_idx = (elements >> np.uint64(32)).view(np.int64) % BITMAP_BITS
    np.add.at(
        flip_counts, arrays.parent_indices(counts) * BITMAP_BITS + bit_idx, np.uint8(1)
    )
    words = np.packbits(flip_counts & 1).view(np.int64)
    return arrays.to_list_array(words, np.full(len(counts), BITMAP_BITS // 64))


@dataclass(frozen=True)
class SimilarityLinker:
    """Finds similar pairs and connected components among bucketed sets.

    The public methods take ``members_df``, whose rows assign a ``node`` to a ``bucket``. The member
    with the lowest ``priority`` is the bucket's leader. A bucket only needs to yield pairs that
    overlap in at most ``rest`` elements and in which at least one member is not a ``visitor``.

    Attributes:
        sets: One row per ``node``, with its ``size``, the number of elements that may be ``shared``
            with other sets, and the ``bitmap`` and ``content`` of those elements. If bucketed by
            node, only the contents needed for verification are shuffled.
        elements: Function that converts contents to sorted arrays.
        similarity: Minimum similarity for linking two sets.
        tile_size: Approximate number of sets along each side of a tile.
    """

    sets: DataFrame
    elements: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    similarity: Jaccard
    tile_size: int = TILE_SIZE

    def groups(self, members_df: DataFrame) -> DataFrame:
        """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
        with_leaders_df = store(_with_leaders(members_df))
        roots_df = find_component_roots(
            self._checked(self._leader_pairs(with_leaders_df))
        )
        unresolved_df = _unresolved_members(with_leaders_df, roots_df)

        previous_count = float("inf")
        while True:
            outsiders_df = unresolved_df.filter(
                col("outsider") & (col("outsiders") > self.tile_size)
            )
            if (
                not 0
                < (outsider_count := outsiders_df.count())
                < _PROGRESS_THRESHOLD * previous_count
            ):
                break
            reprioritized_df = outsiders_df.withColumn(
                "priority", xxhash64("node", lit(outsider_count))
            )
            roots_df = self._extended(
                roots_df, self._leader_pairs(_with_leaders(reprioritized_df))
            )
            unresolved_df = _unresolved_members(unresolved_df, roots_df)
            previous_count = outsider_count

        if not (
            large_buckets_df := unresolved_df.filter(
                col("members") > _LARGE_BUCKET_SIZE
            )
        ).isEmpty():
            roots_df = self._extended(
                roots_df, self._screened(large_buckets_df, best_only=True)
            )
            unresolved_df = _unresolved_members(unresolved_df, roots_df)
        return (
            roots_df
            if unresolved_df.isEmpty()
            else self._extended(roots_df, self._screened(unresolved_df))
        )

    def links(self, members_df: DataFrame) -> DataFrame:
        """Return each similar pair (``a``, ``b``) once, even if it is transitively connected."""
        singleton_columns = {
            "root": col("node"),
            "outsider": lit(True),
            "outsiders": col("members"),
        }
        return self._checked(
            self._screened(_with_leaders(members_df).withColumns(singleton_columns))
        )

    def _extended(self, roots_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
        return find_component_roots(
            roots_df.toDF("a", "b").union(self._checked(pairs_df))
        )

    def _leader_pairs(self, with_leaders_df: DataFrame) -> DataFrame:
        pairs_df = (
            with_leaders_df.filter("node != leader")
            .selectExpr("node AS a", "leader AS b")
            .distinct()
        )
        left_df, right_df = (
            self._of_node(side, *_SET_SUMMARY_COLUMNS) for side in "ab"
        )
        summaries_df = join_per_key(
            pairs_df.join(left_df, "a"), right_df, ["b"], "inner"
        )
        return summaries_df.filter(
            _passes_bitmap_filter(col("set_a"), col("set_b"), self.similarity)
        )

    def _screened(self, unresolved_df: DataFrame, best_only: bool = False) -> DataFrame:
        tiles_df = _assign_tiles(
            unresolved_df.join(self.sets.select("node", *_SET_SUMMARY_COLUMNS), "node"),
            self.tile_size,
        )
        return tiles_df.mapInArrow(
            partial(_filter_candidate_pairs, self.similarity, best_only), _PAIR_SCHEMA
        ).distinct()

    def _checked(self, pairs_df: DataFrame) -> DataFrame:
        pairs_df = store(pairs_df.select("a", "b"))
        left_df, right_df = (self._of_node(side, "size", "content") for side in "ab")
        # Leaders are skewed join keys, so replicate their content instead of shuffling their pairs.
        right_df = right_df.join(pairs_df.select("b").distinct(), "b", "left_semi")
        joined_df = join_per_key(pairs_df.join(left_df, "a"), right_df, ["b"], "inner")
        return joined_df.mapInArrow(
            partial(_verify_pairs, self.elements, self.similarity), _PAIR_SCHEMA
        )

    def _of_node(self, side: str, *column_names: str) -> DataFrame:
        return self.sets.select(
            col("node").alias(side), struct(*column_names).alias(f"set_{side}")
        )


def _passes_bitmap_filter(first: Column, second: Column, similarity: Jaccard) -> Column:
    differing_bits = zip_with(
        first.bitmap, second.bitmap, lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    twice_max_overlap = aggregate(
        differing_bits, first.shared + second.shared, lambda acc, bits: acc - bits
    )
    return similarity.met(twice_max_overlap, 2 * (first["size"] + second["size"]))


def _with_tiebreaker(value_col: str, node_col: str) -> Column:
    """Add a small node-hash offset to break ties. Unlike a struct, it aggregates without a sort."""
    return col(value_col) + xxhash64(node_col) * 1e-22


def _with_leaders(members_df: DataFrame) -> DataFrame:
    """Add each bucket's ``leader`` and member count, dropping single-member buckets."""
    members_df = members_df.select(_MEMBER_COLUMNS)
    leader = min_by("node", _with_tiebreaker("priority", "node")).alias("leader")
    buckets_df = members_df.groupBy("bucket").agg(leader, count("*").alias("members"))
    return join_per_key(
        members_df, buckets_df.filter("members > 1"), ["bucket"], "inner"
    )


def _unresolved_members(members_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return the members of buckets that still span multiple components, each with its ``root``.

    Two-member buckets are skipped because the leader comparison already covered their only pair.
    """
    labelled_df = (
        members_df.filter("members > 2")
        .select(_MEMBER_COLUMNS)
        .join(roots_df, "node", "left")
    )
    labelled_df = labelled_df.withColumn("root", coalesce("root", "node"))
    buckets_df = (
        labelled_df.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            max_by("root", _with_tiebreaker("count", "root")).alias("largest"),
        )
    )
    unresolved_df = join_per_key(
        labelled_df, buckets_df.filter("outsiders > 0"), ["bucket"], "inner"
    )
    return store(
        unresolved_df.withColumn("outsider", col("root") != col("largest")).drop(
            "largest"
        )
    )


def _assign_tiles(unresolved_df: DataFrame, tile_size: int) -> DataFrame:
    """Partition each bucket's comparisons into a grid of tiles.

    Each outsider is replicated across one grid row as a ``probe``, and every member is replicated
    down one grid column as a ``target``.
    """

    def build_axis(count_col: str) -> tuple[Column, Column]:
        num_cells = ceil(col(count_col) / tile_size)
        return sequence(lit(0), num_cells - 1), pmod(xxhash64("node"), num_cells)

    (grid_rows, node_row), (grid_columns, node_column) = build_axis(
        "outsiders"
    ), build_axis("members")
    target_cells = transform(grid_rows, lambda row: array(row, node_column))
    probe_cells = transform(grid_columns, lambda column: array(node_row, column))
    cells = when(col("outsider"), array_union(target_cells, probe_cells)).otherwise(
        target_cells
    )
    return (
        unresolved_df.withColumn("cell", explode(cells))
        .select(
            xxhash64("bucket", "cell").alias("tile"),
            (col("outsider") & (col("cell")[0] == node_row)).alias("probe"),
            (col("cell")[1] == node_column).alias("target"),
            *(
                "node",
                "root",
                "outsider",
                "visitor",
                "rest",
                "size",
                "shared",
                "bitmap",
            ),
        )
        .repartition("tile")
        .sortWithinPartitions("tile", desc("target"))
    )


def _filter_candidate_pairs(
    similarity: Jaccard, best_only: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the probe-target pairs in each tile whose overlap upper bounds meet the threshold."""
    for batch in arrays.rebatch_by_key(batches, "tile"):
        (
            tile,
            is_probe,
            is_target,
            node,
            root,
            is_outsider,
            is_visitor,
            overlap_limit,
            size,
            shared,
        ) = (column.to_numpy(zero_copy_only=False) for column in batch.columns[:-1])
        bitmaps = (
            batch["bitmap"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
        )
        tile_starts, tile_lengths = arrays.find_runs(tile)
        probe_idx = np.flatnonzero(is_probe)
        probe_tiles = arrays.parent_indices(tile_lengths)[probe_idx]
        target_counts = arrays.sums(is_target.astype(np.int64), tile_lengths)[
            probe_tiles
        ]
        for chunk in arrays.slice_by_weight(target_counts, _PAIR_BATCH_SIZE):
            a = np.repeat(probe_idx[chunk], target_counts[chunk])
            b = arrays.ranges(tile_starts[probe_tiles[chunk]], target_counts[chunk])
            is_candidate = (root[a] != root[b]) & ~(is_visitor[a] & is_visitor[b])
            is_candidate &= ~is_outsider[b] | (node[a] > node[b])
            is_candidate &= similarity.met(
                np.minimum(overlap_limit[a], overlap_limit[b]), size[a] + size[b]
            )
            a, b = a[is_candidate], b[is_candidate]
            hamming_distance = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(
                axis=1, dtype=np.int64
            )
            max_overlap = (shared[a] + shared[b] - hamming_distance) // 2
            total_sizes = size[a] + size[b]
            selected_idx = np.flatnonzero(similarity.met(max_overlap, total_sizes))
            if best_only:
                # Keep each probe's best candidate inside the largest component and best outside it.
                group_key = 2 * a[selected_idx] + is_outsider[b[selected_idx]]
                order = np.lexsort(
                    (-max_overlap[selected_idx] / total_sizes[selected_idx], group_key)
                )
                selected_idx = selected_idx[
                    order[arrays.find_runs(group_key[order])[0]]
                ]
            yield pa.record_batch(
                {"a": node[a[selected_idx]], "b": node[b[selected_idx]]}
            )


def _verify_pairs(
    elements: Callable, similarity: Jaccard, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Intersect each pair's sorted arrays and yield the pairs that meet the threshold."""
    for input_batch in batches:
        total_sizes = sum(
            input_batch[name].field("size").to_numpy() for name in ("set_a", "set_b")
        )
        for chunk in arrays.slice_by_weight(total_sizes, arrays.CACHED_ELEMENTS):
            batch, sizes = input_batch[chunk], total_sizes[chunk]
            contents = (batch[name].field("content") for name in ("set_a", "set_b"))
            element_arrays = (
                arrays.split_sequences(*elements(content)) for content in contents
            )
            overlap = np.fromiter(
                map(_intersection_size, *element_arrays), np.int64, len(batch)
            )
            yield batch.select(["a", "b"]).filter(similarity.met(overlap, sizes))


def _intersection_size(first: np.ndarray, second: np.ndarray) -> int:
    return np.count_nonzero(
        first.take(first.searchsorted(second), mode="clip") == second
    )
