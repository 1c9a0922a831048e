"""Pack document pieces into as few sequences as possible with hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are final. Underfull bins become the items of the next round, which
merges several groups. This repeats until one group remains.

Best fit leaves at most one bin per group half empty, and two bins can only merge if one of them
is. Each group therefore carries over only its emptiest bins, which fit anything a fuller bin
would, so groups in later rounds are never larger than those in the first.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from siltgate.llm.storage import store

_PLACEMENT_SCHEMA = "group long, item long, bin long, offset long, passed_on long"


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    fill_threshold: float = 0.99,
    group_size: int = 50_000,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Each piece needs a ``length`` from 1 to ``capacity``. Existing ``sequence_id`` and ``offset``
    columns are overwritten; other columns pass through, including nulls. Every row is placed once,
    including duplicates, and sequences are filled contiguously from offset 0. Ties in length are
    broken by input order. Each round is materialized, so placements are stable across task retries.
    """
    if fan_in < 2 or group_size < fan_in:
        raise ValueError("fan_in must be at least 2, and group_size at least fan_in")
    indexed_pieces = store(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("item")
        )
    )
    num_groups = max(1, -(-indexed_pieces.count() // group_size))
    pack = partial(
        _pack_group, capacity, fill_threshold * capacity, group_size // fan_in
    )

    def run_round(items: DataFrame) -> DataFrame:
        return store(
            items.groupBy("group").applyInArrow(
                lambda group: pack(group), _PLACEMENT_SCHEMA
            )
        )

    rounds = [run_round(_assign_initial_groups(indexed_pieces, num_groups))]
    while num_groups > 1:
        num_groups = -(-num_groups // fan_in)
        rounds.append(run_round(_underfull_bins(rounds[-1], num_groups)))

    placements = rounds.pop()
    while rounds:
        placements = _resolve_placements(rounds.pop(), placements)
    row = (
        col("row")
        .withField("sequence_id", col("bin"))
        .withField("offset", col("offset"))
    )
    return (
        indexed_pieces.join(placements, "item").select(row.alias("row")).select("row.*")
    )


def build_training_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Return the bins and offsets."""
    bins_by_free_space = defaultdict(list)
    # Bit r is set while at least one bin has exactly r free slots.
    free_space_mask = 0
    bins, offsets, num_bins = [], [], 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} cannot be packed into {capacity} places"
            )
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _assign_initial_groups(indexed_pieces: DataFrame, num_groups: int) -> DataFrame:
    """Hash-partition the pieces so that every group has a similar length distribution."""
    return indexed_pieces.select(
        pmod(xxhash64("item"), lit(num_groups)).alias("group"), "item", "row.length"
    )


def _underfull_bins(placements: DataFrame, num_groups: int) -> DataFrame:
    return placements.filter(col("passed_on").isNotNull()).select(
        (col("group") % num_groups).alias("group"),
        col("bin").alias("item"),
        col("passed_on").alias("length"),
    )


def _pack_group(
    capacity: int, full_from: float, most_passed_on: int, items: pa.Table
) -> pa.Table:
    """Pack one group with best-fit decreasing. Each bin takes the ID of its first item.

    If a bin carries over to the next round, that item's ``passed_on`` holds the bin's total length.
    """
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = items["length"].to_numpy()
    bins, offsets = map(np.array, best_fit(lengths.tolist(), capacity))
    bin_lengths = np.bincount(bins, lengths).astype(np.int64)
    carry_over = np.zeros(len(bin_lengths), bool)
    carry_over[np.argsort(bin_lengths, kind="stable")[:most_passed_on]] = True
    carry_over &= bin_lengths < full_from
    return pa.table(
        {
            "group": items["group"],
            "item": items["item"],
            "bin": items["item"].to_numpy()[offsets == 0][bins],
            "offset": offsets,
            "passed_on": pa.array(
                bin_lengths[bins], mask=~(carry_over[bins] & (offsets == 0))
            ),
        }
    )


def _resolve_placements(
    placements: DataFrame, later_placements: DataFrame
) -> DataFrame:
    """Update one round's bins and offsets to reflect the bin merges made in later rounds."""
    bin_mapping = later_placements.select(
        col("item").alias("bin"),
        col("bin").alias("target"),
        col("offset").alias("shift"),
    )
    return placements.join(bin_mapping, "bin", "left").select(
        "item",
        coalesce("target", "bin").alias("bin"),
        (col("offset") + coalesce("shift", lit(0))).alias("offset"),
    )
