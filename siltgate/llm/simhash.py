"""Weighted SimHash fingerprints and multi-index hashing, as built-in column expressions.

A fingerprint bit is set if the features with that bit carry more than half of the total weight
(Charikar, 2002). The 64 per-bit counters are packed into the lanes of a few integers. Packed
counters are additive, so a window's counters are the difference between two prefix sums.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
)


@dataclass(frozen=True)
class Tallies:
    """Counters in ``width`` integers with ``width``-bit lanes; bit b uses integer b mod width."""

    width: int

    @classmethod
    def up_to(cls, max_weight: int) -> "Tallies":
        """Return the most compact layout whose lanes fit ``max_weight`` with two spare bits."""
        return cls(16 if max_weight < 1 << 14 else 32)

    def of_feature(self, feature_hash: Column, weight: Column) -> list[Column]:
        """Return one hashed feature's weighted contribution to each packed integer."""
        shifted = (
            shiftrightunsigned(feature_hash, shift) for shift in range(self.width)
        )
        return [bits.bitwiseAND(self._ones()) * weight for bits in shifted]

    def fingerprint(self, sums: Sequence[Column], total_weight: Column) -> Column:
        """Compute the fingerprint from the summed counters and the total feature weight."""
        flag_bit = self.width - 2
        # Adding the bias sets a lane's flag bit if and only if it exceeds half the total weight.
        bias = ((1 << flag_bit) - 1 - shiftright(total_weight, 1)) * self._ones()
        majority_bits = (
            shiftright(lanes + bias, flag_bit).bitwiseAND(self._ones())
            for lanes in sums
        )
        parts = [shiftleft(bits, n) for n, bits in enumerate(majority_bits)]
        # Reduce pairwise, because Spark takes exponential time to analyse a long expression chain.
        while len(parts) > 1:
            parts = [left.bitwiseOR(right) for left, right in batched(parts, 2)]
        return parts[0]

    def _ones(self) -> int:
        return sum(1 << lane for lane in range(0, 64, self.width))


@dataclass(frozen=True)
class HammingIndex:
    """Finds all fingerprints within a Hamming ``radius`` using equi-joins (Norouzi et al., 2012).

    Matching fingerprints differ by at most ``radius // blocks`` bits in at least one block, so one
    side of the join is indexed under all such variants of its blocks. Fewer blocks give a larger
    index with fewer false positives, which suits a larger benchmark.
    """

    radius: int = 15
    blocks: int = 8

    def __post_init__(self):
        if self.blocks not in (2, 4, 8, 16):
            raise ValueError("blocks must be 2, 4, 8 or 16")

    @classmethod
    def for_similarity(cls, similarity: float, recall: float = 0.97) -> "HammingIndex":
        """Return the smallest-radius index that reaches ``recall`` at this Jaccard similarity.

        Each fingerprint bit differs with probability equal to the angle between the sets over pi.
        """
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "similarity must be above 0 and at most 1, and recall between 0 and 1"
            )
        p_flip = math.acos(2 * similarity / (1 + similarity)) / math.pi
        distance_pmf = (
            math.comb(64, n) * p_flip**n * (1 - p_flip) ** (64 - n) for n in range(64)
        )
        return cls(radius=sum(cdf < recall for cdf in accumulate(distance_pmf)))

    def keys(self, fingerprint: Column) -> Column:
        """Return an array of join keys, each packing a block's index and bits into one integer."""
        keys = (
            self._bits(fingerprint, n) + (n << self._width())
            for n in range(self.blocks)
        )
        return array(*keys)

    def flips(self) -> list[int]:
        """Return the XOR masks that generate a key's variants."""
        flip_counts = range(self.radius // self.blocks + 1)
        bits = [1 << bit for bit in range(self._width())]
        return [
            sum(flipped)
            for count in flip_counts
            for flipped in combinations(bits, count)
        ]

    def reports(self, key: Column, diff_bits: Column) -> Column:
        """Check that a pair is within the radius and ``key`` is its first matching join key."""
        block_matches = (
            bit_count(self._bits(diff_bits, n)) <= self.radius // self.blocks
            for n in range(self.blocks)
        )
        first_block = coalesce(
            *(when(is_match, n) for n, is_match in enumerate(block_matches))
        )
        is_first_match = shiftright(key, self._width()) == first_block
        return (bit_count(diff_bits) <= self.radius) & is_first_match

    def _width(self) -> int:
        return 64 // self.blocks

    def _bits(self, fingerprint: Column, block: int) -> Column:
        shifted = shiftrightunsigned(fingerprint, block * self._width())
        return shifted.bitwiseAND((1 << self._width()) - 1)
