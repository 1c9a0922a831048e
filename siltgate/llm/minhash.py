"""MinHash signatures over character shingles, split into LSH bands.

Signatures are computed in a single pass with one permutation hashing (Li, Owen and Zhang, 2012):
each shingle is hashed to a bin, and each bin keeps its minimum hash. Short texts leave some bins
empty. Densification fills these from other bins in a fixed random order, so the per-bin collision
probability of two texts still equals their Jaccard similarity (Shrivastava, 2017).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siltgate.llm import arrays

_EMPTY_BIN = np.uint32(0xFFFFFFFF)
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXT_BATCH_SIZE = 2_000
_MAX_BAND_SIZE = 32


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH scheme. The defaults give 99.8% recall for pairs with similarity 0.8."""

    shingle_chars: int = 5
    bands: int = 20
    rows: int = 6

    @classmethod
    def for_similarity(
        cls, similarity: float, recall: float = 0.997, rows: int | None = None
    ) -> "MinHash":
        """Return the scheme with the fewest bands that reaches ``recall`` at ``similarity``.

        ``rows`` defaults to the largest band size with a collision probability of at least 25%.
        More rows require more bands but yield fewer false positives, which suits a larger corpus.
        """
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "similarity must be above 0 and at most 1, and recall between 0 and 1"
            )
        band_sizes = (n for n in range(1, _MAX_BAND_SIZE + 1) if similarity**n >= 0.25)
        rows = rows or max(band_sizes, default=1)
        if similarity == 1:
            return cls(bands=1, rows=rows)
        return cls(
            bands=math.ceil(math.log(1 - recall, 1 - similarity**rows)), rows=rows
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity collides in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct shingle hashes per text, ignoring case and outer whitespace."""
        code_points = arrays.code_points(self._plain(texts))
        return arrays.sorted_sets(*arrays.shingles(*code_points, self.shingle_chars))

    def band_keys(self, texts: pa.Array) -> np.ndarray:
        """Return a flat array of LSH keys, with ``bands`` consecutive keys per text."""
        keys = np.empty((len(texts), self.bands), np.uint64)
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = slice(start, start + _TEXT_BATCH_SIZE)
            signatures = _densify_signatures(
                self._smallest_hashes(self._plain(texts[batch]))
            )
            band_hashes = np.arange(self.bands, dtype=np.uint64).repeat(
                signatures.shape[1]
            )
            for row in signatures.reshape(self.rows, -1):
                band_hashes = arrays.combine_hashes(band_hashes, row)
            keys[batch] = band_hashes.reshape(self.bands, -1).T
        return keys.ravel()

    def _plain(self, texts: pa.Array) -> pa.Array:
        """Normalize texts: trim, lowercase and right-pad with spaces to at least one shingle."""
        return pc.utf8_rpad(
            pc.utf8_lower(pc.ascii_trim_whitespace(texts)), self.shingle_chars
        )

    def _smallest_hashes(self, texts: pa.Array) -> np.ndarray:
        """Return a (bins, texts) matrix of minimum hashes. Uses 32 bits as this is the hot path."""
        num_bins = self.bands * self.rows
        shingle_size = self.shingle_chars
        min_hashes = np.full((len(texts), num_bins), _EMPTY_BIN)
        byte_lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
        for batch in arrays.slice_by_weight(byte_lengths, arrays.CACHED_ELEMENTS):
            code_points, char_counts = arrays.code_points(texts[batch])
            hashes = np.zeros(len(code_points), np.uint32)
            for offset in range(shingle_size):
                hashes[: len(code_points) - offset] += code_points[offset:]
                hashes *= _ODD_MULTIPLIER
                hashes ^= hashes >> 15
            hashes *= _ODD_MULTIPLIER
            bin_indices = np.repeat(np.arange(len(char_counts)) * num_bins, char_counts)
            bin_indices += (hashes >> 16) * num_bins >> 16
            hashes >>= 1
            # Mask each text's trailing windows, which would cross into the next text.
            hashes[np.cumsum(char_counts)[:, None] - np.arange(1, shingle_size)] = (
                _EMPTY_BIN
            )
            np.minimum.at(min_hashes[batch].ravel(), bin_indices, hashes)
        return np.ascontiguousarray(min_hashes.T)


def _densify_signatures(
    signatures: np.ndarray, rng: np.random.RandomState | None = None
) -> np.ndarray:
    """Fill empty bins from other bins, recursing only on signatures that still have empty bins."""
    rng = rng or np.random.RandomState(0)
    permuted = signatures[rng.permutation(len(signatures))]
    # Empty bins have all bits set, so they take the permuted value; other bins are unchanged.
    signatures &= permuted | (signatures != _EMPTY_BIN) * _EMPTY_BIN
    if len(incomplete := np.flatnonzero(signatures.max(axis=0) == _EMPTY_BIN)):
        signatures[:, incomplete] = _densify_signatures(
            signatures.take(incomplete, axis=1), rng
        )
    return signatures
