"""MinHash signatures and LSH banding for shingle sets. Sets are represented as sorted hashes with offsets."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from ledgerfold.llm import ragged
from ledgerfold.llm.tasks import Columns

SIGNATURE_SCHEMA = "size BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
_EMPTY = np.iinfo(np.uint64).max
_MAX_ROWS_PER_BAND = 8


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` bands of ``rows`` values each. Sets collide if they match on all rows of any band."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, percent: int, miss_rate: float, max_bands: int) -> Banding:
        """Pick the most selective banding with a false negative rate up to ``miss_rate`` at this Jaccard similarity."""
        if not (0 < percent <= 100 and 0 < miss_rate < 1):
            raise ValueError(
                "percent must lie in 1 to 100, and miss_rate between 0 and 1"
            )
        if percent == 100:
            return cls(1, _MAX_ROWS_PER_BAND)
        for rows in range(_MAX_ROWS_PER_BAND, 0, -1):
            bands = math.ceil(
                math.log(miss_rate) / math.log1p(-((percent / 100) ** rows))
            )
            if bands <= max_bands:
                break
        return cls(bands, rows)

    @property
    def width(self) -> int:
        """The number of values in a signature."""
        return self.bands * self.rows

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity don't collide in any band."""
        return (1 - similarity**self.rows) ** self.bands

    def columns(
        self, shingles: np.ndarray, offsets: np.ndarray, signatures: np.ndarray
    ) -> Columns:
        """Build the ``SIGNATURE_SCHEMA`` columns: set size, a 128-bit digest of the full set and a bucket per band."""
        digest_halves = [
            ragged.segment_sums(shingles, offsets),
            ragged.segment_sums(ragged.mix64(shingles + ragged.GOLDEN_GAMMA), offsets),
        ]
        salted = ragged.mix64(signatures + _seeds(self.width))
        buckets = salted.reshape(-1, self.rows).sum(axis=1).view(np.int64)
        row_offsets = np.arange(len(offsets))
        digests = ragged.as_blobs(
            np.column_stack(digest_halves).ravel(), 2 * row_offsets
        )
        return [
            np.diff(offsets),
            digests,
            ragged.as_lists(buckets, self.bands * row_offsets),
        ]


def one_permutation_signatures(
    shingles: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Compute the minimum hash in each of ``bins`` bins in a single pass over each set.

    Each empty bin copies the first non-empty bin in its own random probe sequence, which is the same for all sets
    (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    min_hashes = np.full((len(offsets) - 1) * bins, _EMPTY)
    np.minimum.at(
        min_hashes,
        ragged.parent_indices(offsets) * bins + (shingles % bins).view(np.int64),
        shingles >> 1,
    )
    signatures = min_hashes.copy()
    empty_slots = np.flatnonzero(
        (min_hashes == _EMPTY) & np.repeat(offsets[:-1] < offsets[1:], bins)
    )
    probe_states = _seeds(bins)
    while len(empty_slots):
        probe_states = probe_states + ragged.GOLDEN_GAMMA
        bin_ids = empty_slots % bins
        probed_hashes = min_hashes[
            empty_slots
            - bin_ids
            + (ragged.mix64(probe_states) % bins).view(np.int64)[bin_ids]
        ]
        signatures[empty_slots] = probed_hashes
        empty_slots = empty_slots[probed_hashes == _EMPTY]
    return signatures.reshape(-1, bins)


def permutation_signatures(
    shingles: np.ndarray, offsets: np.ndarray, count: int
) -> np.ndarray:
    """Compute the minimum hash of each non-empty set under each of ``count`` permutations. Suited to small sets."""
    hashes32 = (shingles >> 32).astype(np.uint32) | 1
    signatures = np.empty((len(offsets) - 1, count), np.uint64)
    for column, multiplier in enumerate(_seeds(count).astype(np.uint32) | 1):
        signatures[:, column] = np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
    return signatures


def _seeds(count: int) -> np.ndarray:
    return ragged.mix64(np.arange(1, count + 1, dtype=np.uint64) * ragged.GOLDEN_GAMMA)
