"""Vectorised word tokenisation and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from ledgerfold.llm import ragged

# Lookup tables marking which bytes are word characters. Non-ASCII bytes always are.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_INVERSE = np.uint64(pow(int(ragged.GOLDEN_GAMMA), -1, 2**64))


class Words:
    """Tokenised texts, with words indexed from 0 across the batch. Hashes are 64-bit and ASCII case-insensitive.

    Attributes:
        data: The concatenated UTF-8 texts, each followed by a newline.
        text_starts: The byte offset of each text in ``data``, followed by the length of ``data``.
        starts, ends: The start and end byte offsets of each word in ``data``.
        offsets: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = b"\n".join([*encoded, b""])
        self.text_starts = ragged.lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        in_word = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, optionally truncated to its first ``max_bytes`` bytes."""
        lengths = (self.ends - self.starts).clip(0, max_bytes)
        num_chunks = (lengths + 7) >> 3
        offsets = ragged.concat_ranges(0, num_chunks) << 3
        remaining = np.repeat(lengths, num_chunks) - offsets
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data.lower() + bytes(8), strides=(1,)
        )
        chunks = (
            uint64_view[np.repeat(self.starts, num_chunks) + offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return ragged.segment_sums(
            ragged.mix64(chunks + remaining.view(np.uint64) * ragged.GOLDEN_GAMMA),
            ragged.lengths_to_offsets(num_chunks),
        )

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash each span of consecutive words, given its starting word index and length."""
        prefix_sums, inverse_powers = self._polynomial
        return ragged.mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def shingle_sets(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct hashes of each span's ``width``-word shingles, with per-span offsets.

        A span shorter than ``width`` yields one shingle, and an empty span yields none.
        """
        counts = np.maximum(lengths - width + 1, lengths > 0)
        shingles = self.run_hashes(
            ragged.concat_ranges(starts, counts),
            np.repeat(np.minimum(lengths, width), counts),
        )
        return ragged.distinct(shingles, ragged.lengths_to_offsets(counts))

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Rolling hash tables: prefix sums of word hashes times powers of an odd base, and the inverse powers."""
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes() * np.full(num_words, ragged.GOLDEN_GAMMA).cumprod(),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.full(num_words, _GOLDEN_INVERSE).cumprod()
