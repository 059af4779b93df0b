"""Elias-Fano encoding of non-decreasing integers, based on Vigna, "Quasi-succinct indices" (2013)."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_EVERY = 256
# Header fields: value count, low bits per value, and size of the high bit vector in bytes.
_HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    """A sequence of ``count`` values up to ``u``, compressed to about ``2 + log2(u / count)`` bits each.

    Attributes:
        width: The number of low bits stored verbatim for each value.
        low: The packed low bits.
        high: A bit vector in which value ``i`` sets bit ``i + (value >> width)``.
        samples: The position of every ``SAMPLE_EVERY``-th set bit of ``high``, used as skip pointers by ``select``.
    """

    count: int
    width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode between 1 and 2**30 unsigned values."""
        values = values.astype(np.uint64)
        if not 0 < len(values) <= 2**30 or (values[1:] < values[:-1]).any():
            raise ValueError(
                "between 1 and 2**30 values are needed, none less than the one before"
            )
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            count=width,
            bitorder="little",
        )
        positions = (values >> width).astype(np.int64) + np.arange(len(values))
        high = np.zeros(positions[-1] + 1, bool)
        high[positions] = True
        packed = (np.packbits(bits, bitorder="little") for bits in (low, high))
        return cls(len(values), width, *packed, positions[::SAMPLE_EVERY].astype("<u4"))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Deserialise the output of ``to_bytes``. Raises ``ValueError`` if the length doesn't match the header."""
        count, width, high_bytes = _HEADER.unpack_from(data)
        low_bytes = -(-count * width // 8)
        n_samples = -(-count // SAMPLE_EVERY)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        if len(body) != low_bytes + high_bytes + 4 * n_samples:
            raise ValueError(
                "the Elias-Fano code doesn't have the length that its header states"
            )
        low, high, samples = np.split(body, [low_bytes, low_bytes + high_bytes])
        return cls(count, width, low, high, samples.view("<u4"))

    def to_bytes(self) -> bytes:
        """Serialise the header, low bits, high bits and samples, all little-endian."""
        header = _HEADER.pack(self.count, self.width, len(self.high))
        return b"".join(
            [header, self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)``, decoding only the bits between the nearest samples."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"{start}:{stop} isn't a range within {self.count} values")
        start_sample, skipped = divmod(start, SAMPLE_EVERY)
        end_sample = -(-stop // SAMPLE_EVERY)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.high)
        )
        positions = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.high, start_bit, end_bit))[
                skipped : skipped + stop - start
            ]
        )

        low = np.zeros((stop - start, 64), np.uint8)
        low[:, : self.width] = _unpack_bits(
            self.low, start * self.width, stop * self.width
        ).reshape(len(low), self.width)
        high = (positions - np.arange(start, stop)).astype(np.uint64)
        return high << self.width | np.packbits(low, bitorder="little").view("<u8")

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
