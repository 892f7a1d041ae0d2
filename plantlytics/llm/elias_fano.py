"""Elias-Fano encoding of a non-decreasing sequence, with constant-time random access.

For n values up to u, the low log2(u / n) bits are stored verbatim. The high bits are stored in
unary: value i sets bit ``high part + i`` in a bit vector of under 3n bits. This is within two bits
per value of optimal. Finding the i-th set bit ("select") starts from a sampled position.
"""

from typing import NamedTuple

import numpy as np

SAMPLE_INTERVAL = 256


class EliasFano(NamedTuple):
    """An encoded sequence. Bits are packed LSB first; samples are little-endian uint32."""

    length: int
    low_width: int
    low_bits: bytes
    high_bits: bytes
    select_samples: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, np.int64)
        if not len(values) or (np.diff(values, prepend=0) < 0).any():
            raise ValueError("expected a non-decreasing sequence of values from 0")
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        set_bits = (values >> width) + np.arange(len(values))
        high = np.zeros(set_bits[-1] + 1, bool)
        high[set_bits] = True
        low = (values[:, None] >> np.arange(width)) & 1
        samples = set_bits[::SAMPLE_INTERVAL].astype("<u4").tobytes()
        return cls(len(values), width, _pack_bits(low), _pack_bits(high), samples)

    def select(self, start: int, count: int = 1) -> np.ndarray:
        """Decode ``count`` values from index ``start``, reading only the nearby bits."""
        if start < 0 or count < 1 or start + count > self.length:
            raise IndexError(
                f"{count} values from {start} are not within {self.length}"
            )
        samples = np.frombuffer(self.select_samples, "<u4")
        sample_idx, offset = divmod(start, SAMPLE_INTERVAL)
        end_sample_idx = (start + count - 1) // SAMPLE_INTERVAL + 1
        start_bit = int(samples[sample_idx])
        end_bit = (
            int(samples[end_sample_idx])
            if end_sample_idx < len(samples)
            else 8 * len(self.high_bits)
        )
        set_bits = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.high_bits, start_bit, end_bit))[
                offset : offset + count
            ]
        )
        width = self.low_width
        low = _unpack_bits(
            self.low_bits, start * width, (start + count) * width
        ).reshape(count, width)
        return (set_bits - np.arange(start, start + count)) << width | low @ (
            1 << np.arange(width)
        )


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits.astype(bool).ravel(), bitorder="little").tobytes()


def _unpack_bits(data: bytes, start_bit: int, end_bit: int) -> np.ndarray:
    packed = np.frombuffer(data, np.uint8)[start_bit // 8 : (end_bit + 7) // 8]
    return np.unpackbits(packed, bitorder="little")[start_bit % 8 :][
        : end_bit - start_bit
    ]
