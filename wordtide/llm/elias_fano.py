"""Compressed integer sequences that can be queried in place, for example from a memory-mapped file.

Each is stored as plain ``int64`` arrays, and every operation is vectorized over an array of arguments.
"""

from typing import NamedTuple

import numpy as np

_SELECT_IN_BYTE_TABLE = np.array(
    [
        [*(bit for bit in range(8) if byte >> bit & 1), *[0] * 8][:8]
        for byte in range(256)
    ],
    np.uint8,
)


def pack_bits(values: np.ndarray, width: int | None = None) -> np.ndarray:
    """Bit-pack the low ``width`` bits of each value. By default, use the fewest bits that fit their range, up to 56."""
    base = int(values.min()) if width is None and len(values) else 0
    deltas = (values - base).astype("<i8")
    width = int(deltas.max(initial=0)).bit_length() if width is None else width
    bits = np.unpackbits(
        deltas.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    data = np.packbits(bits, bitorder="little")
    return np.append([width, base], np.pad(data, (0, 16 - len(data) % 8)).view("<i8"))


def read_bits(packed: np.ndarray, indices: np.ndarray) -> np.ndarray:
    width, base = packed[:2].tolist()
    unaligned_words = np.ndarray(
        packed.nbytes - 23, "<i8", packed, offset=16, strides=(1,)
    )
    bit_offsets = indices * width
    return (
        unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1
    ) + base


class EliasFano(NamedTuple):
    """Elias-Fano encoding of n non-decreasing integers up to u, using about ``3 + log2(u / n)`` bits each.

    The low bits are bit-packed in ``lower``. The high bits are unary-coded: the i-th value sets bit
    ``high + i + 1`` of ``upper``. ``ones`` is the rank index: the number of set bits before each word of ``upper``.
    """

    lower: np.ndarray
    upper: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        width = max(int(values[-1] // len(values)).bit_length() - 1, 0)
        positions = (values >> width) + np.arange(1, len(values) + 1)
        bits = np.zeros((positions[-1] // 64 + 2) * 64, bool)
        bits[positions] = True
        upper = np.packbits(bits, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(upper).astype(np.int64)
        return cls(
            pack_bits(values, width),
            upper.view("<i8"),
            pack_bits(np.cumsum(popcounts) - popcounts, 32),
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        high = _select(self.upper, self._ones_before(), indices, flip=0) - indices - 1
        return high << int(self.lower[0]) | read_bits(self.lower, indices)

    def values(self) -> np.ndarray:
        """Decode the entire sequence in a single pass."""
        positions = np.flatnonzero(
            np.unpackbits(self.upper.view(np.uint8), bitorder="little").view(bool)
        )
        indices = np.arange(len(positions))
        return positions - indices - 1 << int(self.lower[0]) | read_bits(
            self.lower, indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        width = int(self.lower[0])
        zeros_before = 64 * np.arange(len(self.upper)) - self._ones_before()
        high = np.minimum(targets >> width, zeros_before[-1])
        low = targets & (1 << width) - 1
        left, bucket_end = (
            _select(self.upper, zeros_before, bucket, flip=-1) - bucket
            for bucket in (high, high + 1)
        )

        right = bucket_end.copy()
        active = np.arange(len(targets))
        while len(active := active[left[active] < right[active]]):
            mid = (left[active] + right[active]) >> 1
            is_below = read_bits(self.lower, mid) < low[active]
            left[active[is_below]], right[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
        return left, (left < bucket_end) & (read_bits(self.lower, left) == low)

    def _ones_before(self) -> np.ndarray:
        return self.ones[2:].view("<u4")[: len(self.upper)].astype(np.int64)


def _select(
    words: np.ndarray, rank_index: np.ndarray, ranks: np.ndarray, flip: int
) -> np.ndarray:
    """Return the positions of the set bits with the given ranks, or of the unset bits if ``flip`` is -1."""
    word_index = np.searchsorted(rank_index, ranks, side="right") - 1
    word = (words[word_index] ^ flip).view(np.uint64)
    rank = (ranks - rank_index[word_index]).astype(np.uint8)
    bit_offset = np.zeros(len(ranks), np.uint8)
    for half_width in (32, 16, 8):
        lower_popcount = np.bitwise_count(word >> bit_offset & (1 << half_width) - 1)
        in_upper_half = rank >= lower_popcount
        rank -= lower_popcount * in_upper_half
        bit_offset += in_upper_half * np.uint8(half_width)
    return (
        64 * word_index
        + bit_offset
        + _SELECT_IN_BYTE_TABLE[(word >> bit_offset).astype(np.uint8), rank]
    )
