"""Directly addressable codes for unsigned integers (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks of a few bits, least significant first. Level k stores the k-th
chunk of every value that has one, plus a continuation bitmap marking the values with more chunks.
A value's index in the next level is its rank (the number of set bits before its own), which a rank
directory provides in constant time.
"""

from typing import NamedTuple

import numpy as np

_MAX_WIDTH = 8
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_BITS_PER_FLAG = 1 + 1 / _BLOCK_WORDS


class Level(NamedTuple):
    """Bit-packed `chunks` of `width` bits, their continuation `bitmap`, and its rank `directory`.

    Bit order is little-endian. The directory stores the number of set bits before each 512-bit
    block. The bitmap and directory of the last level are empty.
    """

    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the chunks at `indices`. Each chunk spans at most two adjacent bytes."""
        bit_offsets = indices * self.width
        byte_pairs = np.ndarray(len(self.chunks) - 1, "<u2", self.chunks, strides=(1,))
        shifted = byte_pairs[bit_offsets >> 3] >> (bit_offsets & 7).astype(np.uint16)
        return (shifted & ((1 << self.width) - 1)).astype(np.uint32)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        """Return whether each value at `indices` continues in the next level."""
        return (
            self.bitmap.view(np.uint8)[indices >> 3] >> (indices & 7).astype(np.uint8)
        ) & 1 > 0

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each of `indices`."""
        block, bit = np.divmod(indices, _BLOCK_BITS)
        n_bits = np.clip(bit[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64).astype(
            np.uint64
        )
        words = self.bitmap.reshape(-1, _BLOCK_WORDS)[block] & ((1 << n_bits) - 1)
        return self.directory[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit `values` as levels, using the chunk widths that minimize size."""
    *inner_widths, last_width = optimal_chunk_widths(values)
    levels = []
    for width in inner_widths:
        high_bits = values >> width
        flags = np.packbits(high_bits > 0, bitorder="little")
        bitmap = np.pad(flags, (0, -len(flags) % (_BLOCK_BITS // 8))).view("<u8")
        popcounts = (
            np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1, dtype="<i8")
        )
        levels.append(
            Level(
                width, _pack_bits(values, width), bitmap, popcounts.cumsum() - popcounts
            )
        )
        values = high_bits.compress(high_bits > 0)
    return [
        *levels,
        Level(
            last_width,
            _pack_bits(values, last_width),
            np.empty(0, "<u8"),
            np.empty(0, "<i8"),
        ),
    ]


def decode_at(levels: list[Level], indices: np.ndarray) -> np.ndarray:
    """Decode only the values at `indices`, using random access."""
    level, *next_levels = levels
    values = level.chunks_at(indices)
    if next_levels:
        continued = np.flatnonzero(level.goes_on(indices))
        values[continued] |= (
            decode_at(next_levels, level.rank(indices[continued])) << level.width
        )
    return values


def decode_range(levels: list[Level], start: int, count: int) -> np.ndarray:
    """Decode `count` values from `start`. Their chunks are contiguous: one rank query per level."""
    level, *next_levels = levels
    group_slice = slice(start // 8, (start + count + 7) // 8)
    value_slice = slice(start % 8, start % 8 + count)
    packed = level.chunks[:-1].reshape(-1, level.width)[group_slice]
    values = _unpack_bits(packed)[value_slice]
    if next_levels and count:
        flags = np.unpackbits(
            level.bitmap.view(np.uint8)[group_slice], bitorder="little"
        )
        continued = np.flatnonzero(flags[value_slice].view(bool))
        next_start = level.rank(np.array([start]))[0]
        values[continued] |= (
            decode_range(next_levels, next_start, len(continued)) << level.width
        )
    return values


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Choose each level's chunk width by dynamic programming, from the highest bit down."""
    n_bits = int(values.max(initial=1)).bit_length()
    n_values_at_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]
    best = {n_bits: (0, [])}
    for bit in reversed(range(n_bits)):
        candidates = []
        for end in range(bit + 1, min(bit + _MAX_WIDTH, n_bits) + 1):
            size, widths = best[end]
            bits_per_value = end - bit + (_BITS_PER_FLAG if widths else 0)
            candidates.append(
                (size + n_values_at_bit[bit] * bits_per_value, [end - bit, *widths])
            )
        best[bit] = min(candidates)
    return best[0][1]


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low `width` bits of each value contiguously, followed by one padding byte."""
    chunks = values.astype(np.uint8) & ((1 << width) - 1)
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    words = np.zeros(len(groups), "<u8")
    for slot in range(8):
        words |= groups[:, slot].astype("<u8") << (slot * width)
    return np.pad(words.view(np.uint8).reshape(-1, 8)[:, :width].ravel(), (0, 1))


def _unpack_bits(groups: np.ndarray) -> np.ndarray:
    """Invert `_pack_bits`, given rows of bytes that hold eight chunks each."""
    width = groups.shape[1]
    words = np.pad(groups, ((0, 0), (0, 8 - width))).view("<u8")
    shifts = width * np.arange(8, dtype=np.uint64)
    return (words >> shifts).astype(np.uint32).ravel() & ((1 << width) - 1)
