"""Shingle sets and segment signatures for partition-based similarity joins (Deng et al., 2015).

Sets are grouped into bands by size, and each band hash-partitions the shingle universe into
segments. By the pigeonhole principle, two sets that differ in at most d shingles cannot differ in
d + 1 segments, or by two shingles each in half that many. A set's subset within a segment is
identified by a 64-bit signature; a signature collision only adds a candidate pair.
"""

import math
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gammatlas.llm.batches import (
    Columns,
    to_byte_buffer,
    is_ascii_whitespace,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

PARITY_WORDS = 16

_BAND_GROWTH = Fraction(3, 2)
_MAX_SET_SIZE = 2**31
_SHORT_WORD_BYTES = 16

# Extra segments beyond the pigeonhole bound let a set skip its empty and high-frequency segments.
_SEGMENT_HEADROOM = 1.2

# Constants from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class BandMembers(NamedTuple):
    """Assignments of shingle sets to size bands.

    The set at `row` has one primary `band` and may be replicated to the band below, where it is
    flagged `is_visitor`. It differs from any match in that band by fewer than `needed` shingles.
    """

    row: np.ndarray
    band: np.ndarray
    is_visitor: np.ndarray
    needed: np.ndarray


class Segmentation:
    """Band and segment layout for sets of `n_words`-word shingles at a Jaccard `threshold`."""

    def __init__(self, n_words: int, threshold: float):
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and a threshold above 0 and up to 1"
            )
        ratio = Fraction(threshold).limit_denominator(10_000)
        self.n_words = n_words
        self._part = ratio.numerator
        self._whole = ratio.denominator
        band_starts = [1]
        while band_starts[-1] <= _MAX_SET_SIZE:
            band_starts.append(
                math.ceil(band_starts[-1] * max(_BAND_GROWTH, 1 / ratio))
            )
        self._starts = np.array(band_starts[:-1])
        self._tops = np.array(band_starts[1:]) - 1
        required_segments = (
            self.max_distance(self._tops, self._tops * self._whole // self._part) + 1
        )
        self._n_segments = np.ceil(_SEGMENT_HEADROOM * required_segments).astype(
            np.int64
        )

    def is_close(self, distance, size, other_size):
        """Return whether sets of these sizes differing by `distance` shingles meet the threshold."""
        numerator, denominator = self._part, self._whole
        return distance * (denominator + numerator) <= (size + other_size) * (
            denominator - numerator
        )

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest distance that `is_close` accepts."""
        return (
            (size + other_size)
            * (self._whole - self._part)
            // (self._whole + self._part)
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of `text` as tuples of words, without hashing."""
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.n_words, len(words)))))
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with row offsets."""
        (word_hashes, word_offsets), padding = _hash_words(texts), self.n_words - 1
        padded = np.insert(word_hashes, np.repeat(word_offsets[1:], padding), 0)
        rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.n_words):
            rolling_hashes *= _GOLDEN
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        word_counts = np.diff(word_offsets)
        shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        hashes = _mix_hash(
            rolling_hashes[
                concat_ranges(
                    word_offsets[:-1] + padding * np.arange(len(texts)), shingle_counts
                )
            ]
        )

        offsets = counts_to_offsets(shingle_counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        duplicate_indices = np.setdiff1d(
            np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets
        )
        return np.delete(hashes, duplicate_indices), offsets - np.searchsorted(
            duplicate_indices, offsets
        )

    def members(self, sizes: np.ndarray) -> BandMembers:
        """Assign sets to bands by size. Every similar pair shares the band of its smaller set."""
        primary_band = np.searchsorted(self._starts, sizes, "right") - 1
        in_lower_band = (primary_band > 0) & (
            sizes * self._part <= self._tops[primary_band - 1] * self._whole
        )
        row, is_visitor = np.nonzero(np.column_stack([sizes > 0, in_lower_band]))
        band = primary_band[row] - is_visitor
        size = sizes[row]
        max_match_size = np.where(
            is_visitor, self._tops[band], size * self._whole // self._part
        )
        return BandMembers(
            row, band, is_visitor, self.max_distance(size, max_match_size) + 1
        )

    def entries(self, texts: pa.Array, include_neighbourhoods: bool) -> Columns:
        """Return one entry per non-empty `segment` of each band member, with its `signature`.

        With `include_neighbourhoods`, also emit entries for empty segments and for the 1-deletion
        neighbourhood (each subset with one shingle removed), the latter flagged `is_deletion`.
        """
        hashes, offsets = self.hashed_sets(texts)
        members = self.members(np.diff(offsets))
        sizes = np.diff(offsets)[members.row]
        n_segments = self._n_segments[members.band]
        hashes = hashes[concat_ranges(offsets[members.row], sizes)]
        slot_offsets = counts_to_offsets(n_segments)
        hash_segments = (
            (hashes >> 33).view(np.int64) * np.repeat(n_segments, sizes)
        ) >> 31
        hash_slots = np.repeat(slot_offsets[:-1], sizes) + hash_segments

        member_indices = offsets_to_row_indices(slot_offsets)
        segment = np.arange(slot_offsets[-1]) - slot_offsets[member_indices]
        signatures = _mix_hash(
            ((members.band[member_indices] << 40) + segment + 1).view(np.uint64)
        )
        np.add.at(signatures, hash_slots, hashes)
        if include_neighbourhoods:
            entry_slots = np.concatenate([np.arange(slot_offsets[-1]), hash_slots])
            signatures = np.concatenate([signatures, signatures[hash_slots] - hashes])
        else:
            entry_slots = hash_slots[np.diff(hash_slots, prepend=-1) > 0]
            signatures = signatures[entry_slots]
        member_indices = member_indices[entry_slots]
        return {
            "row": members.row[member_indices],
            "is_visitor": members.is_visitor[member_indices],
            "needed": members.needed[member_indices],
            "n_segments": n_segments[member_indices],
            "segment": segment[entry_slots],
            "signature": signatures.view(np.int64),
            "is_deletion": np.arange(len(entry_slots)) >= slot_offsets[-1],
        }

    def parities(self, texts: pa.Array) -> np.ndarray:
        """Return one parity bitmap per text.

        The Hamming distance between two bitmaps is a lower bound on the number of shingles in
        which their sets differ.
        """
        hashes, offsets = self.hashed_sets(texts)
        n_bits = 64 * PARITY_WORDS
        bit_indices = offsets_to_row_indices(offsets) * n_bits + (hashes % n_bits).view(
            np.int64
        )
        parity_bits = np.bincount(bit_indices, minlength=len(texts) * n_bits) % 2
        return np.packbits(parity_bits).view(np.int64).reshape(-1, PARITY_WORDS)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ASCII-lowercased word, and the word offsets of each text.

    Nearly all words fit in two 64-bit integers, which are read directly from the byte buffer.
    """
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    data = np.insert(data, np.repeat(offsets, _SHORT_WORD_BYTES), ord(" "))
    starts, ends = (
        (np.flatnonzero(np.diff(is_ascii_whitespace(data))) + 1).reshape(-1, 2).T
    )
    lengths = (ends - starts).view(np.uint64)
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = _mix_hash(
        (uint64_windows[starts] << 64 - 8 * np.minimum(lengths, 8)) + lengths * _GOLDEN
    )
    long_indices = np.flatnonzero(lengths > 8)
    hashes[long_indices] = _mix_hash(
        hashes[long_indices] ^ uint64_windows[ends[long_indices] - 8]
    )
    for i in long_indices[lengths[long_indices] > _SHORT_WORD_BYTES].tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes, np.searchsorted(
        starts, offsets + _SHORT_WORD_BYTES * np.arange(len(offsets))
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)
