"""A wavelet matrix ("The wavelet matrix", SPIRE 2012) over the token ids of one shard.

There is one bit plane per bit of an id, most significant first. Between planes the ids are stably
partitioned, 0 bits before 1 bits. The planes take no more space than the ids, and rank and select
on them retrieve any id, count or occurrence in one step per plane.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from lagline.llm.batches import sizes_to_offsets

# Planes are encoded and decoded in blocks that fit in the CPU cache.
_BLOCK_SIZE = 1 << 16


class _RankBitVector:
    """A bit vector with a lazily built rank index: the number of set bits before each 64-bit word."""

    def __init__(self, words: np.ndarray, length: int):
        self.words = words
        self.n_zeros = length - int(np.bitwise_count(words).sum())

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))[:-1]

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ).astype(np.int64) & 1

    def down(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions in this plane to the next plane using rank on the given bits."""
        lower_bits = self.words[positions >> 6] & (
            (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        )
        n_ones = self._ones_before[positions >> 6] + np.bitwise_count(lower_bits)
        return np.where(bits, self.n_zeros + n_ones, positions - n_ones)

    def up(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Map positions in the next plane back to this plane using select. Their ids must all have `bit` here."""
        target_ranks = positions - bit * self.n_zeros
        word_ranks = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self.words)) - self._ones_before
        )
        word_idx = np.searchsorted(word_ranks, target_ranks, "right") - 1
        remaining = target_ranks - word_ranks[word_idx]
        word = self.words[word_idx] if bit else ~self.words[word_idx]
        result = 64 * word_idx
        for width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(word & np.uint64((1 << width) - 1))
            in_upper_half = remaining >= lower_count
            remaining = remaining - in_upper_half * lower_count
            result = result + in_upper_half * width
            word = np.where(in_upper_half, word >> np.uint64(width), word)
        return result


def _block_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, min(start + _BLOCK_SIZE, length))
        for start in range(0, length, _BLOCK_SIZE)
    )


def encode_bit_planes(ids: np.ndarray) -> bytes:
    """Encode unsigned ids as bit planes of `len(ids) // 64 + 1` little-endian 64-bit words each."""
    max_id = int(ids.max(initial=1))
    ids = ids.astype(np.min_scalar_type(max_id))
    planes = np.zeros((max_id.bit_length(), 8 * (len(ids) // 64 + 1)), np.uint8)
    for plane, shift in zip(planes, reversed(range(len(planes)))):
        zeros, ones = [ids[:0]], []
        for block in _block_slices(len(ids)):
            is_one = (ids[block] & (1 << shift)) != 0
            plane[block.start // 8 : (block.stop + 7) // 8] = np.packbits(
                is_one, bitorder="little"
            )
            zeros.append(ids[block].compress(~is_one))
            ones.append(ids[block].compress(is_one))
        ids = np.concatenate(zeros + ones)
    return planes.tobytes()


class WaveletMatrix:
    """Supports access, rank and select queries over `length` ids encoded by `encode_bit_planes`."""

    def __init__(self, planes: bytes, length: int):
        self.length = length
        self._planes = [
            _RankBitVector(words, length)
            for words in np.frombuffer(planes, "<u8").reshape(-1, length // 64 + 1)
        ]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.bits(positions)
            ids = 2 * ids + bits
            positions = plane.down(positions, bits)
        return ids

    def _last_range(
        self, ids: np.ndarray, stop: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        low = np.zeros(len(ids), np.int64)
        high = np.where(ids >> len(self._planes) == 0, stop, 0)
        for plane, shift in zip(self._planes, reversed(range(len(self._planes)))):
            low = plane.down(low, ids >> shift & 1)
            high = plane.down(high, ids >> shift & 1)
        return low, high

    def rank(self, ids: np.ndarray, stop: np.ndarray | int) -> np.ndarray:
        """Count the occurrences of each id before position `stop`."""
        low, high = self._last_range(ids, stop)
        return high - low

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of an id in ascending order."""
        low, high = self._last_range(np.array([token_id]), self.length)
        positions = np.arange(low[0], high[0])
        for shift, plane in enumerate(reversed(self._planes)):
            positions = plane.up(positions, token_id >> shift & 1)
        return positions

    def decode(self) -> np.ndarray:
        """Reconstruct all ids by inverting each plane's permutation."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self._planes)) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            is_one = np.unpackbits(
                plane.words.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            zeros = ids[: plane.n_zeros]
            ones = ids[plane.n_zeros :] | (1 << shift)
            ids = np.empty_like(ids)
            for block in _block_slices(self.length):
                zero_indices = np.flatnonzero(~is_one[block])
                one_indices = np.flatnonzero(is_one[block])
                ids[block][zero_indices], zeros = (
                    zeros[: len(zero_indices)],
                    zeros[len(zero_indices) :],
                )
                ids[block][one_indices], ones = (
                    ones[: len(one_indices)],
                    ones[len(one_indices) :],
                )
        return ids
