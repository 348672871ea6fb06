"""Word tokenization and n-gram hashing for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import xxhash

from lagline.llm.batches import sizes_to_offsets, strings_from_buffer, utf8_buffer

_SPACE = ord(" ")
_WORD_BYTES = frozenset((string.ascii_letters + string.digits).encode()) | frozenset(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else _SPACE for byte in range(0x100)
).lower()

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each full sliding window of `width` values."""
    hashes = (
        np.full(max(len(values) - width + 1, 0), width, np.uint64) * _HASH_MULTIPLIER
    )
    for offset in range(width):
        hashes ^= values[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


class WordBatch:
    """A batch of texts, ASCII-lowercased and split into words on non-alphanumeric ASCII characters.

    Words are indexed across the whole batch. `spaced` holds all words, each followed by one space;
    word `w` starts at `offsets[w]` in it, and text `t` spans the word range `[first[t], first[t + 1])`.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = utf8_buffer(texts)
        self._raw = b"".join(
            part
            for span in zip(text_offsets, text_offsets[1:])
            for part in (data[slice(*span)], b"\n")
        )
        normalized = np.frombuffer(self._raw.translate(_NORMALIZATION_TABLE), np.uint8)
        keep_mask = normalized != _SPACE
        word_boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        self._starts = word_boundaries[0::2]
        self._ends = word_boundaries[1::2]
        keep_mask[self._ends] = True
        self.spaced = normalized[keep_mask]
        self.offsets = sizes_to_offsets(self._ends - self._starts + 1)
        self.first = np.searchsorted(
            self._starts, text_offsets + np.arange(len(text_offsets))
        )
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word. Each distinct word is hashed only once."""
        words = (
            strings_from_buffer(self.spaced, self.offsets)
            .view(pa.large_binary())
            .dictionary_encode()
        )
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[words.indices.to_numpy()]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def passage(self, start: int, stop: int) -> str:
        """Return the words in `[start, stop)`, joined by spaces."""
        return (
            self.spaced[self.offsets[start] : self.offsets[stop] - 1].tobytes().decode()
        )

    def rest_of_line(self, word_idx: int, next_word_idx: int | None = None) -> str:
        """Return the raw text after a word, up to the end of the line or `next_word_idx`, whichever comes first."""
        start = self._ends[word_idx]
        stop = len(self._raw) if next_word_idx is None else self._starts[next_word_idx]
        line_end = self._raw.find(b"\n", start, stop)
        return self._raw[start : stop if line_end < 0 else line_end].decode()
