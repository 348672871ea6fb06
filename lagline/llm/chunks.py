"""Pre-tokenization: split texts at boundaries that no token can span, and cache the result for each distinct chunk.

A chunk is typically one word with its leading whitespace. Because words repeat, only a small fraction
of the corpus has to be tokenized, and long texts are never passed to the tokenizer whole.
"""

from collections.abc import Callable
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lagline.llm.batches import (
    sizes_to_offsets,
    slice_by_bytes,
    concat_ranges,
    strings_from_buffer,
    utf8_buffer,
)

_SPACE = ord(" ")
_MAX_BYTES_PER_CALL = 128 << 10
_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_BYTES = 64


def cut(texts: pa.Array, delimiters: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the characters in `delimiters`, returning the chunks and each text's chunk offsets.

    Whitespace splits only after a visible character, excluding the UTF-8 ranges that contain Unicode spaces
    (lead byte C2 or E1 to E3). Punctuation splits only after a-z.
    """
    data, offsets = utf8_buffer(texts)
    is_start = np.zeros(len(data) + 1, bool)
    for delimiter in delimiters:
        positions = np.flatnonzero(data == delimiter)
        prev1, prev2, prev3 = (
            data.take(positions - lag, mode="clip") for lag in (1, 2, 3)
        )
        if delimiter <= _SPACE:
            is_start[positions] = (
                (prev1 > _SPACE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
            )
        else:
            is_start[positions] = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return strings_from_buffer(data, starts), np.searchsorted(starts, offsets)


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text, matching SentencePiece's dummy prefix."""
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )


class RaggedArray(NamedTuple):
    """Variable-length records, one per chunk. Record `c` is `values[starts[c] : starts[c] + sizes[c]]`."""

    values: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def field(self, number: int) -> np.ndarray:
        return self.values[self.starts + number]

    def joined(self, skip: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate all records, omitting the first `skip` values of each, and return the values and offsets."""
        return self.values.take(
            concat_ranges(self.starts + skip, self.sizes - skip)
        ), sizes_to_offsets(self.sizes - skip)


class ChunkCache:
    """Bounded cache for the results of `compute_fn`, which maps an array of chunks to flat values and offsets.

    When full, the cache evicts its newer half: frequent chunks tend to be seen early, and the freed space
    adapts to recent input.
    """

    def __init__(
        self,
        compute_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        dtype: type,
    ):
        self._compute = compute_fn
        self._dtype = np.dtype(dtype)
        self._known: dict[bytes, bytes] = {}

    def look_up(self, chunks: pa.Array) -> RaggedArray:
        encoded = chunks.view(pa.large_binary()).dictionary_encode()
        distinct_chunks = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        records = list(map(self._known.get, distinct_chunks))
        miss_indices = [index for index, record in enumerate(records) if record is None]
        uncached_chunks = encoded.dictionary.take(
            pa.array(miss_indices, pa.int32())
        ).view(pa.large_string())
        for batch_slice in slice_by_bytes(uncached_chunks, _MAX_BYTES_PER_CALL):
            values, offsets = self._compute(uncached_chunks[batch_slice])
            packed = values.astype(self._dtype).tobytes()
            byte_offsets = (offsets * self._dtype.itemsize).tolist()
            for index, (start, stop) in zip(
                miss_indices[batch_slice], pairwise(byte_offsets)
            ):
                records[index] = packed[start:stop]
                if len(distinct_chunks[index]) <= _MAX_CACHED_CHUNK_BYTES:
                    self._known[distinct_chunks[index]] = records[index]
        if len(self._known) > _CACHED_CHUNKS:
            self._known = dict(islice(self._known.items(), _CACHED_CHUNKS // 2))
        sizes = (
            np.fromiter(map(len, records), np.int64, len(records))
            // self._dtype.itemsize
        )
        indices = encoded.indices.to_numpy()
        return RaggedArray(
            np.frombuffer(b"".join(records), self._dtype),
            sizes_to_offsets(sizes).take(indices),
            sizes.take(indices),
        )
