"""Load public tokenizer files and run their native libraries on chunked batches of text."""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from lagline.llm.batches import sizes_to_offsets, broadcast_cached_resource
from lagline.llm.chunks import ChunkCache, cut, with_leading_space

# Capped because tokenizer files are broadcast; public ones are only a few megabytes.
MAX_FILE_BYTES = 256 << 20

_CHUNKS_PER_SEQUENCE = 128

# Cases where splitting could change the tokens: contractions, repeated whitespace, punctuation
# before newlines, digits and accents.
_VALIDATION_TEXTS = (
    "It's one of the  best.\n\nThey'll say:\n - 1234 56, éé ;\r\n\tNew York \n",
    *(" a b  ", "a \n b", "e.g., so... it,'s"),
)


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from an absolute path or from `folder`, which defaults to `$TOKENIZER_DIR`."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / name
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return path.read_bytes()


class ChunkedTokenizer:
    """Produces the library's token ids for full texts, without adding special tokens, truncating or padding.

    Texts are split before whitespace, periods and commas, which is exact for tokenizers that
    pre-tokenize at those boundaries. If splitting changes the ids of the validation texts or of the
    tokenizer's own added tokens, it falls back to fewer delimiters, or to no splitting.
    """

    def __init__(self, content: bytes, is_sentencepiece: bool):
        validation_texts = list(_VALIDATION_TEXTS)
        if is_sentencepiece:
            self._pieces = sentencepiece.SentencePieceProcessor(
                model_proto=content, num_threads=1
            )
            expected_ids = self._pieces.encode(validation_texts)
        else:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._pieces = None
            self._library = tokenizers.Tokenizer.from_buffer(content)
            self._library.no_truncation()
            self._library.no_padding()
            validation_texts += [
                f"a {token.content} b"
                for token in self._library.get_added_tokens_decoder().values()
            ]
            expected_ids = [
                self._library.encode(text, add_special_tokens=False).ids
                for text in validation_texts
            ]
        for delimiters in (
            (b" ", b"") if is_sentencepiece else (b" \n.,", b" \n", b" ", b"")
        ):
            self.cuts_before = delimiters
            self._cache = ChunkCache(
                self._encode_pieces if is_sentencepiece else self._encode_chunks,
                np.uint32,
            )
            if self.encode(pa.array(validation_texts))[0].tolist() == list(
                chain.from_iterable(expected_ids)
            ):
                break

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        chunks, chunk_offsets = self._cut(texts)
        ids, offsets = self._cache.look_up(chunks).joined()
        return ids, offsets[chunk_offsets]

    def count(self, texts: pa.Array) -> np.ndarray:
        chunks, chunk_offsets = self._cut(texts)
        return np.diff(
            sizes_to_offsets(self._cache.look_up(chunks).sizes)[chunk_offsets]
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return cut(
            with_leading_space(texts) if self._pieces and self.cuts_before else texts,
            self.cuts_before,
        )

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = chunks.to_numpy(zero_copy_only=False).tolist()
        sequences = [
            words[i : i + _CHUNKS_PER_SEQUENCE]
            for i in range(0, len(words), _CHUNKS_PER_SEQUENCE)
        ]
        encodings = self._library.encode_batch(
            sequences, is_pretokenized=True, add_special_tokens=False
        )
        sizes = [
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(sequence))
            for encoding, sequence in zip(encodings, sequences)
        ]
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, sizes_to_offsets(np.concatenate(sizes))

    def _encode_pieces(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # SentencePiece restores the stripped leading space, unless the rest of the chunk is empty.
        words = [chunk[len(self.cuts_before) :] for chunk in chunks.to_pylist()]
        space_ids = [self._pieces.piece_to_id("▁")]
        ids = [
            piece_ids if word else space_ids
            for word, piece_ids in zip(words, self._pieces.encode(words))
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
            list(map(len, ids))
        )


def broadcast_tokenizer(
    spark: SparkSession, name: str, folder: str | None = None
) -> Callable[[], ChunkedTokenizer]:
    """Broadcast a `.json` (tokenizers) or `.model` (SentencePiece) file and return a tokenizer getter for tasks."""
    if (suffix := Path(name).suffix) not in (".json", ".model"):
        raise ValueError(f"{name} is neither a .json nor a .model file")
    content = read_tokenizer_file(name, folder)
    return broadcast_cached_resource(
        spark, content, lambda data: ChunkedTokenizer(data, suffix == ".model")
    )
