"""SentencePiece n-best encoding and decoding."""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagline.llm.batches import (
    sizes_to_offsets,
    lists_from_offsets,
    map_texts,
    broadcast_cached_resource,
)
from lagline.llm.chunks import ChunkCache, with_leading_space
from lagline.llm.documents import doc_id
from lagline.llm.lattice import Lattice, PieceTrie
from lagline.llm.tokenizer import read_tokenizer_file

_EDITS_TYPE = "array<struct<start int, end int, ids array<int>>>"
_OUTPUT_SCHEMA = f"ids array<int>, score double, alternatives array<struct<score double, edits {_EDITS_TYPE}>>, round_trip boolean"


def _decode(pieces: PieceTrie, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    decoded = pieces.spell(ids, offsets)
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, ""),
        decoded,
    )


class Segmenter:
    """Finds the n-best paths through the segmentation lattice of each full text.

    Every path goes through the boundaries that no piece spans, such as word ends, so the forward
    pass runs once per distinct chunk between them. The n-best paths can diverge from the best path
    only in the n - 1 chunks with the smallest score margins, so A* searches only those chunks.
    """

    def __init__(self, content: bytes, n_best: int):
        self.pieces = PieceTrie(content)
        self._n_others = n_best - 1
        self._cache = ChunkCache(
            lambda chunks: Lattice(self.pieces, chunks).best_paths(), np.float64
        )

    def __call__(self, texts: pa.Array) -> tuple:
        chunks, chunk_offsets = self.pieces.cut(with_leading_space(texts))
        records = self._cache.look_up(chunks)
        ids, offsets = records.joined(skip=2)
        ids = ids.astype(np.int32)
        scores = np.diff(np.append(0, records.field(0).cumsum())[chunk_offsets])

        margins = records.field(1)
        candidates = [
            start + self._closest(margins[start:stop])
            for start, stop in pairwise(chunk_offsets)
        ]
        lattice = Lattice(self.pieces, chunks.take(np.concatenate(candidates)))
        lattice_offsets = sizes_to_offsets(list(map(len, candidates)))
        alternatives = []
        for i, indices in enumerate(candidates):
            paths = lattice.paths_by_score(lattice_offsets[i], lattice_offsets[i + 1])
            base = offsets[chunk_offsets[i]]
            next_best = self._others(
                paths,
                scores[i],
                ids[base:],
                offsets[indices] - base,
                offsets[indices + 1] - base,
            )
            alternatives.append(
                list(islice(next_best, self._n_others if len(indices) else 0))
            )

        round_trip = pc.equal(
            _decode(self.pieces, ids, offsets[chunk_offsets]),
            texts.cast(pa.large_binary()),
        )
        return (
            lists_from_offsets(ids, offsets[chunk_offsets]),
            scores,
            alternatives,
            round_trip,
        )

    def _closest(self, margins: np.ndarray) -> np.ndarray:
        return np.sort(margins.argsort(kind="stable")[: self._n_others])

    @staticmethod
    def _others(
        paths: Iterator,
        score: float,
        ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[dict]:
        best_path = [
            (start, end, ids[start:end].tolist())
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        for score_gap, path in paths:
            if edits := [
                (start, end, alt_ids)
                for (start, end, best_ids), alt_ids in zip(best_path, path)
                if alt_ids != best_ids
            ]:
                yield {"score": score - score_gap, "edits": edits}


def encode_pieces(
    docs: DataFrame, model: str, folder: str | None = None, n_best: int = 4
) -> DataFrame:
    """Return each document's `doc_id`, best segmentation (`ids`, `score`), `alternatives` and `round_trip`.

    `alternatives` lists the next-best segmentations of the full text in rank order, up to `n_best`
    including the best. Each holds its score and its edits relative to `ids`; `segmentation_at_rank`
    applies them. `round_trip` is true if decoding `ids` reproduces the text. The best path matches
    SentencePiece's own encoding for unigram and BPE models, except that a literal U+2581 is encoded
    as bytes instead of becoming a space, and user-defined symbols get no priority.

    Score ties go to the path whose later pieces are shorter. A null or empty text has no ids, score 0
    and no alternatives. Produces one output row per input row, without a shuffle.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    content = read_tokenizer_file(model, folder)
    return map_texts(
        docs,
        broadcast_cached_resource(
            docs.sparkSession, content, lambda data: Segmenter(data, n_best)
        ),
        _OUTPUT_SCHEMA,
    )


def segmentation_at_rank(rank: int) -> Column:
    """Return the ids of the segmentation at 0-based `rank` in `encode_pieces` output, or null if there is none."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        return F.concat(
            F.slice(ids, 1, edit.start),
            edit.ids,
            F.slice(ids, edit.end + 1, F.size(ids)),
        )

    edits = F.get("alternatives", rank - 1).edits
    return (
        F.aggregate(F.reverse(edits), F.col("ids"), apply_edit)
        if rank
        else F.col("ids")
    )


def decode_pieces(
    encoded_df: DataFrame, model: str, folder: str | None = None
) -> DataFrame:
    """Decode the `ids` of each row and return `doc_id` and `text`.

    A null `ids` array decodes to an empty string. Control pieces, null elements and out-of-vocabulary
    ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_trie = broadcast_cached_resource(
        encoded_df.sparkSession, read_tokenizer_file(model, folder), PieceTrie
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            in_vocab = (ids >= 0) & (ids < len(get_trie()))
            offsets = sizes_to_offsets(in_vocab)[
                sizes_to_offsets(
                    pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
                )
            ]
            decoded = _decode(get_trie(), ids[in_vocab], offsets).cast(pa.binary())
            yield pa.record_batch([batch["doc_id"], decoded], ["doc_id", "text"])

    decoded_df = encoded_df.select(
        doc_id(), F.col("ids").cast("array<int>")
    ).mapInArrow(decode_batches, "doc_id bigint, text binary")
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )
