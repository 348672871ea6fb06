"""SentencePiece segmentation lattice over text chunks, with Viterbi and N-best decoding.

A forward Viterbi pass computes the best score up to each position. A backward A* search uses those
scores as an exact heuristic, so complete paths are popped from the priority queue in score order
(Nagata, "A stochastic Japanese morphological analyzer using a forward-DP backward-A* N-best search
algorithm", 1994).
"""

import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece

from lagline.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    strings_from_buffer,
    utf8_buffer,
)
from lagline.llm.merges import MergeOrder

_SPACE_MARKER = "▁"
_SEPARATOR = 0xFF
_NO_PIECE = -1

# Penalty that SentencePiece subtracts from the minimum score for an out-of-vocabulary character.
_FALLBACK_PENALTY = 10.0

# Penalty for a piece that violates the BPE merge order; far too large for higher-probability pieces to offset.
MERGE_ORDER_PENALTY = 4096.0

# Scores are quantized to multiples of this, so sums are exact and ties do not depend on summation order.
_SCORE_UNIT = 2.0**-16

# UTF-8 sequence length for each lead byte; 0 for continuation bytes.
_CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4, 0], [0x80, 0x40, 0x20, 0x10, 0x08, 0x08])


class PieceTrie:
    """A byte trie of the pieces and scores of a lossless model (byte fallback, no text normalization).

    Unigram scores are log-probabilities and are used directly. A BPE model has only merge ranks, which
    follow frequency, so its pieces are assigned Zipfian log-probabilities, minus a penalty wherever they
    violate the merge order. The only unpenalized path is the model's own encoding.
    """

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(0x100)]
        )
        test_text = "A  ﬁ\n "
        if model.unk_id() in self.byte_ids or model.normalize(
            test_text
        ) != f" {test_text}".replace(" ", _SPACE_MARKER):
            raise ValueError(
                "the model must have byte fallback, add a leading space and not normalize text"
            )
        ids = list(range(len(model)))
        is_normal = ~np.any(
            [
                model.is_byte(ids),
                model.is_control(ids),
                model.is_unknown(ids),
                model.is_unused(ids),
            ],
            0,
        )
        surfaces = [
            piece.replace(_SPACE_MARKER, " ").encode()
            for piece in model.id_to_piece(ids)
        ]
        self._build_trie(
            {surfaces[piece_id]: piece_id for piece_id in np.flatnonzero(is_normal)}
        )
        self._model_scores = model.get_score(ids)
        self._is_bpe = all(score.is_integer() for score in self._model_scores)
        self._set_scores(np.array(self._model_scores), is_normal)
        surfaces = [
            surface if normal else b"" for surface, normal in zip(surfaces, is_normal)
        ]
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def __len__(self) -> int:
        return len(self._surfaces)

    def _build_trie(self, vocab: dict[bytes, int]) -> None:
        prefixes = sorted(
            {
                surface[:length]
                for surface in vocab
                for length in range(len(surface) + 1)
            }
        )
        node_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        self.next_node = np.zeros(
            (len(node_ids), 0x100), np.min_scalar_type(len(node_ids))
        )
        for prefix in prefixes[1:]:
            self.next_node[node_ids[prefix[:-1]], prefix[-1]] = node_ids[prefix]
        self.piece_at = np.array(
            [vocab.get(prefix, _NO_PIECE) for prefix in prefixes], np.int32
        )
        # A byte pair is a safe split point if its second byte starts a character and no piece contains the pair.
        self._parts = np.tile(_CHARACTER_BYTES > 0, 0x100)
        self._parts[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = False

    def _set_scores(self, scores: np.ndarray, is_normal: np.ndarray) -> None:
        if self._is_bpe:
            weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(weights / weights[is_normal].sum())
        # Apply the byte-fallback penalty once per character, on its lead byte.
        scores[self.byte_ids] = np.where(
            _CHARACTER_BYTES > 0, scores[is_normal].min() - _FALLBACK_PENALTY, 0
        )
        self.scores = np.append((scores / _SCORE_UNIT).round() * _SCORE_UNIT, -np.inf)

    @cached_property
    def _merge_order(self) -> MergeOrder:
        normal_ids = self.piece_at[self.piece_at != _NO_PIECE]
        surfaces = self._surfaces.take(normal_ids).view(pa.large_string()).to_pylist()
        return MergeOrder(dict(zip(surfaces, normal_ids.tolist())), self._model_scores)

    def scores_after(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the score of each edge, given the last piece on the best path to its start."""
        scores = self.scores[pieces]
        if self._is_bpe:
            edges = np.nonzero(pieces != _NO_PIECE)
            scores[edges] -= MERGE_ORDER_PENALTY * ~self._merge_order.allows(
                prev_pieces[edges], pieces[edges]
            )
        return scores

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at byte boundaries that no piece spans. Return the chunks and each text's chunk offsets."""
        data, offsets = utf8_buffer(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._parts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return strings_from_buffer(data, starts), np.searchsorted(starts, offsets)

    def spell(self, ids: np.ndarray, id_offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes, keeping the leading space. Control pieces decode to no bytes."""
        data, byte_offsets = utf8_buffer(
            self._surfaces.take(ids).view(pa.large_string())
        )
        return strings_from_buffer(data, byte_offsets[id_offsets]).view(
            pa.large_binary()
        )


class Lattice:
    """A lattice over chunks concatenated with a separator. Chunk `c` spans positions `starts[c]` to `ends[c]`."""

    def __init__(self, trie: PieceTrie, chunks: pa.Array):
        data, offsets = utf8_buffer(chunks)
        self._scores_after = trie.scores_after
        self.starts, self.ends = (
            bounds + np.arange(len(chunks)) for bounds in (offsets[:-1], offsets[1:])
        )
        self._ending = self._find_pieces(trie, np.insert(data, offsets[1:], _SEPARATOR))
        self._run_viterbi()

    @staticmethod
    def _find_pieces(trie: PieceTrie, data: np.ndarray) -> np.ndarray:
        """Return a matrix whose row `n - 1` holds the `n`-byte piece ending at each position. Vectorized over starts."""
        character_bytes = _CHARACTER_BYTES[data]
        needs_fallback = character_bytes > 0
        start = np.flatnonzero(needs_fallback)
        node = 0
        rows = []
        while len(start) or not rows:
            node = trie.next_node[node, data[start + len(rows)]]
            start, node = start[node > 0], node[node > 0]
            piece = trie.piece_at[node]
            rows.append(np.full(len(data), _NO_PIECE, np.int32))
            rows[-1][start + len(rows)] = piece
            needs_fallback[
                start[(piece != _NO_PIECE) & (character_bytes[start] == len(rows))]
            ] = False
        fallback_positions = concat_ranges(
            np.flatnonzero(needs_fallback), character_bytes[needs_fallback]
        )
        rows[0][fallback_positions + 1] = trie.byte_ids[data[fallback_positions]]
        return np.array(rows)

    def _run_viterbi(self) -> None:
        """Run the forward pass on all chunks at once. The margin is the score gap between the two best paths."""
        size = self._ending.shape[1]
        self._forward, self._margin, self._last_length = (
            np.zeros(size),
            np.full(size, np.inf),
            np.ones(size, np.int64),
        )
        self._last_piece = np.full(size, _NO_PIECE, np.int32)
        by_length = np.argsort(self.ends - self.starts)
        starts = self.starts[by_length]
        lengths = (self.ends - self.starts)[by_length]
        piece_lengths = np.arange(1, len(self._ending) + 1)[:, None]
        with np.errstate(invalid="ignore"):
            for step in range(1, lengths.max(initial=0) + 1):
                pos = starts[np.searchsorted(lengths, step) :] + step
                start, pieces = pos - piece_lengths[:step], self._ending[:step, pos]
                totals = self._forward[start] + self._scores_after(
                    self._last_piece[start], pieces
                )
                best = totals.argmax(axis=0), np.arange(len(pos))
                self._forward[pos], self._last_length[pos], self._last_piece[pos] = (
                    totals[best],
                    best[0] + 1,
                    pieces[best],
                )
                totals[best] = -np.inf
                self._margin[pos] = np.minimum(
                    self._margin[pos - best[0] - 1],
                    self._forward[pos] - totals.max(axis=0),
                )

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array with one (best score, margin, *piece ids) record per chunk, and the record offsets."""
        is_end = np.zeros(len(self._forward), bool)
        pos, start = self.ends, self.starts
        while len(pos):
            is_end[pos] = True
            pos = pos - self._last_length[pos]
            pos, start = pos[pos > start], start[pos > start]
        piece_ends = np.flatnonzero(is_end)
        ids = self._last_piece[piece_ends].astype(np.float64)
        id_offsets = np.searchsorted(piece_ends, self.starts)
        headers = np.column_stack(
            [self._forward[self.ends], self._margin[self.ends]]
        ).ravel()
        return np.insert(ids, id_offsets.repeat(2), headers), sizes_to_offsets(
            np.diff(id_offsets, append=len(ids)) + 2
        )

    @cached_property
    def _edges(self) -> tuple[list[tuple[float, int, int]], list[int]]:
        """All edges as (loss relative to the best path to their end, start, piece), sorted by end, and offsets per end."""
        end, row = np.nonzero(self._ending.T != _NO_PIECE)
        start = end - row - 1
        piece = self._ending[row, end]
        loss = (
            self._forward[end]
            - self._forward[start]
            - self._scores_after(self._last_piece[start], piece)
        )
        offsets = np.searchsorted(end, np.arange(len(self._forward) + 1))
        return (
            list(zip(loss.tolist(), start.tolist(), piece.tolist())),
            offsets.tolist(),
        )

    def paths_by_score(
        self, start_chunk: int, stop_chunk: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield (score loss, pieces per chunk) for every path through chunks [`start_chunk`, `stop_chunk`), best first.

        A partial path's priority is its own score plus the forward score at its position, stored as the loss
        relative to the best total. Ties expand the path nearest the start first, so they never widen the search.
        """
        edges, offsets = self._edges
        goal = int(self.starts[start_chunk])
        tiebreaker = count()
        queue = [(0.0, int(self.ends[stop_chunk - 1]), next(tiebreaker), None)]
        while queue:
            loss, pos, _, path = heapq.heappop(queue)
            if pos == goal:
                yield loss, _pieces_by_chunk(path)
                continue
            if offsets[pos] == offsets[pos + 1]:
                pos, path = pos - 1, (_NO_PIECE, path)
            for edge_loss, start, piece in edges[offsets[pos] : offsets[pos + 1]]:
                heapq.heappush(
                    queue, (loss + edge_loss, start, next(tiebreaker), (piece, path))
                )


def _pieces_by_chunk(path: tuple | None) -> list[list[int]]:
    chunks: list[list[int]] = [[]]
    while path:
        piece, path = path
        if piece == _NO_PIECE:
            chunks.append([])
        else:
            chunks[-1].append(piece)
    return chunks
