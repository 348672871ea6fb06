"""Check which pieces can be adjacent in a BPE encoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of that pair's text: the first merge across a piece boundary would also occur with the pair
in isolation. The merge order can therefore be enforced as a local check on the edges of a lattice.
"""

from itertools import pairwise

import numpy as np

_NO_MERGE_PRIORITY = -np.inf

# Size (a prime) of the direct-mapped result cache. On a collision, the new pair evicts the old one.
_CACHE_SLOTS = 2_097_143


class MergeOrder:
    """The merges that build each piece from its characters, applied by highest priority and then left to right."""

    def __init__(self, ids: dict[str, int], priorities: list[float]):
        self._n_pieces = len(priorities)
        self._n_steps = max(map(len, ids))
        self._record_merges(
            ids, {surface: priorities[piece_id] for surface, piece_id in ids.items()}
        )
        merges = sorted(
            (
                self._key(ids[surface[:split]], ids[surface[split:]]),
                priorities[piece_id],
            )
            for surface, piece_id in ids.items()
            for split in range(1, len(surface))
            if surface[:split] in ids and surface[split:] in ids
        )
        self._join_keys, self._join_priorities = map(
            np.array, zip(*merges, (np.iinfo(np.int64).max, _NO_MERGE_PRIORITY))
        )
        self._memo = np.full(_CACHE_SLOTS, -1, np.int64)

    def _key(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        return (left + 1) * self._n_pieces + right

    def _record_merges(
        self, ids: dict[str, int], priority_by_surface: dict[str, float]
    ) -> None:
        """Record the first symbol, last symbol and next merge priority for each piece at each merge step."""
        self._first = np.arange(self._n_pieces).repeat(self._n_steps)
        self._last, self._next = self._first.copy(), np.full(
            len(self._first), _NO_MERGE_PRIORITY
        )
        self._is_built = np.ones(self._n_pieces, bool)
        for surface, piece_id in ids.items():
            symbols, start = list(surface), piece_id * self._n_steps
            for step in range(start, start + len(surface) - 1):
                priorities = [
                    priority_by_surface.get(a + b, _NO_MERGE_PRIORITY)
                    for a, b in pairwise(symbols)
                ]
                if (
                    (best := max(priorities)) == _NO_MERGE_PRIORITY
                    or symbols[0] not in ids
                    or symbols[-1] not in ids
                ):
                    self._is_built[piece_id] = False
                    break
                self._first[step], self._last[step], self._next[step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                    best,
                )
                merge_pos = priorities.index(best)
                symbols[merge_pos] += symbols.pop(merge_pos + 1)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's text encodes to exactly that pair. A negative `left` means no left piece."""
        left = left.astype(np.int64)
        right = right.astype(np.int64)
        keys = self._key(left, right)
        slots = keys % _CACHE_SLOTS
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            entries[misses] = self._memo[slots[misses]] = keys[
                misses
            ] << 1 | self._replay(left[misses], right[misses])
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges until both pieces are complete or a cross-boundary merge takes priority."""
        allowed = self._is_built[right]
        pairs = np.flatnonzero(allowed & (left >= 0))
        left_step = left[pairs] * self._n_steps
        right_step = right[pairs] * self._n_steps
        while len(pairs):
            keys = self._key(self._last[left_step], self._first[right_step])
            idx = np.searchsorted(self._join_keys, keys)
            cross_priority = np.where(
                self._join_keys[idx] == keys,
                self._join_priorities[idx],
                _NO_MERGE_PRIORITY,
            )
            left_priority = self._next[left_step]
            right_priority = self._next[right_step]
            crosses_boundary = (cross_priority > left_priority) & (
                cross_priority >= right_priority
            )
            allowed[pairs[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(left_priority, right_priority) > _NO_MERGE_PRIORITY
            )
            left_step = left_step + (left_priority >= right_priority)
            right_step = right_step + (left_priority < right_priority)
            pairs = pairs[active]
            left_step = left_step[active]
            right_step = right_step[active]
        return allowed
