"""Decision trees over binned features: the task-local operations on a block of rows."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import compress, groupby

import numpy as np
import pyarrow as pa

# Bin codes for a block of rows: (per-row columns, per-hour columns, run lengths). Most inputs are weather and calendar
# features shared by all rows of an hour, so they are run-length encoded: stored and counted once per run.
BinnedRows = tuple[list[np.ndarray], np.ndarray, np.ndarray]
# A dictionary-encoded column before binning: (distinct values, dictionary index of each row or run).
DictEncodedColumn = tuple[np.ndarray, np.ndarray]


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of `batch_size` rows. The last batch may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        while sum(map(len, pending)) >= batch_size:
            combined = pa.concat_batches(pending)
            yield combined[:batch_size]
            pending = [combined[batch_size:]]
    if any(map(len, pending)):
        yield pa.concat_batches(pending)


def _run_length_encode(
    inputs: pa.Array, hourly: Sequence[bool]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the columns of `inputs`, with the hourly ones jointly run-length encoded, and the run lengths."""
    values = inputs.flatten().to_numpy().reshape(-1, len(hourly))
    run_starts = np.flatnonzero(
        np.append(True, ((values[1:] != values[:-1]) & hourly).any(axis=1))
    )
    columns = [
        column[run_starts] if is_hourly else column
        for column, is_hourly in zip(values.T, hourly)
    ]
    return columns, np.diff(run_starts, append=len(values))


def _dictionary_encode(column: np.ndarray) -> DictEncodedColumn:
    encoded = pa.array(column).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )


def pack_runs(
    inputs: pa.Array, labels: pa.Array, hourly: Sequence[bool]
) -> tuple[list[DictEncodedColumn], np.ndarray]:
    """Losslessly compress a block to a few bytes per row. Return the columns (label last) and the run lengths."""
    columns, run_lengths = _run_length_encode(inputs, hourly)
    return [
        _dictionary_encode(column) for column in (*columns, labels.to_numpy())
    ], run_lengths


def row_count(rows: BinnedRows) -> int:
    return int(rows[2].sum())


def take_rows(rows: BinnedRows, indices: np.ndarray) -> BinnedRows:
    """Select the rows at `indices`, which must be in ascending order."""
    per_row, per_hour, run_lengths = rows
    new_run_lengths = np.diff(np.searchsorted(indices, run_lengths.cumsum()), prepend=0)
    return [codes.take(indices) for codes in per_row], per_hour, new_run_lengths


def _count_codes(
    columns: list[np.ndarray], sizes: list[int], groups: np.ndarray, n_groups: int
) -> list[np.ndarray]:
    """Count rows by code and group for each column.

    Several columns are counted in a single pass as long as their joint cardinality is far below the row count.
    """
    pending = sorted(range(len(columns)), key=sizes.__getitem__)
    counts = {}
    while pending:
        batch = [pending.pop()]
        while pending and math.prod(
            sizes[i] for i in (*batch, pending[0])
        ) * n_groups * 8 <= len(groups):
            batch.append(pending.pop(0))
        shape = [*(sizes[i] for i in batch), n_groups]
        flat_indices = columns[batch[0]].astype(np.min_scalar_type(math.prod(shape)))
        for codes, size in zip([*(columns[i] for i in batch[1:]), groups], shape[1:]):
            flat_indices *= size
            flat_indices += codes
        joint_counts = np.bincount(flat_indices, minlength=math.prod(shape))
        for axis, i in enumerate(batch):
            counts[i] = (
                joint_counts.reshape(math.prod(shape[:axis]), sizes[i], -1, n_groups)
                .sum(axis=(0, 2))
                .ravel()
            )
    return [counts[i] for i in range(len(columns))]


class FeatureBins:
    """Consecutively indexed bins of all input columns. Each bin index also identifies a candidate split.

    A numeric split sends its bin and all lower bins to the left. A categorical split sends
    only its category to the left, which is equivalent to splitting on its one-hot indicator.
    """

    def __init__(
        self,
        cuts: Sequence[Sequence[float]],
        category_counts: Sequence[int],
        hourly: Sequence[bool],
    ):
        self.cuts = [np.asarray(column, dtype=np.float64) for column in cuts]
        self.sizes = np.array(
            [len(column) + 1 for column in cuts] + list(category_counts)
        )
        self.hourly = np.array(hourly)
        # Index of each column within `per_hour` or `per_row`.
        self.slot = (
            np.where(self.hourly, self.hourly.cumsum(), (~self.hourly).cumsum()) - 1
        )
        self.column = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.highest_left = np.concatenate([np.arange(size) for size in self.sizes])
        is_category = self.column >= len(cuts)
        self.lowest_left = np.where(is_category, self.highest_left, 0)
        # Index of the feature that each split tests, or -1 for the first category, which has no indicator.
        is_indicator = is_category & (self.highest_left > 0)
        self.feature = np.select(
            [is_indicator, is_category],
            [len(cuts) - 1 + is_indicator.cumsum(), -1],
            self.column,
        )
        # Unsplit nodes use a no-op split that sends every row to the left.
        self.no_split = self.sizes[0] - 1

    def _bin(self, column: int, values: np.ndarray) -> np.ndarray:
        codes = (
            np.searchsorted(self.cuts[column], values)
            if column < len(self.cuts)
            else values
        )
        return codes.astype(np.min_scalar_type(self.sizes[column]))

    def _arranged(self, codes: list[np.ndarray], run_lengths: np.ndarray) -> BinnedRows:
        per_hour = np.vstack(
            [np.empty((0, len(run_lengths)), np.uint8), *compress(codes, self.hourly)]
        )
        return list(compress(codes, ~self.hourly)), per_hour, run_lengths

    def encode(self, inputs: pa.Array) -> BinnedRows:
        """Bin the `inputs` produced by `FeatureSpace.encode`."""
        columns, run_lengths = _run_length_encode(inputs, self.hourly)
        return self._arranged(
            [self._bin(column, values) for column, values in enumerate(columns)],
            run_lengths,
        )

    def encode_runs(
        self, columns: Sequence[DictEncodedColumn], run_lengths: np.ndarray
    ) -> BinnedRows:
        """Bin the inputs compressed by `pack_runs`, looking up each distinct value only once."""
        codes = [
            self._bin(column, uniques).take(indices)
            for column, (uniques, indices) in enumerate(columns)
        ]
        return self._arranged(codes, run_lengths)

    def codes_of(self, rows: BinnedRows, column: int) -> np.ndarray:
        """Return each row's bin code for one column."""
        (per_row, per_hour, run_lengths), slot = rows, self.slot[column]
        return (
            per_hour[slot].repeat(run_lengths) if self.hourly[column] else per_row[slot]
        )

    def histogram(
        self, rows: BinnedRows, groups: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Count rows by bin and group."""
        per_row, per_hour, run_lengths = rows
        stride = np.intp(n_groups)
        offsets = (self.sizes.cumsum() - self.sizes) * stride
        run_ids = np.arange(
            len(run_lengths), dtype=np.min_scalar_type(len(run_lengths))
        ).repeat(run_lengths)
        cardinalities = [*self.sizes[~self.hourly].tolist(), len(run_lengths)]
        *counts_by_column, run_counts = _count_codes(
            [*per_row, run_ids], cardinalities, groups, n_groups
        )

        # Pre-aggregate rows by hour and group, then count all hourly columns in one weighted pass.
        hour, group = np.divmod(np.flatnonzero(run_counts > 0), stride)
        flat_indices = (per_hour.T * stride + offsets[self.hourly]).take(
            hour, axis=0
        ) + group[:, None]
        weights = (
            run_counts[hour * stride + group]
            .astype(np.float64)
            .repeat(self.hourly.sum())
        )
        counts = np.bincount(
            flat_indices.ravel(), weights, len(self.column) * stride
        ).astype(np.int64)

        for column_counts, offset in zip(counts_by_column, offsets[~self.hourly]):
            counts[offset : offset + len(column_counts)] = column_counts
        return counts.reshape(-1, n_groups)

    def right_is_smaller(self, histogram: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Return, for each node, whether its split sends fewer rows to the right than to the left."""
        counts = histogram[:, :, 0] + histogram[:, :, 1]
        nodes = np.arange(len(splits))
        cum_counts = counts.cumsum(axis=0)
        first_left = splits - (self.highest_left - self.lowest_left)[splits]
        return (
            2 * (cum_counts[splits, nodes] - (cum_counts - counts)[first_left, nodes])
            > cum_counts[self.no_split]
        )

    def best_splits(self, histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split and its gain, the reduction in the gradients' sum of squared deviations.

        Ties go to the first split. For each bin and node, the histogram holds two row counts: labels at or below
        the current score, and labels above it.
        """
        counts = np.stack([histogram.sum(axis=2), histogram[:, :, 1]]).astype(
            np.float64
        )
        first_left = np.arange(len(self.column)) - (
            self.highest_left - self.lowest_left
        )
        cum_counts = counts.cumsum(axis=1)
        n_left, above_left = cum_counts - (cum_counts - counts).take(first_left, axis=1)
        n_all, above_all = cum_counts[:, self.no_split]
        gains = (above_left * n_all - above_all * n_left) ** 2 / np.maximum(
            n_left * (n_all - n_left) * n_all, 1
        )
        gains[self.feature < 0] = 0
        best_gains = gains.max(axis=0)
        return np.where(best_gains > 0, gains.argmax(axis=0), self.no_split), best_gains


@dataclass
class Tree:
    """A complete binary tree, stored level by level. The children of node k at level d are k and k + 2**d."""

    splits: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    gains: np.ndarray = field(default_factory=lambda: np.empty(0))
    values: np.ndarray = field(default_factory=lambda: np.empty(0))

    @property
    def depth(self) -> int:
        return len(self.splits).bit_length()

    def add_level(self, splits: np.ndarray, gains: np.ndarray) -> None:
        self.splits, self.gains = np.append(
            self.splits, splits.astype(np.int32)
        ), np.append(self.gains, gains)

    def to_json(self) -> list[list]:
        return [self.splits.tolist(), self.gains.tolist(), self.values.tolist()]

    @classmethod
    def from_json(cls, serialized: list[list]) -> "Tree":
        splits, gains, values = serialized
        return cls(np.array(splits, np.int32), np.array(gains), np.array(values))


def _expand_runs_to_bitmaps(
    outcomes: np.ndarray, run_lengths: np.ndarray
) -> np.ndarray:
    """Expand each split's per-run boolean outcomes into a packed per-row bitmap, 64 rows at a time."""
    run_ends = run_lengths.cumsum()
    all_ones = ~np.uint64(0)
    # Initialize each word with the preceding row's outcome, then flip all bits from each outcome change onward.
    padded = np.hstack([np.zeros((len(outcomes), 1), bool), outcomes])
    words = (padded * all_ones).repeat(np.diff(run_ends // 64, prepend=[-1, 0]), axis=1)
    split_idx, run_idx = np.nonzero(outcomes != padded[:, :-1])
    word_idx, bit_offset = np.divmod((run_ends - run_lengths)[run_idx], 64)
    flip_masks = (
        (all_ones >> bit_offset.astype(np.uint64)).astype(">u8").view(np.uint64)
    )
    np.bitwise_xor.at(words, (split_idx, word_idx), flip_masks)
    return words.view(np.uint8)[:, : (run_ends[-1] + 7) // 8]


class TreeRouter:
    """Routes a block of rows through trees. Each split is evaluated once and cached as a row bitmap.

    When runs are long enough, splits on hourly inputs are evaluated once per run instead of once per row.
    """

    def __init__(self, bins: FeatureBins, rows: BinnedRows, trees: Iterable[Tree]):
        self.n_rows = row_count(rows)
        used_splits = np.unique(
            np.concatenate([[bins.no_split], *(tree.splits for tree in trees)])
        )
        self.place = np.zeros(len(bins.column), np.intp)
        self.place[used_splits] = np.arange(len(used_splits))
        self.goes_right = np.empty((len(used_splits), (self.n_rows + 7) // 8), np.uint8)
        _, per_hour, run_lengths = rows
        eval_per_run = bins.hourly[bins.column[used_splits]] & (
            self.n_rows >= 64 * len(run_lengths)
        )
        if len(splits := used_splits[eval_per_run]):
            codes = per_hour[bins.slot[bins.column[splits]]]
            outcomes = (codes < bins.lowest_left[splits, None]) | (
                codes > bins.highest_left[splits, None]
            )
            self.goes_right[eval_per_run] = _expand_runs_to_bitmaps(
                outcomes, run_lengths
            )
        for column, splits in groupby(
            used_splits[~eval_per_run].tolist(), bins.column.item
        ):
            codes = bins.codes_of(rows, column)
            for split in splits:
                low = bins.lowest_left.item(split)
                high = bins.highest_left.item(split)
                self.goes_right[self.place[split]] = np.packbits(
                    codes != low if low else codes > high
                )

    def descend(self, tree: Tree) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return bitmaps of the rows in each deepest-level node and of the rows that branch right at each level."""
        outcomes = self.goes_right[self.place[tree.splits]]
        node_masks = np.empty(
            (len(tree.splits) + 1, self.goes_right.shape[1]), np.uint8
        )
        node_masks[0], right_masks = 0xFF, []
        for level in range(tree.depth):
            width = 1 << level
            left = node_masks[:width]
            right = node_masks[width : 2 * width]
            np.bitwise_and(left, outcomes[width - 1 : 2 * width - 1], out=right)
            left ^= right
            right_masks.append(np.bitwise_or.reduce(right))
        return node_masks, right_masks

    def numbers(self, bitmaps: Sequence[np.ndarray]) -> np.ndarray:
        """Decode bitmaps, ordered least significant bit first, into one integer per row."""
        decoded = np.zeros(self.n_rows, np.min_scalar_type((1 << len(bitmaps)) - 1))
        for bitmap in reversed(bitmaps):
            decoded += decoded
            decoded += np.unpackbits(bitmap, count=self.n_rows)
        return decoded

    def leaves(self, tree: Tree) -> np.ndarray:
        """Return each row's node index at the deepest level of the tree."""
        return self.numbers(self.descend(tree)[1])

    def scores(self, tree: Tree) -> np.ndarray:
        """Return a fitted tree's contribution to each row's score."""
        return tree.values.take(self.leaves(tree), mode="clip")
