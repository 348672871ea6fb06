"""Store a tokenized corpus as shards that can be queried without decoding them.

`shards/` has one Zstandard-compressed Parquet file per shard, with a single row: the bit planes of
its wavelet matrix, and the id and length of each of its documents. Spark's writer commits the files,
so task retries leave no orphan files. `index/` holds each shard's offset in the global token sequence.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagline.llm.batches import rebatch_by_bytes, sizes_to_offsets
from lagline.llm.documents import doc_id, sanitized_text
from lagline.llm.tokenizer import broadcast_tokenizer
from lagline.llm.wavelet import WaveletMatrix, encode_bit_planes
from lagline.operators.ordering import running_totals

# Capped because the index is broadcast. At the default shard size, this allows 70 trillion tokens.
MAX_SHARDS = 1 << 24

_SHARD_SCHEMA = "shard bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, planes binary"
_INDEX_SCHEMA = "shard bigint, start bigint, end bigint"
_BATCH_BYTES = 2 << 20


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenShards:
    """Reader for a directory of token shards. Positions are 0-based token offsets into the whole corpus."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids`, packed as little-endian uint32."""

        def decode_documents(shard: _Shard) -> tuple:
            buffers = [
                None,
                pa.py_buffer(4 * shard.bounds),
                pa.py_buffer(shard.matrix.decode().astype("<u4")),
            ]
            ids = pa.Array.from_buffers(
                pa.large_binary(), len(shard.doc_ids), buffers
            ).cast(pa.binary())
            return (
                shard.doc_ids,
                shard.start + shard.bounds[:-1],
                np.diff(shard.bounds),
                ids,
            )

        return self._map_shards(
            decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return `token_id` and its occurrence count `n` for each given id, omitting ids that never occur."""
        ids = np.unique(np.array(token_ids, np.int64))

        def count_in_shard(shard: _Shard) -> tuple:
            return ids, shard.matrix.rank(ids, shard.matrix.length)

        counts_df = self._map_shards(
            count_in_shard, "token_id bigint, n bigint"
        ).filter(F.col("n") > 0)
        return counts_df.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the `doc_id`, in-document `offset` and corpus `position` of every occurrence of a token id."""

        def find_occurrences(shard: _Shard) -> tuple:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
            return (
                shard.doc_ids.take(doc_indices),
                positions - shard.bounds[doc_indices],
                shard.start + positions,
            )

        return self._map_shards(
            find_occurrences, "doc_id bigint, offset bigint, position bigint"
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return `position` and `token_id` for the range `[start, stop)`, reading only the overlapping shards."""

        def read_range(shard: _Shard) -> tuple:
            positions = np.arange(
                max(start - shard.start, 0),
                min(stop - shard.start, shard.matrix.length),
            )
            return shard.start + positions, shard.matrix.access(positions)

        overlaps = (F.col("end") > start) & (F.col("start") < stop)
        return self._map_shards(
            read_range, "position bigint, token_id bigint", overlaps
        )

    def _map_shards(
        self, func: Callable[[_Shard], tuple], ddl: str, predicate: Column | None = None
    ) -> DataFrame:
        """Apply `func` to each shard. Start offsets (16 bytes per shard) are broadcast to avoid shuffling shards."""
        index_df = self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")
        index_df = index_df if predicate is None else index_df.filter(predicate)
        if index_df.count() > MAX_SHARDS:
            raise ValueError(
                f"{self.path} has more than {MAX_SHARDS} shards; write it with a larger shard_tokens"
            )
        shard_ids, starts = (
            values.to_numpy()
            for values in index_df.select("shard", "start").toArrow().sort_by("shard")
        )
        index_bc = self.spark.sparkContext.broadcast((shard_ids, starts))
        schema = StructType.fromDDL(ddl)

        def process_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id, n_tokens, doc_ids, lengths, planes in zip(*batch.columns):
                    start = int(
                        index_bc.value[1][
                            np.searchsorted(index_bc.value[0], shard_id.as_py())
                        ]
                    )
                    matrix = WaveletMatrix(planes.as_buffer(), n_tokens.as_py())
                    shard = _Shard(
                        start,
                        doc_ids.values,
                        sizes_to_offsets(lengths.values.to_numpy()),
                        matrix,
                    )
                    yield pa.record_batch(list(func(shard)), schema.names)

        in_range = (
            F.col("shard").between(int(shard_ids[0]), int(shard_ids[-1]))
            if len(shard_ids)
            else F.lit(False)
        )
        return (
            _read_shards(self.spark, self.path)
            .filter(in_range)
            .mapInArrow(process_shards, schema)
        )


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    folder: str | None = None,
    shard_tokens: int = 1 << 22,
) -> TokenShards:
    """Encode texts with the `tokenizer` file, append `end_id` to each, and write to a new directory in `doc_id` order.

    Each shard holds whole documents totalling about `shard_tokens` tokens. A null or empty text is
    encoded as just `end_id`. Rows are not deduplicated; null `doc_id`s sort last, and ties are broken
    by a hash of the text. Empty input produces a directory with no shards.
    """
    spark = docs.sparkSession
    get_tokenizer = broadcast_tokenizer(spark, tokenizer, folder)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Range partition ids follow the sort order, so shard ids derived from them are globally ordered.
        shard_ids, buffer = count(TaskContext.get().partitionId() << 32), []
        for batch in rebatch_by_bytes(batches, min(_BATCH_BYTES, shard_tokens)):
            ids, offsets = get_tokenizer().encode(batch["text"])
            buffer.append(
                (
                    batch["doc_id"].to_pylist(),
                    np.diff(offsets) + 1,
                    np.insert(ids, offsets[1:], end_id),
                )
            )
            if sum(len(entry[2]) for entry in buffer) >= shard_tokens:
                yield _build_shard_row(next(shard_ids), *zip(*buffer))
                buffer = []
        if buffer:
            yield _build_shard_row(next(shard_ids), *zip(*buffer))

    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    sorted_df = (
        docs.select(doc_id(), sanitized_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    writer = sorted_df.mapInArrow(build_shards, _SHARD_SCHEMA).write.option(
        "parquet.enable.dictionary", False
    )
    writer.options(maxRecordsPerFile=1, compression="zstd").parquet(f"{path}/shards")

    sizes_df = running_totals(
        _read_shards(spark, path).select("shard", "n_tokens"),
        [],
        ["shard"],
        ["n_tokens"],
    )
    end = F.col("running_n_tokens")
    sizes_df.select(
        "shard", (end - F.col("n_tokens")).alias("start"), end.alias("end")
    ).write.parquet(f"{path}/index")
    return TokenShards(spark, path)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _build_shard_row(
    shard_id: int,
    doc_ids: Sequence[list],
    lengths: Sequence[np.ndarray],
    ids: Sequence[np.ndarray],
):
    all_lengths = np.concatenate(lengths)
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [all_lengths.sum()],
            "doc_ids": pa.array(
                [list(chain.from_iterable(doc_ids))], pa.list_(pa.int64())
            ),
            "lengths": [all_lengths],
            "planes": [encode_bit_planes(np.concatenate(ids))],
        }
    )
