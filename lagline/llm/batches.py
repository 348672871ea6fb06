"""Utilities for processing text in size-bounded Arrow batches, plus array helpers shared across operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagline.llm.documents import doc_id, sanitized_text

# Intermediate arrays are tens of times larger than the input text, so this limit bounds worker memory usage.
BATCH_BYTES = 1 << 20

TextWorker = Callable[[pa.Array], Sequence]


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)` into a single index array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and the string offsets into it. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets. Inverse of `utf8_buffer`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lists_from_offsets(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices covering at most `max_bytes` of text each. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column, since Spark sizes them by row count."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def broadcast_cached_resource[Tool](
    spark: SparkSession, content: bytes, factory: Callable[[bytes], Tool]
) -> Callable[[], Tool]:
    """Broadcast a model file to the executors and return a getter for the resource built from it.

    Each Python process builds the resource on first use and caches it across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(cache["content"])
        return cache["tool"]

    return get_resource


def map_texts(
    docs: DataFrame,
    worker_factory: Callable[[], TextWorker],
    output_ddl: str,
    passthrough_col: Column | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a worker to document text in batches, returning one row per document.

    Each row contains `passthrough_col` (the document ID by default) and the columns defined in `output_ddl`.

    `worker_factory` is called once per non-empty task. The worker receives a batch of texts and returns
    one array or list per output column.
    """
    texts_df = docs.select(
        doc_id() if passthrough_col is None else passthrough_col, sanitized_text()
    )
    output_schema = StructType.fromDDL(output_ddl)
    column_names = [texts_df.columns[0], *output_schema.names]
    arrow_types = to_arrow_schema(output_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = None
        for batch in rebatch_by_bytes(batches, batch_bytes):
            worker = worker or worker_factory()
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(
                    worker(batch["text"]), arrow_types, strict=True
                )
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], column_names)

    return texts_df.mapInArrow(
        process_batches, StructType([texts_df.schema[0], *output_schema])
    )
