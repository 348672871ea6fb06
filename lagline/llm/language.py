"""Language identification based on character n-grams.

Each language has a Bloom filter of its n-grams. The filters are bit-sliced, so a single lookup returns a
bitmask of all languages that contain an n-gram. A text is assigned the language with the most hits, after
correcting for each filter's false-positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagline.llm.batches import rebatch_by_bytes, sizes_to_offsets, map_texts
from lagline.llm.bloom import MAX_TABLE_BYTES, BitSlicedBloomFilter
from lagline.llm.documents import sanitized_text
from lagline.llm.words import rolling_hashes
from lagline.session import passing_tables, create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_BATCH_BYTES = 256 << 10
_SPACE = ord(" ")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)

# A task pre-aggregates its buffered counts above this many rows, and flushes them if over half as many remain.
_MAX_BUFFERED_COUNTS = 1 << 20


def _extract_ngrams(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and text indices per order. Letters are lowercased; runs of non-letters become one space."""
    padded = "".join(f" {text} " for text in texts.to_pylist())
    codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    unique_codes = np.flatnonzero(np.bincount(codes))
    fold_table = np.zeros(unique_codes[-1] + 1, np.uint32)
    fold_table[unique_codes] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, unique_codes)
    ]
    codes = fold_table.take(codes)
    sizes = pc.utf8_length(texts).to_numpy() + 2
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    keep_mask[sizes_to_offsets(sizes)[:-1]] = True
    codes = codes[keep_mask].astype(np.uint64)
    text_idx = np.repeat(np.arange(len(texts)), sizes)[keep_mask]
    for order in orders:
        hashes = rolling_hashes(codes, order)
        is_valid = (
            text_idx[: len(hashes)] == text_idx[order - 1 :]
            if order > 1
            else codes != _SPACE
        )
        yield hashes[is_valid], text_idx[: len(hashes)][is_valid]


@dataclass(frozen=True)
class LanguageFilters:
    """The trained languages and their Bloom filters, both in descending order of training text size."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    filters: BitSlicedBloomFilter

    def decide(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        n_texts = len(texts)
        n_languages = len(self.languages)
        if not n_languages:
            return pa.repeat(UNDETERMINED, n_texts), np.zeros(n_texts)
        hits = np.zeros((n_texts, n_languages + -n_languages % 8))
        totals = np.zeros(n_texts)
        for hashes, text_idx in _extract_ngrams(texts, self.orders):
            totals += np.diff(np.searchsorted(text_idx, np.arange(n_texts + 1)))
            for lane, masks in enumerate(self.filters.masks(hashes)):
                mask_counts = np.bincount(
                    text_idx * 256 + masks, minlength=n_texts * 256
                ).reshape(n_texts, 256)
                hits[:, 8 * lane : 8 * lane + 8] += mask_counts @ _BITS_OF_BYTE
        # A filter with false-positive rate f reports a hit rate of s + (1 - s) * f when the true rate is s.
        fp_rates = self.filters.false_positive_rates
        hit_rates = (
            hits[:, :n_languages] / np.maximum(totals, 1)[:, None] - fp_rates
        ) / np.maximum(1 - fp_rates, 1e-9)
        best_idx = np.where(totals > 0, hit_rates.argmax(axis=1), n_languages)
        return pa.array([*self.languages, UNDETERMINED]).take(best_idx), hit_rates.max(
            axis=1
        ).clip(0, 1)


def train_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (2, 4),
    min_rate: float = 1e-6,
    min_ratio: float = 0.25,
    max_bytes: int = MAX_TABLE_BYTES,
) -> LanguageFilters:
    """Train the filters, capped at `max_bytes`, on all rows with a non-null `lang` and a letter in `text`.

    An n-gram is added to a language's filter if its relative frequency there is at least `min_rate`, and at
    least `min_ratio` times its frequency in any other language. Otherwise quotations and label noise would
    add every n-gram to every language as the corpus grows. Rows are not deduplicated.
    """
    if not 1 <= min(orders) <= 3:
        raise ValueError(
            "one order must be 1, 2 or 3, so that a single letter has an n-gram"
        )
    spark = docs.sparkSession
    with passing_tables(spark) as materialize:
        counts = materialize(_count_ngrams(docs, tuple(orders)))
        totals = counts.groupBy("lang").agg(
            F.sum("n").alias("total"), F.count("*").alias("size")
        )
        languages = totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        lookup_rows = [(row.lang, i, row.total) for i, row in enumerate(languages)]
        members = (
            counts.join(
                F.broadcast(
                    create_small_df(
                        spark, lookup_rows, "lang string, member_of int, total bigint"
                    )
                ),
                "lang",
            )
            .withColumn("rate", F.col("n") / F.col("total"))
            .filter(F.col("rate") >= min_rate)
            .withColumn("top_rate", F.max("rate").over(Window.partitionBy("token")))
            .filter(F.col("rate") >= min_ratio * F.col("top_rate"))
        )
        capacity = min(
            max((row.size for row in languages), default=0), round(1 / min_rate)
        )
        filters = BitSlicedBloomFilter.build(
            members, len(languages), capacity, max_bytes
        )
    return LanguageFilters(tuple(row.lang for row in languages), tuple(orders), filters)


def identify_language(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """Return each document's `doc_id`, `lang_pred` and `score`, the corrected n-gram hit rate for that language.

    Predictions use only the text. The result is 'und' with score 0 if the text is null or has no letters, or
    if the model is empty. Ties are broken in favour of the language with more training text.
    """
    return map_texts(
        docs,
        lambda: model.decide,
        "lang_pred string, score double",
        batch_bytes=_BATCH_BYTES,
    )


def _count_ngrams(docs: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(["lang", "token"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"}).select(["lang", "token", "n"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in rebatch_by_bytes(batches):
            for lang in batch["lang"].unique():
                for hashes, _ in _extract_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), orders
                ):
                    tokens, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    buffer.append(
                        pa.table(
                            {
                                "lang": pa.repeat(lang, len(tokens)),
                                "token": tokens,
                                "n": counts,
                            }
                        )
                    )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [merge_counts(buffer)]
                if 2 * len(buffer[0]) > _MAX_BUFFERED_COUNTS:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitized_text()
    )
    counts = labelled.mapInArrow(count_partition, "lang string, token bigint, n bigint")
    return counts.groupBy("lang", "token").agg(F.sum("n").alias("n"))
