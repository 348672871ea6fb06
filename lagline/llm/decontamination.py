"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

Benchmark items are split into sliding windows, each represented as a set of positional word shingles. A
document span of the same length matches a window if enough shingles occur at the same offsets. If up to `k`
may be missing, at least one of any `k + 1` must be present, so only the `k + 1` rarest in the corpus (the
window's prefix) are joined. Candidates are then filtered by length and position and verified word by word.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagline.llm.batches import rebatch_by_bytes, lists_from_offsets, map_texts
from lagline.llm.bloom import BitSlicedBloomFilter
from lagline.llm.documents import row_key, sanitized_text, exclude_documents
from lagline.llm.words import WordBatch, rolling_hashes
from lagline.session import scratch_table


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return each document's `key`, `doc_id`, `n_words`, matched word `spans` and sorted `item_ids`.

    A window is `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the whole item if
    it is shorter. A `min_containment` of 1 requires an exact match; lower values allow word substitutions.
    Spans are zero-based, end-exclusive word ranges, and are merged when they overlap or are adjacent.

    Texts with no words, in either table, never match. An item with a null id produces spans but is omitted from
    `item_ids`, and duplicate items count once. Duplicate documents and those with a null id each get a row.
    Full texts are never shuffled, and there is no limit on the size of the benchmark.
    """
    if not (0 < min_containment <= 1 and 0 < shingle_words <= window_words):
        raise ValueError(
            "min_containment must lie in (0, 1], and a shingle must fit in a window"
        )
    item_windows = scratch_table(_item_windows(benchmark, window_words, shingle_words))
    min_overlap = F.ceil(F.size("tokens") * min_containment - 1e-9)
    shingles = (
        item_windows.drop("item_id")
        .distinct()
        .select(
            "window",
            "width",
            min_overlap.alias("needed"),
            (F.size("tokens") - min_overlap).alias("spare"),
            "tokens",
        )
        .select(
            "window",
            "width",
            "needed",
            "spare",
            F.posexplode("tokens").alias("offset", "token"),
        )
    )
    counts_by_width = dict(shingles.groupBy("width").count().collect())
    n_shingles = sum(counts_by_width.values())
    frequencies = _corpus_frequencies(
        docs, _build_bloom_filter(shingles, n_shingles), list(counts_by_width)
    )
    by_rarity = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "token", "offset"
    )
    prefixes = scratch_table(
        shingles.join(frequencies, "token", "left")
        .withColumn("rank", F.row_number().over(by_rarity))
        .filter((F.col("rank") <= F.col("spare") + 1) & F.col("frequency").isNotNull())
        .select("token", "offset", "window", "width", "needed")
    )
    doc_probes = scratch_table(
        _extract_probes(
            docs,
            _build_bloom_filter(prefixes, n_shingles),
            list(counts_by_width),
            window_words,
        )
    )
    matches = scratch_table(_find_window_matches(doc_probes, prefixes))
    matched_items = (
        matches.select("key", "window")
        .distinct()
        .join(item_windows.select("window", "item_id").distinct(), "window")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    findings = doc_probes.select("key", "n_words").join(
        _merge_spans(matches).join(matched_items, "key"), "key", "left"
    )
    array_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return findings.select("key", "key.doc_id", "n_words", *array_cols)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the documents in which `find_benchmark_passages` finds a match, preserving all columns."""
    return exclude_documents(
        docs,
        find_benchmark_passages(docs, benchmark, **kwargs).filter(F.size("spans") > 0),
    )


def _item_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per window: `item_id`, `window` (its text), `tokens` (ordered shingle hashes) and shingle `width`."""

    def shingle_texts(texts: pa.Array) -> tuple[list, list]:
        words = WordBatch(texts)
        hashes = words.hashes()
        spans = list(zip(words.first, words.first[1:]))
        tokens = [
            rolling_hashes(hashes[start:stop], min(stop - start, shingle_words) or 1)
            for start, stop in spans
        ]
        word_lists = [
            words.passage(start, stop).split(" ") if stop > start else []
            for start, stop in spans
        ]
        return word_lists, [values.view(np.int64) for values in tokens]

    items = map_texts(
        benchmark,
        lambda: shingle_texts,
        "words array<string>, tokens array<bigint>",
        F.col("item_id"),
    )
    length, width = (
        F.least(F.size("words"), F.lit(limit))
        for limit in (window_words, shingle_words)
    )
    return (
        items.filter(F.size("words") > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
        )
        .select(
            "item_id",
            F.array_join(F.slice("words", F.col("start"), length), " ").alias("window"),
            F.slice("tokens", F.col("start"), length - width + 1).alias("tokens"),
            width.alias("width"),
        )
    )


def _build_bloom_filter(tokens: DataFrame, max_tokens: int) -> BitSlicedBloomFilter:
    """Build a size-bounded Bloom filter that discards nearly all non-matching shingles before the joins."""
    return BitSlicedBloomFilter.build(
        tokens.select("token", F.lit(0).alias("member_of")), 1, 16 * max_tokens
    )


def _filter_shingles(
    words: WordBatch, bloom_filter: BitSlicedBloomFilter, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and token of each shingle that passes the Bloom filter, sorted by position."""
    hashes = words.hashes()
    starts = [np.empty(0, np.int64)]
    tokens = [np.empty(0, np.int64)]
    for width in widths:
        shingles = rolling_hashes(hashes, width)
        candidates = np.flatnonzero(bloom_filter.masks(shingles)[0])
        starts.append(
            candidates[candidates + width <= words.first[words.text_of(candidates) + 1]]
        )
        tokens.append(shingles[starts[-1]].view(np.int64))
    order = np.argsort(np.concatenate(starts), kind="stable")
    return np.concatenate(starts)[order], np.concatenate(tokens)[order]


def _corpus_frequencies(
    docs: DataFrame, bloom_filter: BitSlicedBloomFilter, widths: Sequence[int]
) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            _, tokens = _filter_shingles(WordBatch(batch["text"]), bloom_filter, widths)
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "n"]
            )

    counts = docs.select(sanitized_text()).mapInArrow(
        count_tokens, "token bigint, n bigint"
    )
    return counts.groupBy("token").agg(F.sum("n").alias("frequency"))


def _extract_probes(
    docs: DataFrame,
    bloom_filter: BitSlicedBloomFilter,
    widths: Sequence[int],
    window_words: int,
) -> DataFrame:
    """Return each document's candidate prefix tokens, each with the surrounding words that a window could cover."""

    def build_probes(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        words = WordBatch(texts)
        starts, tokens = _filter_shingles(words, bloom_filter, widths)
        text_idx = words.text_of(starts)
        text_start = words.first[text_idx]
        text_end = words.first[text_idx + 1]
        low = np.maximum(starts - window_words + 1, text_start)
        high = np.minimum(starts + window_words, text_end)
        context = pa.array(map(words.passage, low, high), pa.string())
        fields = {
            "token": tokens,
            "position": starts - text_start,
            "context_start": low - text_start,
            "context": context,
        }
        probes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return words.counts, lists_from_offsets(
            probes, np.searchsorted(starts, words.first)
        )

    probe_schema = "token bigint, position bigint, context_start bigint, context string"
    return map_texts(
        docs,
        lambda: build_probes,
        f"n_words bigint, probes array<struct<{probe_schema}>>",
        row_key(),
    )


def _find_window_matches(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return `key`, `window`, `start` and `end` for each document span that matches a window."""
    window = F.col("words")
    start = F.col("position") - F.col("offset")
    length = F.size("words")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    context_offset = F.greatest(start - F.col("context_start"), F.lit(0)).cast("int")

    def shingle_matches(position: Column) -> Column:
        return F.slice("stretch", position, F.col("width")) == F.slice(
            window, position, F.col("width")
        )

    overlap = F.size(
        F.filter(F.sequence(F.lit(1), length - F.col("width") + 1), shingle_matches)
    )
    return (
        doc_probes.select("key", "n_words", F.inline("probes"))
        .join(prefixes.withColumn("words", F.split("window", " ")), "token")
        .filter(in_bounds)
        .withColumn(
            "stretch", F.slice(F.split("context", " "), context_offset + 1, length)
        )
        .filter((F.col("stretch") == window) | (overlap >= F.col("needed")))
        .select("key", "window", start.alias("start"), (start + length).alias("end"))
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    by_position = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("key", "start", "end")
        .distinct()
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(by_position))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
