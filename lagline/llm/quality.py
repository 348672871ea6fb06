"""Quality filtering with native Spark expressions: two fixed rules, then a decision list learned from labels."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagline.llm.decision_list import Rule, first_match, learn_rules
from lagline.llm.documents import doc_id, row_key, sanitized_text, exclude_documents
from lagline.session import scratch_table

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_COLUMNS = (
    "mean_word_length",
    "symbols_per_word",
    "dup_line_share",
    "repeat_word_share",
    "distinct_word_share",
    "upper_case_share",
    "non_letter_share",
)

_WHITESPACE_RANGES = r"\x20\x09-\x0D"
_WINDOW_WORDS = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. If inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting makes equal trigrams adjacent, so this takes O(n log n) per text and needs no shuffle.
    """
    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - _WINDOW_WORDS),
        lambda i: F.struct(
            F.xxhash64(*(hashes[i + offset] for offset in range(_WINDOW_WORDS))).alias(
                "hash"
            ),
            i.alias("start"),
        ),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.hash == F.get(sorted_ngrams, i - 1).hash) | (
                ngram.hash == F.get(sorted_ngrams, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    count = _let(_let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    return F.when(F.size(hashes) > _WINDOW_WORDS, count).otherwise(0)


def _ratio(numerator: str, denominator: str) -> Column:
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return `key`, `doc_id`, the `COUNT_COLUMNS` and the `RATIO_COLUMNS` for each document.

    Words are split on ASCII whitespace and compared by 64-bit hash. `word_chars` counts the code points
    in words, `n_symbols` the characters `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an
    earlier line, and `n_repeat_words` the words covered by a repeated trigram. All statistics are 0 for
    a text with no words.
    """
    text = F.col("text")
    words = F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE_RANGES}]+"), 0)
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_RANGES}]")
    )
    tokenized = docs.select(row_key(), sanitized_text()).select(
        "*", words.alias("words"), lines.alias("lines")
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("hashes")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("hashes")),
        "n_upper_case": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(
            text, F.lit(rf"[^\p{{L}}{_WHITESPACE_RANGES}]")
        ),
    }
    counts = tokenized.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    ).select(
        "key", *(expr.cast("bigint").alias(name) for name, expr in count_exprs.items())
    )
    return counts.select(
        "key",
        "key.doc_id",
        *COUNT_COLUMNS,
        _ratio("word_chars", "n_words").alias("mean_word_length"),
        _ratio("n_symbols", "n_words").alias("symbols_per_word"),
        _ratio("n_dup_lines", "n_lines").alias("dup_line_share"),
        _ratio("n_repeat_words", "n_words").alias("repeat_word_share"),
        _ratio("n_distinct_words", "n_words").alias("distinct_word_share"),
        _ratio("n_upper_case", "word_chars").alias("upper_case_share"),
        _ratio("n_non_letters", "word_chars").alias("non_letter_share"),
    )


def _base_rejection_reason() -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return F.when(F.col("n_words") < MIN_WORDS, "too short").when(
        is_repetitive, "repetitive"
    )


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules that reject documents which pass the fixed rules but are labeled `quality` 0.

    All labels are used, except those that are null or match no document. If a document has several
    labels, the lowest is used.
    """
    min_labels = labels.groupBy(doc_id()).agg(
        F.min(F.col("quality").cast("int")).alias("quality")
    )
    examples = statistics.filter(_base_rejection_reason().isNull()).join(
        min_labels, "doc_id"
    )
    # Split by text hash so that duplicate texts cannot leak between the training and validation sets.
    rules = learn_rules(
        examples,
        (*RATIO_COLUMNS, "n_words"),
        F.col("quality") == 0,
        F.col("key.text_hash"),
    )
    log.info("learned quality rules: %s", "; ".join(map(str, rules)) or "none")
    return rules


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `base_failed` (rejected by a fixed rule), `kept`, and `rejected_by` (the first matching rule, or null)."""
    reason = F.coalesce(_base_rejection_reason(), first_match(rules))
    result_cols = {
        "base_failed": _base_rejection_reason().isNotNull(),
        "kept": reason.isNull(),
        "rejected_by": reason,
    }
    return statistics.withColumns(result_cols)


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each document's statistics and filter result, using rules learned from `labels`. Texts are scanned once.

    Null and empty texts are rejected as too short. Without usable labels, only the fixed rules apply.
    Duplicate rows get the same result. Rows with a null `doc_id` are evaluated but excluded from training.
    """
    statistics = scratch_table(text_statistics(docs))
    return apply_quality_rules(statistics, learn_quality_rules(statistics, labels))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with all their columns."""
    return exclude_documents(
        docs, evaluate_quality(docs, labels).filter(~F.col("kept"))
    )
