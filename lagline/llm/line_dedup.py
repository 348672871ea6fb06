"""Incremental line-level deduplication: remove lines that already appear in an earlier document."""

import string
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagline.llm.documents import row_key, sanitized_text, with_findings
from lagline.llm.sorted_runs import SortedRunStore
from lagline.session import new_scratch_path, scratch_table
from lagline.sinks.location import Location

MIN_KEY_LENGTH = 10

_WHITESPACE = " \t\n\v\f\r"
_FIRST_ID, _LAST_ID = -(2**63), 2**63 - 1


def dedup_batch(
    docs: DataFrame,
    seen: SortedRunStore,
    batch_name: str,
    min_length: int = MIN_KEY_LENGTH,
) -> DataFrame:
    """Deduplicate a batch within itself and against all earlier batches, and record its line hashes in `seen`.

    The output matches `dedup_lines`, except that earlier batches take precedence regardless of their
    ids. Rerunning a batch with the same `batch_name` is idempotent.
    """
    lines = scratch_table(_hash_lines(docs, min_length))
    return _drop_unowned_lines(
        docs, lines, seen.add(batch_name, _assign_line_owners(lines))
    )


def dedup_lines(
    docs: DataFrame, n_batches: int = 4, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_dropped`, the deduplicated `text` and the input `row` for each document.

    A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines whose key has
    at least `min_length` code points are kept only in the document with the smallest id that contains
    that key. The corpus is processed in `n_batches` ascending id ranges; the number of batches does
    not affect the result.

    Null or empty text counts as one empty line. A document that loses all its lines is kept with empty
    text. Rows that share an id are treated as one document, and rows with a null id as the last document.
    """
    lines = scratch_table(_hash_lines(docs, min_length))
    quantiles = [i / n_batches for i in range(n_batches)]
    boundaries = lines.agg(F.percentile_approx("owner", quantiles)).first()[0] or []
    seen = SortedRunStore(
        Location(docs.sparkSession, new_scratch_path(docs.sparkSession))
    )
    batch_owners = [
        seen.add(
            f"ids from {low}",
            _assign_line_owners(lines.filter(F.col("owner").between(low, high - 1))),
        )
        for low, high in pairwise(sorted({_FIRST_ID, *boundaries[1:], _LAST_ID + 1}))
    ]
    return _drop_unowned_lines(docs, lines, reduce(DataFrame.union, batch_owners))


def drop_duplicate_lines(docs: DataFrame, **kwargs) -> DataFrame:
    """Replace `text` with the output of `dedup_lines`, preserving null texts and all other columns."""
    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    return (
        dedup_lines(docs, **kwargs)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash the normalized lines that have at least `min_length` code points.

    Returns the document's `key` and id (`owner`), the `line_no`, and a 128-bit `hash` of each line.
    """
    line = F.col("line")
    is_ascii = F.length(line) == F.octet_length(line)
    lower = F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    owner = F.coalesce("key.doc_id", F.lit(_LAST_ID))
    return (
        docs.select(
            row_key(),
            F.posexplode(F.split(sanitized_text(), "\n")).alias("line_no", "line"),
        )
        .withColumn("line", F.btrim(line, F.lit(_WHITESPACE)))
        .filter(F.length(line) >= min_length)
        .select(
            "key", owner.alias("owner"), "line_no", F.unhex(F.md5(lower)).alias("hash")
        )
    )


def _assign_line_owners(lines: DataFrame) -> DataFrame:
    return lines.groupBy("hash").agg(F.min("owner").alias("owner"))


def _drop_unowned_lines(
    docs: DataFrame, lines: DataFrame, owners: DataFrame
) -> DataFrame:
    # Include the document id in the join key to avoid skew from very common lines.
    join_key = F.struct("hash", "owner").alias("claim")
    duplicates = lines.select("key", "line_no", join_key).join(
        owners.select(join_key), "claim", "left_anti"
    )
    duplicates_by_doc = duplicates.groupBy("key").agg(
        F.collect_set("line_no").alias("dropped")
    )
    doc_lines = with_findings(docs, duplicates_by_doc).select(
        "row", "dropped", "row.text"
    )
    doc_lines = doc_lines.select(
        "row", "dropped", F.split(sanitized_text(), "\n").alias("lines")
    )
    dropped = F.coalesce("dropped", F.array())
    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), dropped)
    # Referencing `lines` twice stops the optimizer from inlining the split and re-evaluating it for every line.
    kept_lines = F.when(
        F.size(dropped) > 0,
        F.transform(kept_line_nos, lambda line_no: F.col("lines")[line_no]),
    )
    return doc_lines.select(
        F.col("row.doc_id").cast("bigint").alias("doc_id"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(dropped).cast("bigint").alias("n_dropped"),
        F.array_join(kept_lines.otherwise(F.col("lines")), "\n").alias("text"),
        "row",
    )
