import hashlib
import math
import random
from collections import Counter

import pytest

from lagline.llm.documents import read_table
from lagline.llm.line_dedup import dedup_batch, dedup_lines, drop_duplicate_lines
from lagline.llm.queries import repeated_lines
from lagline.llm.sorted_runs import SortedRunStore
from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    make_documents_df,
    edge_case_rows,
)

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "text")
LINES = [
    "Same old line",
    " same OLD line\r",
    "\x0bsame old line\t",
    "\xa0same old line",
    "ninechars",
    "ten chars!",
    "",
]
LINES += ["ÉÉÉÉÉ ééééé", "ééééé ééééé", "😀" * 9, "Ünë Ligne Là", "Ünë ligne là"]
LINES += [f"line number {n}" for n in range(40)]


def reference_dedup(rows):
    def dedup_key(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    first_doc_ids = {}
    for sort_key, text in sorted(
        (math.inf if doc_id is None else doc_id, text or "") for doc_id, text in rows
    ):
        for line in text.split("\n"):
            first_doc_ids.setdefault(
                dedup_key(line), None if sort_key == math.inf else sort_key
            )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(dedup_key(line)) < 10 or first_doc_ids[dedup_key(line)] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def generate_rows(n_rows):
    rng = random.Random(4)
    return [
        (n, "\n".join(rng.choices(LINES[: 12 + n // 2], k=rng.randint(1, 8))))
        for n in range(n_rows)
    ]


@pytest.mark.parametrize("n_batches", [1, 4])
def test_dedup_lines_matches_reference_for_any_batch_count(
    spark, like_a_cluster, n_batches
):
    long_text = "\n".join(f"numbered row {n}" for n in range(50_000))
    rows = [
        *edge_case_rows(),
        *generate_rows(80),
        (500, long_text[:400_000]),
        (501, long_text),
    ]
    assert collect_multiset(
        dedup_lines(make_documents_df(spark, rows), n_batches), *RESULT_COLUMNS
    ) == Counter(reference_dedup(rows))


def test_dedup_batch_is_incremental_and_idempotent_and_compacts_runs(spark, out):
    def open_store():
        return SortedRunStore(out, buckets=3, runs_per_level=2)

    rows = generate_rows(75)
    batches = {
        f"day {n}": make_documents_df(spark, rows[15 * n : 15 * n + 15])
        for n in range(5)
    }
    results = {
        name: collect_multiset(
            dedup_batch(docs_df, open_store(), name), *RESULT_COLUMNS
        )
        for name, docs_df in batches.items()
    }
    assert sum(results.values(), Counter()) == Counter(reference_dedup(rows))
    assert (
        collect_multiset(
            dedup_batch(batches["day 1"], open_store(), "day 1"), *RESULT_COLUMNS
        )
        == results["day 1"]
    )
    assert sorted(open_store().levels.values()) == [0, 2]


def test_sorted_run_join_avoids_shuffle(spark, out):
    store = SortedRunStore(out, buckets=8)
    dedup_batch(make_documents_df(spark, generate_rows(10)), store, "first")
    (run,) = store.levels
    joined_df = store.read(run).join(store.read(run).hint("merge"), "hash", "left_anti")
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_drop_duplicate_lines_preserves_rows_and_columns(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a long enough line\na long enough line"),
            (2, "A long enough line"),
            (3, None),
        ],
    )
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(collect_multiset(deduped_df, "doc_id", "text", "row")) == [
        (1, "a long enough line\na long enough line", "extra"),
        (2, "", "extra"),
        (3, None, "extra"),
    ]


def test_empty_table(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()


def test_repeated_lines_matches_reference_on_sample_data(spark, sample_data):
    rows = (
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    expected = Counter(
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in reference_dedup(rows)
    )
    assert (
        collect_multiset(
            repeated_lines(spark, sample_data),
            "doc_id",
            "n_lines",
            "n_dropped",
            "kept_sha256",
        )
        == expected
    )
