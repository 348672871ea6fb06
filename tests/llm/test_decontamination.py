import hashlib
import random
from collections import Counter

import pytest

from lagline.llm.decontamination import drop_contaminated, find_benchmark_passages
from lagline.llm.documents import read_table
from lagline.llm.queries import benchmark_overlap
from lagline.session import create_small_df
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    edge_case_rows,
    split_words,
    generate_text,
)


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def reference_search(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), tuple(sorted(matched_positions)), tuple(
            sorted(matched_ids)
        )


def collect_matches(matches_df):
    return Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(pos for span in row.spans for pos in range(*span)),
            tuple(row.item_ids),
        )
        for row in matches_df.collect()
    )


def test_passages_match_reference_search(spark, like_a_cluster):
    rng = random.Random(3)
    passage = generate_text(1, 30)
    items = [
        (1, passage),
        (1, passage),
        (2, f"{generate_text(2, 5)} {passage}"),
        (3, "Zeta"),
        (10, "yo, ho"),
        (5, "a b a b a"),
    ]
    items += [
        (6, None),
        (7, "?!"),
        (None, generate_text(9008, 70)),
        (8, " ".join(rng.choices("ab", k=40))),
    ]
    words = passage.split()
    rows = edge_case_rows() + [(n, " ".join(rng.choices("ab", k=n))) for n in range(60)]
    rows += [
        (100, " ".join(words[:9])),
        (101, " ".join(words[9:19])),
        (102, "yo"),
        (103, "ho"),
        (104, "ZETA! Yo-ho."),
    ]
    rows += [
        (
            105,
            f"{generate_text(5, 20)}\n{', '.join(words[3:20])} {generate_text(6, 3)} {' '.join(words[-10:])}",
        )
    ]
    assert collect_matches(
        find_benchmark_passages(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
    ) == Counter(reference_search(rows, items))


def test_lower_containment_tolerates_a_replaced_word(spark):
    item = "w0 w1 w2 w3 w4 w5 w6 w7 w8 w9"
    rows = [(pos, "so " + item.replace(f"w{pos}", "other")) for pos in range(10)]
    rows.append((10, item.replace("w2", "x").replace("w7", "y")))
    matches_df = find_benchmark_passages(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(1, item)]),
        min_containment=0.6,
    )
    assert collect_matches(matches_df) == Counter(
        [
            *((doc_id, 11, tuple(range(1, 11)), (1,)) for doc_id in range(10)),
            (10, 10, (), ()),
        ]
    )
    with pytest.raises(ValueError):
        find_benchmark_passages(
            make_documents_df(spark, rows),
            make_benchmark_df(spark, []),
            min_containment=0,
        )


def test_only_contaminated_rows_are_dropped(spark):
    docs = make_documents_df(spark, edge_case_rows())
    leaked_text = generate_text(9009, 60)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, leaked_text)]))
    assert clean_df.columns == docs.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        row for row in edge_case_rows() if row[1] != leaked_text
    )


def test_empty_tables(spark):
    assert find_benchmark_passages(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()
    assert collect_matches(
        find_benchmark_passages(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        )
    ) == {(1, 2, (), ()): 1}


def test_overlap_summary_matches_reference_on_sample_data(spark, sample_data):
    rows = (
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    expected = Counter(
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in reference_search(
            rows, read_table(spark, sample_data, "benchmark").collect()
        )
    )
    summary = benchmark_overlap(spark, sample_data)
    assert (
        collect_multiset(
            summary,
            "doc_id",
            "n_words",
            "n_hit",
            "n_items",
            "items_sha256",
            "contaminated",
        )
        == expected
    )
    assert any(row[-1] for row in expected)
