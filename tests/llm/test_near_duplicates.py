import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from lagline.llm import bloom, near_duplicates
from lagline.llm.chosen_path import ChosenPathLSH
from lagline.llm.components import connected_components
from lagline.llm.documents import read_table
from lagline.llm.near_duplicates import drop_near_duplicates, cluster_by_jaccard
from lagline.llm.queries import near_duplicate_classes
from lagline.session import scratch_table, create_small_df
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    edge_case_rows,
    split_words,
    generate_text,
)

RESULT_COLUMNS = ("doc_id", "class_id", "n_links")


def reference_similarity_join(rows):
    shingle_sets = []
    for _, text in rows:
        words = split_words(text)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else {text or ""}
        )
    neighbors = defaultdict(set)
    for (left_idx, left), (right_idx, right) in combinations(
        enumerate(shingle_sets), 2
    ):
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                neighbors[left_idx].add(right_idx)
                neighbors[right_idx].add(left_idx)
    result = Counter()
    for row_idx, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {row_idx}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        doc_ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        result[doc_id, min(doc_ids, default=None), len(neighbors[row_idx])] += 1
    return result


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_dense_clusters_chains_and_shared_passages_match_brute_force(
    spark, like_a_cluster
):
    texts = [
        apply_random_edits(generate_text(1, 120), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    texts += [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 240, 8)
    ]
    texts += [
        f"{generate_text(3, 80)} {generate_text(100 + n, 2 + n // 2)}"
        for n in range(100)
    ]
    texts += [generate_text(4, 60)] * 50 + [
        generate_text(4, 60).replace(" ", ", "),
        generate_text(4, 61),
        "a b",
        "A, b!",
        "a b c",
        "---",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    lsh = ChosenPathLSH(recall=0.999, depths=(1, 2, 4), bucket_limit=4)
    assert collect_multiset(
        cluster_by_jaccard(
            make_documents_df(spark, rows), paths=lsh, block_shingles=3000
        ),
        *RESULT_COLUMNS,
    ) == reference_similarity_join(rows)


def test_large_cluster_core_skips_tiled_comparison(spark, monkeypatch):
    texts = [
        apply_random_edits(generate_text(1, 300), seed, 1 + seed % 2)
        for seed in range(150)
    ]
    texts += [
        apply_random_edits(generate_text(2, 300), seed, 1 + seed % 20)
        for seed in range(150)
    ]
    rows = list(enumerate(texts + texts[140:160]))
    tiled_doc_ids = []
    original_check_tiles = near_duplicates._check_tiles

    def spy_check_tiles(docs_df, assignments_df, *args):
        tiled_doc_ids.extend(row.key.doc_id for row in assignments_df.collect())
        return original_check_tiles(docs_df, assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_check_tiles", spy_check_tiles)
    assert collect_multiset(
        cluster_by_jaccard(make_documents_df(spark, rows), block_shingles=3000),
        *RESULT_COLUMNS,
    ) == reference_similarity_join(rows)
    assert min(tiled_doc_ids) >= 150


def test_texts_without_candidates_are_not_shuffled(spark, monkeypatch):
    rows = [
        *((n, generate_text(n, 100)) for n in range(300)),
        (None, apply_random_edits(generate_text(7, 100), 1, 1)),
    ]
    join_input_counts = []
    original_with_findings = near_duplicates.with_findings

    def spy_with_findings(texts_df, *args):
        join_input_counts.append(texts_df.count())
        return original_with_findings(texts_df, *args)

    monkeypatch.setattr(near_duplicates, "with_findings", spy_with_findings)
    assert collect_multiset(
        cluster_by_jaccard(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == reference_similarity_join(rows)
    assert join_input_counts == [2]


def test_undersized_bloom_filter_has_no_false_negatives_or_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "SIEVE_WORDS", 2)
    id_counts = collect_multiset(
        bloom.bloom_prefilter(spark.range(1000), F.col("id"), spark.range(0, 1000, 10)),
        "id",
    )
    assert all(id_counts[n,] == 1 for n in range(0, 1000, 10)) and len(id_counts) < 1000


def test_meets_target_recall_at_threshold_with_no_false_positives(spark):
    at_threshold = [
        (2 * n + side, generate_text(n, 44 + 10 * side))
        for n in range(500)
        for side in (0, 1)
    ]
    below_threshold = [
        (2 * n + side, generate_text(n, 43 + 11 * side))
        for n in range(500, 700)
        for side in (0, 1)
    ]
    clusters_df = cluster_by_jaccard(
        make_documents_df(spark, at_threshold + below_threshold),
        paths=ChosenPathLSH(recall=0.9, depths=(5,)),
    )
    matched_ids = [row.doc_id for row in clusters_df.filter("n_links > 0").collect()]
    assert len(matched_ids) >= 0.88 * len(at_threshold) and max(matched_ids) < len(
        at_threshold
    )
    assert ChosenPathLSH(recall=0.9).n_runs < ChosenPathLSH(recall=0.99).n_runs


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(6).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:])] + [
        (500, n) for n in range(100, 200)
    ] * 2
    roots_df = connected_components(
        create_small_df(spark, edges, "node bigint, root bigint"), scratch_table
    )
    assert sorted(roots_df.collect()) == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 200), 500)
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    duplicates = [
        (3, text),
        (3, text),
        (8, apply_random_edits(text, 1, 1)),
        (None, text),
    ]
    docs_df = make_documents_df(
        spark, [*duplicates, (3, other_text), (5, ""), (4, None)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(3, text), (3, other_text), (4, None)]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_near_duplicate_classes_match_reference_on_sample_data(spark, sample_data):
    rows = (
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    assert collect_multiset(
        near_duplicate_classes(spark, sample_data), *RESULT_COLUMNS
    ) == reference_similarity_join(rows)
