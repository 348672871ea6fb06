import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lagline.llm.decision_list import first_match, learn_rules
from lagline.llm.documents import read_table
from lagline.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_quality,
    text_statistics,
)
from lagline.llm.queries import quality_verdicts
from lagline.session import create_small_df
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    alphabet = [
        "a",
        "b",
        "A",
        "#",
        "é",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\xa0",
    ]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(alphabet, k=n))) for n in range(150)
    ]
    rows += [(200, "a a a"), (201, "a a a a"), (202, "spam " * 60_000)]
    expected = Counter((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert (
        collect_multiset(
            text_statistics(make_documents_df(spark, rows)), "doc_id", *COUNT_COLUMNS
        )
        == expected
    )


def test_base_rules_apply_without_labels(spark):
    half_repeated = " ".join(["la"] * 30 + [f"w{n}" for n in range(30)])
    rows = [
        (1, generate_text(1, 49)),
        (2, generate_text(2, 50)),
        (3, half_repeated),
        (4, "la " + half_repeated),
        (5, None),
    ]
    evaluated_df = evaluate_quality(
        make_documents_df(spark, rows), labels(spark, [(2, None), (None, 0), (77, 0)])
    )
    assert sorted(
        collect_multiset(evaluated_df, "doc_id", "base_failed", "kept", "rejected_by")
    ) == [
        (1, True, False, "too short"),
        (2, False, True, None),
        (3, False, True, None),
        (4, True, False, "repetitive"),
        (5, True, False, "too short"),
    ]


def test_learn_rules_recovers_conjunction_and_second_rule_despite_label_noise(spark):
    rng = random.Random(2)
    points = [(n, rng.random(), rng.random(), rng.random()) for n in range(4000)]
    examples_df = create_small_df(
        spark, points, "id bigint, x double, y double, z double"
    )
    true_label = F.expr("(x > 0.6 AND y <= 0.4) OR z > 0.9")
    rules = learn_rules(
        examples_df, ["x", "y", "z"], true_label != (F.col("id") % 40 == 0), F.col("id")
    )
    assert {
        frozenset(condition.statistic for condition in rule.conditions)
        for rule in rules[:2]
    } == {
        frozenset("xy"),
        frozenset("z"),
    }
    assert examples_df.where(first_match(rules).isNotNull() != true_label).count() < 40
    assert examples_df.where(F.expr(str(rules[0])) != rules[0].holds()).isEmpty()


def test_drop_low_quality_filters_unlabelled_rows_and_preserves_columns(spark):
    transforms = [str, str.upper, str, lambda text: text.replace(" ", " ## "), str]
    rows = [(n, transforms[n % 5](generate_text(n, 60 + n % 40))) for n in range(300)]
    label_rows = [(n, int(n % 5 % 2 == 0)) for n in range(200)]
    extra_rows = [
        (900, generate_text(900, 80)),
        (900, generate_text(900, 80)),
        (None, generate_text(901, 80)),
    ]
    docs_df = make_documents_df(
        spark, [*rows, *extra_rows, (900, "short"), (None, None)]
    )
    filtered_df = drop_low_quality(docs_df, labels(spark, label_rows + label_rows[:20]))
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(filtered_df, "doc_id", "text") == Counter(
        [row for row in rows if row[0] % 5 % 2 == 0] + extra_rows
    )


def test_empty_tables(spark):
    assert evaluate_quality(make_documents_df(spark, []), labels(spark, [])).isEmpty()


def test_text_statistics_use_no_python_udfs(spark):
    plan = (
        text_statistics(make_documents_df(spark, edge_case_rows()))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_quality_verdicts_agree_with_labels_on_sample_data(spark, sample_data):
    evaluated_df = quality_verdicts(spark, sample_data).where("NOT base_failed")
    confusion_matrix = collect_multiset(
        evaluated_df.join(read_table(spark, sample_data, "labels"), "doc_id"),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
