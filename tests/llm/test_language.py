import numpy as np
import pytest

from lagline.llm.bloom import BitSlicedBloomFilter
from lagline.llm.documents import read_table
from lagline.llm.language import identify_language, train_language_filters
from lagline.llm.queries import language_predictions
from lagline.session import create_small_df
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)


def make_synthetic_language(seed):
    return tuple(
        generate_text(seed, 12, tuple("abcdefghijklmnopqrstuvwxyzéñж東")).split()
    )


def test_bloom_filters_have_no_false_negatives_and_estimate_false_positive_rate(spark):
    tokens = np.random.default_rng(0).integers(1 << 64, size=60_000, dtype=np.uint64)
    members = [
        (token, i % 10)
        for i, token in enumerate(tokens[:10_000].view(np.int64).tolist())
    ]
    filters = BitSlicedBloomFilter.build(
        create_small_df(spark, members, "token bigint, member_of int"),
        10,
        1000,
        max_bytes=8192,
    )
    membership = np.unpackbits(filters.masks(tokens), axis=0, bitorder="little")
    assert filters.table.value.nbytes <= 8192
    assert membership[np.arange(10_000) % 10, np.arange(10_000)].all()
    assert membership[:10, 10_000:].mean(axis=1) == pytest.approx(
        filters.false_positive_rates, abs=0.01
    )


# With 8192 bytes, the false positive rate is about 25%.
@pytest.mark.parametrize("max_bytes", [1 << 20, 8192])
def test_classifies_unseen_texts_in_more_than_eight_languages_even_with_undersized_filters(
    spark, max_bytes
):
    rows = [
        (n, generate_text(n, 80, make_synthetic_language(n % 11)), f"l{n % 11}")
        for n in range(220)
    ]
    noisy_rows = [
        (300, rows[0][1], "l1"),
        (301, rows[1][1], None),
        (302, None, "empty"),
        (303, "123", "digits"),
    ]
    model = train_language_filters(
        make_documents_df(spark, rows[:165] + noisy_rows, ", lang string"),
        max_bytes=max_bytes,
    )
    unknown_lang_row = (999, generate_text(1, 500, tuple("αβγδεζηθικλμνξοπρστυ")))
    held_out_df = make_documents_df(
        spark, [*((n, text.upper()) for n, text, _ in rows[165:]), unknown_lang_row]
    )
    *predictions, unknown_lang_prediction = sorted(
        identify_language(held_out_df, model).collect()
    )
    assert len(model.languages) == 11
    assert [row.lang_pred for row in predictions] == [lang for _, _, lang in rows[165:]]
    assert unknown_lang_prediction.score < 0.1 < min(row.score for row in predictions)


def test_edge_case_rows_and_tie_breaking(spark):
    training_rows = [
        (1, "same words", "small"),
        (2, "same words", "large"),
        (2, "same words", "large"),
    ]
    model = train_language_filters(
        make_documents_df(spark, training_rows, ", lang string")
    )
    predictions = identify_language(
        make_documents_df(spark, [*edge_case_rows(), (1, "same"), (2, "ж")]), model
    ).collect()
    assert len(predictions) == len(edge_case_rows()) + 2
    for doc_id, lang, score in predictions:
        assert (
            (lang, score) == ("und", 0)
            if doc_id in (9001, 9002, 9003, 9004)
            else lang == "large"
        )
        assert 0 <= score <= 1


def test_empty_tables(spark):
    empty_model = train_language_filters(make_documents_df(spark, [], ", lang string"))
    assert identify_language(
        make_documents_df(spark, [(1, "word")]), empty_model
    ).collect() == [(1, "und", 0)]
    assert identify_language(make_documents_df(spark, []), empty_model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    predictions = language_predictions(spark, sample_data).join(
        read_table(spark, sample_data, "documents"), "doc_id"
    )
    outcomes = collect_multiset(
        predictions.filter("held_out").selectExpr("lang = lang_pred AS right"), "right"
    )
    assert outcomes[True,] >= 0.98 * outcomes.total() > 100
