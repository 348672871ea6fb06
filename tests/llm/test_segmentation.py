import random
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from lagline.llm.lattice import MERGE_ORDER_PENALTY, PieceTrie
from lagline.llm.queries import PIECE_MODEL, piece_segmentations
from lagline.llm.segmentation import (
    Segmenter,
    decode_pieces,
    encode_pieces,
    segmentation_at_rank,
)
from lagline.llm.tokenizer import read_tokenizer_file
from lagline.session import create_small_df
from tests.llm.corpus import collect_multiset, make_documents_df, edge_case_rows

N_BEST = 6


@cache
def segmenter():
    return Segmenter(read_tokenizer_file(PIECE_MODEL), N_BEST)


@cache
def library():
    return sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer_file(PIECE_MODEL)
    )


def ranked_segmentations(segment_fn, text):
    ids, scores, alternatives, _ = segment_fn(pa.array(["a text before", text]))
    ranked = [(scores[1], tuple(ids[1].as_py()))]
    for alternative in alternatives[1]:
        edited_ids = ids[1].as_py()
        for start, end, pieces in reversed(alternative["edits"]):
            edited_ids[start:end] = pieces
        ranked.append((alternative["score"], tuple(edited_ids)))
    return ranked


def all_segmentations(text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        head = (library().piece_to_id(text[:length].replace(" ", "▁")),)
        if head == (library().unk_id(),):
            head = (
                tuple(
                    library().piece_to_id(f"<0x{byte:02X}>")
                    for byte in text[0].encode()
                )
                if length == 1
                else ()
            )
        if head:
            yield from (head + rest for rest in all_segmentations(text[length:]))


@cache
def score_by_hand(ids):
    """Sum the piece scores, penalizing each non-byte piece unless SentencePiece's encoding of that prefix ends with it."""
    if not ids:
        return 0
    follows_merge_order = library().is_byte(ids[-1]) or library().encode(
        library().decode(list(ids))
    )[-1:] in ([], [ids[-1]])
    return (
        score_by_hand(ids[:-1])
        + segmenter().pieces.scores[ids[-1]]
        - (0 if follows_merge_order else MERGE_ORDER_PENALTY)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*"  \n.1éж𓀀a", "the", "ing"]), min_size=1, max_size=6
    ).map("".join)
)
def test_n_best_search_matches_brute_force(text):
    scores = {ids: score_by_hand(ids) for ids in all_segmentations(" " + text)}
    ranked = ranked_segmentations(segmenter(), text)
    assert [score for score, _ in ranked] == sorted(scores.values(), reverse=True)[
        :N_BEST
    ]
    assert len(set(ranked)) == len(ranked) and all(
        scores[ids] == score for score, ids in ranked
    )
    assert list(ranked[0][1]) == library().encode(text)


def test_best_path_matches_bpe_encoding():
    rng = random.Random(7)
    pieces = [
        library().id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(len(library()))
    ]
    texts = pieces + ["".join(rng.choices(pieces, k=5)) for _ in range(20_000)]
    texts += [
        pattern * n_repeats
        for pattern in (" ", "-", "=", ".", "a", "ab", " \n", "é", "*/")
        for n_repeats in range(1, 70)
    ]
    texts += [text.replace("▁", "") for _, text in edge_case_rows() if text]
    assert segmenter()(pa.array(texts))[0].to_pylist() == library().encode(texts)


def test_unigram_n_best_matches_sentencepiece():
    model = sentencepiece_model_pb2.ModelProto.FromString(
        read_tokenizer_file(PIECE_MODEL)
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(model.pieces, segmenter().pieces.scores):
        piece.score = score
    model_bytes = model.SerializeToString()
    text = "Unbelievably, the segmentations of\nthis sentence agree."
    expected = sentencepiece.SentencePieceProcessor(
        model_proto=model_bytes
    ).nbest_encode_as_ids(text, 20)
    assert [
        list(ids) for _, ids in ranked_segmentations(Segmenter(model_bytes, 20), text)
    ] == expected
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        PieceTrie(model.SerializeToString())


def test_long_text_without_spaces_is_split_into_short_chunks():
    texts = pa.array(["東京は晴れ、明日は雨。" * 50_000])
    assert max(map(len, segmenter().pieces.cut(texts)[0].unique().to_pylist())) < 10
    assert segmenter()(texts)[-1].to_pylist() == [True]


def test_every_segmentation_round_trips(spark):
    encoded_df = encode_pieces(
        make_documents_df(spark, edge_case_rows()), PIECE_MODEL, n_best=3
    ).cache()
    expected = Counter((doc_id, text or "") for doc_id, text in edge_case_rows())
    assert collect_multiset(encoded_df, "round_trip") == {
        (True,): len(edge_case_rows())
    }
    for rank in range(3):
        decoded_df = decode_pieces(
            encoded_df.withColumn("ids", segmentation_at_rank(rank)), PIECE_MODEL
        )
        assert collect_multiset(decoded_df, "doc_id", "text") == expected
    assert encoded_df.filter("doc_id = 9001").collect() == [(9001, [], 0, [], True)]
    assert encoded_df.filter(
        segmentation_at_rank(1) == segmentation_at_rank(2)
    ).isEmpty()
    encoded_df.unpersist()


def test_decode_handles_null_control_and_invalid_ids(spark):
    word_id = library().piece_to_id("▁the")
    partial_utf8_id = library().piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, [1, word_id, None, -7, 99_999, word_id, 2]),
        (3, [partial_utf8_id]),
    ]
    decoded_df = decode_pieces(
        create_small_df(spark, rows, "doc_id bigint, ids array<int>"), PIECE_MODEL
    )
    assert sorted(decoded_df.collect()) == [(1, ""), (2, "the the"), (3, "�")]


def test_encode_handles_empty_table_and_n_best_of_one(spark):
    assert encode_pieces(make_documents_df(spark, []), PIECE_MODEL).isEmpty()
    assert (
        encode_pieces(make_documents_df(spark, [(1, "plain")]), PIECE_MODEL, n_best=1)
        .first()
        .alternatives
        == []
    )


def test_piece_segmentations_match_sentencepiece_on_sample_data(spark, small_data):
    texts_by_doc = dict(
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = dict(
        piece_segmentations(spark, small_data).select("doc_id", "ids").collect()
    )
    assert {
        doc_id: library().decode(ids) for doc_id, ids in ids_by_doc.items()
    } == texts_by_doc
    assert ids_by_doc == {
        doc_id: library().encode(text) for doc_id, text in texts_by_doc.items()
    }
