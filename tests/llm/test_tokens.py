import json
import zlib
from collections import Counter
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lagline.llm import chunks
from lagline.llm.batches import slice_by_bytes
from lagline.llm.documents import read_table
from lagline.llm.queries import (
    COUNT_TOKENIZER,
    PIECE_MODEL,
    SHARD_TOKENIZER,
    token_counts,
    token_shard_contents,
)
from lagline.llm.token_counts import count_tokens
from lagline.llm.token_shards import write_token_shards
from lagline.llm.tokenizer import ChunkedTokenizer, read_tokenizer_file
from lagline.llm.wavelet import WaveletMatrix, encode_bit_planes
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
    tokenizer_path,
)

TOKENIZER_FILES = (SHARD_TOKENIZER, COUNT_TOKENIZER, PIECE_MODEL)
TEXT_FRAGMENTS = [
    *"    \n\n\t\r\x0b\x1c\x85\xa0  　.,;1éΣ東😀▁́",
    "'s",
    "'",
    "the",
    "Word",
    "<|endoftext|>",
    "<s>",
]


@cache
def library(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def chunked(name):
    return ChunkedTokenizer(read_tokenizer_file(name), name.endswith(".model"))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=3,
        max_size=6,
    )
)
def test_chunking_preserves_token_ids(name, texts):
    ids, offsets = chunked(name).encode(pa.array(texts))
    assert chunked(name).cuts_before
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(library(name), texts)
    )


def test_prefix_space_tokenizer_splits_only_before_spaces():
    config = json.loads(read_tokenizer_file(SHARD_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert ChunkedTokenizer(json.dumps(config).encode(), False).cuts_before == b" "


def test_encoding_is_correct_when_chunk_cache_is_full(monkeypatch):
    monkeypatch.setattr(chunks, "_CACHED_CHUNKS", 50)
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert chunked(SHARD_TOKENIZER).encode(pa.array([text]))[0].tolist() == library(
            SHARD_TOKENIZER
        )(text)


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["éé", "abc", "", "x" * 50, "a", "b"])
    assert [(batch.start, batch.stop) for batch in slice_by_bytes(texts, 6)] == [
        (0, 1),
        (1, 3),
        (3, 4),
        (4, 6),
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    expected = Counter(
        (doc_id, len(text.encode()), len(library(name)(text))) for doc_id, text in rows
    )
    counts_df = count_tokens(
        make_documents_df(spark, edge_case_rows()), name, batch_bytes=1000
    )
    assert collect_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == expected
    assert count_tokens(make_documents_df(spark, []), name).isEmpty()


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(0, 2), (1, 1), (64, 2), (129, 300), (70_000, 50_000), (500, 1 << 32)],
)
def test_wavelet_matrix_queries_match_plain_array(length, alphabet):
    ids = np.random.default_rng(length).integers(alphabet, size=length)
    matrix = WaveletMatrix(encode_bit_planes(ids), length)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {*ids[:20].tolist(), 0, -1, alphabet, 1 << 40}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.rank(np.array([token]), length // 2) == np.sum(
            ids[: length // 2] == token
        )


def test_shards_store_corpus_in_order_and_support_queries(spark, like_a_cluster, out):
    rows = edge_case_rows() + [(n * 7 % 100, generate_text(n, n)) for n in range(100)]
    shards = write_token_shards(
        make_documents_df(spark, rows),
        out.uri,
        SHARD_TOKENIZER,
        end_id=2,
        shard_tokens=1000,
    )
    stored_rows = shards.documents().orderBy("start").collect()
    sequences = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows]
    expected = Counter(
        (doc_id, (*library(SHARD_TOKENIZER)(text or ""), 2)) for doc_id, text in rows
    )
    assert Counter(zip((row.doc_id for row in stored_rows), sequences)) == expected
    assert [row.doc_id for row in stored_rows] == sorted(
        row[0] for row in rows if row[0] is not None
    ) + [None, None]
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        list(map(len, sequences))
    ).tolist()
    assert len(list(Path(out.uri, "shards").glob("*.zstd.parquet"))) > 10

    corpus = list(chain.from_iterable(sequences))
    token = corpus[50]
    assert dict(shards.count([2, token, 1 << 20]).collect()) == {
        2: corpus.count(2),
        token: corpus.count(token),
    }
    assert (
        sorted(shards.between(900, 5000).collect()) == list(enumerate(corpus))[900:5000]
    )
    assert collect_multiset(
        shards.occurrences(token), "doc_id", "offset", "position"
    ) == Counter(
        (row.doc_id, offset, row.start + offset)
        for row, ids in zip(stored_rows, sequences)
        for offset in np.flatnonzero(np.equal(ids, token))
    )


def test_write_token_shards_handles_empty_table(spark, out):
    shards = write_token_shards(
        make_documents_df(spark, []), out.uri, SHARD_TOKENIZER, end_id=2
    )
    assert shards.documents().isEmpty() and shards.count([2]).isEmpty()


def test_token_queries_match_reference_on_sample_data(spark, small_data):
    start = 0
    expected_contents = Counter()
    expected_counts = Counter()
    for doc_id, text in sorted(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array([*library(SHARD_TOKENIZER)(text), 2], "<u4")
        n_tokens = len(library(COUNT_TOKENIZER)(text))
        expected_contents[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        expected_counts[doc_id, len(text.encode()), n_tokens, n_tokens > 2048] += 1
        start += len(ids)
    assert (
        collect_multiset(
            token_shard_contents(spark, small_data),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected_contents
    )
    assert (
        collect_multiset(
            token_counts(spark, small_data),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected_counts
    )
