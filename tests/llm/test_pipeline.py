import pytest

import corpus_pipeline
from lagline.llm.queries import PIECE_MODEL
from lagline.llm.segmentation import decode_pieces
from lagline.session import create_small_df
from lagline.sinks.snapshots import SnapshotTable
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text


def write_documents(spark, data_dir, rows):
    docs_df = make_documents_df(
        spark,
        [(doc_id, text, text and len(text) or None) for doc_id, text in rows],
        ", n_chars bigint",
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    create_small_df(spark, [(1, 1)], "doc_id bigint, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    benchmark_df = create_small_df(
        spark, [(1, generate_text(50, 20))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir), docs_df.dtypes


def test_pipeline_chains_stages_and_resumes_from_snapshots(
    spark, tmp_path, out, monkeypatch
):
    footer = generate_text(40, 12)
    rows = [
        (1, f"{generate_text(1, 100)}\n{footer}"),
        (2, f"{generate_text(2, 100)}\n{footer}"),
        (3, "buy now " * 60),
        (4, generate_text(2, 102)),
        (5, f"{generate_text(5, 80)} {generate_text(50, 20)}"),
    ]
    data_dir, input_dtypes = write_documents(spark, tmp_path, rows + edge_case_rows())
    encoded_df = corpus_pipeline.run(spark, data_dir, out.uri)

    stage_dfs = [
        SnapshotTable(out / name).read() for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == input_dtypes and df.filter("n_chars != length(text)").isEmpty()
        for df in stage_dfs
    )
    doc_ids_by_stage = [
        sorted(row.doc_id for row in df.filter("doc_id BETWEEN 1 AND 5").collect())
        for df in stage_dfs
    ]
    assert doc_ids_by_stage == [[1, 2, 4, 5], [1, 2, 4, 5], [1, 2, 5], [1, 2]]
    decoded_df = decode_pieces(encoded_df.filter("doc_id < 9000"), PIECE_MODEL)
    assert sorted(decoded_df.collect()) == [rows[0], (2, generate_text(2, 100))]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert (
        corpus_pipeline.run(spark, data_dir, out.uri).count() == stage_dfs[-1].count()
    )


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir, _ = write_documents(spark, tmp_path, edge_case_rows())
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert [
        stage(spark, docs_df, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [7, 14, 11, 14, 14]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])[0]).isEmpty()
