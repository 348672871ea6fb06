"""Pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the data directory, which also
contains the `labels` and `benchmark` tables. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.llm.decontamination import drop_contaminated
from lagline.llm.documents import read_documents, read_table
from lagline.llm.line_dedup import drop_duplicate_lines
from lagline.llm.near_duplicates import drop_near_duplicates
from lagline.llm.quality import drop_low_quality
from lagline.llm.queries import PIECE_MODEL
from lagline.llm.segmentation import encode_pieces
from lagline.sinks.location import resolve_output_dir
from lagline.sinks.snapshots import SnapshotTable


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also occur in a document with a lower id and recompute `n_chars`. No rows are dropped."""
    deduplicated = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each document's SentencePiece ids and n-best segmentations. Null and empty texts produce none."""
    return encode_pieces(docs, PIECE_MODEL)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each stage writes Parquet under `out_dir`, which the next stage reads.

    Rerunning with the same `out_dir` resumes after the last completed stage.
    """
    docs = read_documents(spark, sf_dir)
    output_path = resolve_output_dir(spark, out_dir)
    for name, stage in STAGES:
        table = SnapshotTable(output_path / name)
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs
