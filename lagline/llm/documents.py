"""Read the corpus tables and join per-document findings back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.session import configure_session
from lagline.sinks.location import Location

_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return configure_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning only if it is too small to give every core an input split."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Location(spark, str(data_dir)) / "documents.parquet"
    ).size() < n_cores * _MIN_SPLIT_BYTES
    return docs.repartition(n_cores) if is_small else docs


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by the empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def row_key() -> Column:
    """Return the join key for findings. Its text hash distinguishes different texts with a duplicate or null `doc_id`."""
    return F.struct(
        doc_id(), F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    ).alias("key")


def with_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join findings (at most one row per `key`) to the documents, nesting the original columns in a `row` struct.

    Findings grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return docs.select(row_key(), F.struct("*").alias("row")).join(
        findings.hint("shuffle_hash"), "key", how
    )


def exclude_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents whose `key` is not in `findings`, using an anti join."""
    return with_findings(docs, findings.select("key"), "left_anti").select("row.*")
