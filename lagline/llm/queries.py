"""Queries that run each operator on a data directory's `documents` table and return one summary row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.llm import quality
from lagline.llm.decontamination import find_benchmark_passages
from lagline.llm.documents import read_documents, read_table
from lagline.llm.language import identify_language, train_language_filters
from lagline.llm.licenses import BASE_PHRASES, scan_licenses
from lagline.llm.line_dedup import dedup_lines
from lagline.llm.near_duplicates import cluster_by_jaccard
from lagline.llm.pii import detect_pii
from lagline.llm.segmentation import encode_pieces
from lagline.llm.token_counts import count_tokens
from lagline.llm.token_shards import write_token_shards
from lagline.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
SHARD_TOKENIZER = "byte_bpe_50k.json"
COUNT_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 2048
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def _join_with_commas(values: Column | str) -> Column:
    return F.array_join(values, ",")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed rules and those learned from `labels`."""
    evaluated = quality.evaluate_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return evaluated.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from `benchmark`, and summarize the matching items."""
    matches = find_benchmark_passages(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return matches.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            _join_with_commas(F.sort_array(F.col("item_ids").cast("array<string>"))),
            256,
        ).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "spans",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that also appear in a document with a smaller id, and hash the remaining text."""
    deduplicated = dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labeled documents outside a 20% holdout set."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = identify_language(
        docs, train_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's email, IP, card and phone spans, plus all of its PII spans."""

    def format_spans(spans: Column) -> Column:
        return _join_with_commas(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            )
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_shard_contents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, length and token id checksum."""
    docs = read_documents(spark, data_dir)
    shards = write_token_shards(
        docs, out_dir or new_scratch_path(spark), SHARD_TOKENIZER, EOS_TOKEN_ID
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best one round-trips."""
    return encode_pieces(read_documents(spark, data_dir), PIECE_MODEL).withColumn(
        "n_pieces", F.size("ids")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the three most common license phrases in each document, and list its labels from all notices and tags."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice.phrase.isin(*BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        _join_with_commas(F.sort_array(F.array_distinct("base.label"))).alias(
            "base_labels"
        ),
        _join_with_commas("labels").alias("labels"),
        "score",
        "category",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts = count_tokens(read_documents(spark, data_dir), COUNT_TOKENIZER)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
