"""Streaming ingestion of weather documents."""

from pyspark.sql import DataFrame, SparkSession

from lagline.functions.clock import month_start
from lagline.plans.weather.loads import set_unusable_aside
from lagline.session import cached, ensure_min_partitions
from lagline.sinks.location import resolve_output_dir
from lagline.sinks.revised import RevisedTable
from lagline.sources.schemas import WEATHER_VARIABLES
from lagline.sources.tables import TableReader
from lagline.sources.weather_documents import (
    REVISION_ORDER,
    hourly_rows,
    parse_documents,
)
from lagline.streaming.runner import run_stream

_MERGE_KEY = ("site", "kind", "timestamp_rounded")


def _extract_hourly_rows(parsed_df: DataFrame) -> DataFrame:
    hourly_df = hourly_rows(parsed_df).dropna(subset=["timestamp_rounded"])
    period = month_start("timestamp_rounded").alias("period")
    return hourly_df.select(
        *_MERGE_KEY, "doc_id", "fetched_at", *WEATHER_VARIABLES, "hour_pos", period
    )


def stream_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert incoming weather documents into an hourly table, keeping the latest fetch regardless of arrival order."""
    tables = TableReader(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    table = RevisedTable(
        output_dir / "weather_hourly", "period", _MERGE_KEY, REVISION_ORDER
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_documents(ensure_min_partitions(batch_df))) as parsed_df:
            set_unusable_aside(parsed_df, output_dir)
            table.merge(_extract_hourly_rows(parsed_df))

    documents = tables.stream("weather_documents", files_per_batch)
    run_stream(
        documents.writeStream.foreachBatch(upsert_batch),
        output_dir,
        "weather_hourly",
        poll_seconds,
    )
    return table.read(_extract_hourly_rows(parse_documents(documents)).schema).drop(
        "hour_pos", "period"
    )
