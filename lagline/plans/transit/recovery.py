"""Recovery of staging rows from the JSON dumps written by the history load."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.functions.json_values import json_integer, json_string
from lagline.operators.columns import conform_to_schema
from lagline.operators.flatten import with_hour_bucket
from lagline.plans.transit.loads import build_feed_staging, history_line_load
from lagline.plans.transit.staging import DEFAULT_LINE
from lagline.session import configure_session, create_small_df
from lagline.sinks.location import resolve_output_dir
from lagline.sinks.snapshots import SnapshotTable
from lagline.sources.dumps import explode_dump_records, parse_dumps
from lagline.sources.tables import Day, filter_by_day_range

# Parsers for the extra JSON fields that the history load adds to each record.
_EXTRA_FIELD_PARSERS = {
    "feed_day": lambda value: json_string(value).try_cast("date"),
    "pick": json_integer,
    "entity_no": lambda value: json_integer(value, "bigint"),
    "stop_pos": json_integer,
}


class ReplayMismatchError(ValueError):
    """Raised when the rows replayed from a dump differ from the rows originally loaded."""


def replay_history_dumps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: Day | None = None,
    last_day: Day | None = None,
    line: str = DEFAULT_LINE,
) -> DataFrame:
    """Rebuild a line's staging rows for a date range (all days by default) using only the dumps in `out_dir`.

    Each dump is written to a table named after it, which is overwritten only if the dump's file list has changed.
    """
    out = resolve_output_dir(configure_session(spark), out_dir)
    staging = build_feed_staging(out, line)
    snapshot_paths = []
    for dump in staging.dumps(first_day, last_day):
        table = SnapshotTable(out / "stg_transport_replayed" / staging.part / dump.name)
        file_list_hash = hashlib.sha256(
            repr([file.name for file in dump.children("part-")]).encode()
        ).hexdigest()
        if table.notes().get("files") != file_list_hash:
            raw_df = spark.read.text(dump.uri, wholetext=True).toDF("body")
            records = explode_dump_records(
                parse_dumps(raw_df, _EXTRA_FIELD_PARSERS), _EXTRA_FIELD_PARSERS
            )
            table.replace(
                conform_to_schema(
                    with_hour_bucket(records, F.lit(line), "timestamp"), staging.schema
                ),
                files=file_list_hash,
            )
        snapshot_paths.append(table.current().uri)
    df = (
        spark.read.schema(staging.schema).parquet(*snapshot_paths)
        if snapshot_paths
        else create_small_df(spark, [], staging.schema)
    )
    # Deduplicate: an interrupted load restarted with a different date range may have written a row to two dumps.
    return filter_by_day_range(
        df.distinct() if len(snapshot_paths) > 1 else df, first_day, last_day
    )


def history_dump_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    line: str = DEFAULT_LINE,
) -> DataFrame:
    """Load a line's history, rebuild it from the dumps, and raise `ReplayMismatchError` if the rows differ."""
    out_uri = resolve_output_dir(spark, out_dir).uri
    loaded_df = history_line_load(spark, data_dir, out_uri, line=line)
    replayed_df = replay_history_dumps(spark, data_dir, out_uri, line=line)
    signed_df = loaded_df.withColumn("sign", F.lit(1)).unionByName(
        replayed_df.withColumn("sign", F.lit(-1))
    )
    if (
        mismatch := signed_df.groupBy(*loaded_df.columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .first()
    ):
        raise ReplayMismatchError(
            f"loaded and replayed rows differ, for instance in {mismatch}"
        )
    return replayed_df
