"""Streaming jobs that consume the decoded feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.functions.clock import month_start, nearest_hour
from lagline.operators.columns import conform_to_schema
from lagline.operators.flatten import (
    DELAY_FIELDS,
    TIMED_DELAY_FIELDS,
    explode_stop_updates,
    flatten_trip_updates,
    warn_on_invalid_timestamps,
)
from lagline.operators.lookup import null_safe_join, join_stream, build_lookup_table
from lagline.operators.metrics import partial_delay_aggregates
from lagline.operators.sampling import limit_per_group
from lagline.operators.timetable import line_by_trip, with_line
from lagline.plans.transit.loads import FEED_ROW_KEY
from lagline.plans.transit.staging import CAP_GROUP_COLUMNS, DEFAULT_CAP
from lagline.session import cached
from lagline.sinks.location import resolve_output_dir
from lagline.sinks.partitioned import PartitionedTable
from lagline.sinks.revised import RevisedTable
from lagline.sinks.snapshots import SnapshotTable, VersionStore
from lagline.sources.tables import TableReader
from lagline.streaming.runner import run_stream


class OutOfOrderError(ValueError):
    """Raised when entities arrive after entities with a higher `entity_no` have been processed."""


def _hourly_stop_updates(updates: DataFrame) -> DataFrame:
    return explode_stop_updates(
        updates.withColumn("timestamp_rounded", nearest_hour(F.col("update_ts")))
    )


def stream_live_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a live table holding the latest snapshot of the whole network.

    A snapshot may span several micro-batches; late rows from older snapshots are ignored.
    """
    tables = TableReader(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    table = SnapshotTable(output_dir / "live_network")

    def flatten_entities(entities: DataFrame) -> DataFrame:
        stop_fields = ("stop_sequence", "stop_id", "arrival_delay", "departure_delay")
        updates = with_line(
            flatten_trip_updates(entities, stop_fields),
            tables["trips"],
            tables["routes"],
        )
        return explode_stop_updates(updates).select(
            *FEED_ROW_KEY, "feed_ts", "trip_id", "bus_nbr", "direction_id", *stop_fields
        )

    def refresh_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        latest_ts = batch_df.agg(F.unix_micros(F.max("feed_ts"))).first()[0]
        stored_ts = table.notes().get("snapshot")
        if latest_ts is None or (stored_ts is not None and latest_ts < stored_ts):
            return
        snapshot_df = flatten_entities(
            batch_df.filter(F.col("feed_ts") == F.timestamp_micros(F.lit(latest_ts)))
        )
        if latest_ts == stored_ts:
            snapshot_df = snapshot_df.unionByName(table.read()).dropDuplicates(
                list(FEED_ROW_KEY)
            )
        table.replace(snapshot_df, snapshot=latest_ts)

    live_stream = tables.stream("feed_entities", files_per_batch).filter(
        F.col("source") == "live"
    )
    run_stream(
        live_stream.writeStream.foreachBatch(refresh_snapshot),
        output_dir,
        "live_network",
        poll_seconds,
    )
    return (
        table.read()
        if table.exists()
        else flatten_entities(tables.feed("live").limit(0))
    )


def stream_archive_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Flatten incoming archive entities, join each trip's route and direction, and append to a table partitioned by day."""
    tables = TableReader(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    archive_stream = tables.stream("feed_entities", files_per_batch).filter(
        F.col("source") == "archive"
    )
    trip_lookup = build_lookup_table(
        tables["trips"], "trip_id", ["route_id", "direction_id"]
    )
    updates = join_stream(
        flatten_trip_updates(archive_stream, TIMED_DELAY_FIELDS),
        trip_lookup,
        "trip_id",
        "entity_no",
    )
    observations = explode_stop_updates(updates).select(
        *FEED_ROW_KEY,
        *(
            "feed_day",
            "update_ts",
            "trip_id",
            "route_id",
            "direction_id",
            "start_date",
            "vehicle_id",
        ),
        *TIMED_DELAY_FIELDS,
    )
    table = PartitionedTable(output_dir / "observations", "feed_day")
    # The file sink records the files of committed batches in its metadata log, and readers see only those files.
    writer = (
        observations.writeStream.format("parquet")
        .partitionBy(table.partition)
        .option("path", table.root.uri)
    )
    run_stream(writer, output_dir, "observations", poll_seconds)
    return table.read(observations.schema)


def stream_hourly_delay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    late_limit: str | None = None,
) -> DataFrame:
    """Maintain running departure delay aggregates per line and hour.

    By default, late data is always included, at the cost of one state row per line and hour. A
    `late_limit` such as '7 days' sets a watermark that finalizes older hours and evicts their
    state. The timetable is read when the stream starts.
    """
    tables = TableReader(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    key_columns = ["bus_nbr", "timestamp_rounded"]
    updates = flatten_trip_updates(
        tables.stream("feed_entities", files_per_batch), ["departure_delay"]
    )
    updates_with_line = join_stream(
        updates, line_by_trip(tables["trips"], tables["routes"]), "trip_id", "entity_no"
    )
    departures = _hourly_stop_updates(updates_with_line).dropna(
        subset=["timestamp_rounded", "departure_delay"]
    )
    if late_limit:
        departures = departures.withWatermark("timestamp_rounded", late_limit)
    delay_stats = (
        departures.groupBy(*key_columns)
        .agg(*partial_delay_aggregates(), F.max("departure_delay").alias("max_delay"))
        .select(
            *key_columns,
            "n",
            (F.col("n_late") / F.col("n")).alias("late_share"),
            (F.col("delay_sum") / F.col("n")).alias("mean_delay"),
            "max_delay",
            month_start("timestamp_rounded").alias("period"),
        )
    )
    table = RevisedTable(
        output_dir / "hourly_delay", "period", key_columns, order=["n"]
    )
    writer = delay_stats.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.merge(batch_df)
    )
    warn_on_invalid_timestamps(tables["feed_entities"])
    run_stream(writer, output_dir, "hourly_delay", poll_seconds)
    return table.read(delay_stats.schema).drop("period")


def stream_group_cap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Keep only the first `cap` observations per line, hour, direction and stop, ordered by `entity_no`.

    Files may be read in any order: each batch processes all landed entities up to its maximum `entity_no`.
    An entity that lands after a higher `entity_no` was processed fails the stream with `OutOfOrderError`.

    The output table doubles as the job's state: each batch looks up the existing row counts of its
    groups, reading only the affected hours. No streaming state is retained for old hours.
    """
    tables = TableReader(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    table = PartitionedTable(output_dir / "capped_observations", "period")
    group_columns = ["bus_nbr", *CAP_GROUP_COLUMNS]
    progress_store = VersionStore(output_dir / "capped_observations_progress")
    entity_no = F.col("entity_no")
    schema = """
        entity_no bigint, stop_pos int, bus_nbr string, timestamp_rounded timestamp, direction_id int,
        stop_sequence int, pick int, arrival_delay int, departure_delay int, period date"""

    def append_capped_rows(entities: DataFrame, is_processed: Column) -> None:
        updates = with_line(
            flatten_trip_updates(entities, DELAY_FIELDS),
            tables["trips"],
            tables["routes"],
        )
        candidates = _hourly_stop_updates(updates.dropna(subset=["bus_nbr"]))
        capped_df = limit_per_group(
            candidates, group_columns, FEED_ROW_KEY, cap
        ).withColumn("period", month_start("timestamp_rounded"))
        with cached(conform_to_schema(capped_df, schema)) as incoming_df:
            # Rows that an interrupted attempt wrote for these same entities must not count toward the cap on retry.
            existing_df = table.read(schema).filter(
                is_processed & table.near(incoming_df, "timestamp_rounded")
            )
            existing_counts = existing_df.groupBy(*group_columns).agg(
                F.max("pick").alias("taken")
            )
            overall_rank = F.col("pick") + F.coalesce("taken", F.lit(0))
            ranked_df = null_safe_join(
                incoming_df, existing_counts, group_columns, "left"
            ).withColumn("pick", overall_rank)
            table.append_missing(
                ranked_df.filter(F.col("pick") <= cap).drop("taken"), FEED_ROW_KEY
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress, (batch_min, batch_max) = (
            progress_store.notes(),
            batch_df.agg(F.min(entity_no), F.max(entity_no)).first(),
        )
        if batch_max is None:
            return
        is_processed = entity_no <= progress["up_to"] if progress else F.lit(False)
        if (
            progress
            and batch_min <= progress["up_to"]
            and tables["feed_entities"].filter(is_processed).count()
            > progress["n_entities"]
        ):
            raise OutOfOrderError(
                f"entities with lower numbers landed after entity {progress['up_to']} was handled"
            )
        if not progress or batch_max > progress["up_to"]:
            # Without `files_per_batch`, the batch already contains all newly landed entities.
            entities = (
                tables["feed_entities"] if files_per_batch else batch_df
            ).filter(~is_processed & (entity_no <= batch_max))
            append_capped_rows(entities, is_processed)
            progress_store.note(
                up_to=batch_max,
                n_entities=progress.get("n_entities", 0) + entities.count(),
            )

    writer = tables.stream("feed_entities", files_per_batch).writeStream.foreachBatch(
        process_batch
    )
    run_stream(writer, output_dir, "capped_observations", poll_seconds)
    return table.read(schema).drop("period")
