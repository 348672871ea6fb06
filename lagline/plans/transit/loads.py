"""Jobs that load the transport staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.operators.columns import (
    validate_primary_key,
    get_max_id,
    generate_surrogate_key,
)
from lagline.operators.flatten import (
    DELAY_FIELDS,
    TIMED_DELAY_FIELDS,
    explode_stop_updates,
    flatten_trip_updates,
    with_hour_bucket,
)
from lagline.operators.timetable import get_trips_for_lines, with_line
from lagline.plans.transit.staging import (
    DEFAULT_CAP,
    DEFAULT_LINE,
    LIVE_STAGING_TABLE,
    ArchiveStaging,
    Days,
    sample_capped_observations,
    resolve_day_range,
    load_days_with_bisection,
)
from lagline.session import (
    cached,
    scratch_table,
    create_small_df,
    ensure_min_partitions,
)
from lagline.sinks.location import Location, resolve_output_dir
from lagline.sinks.partitioned import PartitionedTable
from lagline.sinks.snapshots import SnapshotTable
from lagline.sources.dumps import get_latest_dumps, explode_dump_records, parse_dumps
from lagline.sources.schemas import OBSERVATION_SCHEMA, OBSERVATION_COLUMNS
from lagline.sources.tables import Day, TableReader, filter_by_day_range

# Composite key that uniquely identifies a stop update in the feed.
FEED_ROW_KEY = ("entity_no", "stop_pos")


def build_feed_staging(out: Location, line: str = DEFAULT_LINE) -> ArchiveStaging:
    """Return the archive staging partition for the decoded feed, with loads tracked per day."""
    schema = (
        f"feed_day date, {OBSERVATION_SCHEMA}, pick int, entity_no bigint, stop_pos int"
    )
    return ArchiveStaging(
        out, "feed", line, schema=schema, row_key=FEED_ROW_KEY, units="feed_day date"
    )


def build_dump_staging(out: Location, line: str = DEFAULT_LINE) -> ArchiveStaging:
    """Return the archive staging partition for replayed JSON dumps, with loads tracked per dump."""
    schema = f"dump_id bigint, record_no int, {OBSERVATION_SCHEMA}"
    unit_schema = "dump_id bigint, object_name string"
    return ArchiveStaging(
        out,
        "dump",
        line,
        schema=schema,
        row_key=["dump_id", "record_no"],
        units=unit_schema,
    )


def history_line_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: Day | None = None,
    last_day: Day | None = None,
    line: str = DEFAULT_LINE,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Load a line's history from the decoded feed, sampling up to `cap` observations per day, hour, direction and stop.

    The sampled rows are dumped as JSON and appended to the archive staging table. Empty and failed
    days are logged without blocking other days. Previously loaded days are skipped.
    """
    tables = TableReader(spark, data_dir)
    staging = build_feed_staging(resolve_output_dir(spark, out_dir), line)
    feed = tables.feed("archive")
    days = resolve_day_range(
        tables, "feed_entities", first_day, last_day, where="source = 'archive'"
    )
    # Materialize up front so that a bad timetable fails the job instead of being logged as per-day failures.
    line_trips = scratch_table(
        get_trips_for_lines(tables["trips"], tables["routes"], [line])
    )

    def load_batch(batch_days: Days) -> None:
        entities = feed.filter(F.col("feed_day").isin(*batch_days))
        updates = flatten_trip_updates(entities, TIMED_DELAY_FIELDS).join(
            line_trips, "trip_id"
        )
        with cached(
            sample_capped_observations(updates, line, cap, ["feed_day"], FEED_ROW_KEY)
        ) as sampled_df:
            staging.dump_and_append(sampled_df, days)
            days_with_data = {
                row.feed_day for row in entities.select("feed_day").distinct().collect()
            }
            empty_reasons = [
                (day, "no_line_rows" if day in days_with_data else "no_entities")
                for day in batch_days
            ]
            staging.log_outcomes(
                create_small_df(spark, empty_reasons, "feed_day date, reason string"),
                sampled_df,
            )

    loaded_days = {row.feed_day for row in staging.loaded_units().collect()}
    if errors := load_days_with_bisection(
        [day for day in days if day not in loaded_days], load_batch
    ):
        staging.log_failures(
            create_small_df(spark, list(errors.items()), "feed_day date, reason string")
        )
    return filter_by_day_range(staging.read(), first_day, last_day)


def live_line_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    line: str = DEFAULT_LINE,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Overwrite the live staging table with a capped sample of a line's observations from the latest snapshot."""
    tables = TableReader(spark, data_dir)
    live_feed = tables.feed("live")
    latest_snapshot = live_feed.filter(
        F.col("feed_ts") == live_feed.agg(F.max("feed_ts")).scalar()
    )
    line_trips = get_trips_for_lines(tables["trips"], tables["routes"], [line])
    updates = flatten_trip_updates(latest_snapshot, DELAY_FIELDS).join(
        line_trips, "trip_id"
    )
    sampled_df = sample_capped_observations(updates, line, cap, [], FEED_ROW_KEY)
    table = SnapshotTable(resolve_output_dir(spark, out_dir) / LIVE_STAGING_TABLE)
    return table.replace(sampled_df.select(*OBSERVATION_COLUMNS, "pick", *FEED_ROW_KEY))


def dump_replay_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    object_names: list[str] | None = None,
    line: str = DEFAULT_LINE,
) -> DataFrame:
    """Replay JSON dumps of `line` into the archive staging table, optionally filtered by `object_names`.

    Only the latest upload of each object name is used. Previously loaded dumps are skipped.
    """
    dumps = TableReader(spark, data_dir)["history_dumps"]
    if object_names is not None:
        dumps = dumps.filter(F.col("object_name").isin(list(object_names)))
    staging = build_dump_staging(resolve_output_dir(spark, out_dir), line)
    latest_dumps = get_latest_dumps(dumps)
    pending_dumps = ensure_min_partitions(dumps).join(
        staging.pending(latest_dumps), "dump_id", "left_semi"
    )
    with cached(
        with_hour_bucket(
            explode_dump_records(parse_dumps(pending_dumps)), F.lit(line), "timestamp"
        )
    ) as observations:
        staging.append(observations)
        staging.log_outcomes(
            staging.pending(latest_dumps).withColumn("reason", F.lit("no_records")),
            observations,
        )
    return staging.read().join(latest_dumps, "dump_id", "left_semi")


def all_lines_staging_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Load the stop updates of all known trips in the network into a staging table with a surrogate key.

    Reloading a day overwrites only that day's partition.
    """
    tables = TableReader(spark, data_dir)
    table = PartitionedTable(
        resolve_output_dir(spark, out_dir) / "stg_transport_network", "feed_day"
    )
    schema = f"id bigint, entity_no bigint, stop_pos int, {OBSERVATION_SCHEMA}, feed_day date"
    entities = filter_by_day_range(tables.feed("archive"), first_day, last_day)
    updates = with_line(
        flatten_trip_updates(entities, DELAY_FIELDS),
        tables["trips"],
        tables["routes"],
        known_only=True,
    )
    observations = explode_stop_updates(with_hour_bucket(updates, F.col("bus_nbr")))

    max_id = get_max_id(table.read(schema))
    clustered_df = table.clustered(
        observations.select(*FEED_ROW_KEY, *OBSERVATION_COLUMNS, "feed_day")
    )
    keyed_df = clustered_df.select(generate_surrogate_key(max_id).alias("id"), "*")
    table.replace_partitions(keyed_df, covering=entities)
    # IDs up to `max_id` were validated by earlier loads, and all new IDs are greater than it.
    validate_primary_key(
        table.read(schema).filter(F.col("id").isNull() | (F.col("id") > max_id)), "id"
    )
    return filter_by_day_range(table.read(schema), first_day, last_day).drop("feed_day")
