"""Denormalized exports of the feed, for use outside the staging tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.functions.basic import null_if_empty, trim_whitespace
from lagline.functions.clock import floor_hour, epoch_to_timestamp
from lagline.operators.flatten import (
    STOP_FIELDS,
    explode_stop_updates,
    flatten_trip_updates,
)
from lagline.operators.lookup import enrich, build_lookup_table
from lagline.operators.timetable import BUS, METRO, with_route, with_trip
from lagline.sinks.location import resolve_output_dir
from lagline.sinks.partitioned import PartitionedTable
from lagline.sinks.snapshots import SnapshotTable
from lagline.sources.tables import Day, TableReader, filter_by_day_range

log = logging.getLogger(__name__)

_ARRIVAL_FIELDS = ("stop_sequence", "stop_id", "arrival_delay")
_ROUTE_COLUMNS = ("route_short_name", "route_type")


def _explode_arrivals(updates: DataFrame) -> DataFrame:
    return explode_stop_updates(updates).withColumnRenamed(
        "arrival_delay", "stop_arrival_delay"
    )


def _count_by_route_type(updates: DataFrame, group_column: str) -> DataFrame:
    """Count stop updates by `group_column` and route type."""
    return (
        updates.filter(F.col("n_stops") > 0)
        .groupBy(group_column, "route_type")
        .agg(F.sum("n_stops").alias("n_updates"))
    )


def bus_history_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Export bus arrivals for all lines as Parquet partitioned by day, with timestamps floored to the hour.

    Days with no bus rows are exported unfiltered with a warning, since incorrect route types are more
    likely than a day without bus service. Counts by route type are written to `history_route_types`.
    """
    tables = TableReader(spark, data_dir)
    out = resolve_output_dir(spark, out_dir)
    entities = filter_by_day_range(tables.feed("archive"), first_day, last_day)
    with_trips = with_trip(
        flatten_trip_updates(entities, _ARRIVAL_FIELDS), tables["trips"]
    )
    with_route_ids = with_trips.withColumn(
        "route_id", F.coalesce(null_if_empty("feed_route_id"), "route_id")
    )
    updates = with_route(with_route_ids, tables["routes"], _ROUTE_COLUMNS)

    is_bus = F.col("route_type") == BUS
    route_type_counts = SnapshotTable(out / "history_route_types").replace(
        _count_by_route_type(updates, "feed_day")
    )
    no_bus_days_df = (
        route_type_counts.groupBy("feed_day")
        .agg(F.count_if(is_bus).alias("n"))
        .filter(F.col("n") == 0)
    )
    no_bus_days = sorted(row.feed_day for row in no_bus_days_df.collect())
    if no_bus_days:
        log.warning(
            "no buses on %s; all rows of these days are kept",
            ", ".join(map(str, no_bus_days)),
        )

    arrivals = _explode_arrivals(
        updates.filter(is_bus | F.col("feed_day").isin(no_bus_days))
    ).select(
        *("entity_no", "stop_pos", "feed_day", "entity_id", "trip_id", "route_id"),
        *("stop_sequence", "stop_id", "stop_arrival_delay", *_ROUTE_COLUMNS),
        epoch_to_timestamp(F.col("update_ts")).alias("timestamp_dt"),
        floor_hour(F.col("update_ts")).alias("timestamp_rounded"),
    )
    table = PartitionedTable(out / "bus_history", "feed_day")
    table.replace_partitions(table.clustered(arrivals), covering=entities)
    return filter_by_day_range(table.read(arrivals.schema), first_day, last_day)


def live_bus_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export bus and metro arrivals from the live feed as Parquet partitioned by snapshot.

    The live feed pads its route IDs with whitespace, so the join keys are trimmed on both sides.
    Counts by route type are written to `live_route_types`.
    """
    tables = TableReader(spark, data_dir)
    out = resolve_output_dir(spark, out_dir)
    entities = tables.feed("live").withColumn(
        "snapshot", F.date_format("feed_ts", "yyyyMMdd_HHmmss_SSSSSS")
    )
    updates = with_route(
        flatten_trip_updates(entities, _ARRIVAL_FIELDS).withColumn(
            "route_id", trim_whitespace(F.col("feed_route_id"))
        ),
        tables["routes"].withColumn("route_id", trim_whitespace(F.col("route_id"))),
        _ROUTE_COLUMNS,
    )
    SnapshotTable(out / "live_route_types").replace(
        _count_by_route_type(updates, "feed_ts")
    )
    arrivals = _explode_arrivals(
        updates.filter(F.col("route_type").isin(BUS, METRO))
    ).select(
        *("entity_no", "stop_pos", "feed_ts", "entity_id", "trip_id", "route_id"),
        *(
            "stop_sequence",
            "stop_id",
            "stop_arrival_delay",
            "update_ts",
            *_ROUTE_COLUMNS,
            "snapshot",
        ),
    )
    table = PartitionedTable(out / "bus_live", "snapshot")
    table.replace_partitions(table.clustered(arrivals), covering=entities)
    return table.read(arrivals.schema).drop("snapshot")


def stop_updates_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the entire feed to one row per stop update, including all stop fields."""
    updates = flatten_trip_updates(
        TableReader(spark, data_dir)["feed_entities"], list(STOP_FIELDS)
    )
    return explode_stop_updates(updates).select(
        *("entity_no", "stop_pos", "entity_id", "trip_id", "start_date"),
        *("schedule_relationship", "vehicle_id", "update_ts", *STOP_FIELDS),
    )


def trip_update_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip update, with its line from the timetable and its stop update count."""
    tables = TableReader(spark, data_dir)
    updates = with_trip(
        flatten_trip_updates(tables["feed_entities"]), tables["trips"], ["direction_id"]
    )
    return with_route(updates, tables["routes"]).select(
        *("entity_no", "source", "feed_day", "trip_id"),
        null_if_empty("start_date").alias("start_date"),
        *("route_id", "route_short_name", "direction_id"),
        F.col("n_stops").alias("n_stop_updates"),
    )


def bus_stop_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich bus stop updates with trip and route attributes and the stop's name and coordinates."""
    tables = TableReader(spark, data_dir)
    stop_columns = ("stop_name", "stop_lat", "stop_lon")
    updates = flatten_trip_updates(
        tables["feed_entities"],
        ("stop_sequence", "stop_id", "arrival_delay", "departure_delay"),
    )
    with_trips = with_trip(updates, tables["trips"], ["direction_id", "shape_id"])
    with_routes = with_route(with_trips, tables["routes"], _ROUTE_COLUMNS)
    stop_updates = explode_stop_updates(with_routes.filter(F.col("route_type") == BUS))
    return enrich(
        stop_updates,
        ("stop_id", build_lookup_table(tables["stops"], "stop_id", stop_columns)),
    ).select(
        *(
            "entity_no",
            "stop_pos",
            "trip_id",
            "route_id",
            "direction_id",
            "shape_id",
            "route_short_name",
        ),
        *(
            "stop_sequence",
            "stop_id",
            *stop_columns,
            "arrival_delay",
            "departure_delay",
        ),
    )
