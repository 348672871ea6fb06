"""Data completeness reports for the feed, the dumps and the staging tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagline.functions.basic import alias_columns, null_if_empty
from lagline.functions.clock import explode_date_range
from lagline.functions.json_values import json_integer
from lagline.operators.columns import column_catalog
from lagline.operators.flatten import (
    STOP_UPDATES_PATH,
    explode_stop_updates,
    flatten_trip_updates,
    with_hour_bucket,
)
from lagline.operators.lookup import enrich, build_lookup_table
from lagline.operators.timetable import BUS, get_trips_for_lines, with_route, with_trip
from lagline.plans.transit.staging import CAP_GROUP_COLUMNS, DEFAULT_CAP, DEFAULT_LINE
from lagline.session import ensure_min_partitions
from lagline.sources.dumps import get_latest_dumps, parse_dumps
from lagline.sources.schemas import OBSERVATION_COLUMNS
from lagline.sources.tables import TableReader

STORED_TABLES = ("stop_delays", "weather_hours", "prediction_logs")
# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _with_line_name(rows: DataFrame, tables: TableReader) -> DataFrame:
    return with_route(with_trip(rows, tables["trips"]), tables["routes"])


def day_load_status(
    spark: SparkSession,
    data_dir: str,
    *,
    line: str = DEFAULT_LINE,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Report input, line and sampled row counts for each day of the archive, including days with no data."""
    tables = TableReader(spark, data_dir)
    feed = tables.feed("archive")
    input_counts = feed.groupBy("feed_day").agg(
        F.count("*").alias("n_entities"),
        F.count_if(F.col("trip_update").isNotNull()).alias("n_trip_updates"),
        F.sum(F.array_size(f"{STOP_UPDATES_PATH}.stop_sequence")).alias(
            "n_stop_updates"
        ),
    )
    line_updates = flatten_trip_updates(feed).join(
        get_trips_for_lines(tables["trips"], tables["routes"], [line]), "trip_id"
    )
    group_counts = (
        explode_stop_updates(with_hour_bucket(line_updates, F.lit(line)))
        .groupBy("feed_day", *CAP_GROUP_COLUMNS)
        .count()
    )
    line_counts = group_counts.groupBy("feed_day").agg(
        F.sum("count").alias("n_line_updates"),
        F.sum(F.least("count", F.lit(cap))).alias("n_kept"),
    )
    date_bounds = feed.agg(
        F.min("feed_day").alias("first"), F.max("feed_day").alias("last")
    )
    date_spine = date_bounds.select(
        explode_date_range(F.col("first"), F.col("last")).alias("feed_day")
    )
    status = (
        F.when(F.col("n_entities") == 0, "empty")
        .when(F.col("n_kept") == 0, "no_line_rows")
        .otherwise("loaded")
    )
    return (
        enrich(date_spine, ("feed_day", input_counts), ("feed_day", line_counts))
        .fillna(0)
        .withColumn("status", status)
    )


def dump_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag replaced, unreadable and empty dumps before a replay, and count records without a valid timestamp."""
    dumps = TableReader(spark, data_dir)["history_dumps"]
    non_null_records = F.array_compact("records")
    records_without_ts = F.filter(
        non_null_records,
        lambda record: json_integer(record["timestamp"], "bigint").isNull(),
    )
    # Reduce the JSON bodies to counts before the join to avoid shuffling them.
    record_counts = parse_dumps(ensure_min_partitions(dumps)).select(
        "dump_id",
        "object_name",
        F.array_size("records").alias("n_elements"),
        F.array_size(non_null_records).alias("n_records"),
        F.array_size(records_without_ts).alias("n_without_time"),
    )
    is_current = F.col("is_current")
    status = (
        F.when(is_current.isNull(), "replaced")
        .when(F.col("n_elements").isNull(), "unreadable")
        .when(F.col("n_elements") == 0, "empty")
        .otherwise("ok")
    )
    latest_dumps = get_latest_dumps(dumps).select(
        "dump_id", F.lit(True).alias("is_current")
    )
    return record_counts.join(latest_dumps, "dump_id", "left").select(
        "dump_id",
        "object_name",
        status.alias("status"),
        *(
            F.when(is_current, F.col(name).cast("bigint")).alias(name)
            for name in ("n_records", "n_without_time")
        ),
    )


def line_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lines by stop update count and report the non-null count of each field."""
    tables = TableReader(spark, data_dir)
    stop_fields = ("stop_id", "arrival_delay", "departure_delay", "arrival_uncertainty")
    count_exprs = {
        "n_updates": F.count("*"),
        **{
            f"n_{name}": F.count(name)
            for name in ("vehicle_id", "start_date", *stop_fields)
        },
        "n_timestamp": F.count("update_ts"),
    }
    by_trip = (
        explode_stop_updates(flatten_trip_updates(tables["feed_entities"], stop_fields))
        .groupBy("trip_id")
        .agg(*alias_columns(count_exprs))
    )
    with_line_names = _with_line_name(by_trip, tables).dropna(
        subset=["route_short_name"]
    )
    by_line = with_line_names.groupBy("route_short_name").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )
    # The unpartitioned window is safe: there is at most one row per timetable route.
    return by_line.withColumn(
        "line_rank", F.rank().over(Window.orderBy(F.desc("n_updates")))
    )


def line_presence_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip updates per line in the archive and live feeds, to find lines missing from either source."""
    tables = TableReader(spark, data_dir)
    count_exprs = {
        f"n_{source}": F.count_if(F.col("source") == source)
        for source in ("archive", "live")
    }
    by_trip = (
        flatten_trip_updates(tables["feed_entities"])
        .groupBy("trip_id")
        .agg(*alias_columns(count_exprs))
    )
    with_line_names = _with_line_name(by_trip, tables).dropna(
        subset=["route_short_name"]
    )
    in_archive = F.col("n_archive") > 0
    in_live = F.col("n_live") > 0
    presence = (
        F.when(in_archive & in_live, "both")
        .when(in_archive, "archive_only")
        .when(in_live, "live_only")
    )
    by_line = with_line_names.groupBy("route_short_name").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )
    return by_line.withColumn("presence", presence).dropna(subset=["presence"])


def line_coverage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines present in both the archive and live feeds, with the line count of each source."""
    in_both = F.col("presence") == "both"
    conditions = {
        "n_archive_lines": F.col("n_archive") > 0,
        "n_live_lines": F.col("n_live") > 0,
        "n_common_lines": in_both,
    }
    # The unpartitioned window is safe: there is at most one row per timetable route.
    count_exprs = {
        name: F.count_if(condition).over(Window.partitionBy())
        for name, condition in conditions.items()
    }
    return (
        line_presence_by_source(spark, data_dir)
        .withColumns(count_exprs)
        .filter(in_both)
        .drop("presence")
    )


def lookup_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched stop updates for each timetable lookup, and matched bus updates, by source and day."""
    tables = TableReader(spark, data_dir)
    trips = tables["trips"].withColumn("has_trip", F.lit(True))
    routes = tables["routes"].withColumn("has_route", F.lit(True))
    stops = tables["stops"].withColumn("has_stop", F.lit(True))
    stop_updates = explode_stop_updates(
        flatten_trip_updates(tables["feed_entities"], ["stop_id"])
    )
    with_stops = enrich(
        stop_updates, ("stop_id", build_lookup_table(stops, "stop_id", ["has_stop"]))
    )
    by_trip = with_stops.groupBy("source", "feed_day", "trip_id", "feed_route_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("has_stop").isNull()).alias("n_no_stop"),
    )
    with_routes = with_route(
        with_trip(by_trip, trips, ["has_trip"]), routes, ["has_route", "route_type"]
    )
    is_bus = F.col("route_type").eqNullSafe(BUS)
    conditions = {
        "n_no_trip": F.col("has_trip").isNull(),
        "n_no_route": F.col("has_trip") & F.col("has_route").isNull(),
        "n_bus": is_bus,
        "n_other_type": F.col("has_route") & ~is_bus,
        "n_route_conflict": null_if_empty("feed_route_id") != null_if_empty("route_id"),
    }
    count_exprs = {
        name: F.sum(F.when(condition, F.col("n")).otherwise(0))
        for name, condition in conditions.items()
    }
    report = with_routes.groupBy("source", "feed_day").agg(
        F.sum("n").alias("n_updates"),
        F.sum("n_no_stop").alias("n_no_stop"),
        *alias_columns(count_exprs),
    )
    return report.select(
        *("source", "feed_day", "n_updates", "n_no_trip", "n_no_route"),
        *("n_bus", "n_other_type", "n_no_stop", "n_route_conflict"),
    )


def approx_line_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip, vehicle and stop counts, per line and for the entire feed.

    HyperLogLog sketches are built once per line, then merged to compute the overall estimates.
    """
    tables = TableReader(spark, data_dir)
    id_columns = {
        "approx_trips": "trip_id",
        "approx_vehicles": "vehicle_id",
        "approx_stops": "stop_id",
    }
    # Hash the IDs first: sketches ignore empty strings, which must count as a distinct value here.
    hashes = {
        name: F.when(F.col(id_column).isNotNull(), F.xxhash64(id_column))
        for name, id_column in id_columns.items()
    }
    stop_updates = explode_stop_updates(
        _with_line_name(
            flatten_trip_updates(tables["feed_entities"], ["stop_id"]), tables
        )
    )
    sketches = stop_updates.groupBy("route_short_name").agg(
        F.count("*").alias("n_updates"),
        *(
            F.hll_sketch_agg(hashed_id, HLL_LG_CONFIG_K).alias(name)
            for name, hashed_id in hashes.items()
        ),
    )
    estimates = sketches.rollup("route_short_name").agg(
        F.when(F.grouping("route_short_name") == 1, "all")
        .otherwise("line")
        .alias("scope"),
        F.sum("n_updates").alias("n_updates"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in id_columns
        ),
    )
    return estimates.select("scope", "route_short_name", "n_updates", *id_columns)


def staging_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns, types, row counts and null counts of the stored tables to verify a load."""
    tables = TableReader(spark, data_dir)
    catalogs = (
        column_catalog(tables.as_stored(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in STORED_TABLES
    )
    return reduce(DataFrame.unionByName, catalogs)


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate observations that were loaded into the staging table under different IDs."""
    agg_exprs = {
        "first_id": F.min("id"),
        "last_id": F.max("id"),
        "n_copies": F.count("*"),
    }
    groups = (
        TableReader(spark, data_dir)["stop_delays"]
        .groupBy(*OBSERVATION_COLUMNS)
        .agg(*alias_columns(agg_exprs))
    )
    return groups.filter(F.col("n_copies") > 1).select(*agg_exprs, *OBSERVATION_COLUMNS)
