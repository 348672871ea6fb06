"""Samples and train/test splits of the observations."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.functions.calendar import date_parts
from lagline.functions.delay import is_delayed
from lagline.operators.ordering import top_n_rows, with_global_row_number
from lagline.operators.sampling import (
    DEFAULT_SEED,
    limit_per_group,
    random_order,
    sample_per_group,
)
from lagline.operators.splits import (
    validate_time_split,
    ordered_split,
    compute_split_bounds,
    split_label,
    stratified_split,
    time_split,
    train_size,
)
from lagline.operators.weather_join import with_weather
from lagline.sinks.exports import set_aside
from lagline.sinks.location import resolve_output_dir
from lagline.sinks.snapshots import SnapshotTable
from lagline.sources.tables import TableReader

log = logging.getLogger(__name__)

SAMPLING_GROUP = ("bus_nbr", "hour", "direction_id", "stop_sequence")


def first_two_per_group(
    spark: SparkSession, data_dir: str, *, size: int = 2
) -> DataFrame:
    """Return the first `size` observations in load order per line, hour of day, direction and stop."""
    return limit_per_group(
        TableReader(spark, data_dir)["stop_delays"], SAMPLING_GROUP, ["id"], size
    )


def stratified_group_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = 2,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible stratified sample of exactly `size` observations per line, hour of day, direction and stop.

    Groups with fewer observations are reported in `undersized_groups`.
    """
    sampled, undersized = sample_per_group(
        TableReader(spark, data_dir)["stop_delays"], SAMPLING_GROUP, ["id"], size, seed
    )
    set_aside(
        undersized,
        resolve_output_dir(spark, out_dir) / "undersized_groups",
        "groups are too small to sample",
    )
    observation_columns = (
        "id",
        "timestamp_rounded",
        "arrival_delay",
        "departure_delay",
    )
    return sampled.select(*SAMPLING_GROUP, "pick", "group_size", *observation_columns)


def inspection_sample(
    spark: SparkSession, data_dir: str, *, size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return `size` random observations with their weather, for manual inspection."""
    tables = TableReader(spark, data_dir)
    observation_columns = ("id", "bus_nbr", "timestamp_rounded", "departure_delay")
    weather_columns = ("temperature_2m", "weather_code")
    sampled = top_n_rows(
        tables["stop_delays"].select(*observation_columns),
        random_order(["id"], seed),
        size,
        "sample_no",
    )
    return with_weather(sampled, tables["weather_hours"], weather_columns).select(
        "sample_no", *observation_columns, *weather_columns
    )


def chronological_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Number departures in time order, split them exactly 80/20 and check for temporal leakage.

    The row count and time range of each split are written to `split_extents`.
    """
    departures = (
        TableReader(spark, data_dir).departures().select("id", "timestamp_rounded")
    )
    numbered, n_rows = with_global_row_number(
        departures, ["timestamp_rounded", "id"], "row_pos"
    )
    split_df = numbered.withColumn(
        "split", split_label(F.col("row_pos") > train_size(n_rows))
    )
    bounds = SnapshotTable(
        resolve_output_dir(spark, out_dir) / "split_extents"
    ).replace(compute_split_bounds(split_df))
    log.info("rows per side: %s", validate_time_split(bounds))
    return split_df


def split_boundary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, time range, and first and last row of the train and test sets used in model training."""
    return compute_split_bounds(time_split(TableReader(spark, data_dir).departures()))


def split_arrivals_by_calendar_order(observations: DataFrame) -> DataFrame:
    """Drop null timestamps, add `arrival_minutes` and assign `split` by month, weekday and hour, ignoring the year."""
    timestamp = F.col("timestamp_rounded")
    prepared = observations.filter(timestamp.isNotNull()).withColumns(
        {
            **date_parts(timestamp),
            "hour": F.hour(timestamp),
            "stop_sequence": F.coalesce("stop_sequence", F.lit(0)),
            "arrival_minutes": F.coalesce(F.col("arrival_delay") / 60, F.lit(0.0)),
        }
    )
    calendar_sort_key = (F.col("month") * 7 + F.col("day_of_week")) * 24 + F.col("hour")
    return ordered_split(prepared, [calendar_sort_key, F.col("id")])


def calendar_order_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delays in minutes, split exactly 80/20 after ordering by month, weekday and hour."""
    arrivals = split_arrivals_by_calendar_order(
        TableReader(spark, data_dir)["stop_delays"]
    )
    return arrivals.select(
        "id",
        "month",
        "day",
        "day_of_week",
        "hour",
        "stop_sequence",
        "arrival_minutes",
        "split",
    )


def stratified_class_split(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split departures 80/20, stratified by `is_delayed`."""
    labelled = (
        TableReader(spark, data_dir)
        .departures()
        .select("id", is_delayed().alias("is_delayed"))
    )
    return stratified_split(labelled, "is_delayed", seed=seed)
