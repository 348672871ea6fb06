"""Departure delay probability and mean delay by time, weather and line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagline.functions.calendar import DAY_NAMES
from lagline.functions.clock import nearest_hour
from lagline.functions.weather import traffic_impact, weather_class
from lagline.operators.flatten import (
    explode_stop_updates,
    flatten_trip_updates,
    warn_on_invalid_timestamps,
)
from lagline.operators.metrics import final_delay_aggregates, partial_delay_aggregates
from lagline.operators.timetable import with_line
from lagline.operators.weather_join import with_weather
from lagline.sources.tables import TableReader


def line_weather_hour_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report from the nested feed: delay probability and mean per line, hour of day and weather class.

    Stop updates are pre-aggregated per trip and hour to reduce the input to the lookup joins.
    """
    tables = TableReader(spark, data_dir)
    warn_on_invalid_timestamps(tables.feed("archive"))
    updates = flatten_trip_updates(tables.feed("archive"), ["departure_delay"])
    updates_with_hour = updates.withColumn(
        "timestamp_rounded", nearest_hour(F.col("update_ts"))
    )
    departures = explode_stop_updates(updates_with_hour).dropna(
        subset=["timestamp_rounded", "departure_delay"]
    )
    trip_hours = departures.groupBy("trip_id", "timestamp_rounded").agg(
        *partial_delay_aggregates()
    )
    enriched = with_line(trip_hours, tables["trips"], tables["routes"])
    matched = with_weather(enriched, tables["weather_hours"], ["weather_code"]).dropna(
        subset=["bus_nbr", "weather_code"]
    )
    hour = F.hour("timestamp_rounded")
    weather = weather_class(F.col("weather_code"))
    return matched.groupBy(
        "bus_nbr", hour.alias("hour"), weather.alias("weather_class")
    ).agg(*final_delay_aggregates())


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure delay probability and mean delay by hour of day, alongside the overall values."""
    hourly = (
        TableReader(spark, data_dir)
        .departures()
        .groupBy("hour")
        .agg(*partial_delay_aggregates())
    )
    numerators = {"late_share": "n_late", "mean_delay": "delay_sum"}
    # An unpartitioned window is safe: only one row per hour of day remains, plus one for null hours.
    global_window = Window.partitionBy()
    return hourly.select(
        "hour",
        "n",
        *(
            (F.col(total) / F.col("n")).alias(name)
            for name, total in numerators.items()
        ),
        *(
            (F.sum(total).over(global_window) / F.sum("n").over(global_window)).alias(
                f"overall_{name}"
            )
            for name, total in numerators.items()
        ),
    ).dropna(subset=["hour"])


def _aggregate_hourly_delays(tables: TableReader) -> DataFrame:
    """Pre-aggregate delays by hour, so that values derived from the hour are computed once per hour."""
    departures = tables.departures().filter(F.col("timestamp_rounded").isNotNull())
    return departures.groupBy("timestamp_rounded").agg(*partial_delay_aggregates())


def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure delay probability and mean delay by day of the week."""
    weekday = F.weekday("timestamp_rounded")
    keys = weekday.alias("day_of_week"), F.get(F.lit(list(DAY_NAMES)), weekday).alias(
        "day_name"
    )
    return (
        _aggregate_hourly_delays(TableReader(spark, data_dir))
        .groupBy(*keys)
        .agg(*final_delay_aggregates())
    )


def delay_by_weather_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure count, delay probability and mean delay for clear sky, cloud, drizzle, rain and snow."""
    tables = TableReader(spark, data_dir)
    hourly = with_weather(
        _aggregate_hourly_delays(tables), tables["weather_hours"], ["weather_code"]
    )
    matched = hourly.dropna(subset=["weather_code"])
    by_class = matched.groupBy(
        weather_class(F.col("weather_code")).alias("weather_class")
    ).agg(*final_delay_aggregates())
    return by_class.withColumn("mean_delay_minutes", F.col("mean_delay") / 60)


def line_delay_by_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay per line and weather impact, and the excess over that line's normal-weather baseline."""
    tables = TableReader(spark, data_dir)
    departures = with_weather(
        tables.departures(), tables["weather_hours"], ["weather_code"]
    )
    by_code = (
        departures.groupBy("bus_nbr", "weather_code")
        .agg(*partial_delay_aggregates())
        .filter(F.col("bus_nbr").isNotNull())
    )
    by_impact = by_code.groupBy(
        "bus_nbr", traffic_impact(F.col("weather_code")).alias("impact")
    ).agg(*final_delay_aggregates())
    baseline_delay = F.max(
        F.when(F.col("impact") == "normal", F.col("mean_delay"))
    ).over(Window.partitionBy("bus_nbr"))
    return by_impact.withColumn("extra_delay", F.col("mean_delay") - baseline_delay)
