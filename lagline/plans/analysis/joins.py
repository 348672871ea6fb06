"""Join observed delays to hourly weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.functions.clock import LOCAL_TIMEZONE, local_clock
from lagline.functions.weather import WEATHER_FLAGS
from lagline.operators.weather_join import observed_weather, with_weather
from lagline.sources.schemas import MODEL_WEATHER_VARIABLES, OBSERVATION_COLUMNS
from lagline.sources.tables import TableReader


def delay_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join observations to hourly weather and risk flags, without time zone conversion."""
    tables = TableReader(spark, data_dir)
    weather_columns = ("weather_id", *MODEL_WEATHER_VARIABLES, *WEATHER_FLAGS)
    joined = with_weather(
        tables["stop_delays"], tables["weather_hours"], weather_columns
    )
    return joined.select("id", *OBSERVATION_COLUMNS, *weather_columns)


def delay_weather_join_local_time(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Left join observations to weather on local time, flagging rows where the conversion changes the weather code.

    Observations are stored in UTC but weather in local time, so a join on the unconverted timestamps
    is off by one or two hours.
    """
    tables = TableReader(spark, data_dir)
    weather_columns = (
        "weather_id",
        "temperature_2m",
        "precipitation",
        "snowfall",
        "weather_code",
    )
    weather = observed_weather(tables["weather_hours"], weather_columns)
    unconverted_codes = weather.select(
        "timestamp_rounded", F.col("weather_code").alias("unconverted_code")
    )
    observations = tables["stop_delays"].withColumn(
        "local_time", local_clock("timestamp_rounded", zone)
    )
    joined = observations.join(
        weather.withColumnRenamed("timestamp_rounded", "local_time"),
        "local_time",
        "left",
    )
    return joined.join(unconverted_codes, "timestamp_rounded", "left").select(
        "id",
        "local_time",
        F.timestamp_diff("hour", "timestamp_rounded", "local_time")
        .cast("int")
        .alias("offset_hours"),
        *weather_columns,
        "unconverted_code",
        (F.col("weather_code") != F.col("unconverted_code")).alias("code_changed"),
    )
