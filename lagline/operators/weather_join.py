"""Join observations to hourly weather."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagline.functions.weather import weather_flags_from_code
from lagline.operators.lookup import latest_per_key


def weather_by_hour(weather_hours: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the most recently loaded record per kind and hour. `columns` may include derived weather flags."""
    keys = ["kind", "timestamp_rounded"]
    records = weather_hours.withColumns(weather_flags_from_code()).select(
        *keys, *columns, F.col("weather_id").alias("load_order")
    )
    return latest_per_key(records, keys, ["load_order"]).drop("load_order")


def observed_weather(weather_hours: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of observed weather per hour, excluding forecasts."""
    return weather_by_hour(
        weather_hours.filter(F.col("kind") == "archive"), columns
    ).drop("kind")


def with_weather(
    rows: DataFrame, weather_hours: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join observed weather on `timestamp_rounded`, without time zone conversion.

    Weather is deduplicated first, so hours that were loaded twice do not fan out the join.
    """
    return rows.join(
        observed_weather(weather_hours, columns), "timestamp_rounded", "left"
    )
