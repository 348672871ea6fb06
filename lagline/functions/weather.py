"""Daylight and icing flags, and classification of WMO weather codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagline.functions.basic import flag, map_to_label

# WMO weather codes by category.
CLEAR = (0,)
CLOUDY = (1, 2, 3)
DRIZZLE = (51, 53, 55)
RAIN = (61, 63, 65)
SNOW = (71, 73, 75)

WEATHER_CLASSES = {
    "clear": CLEAR,
    "cloudy": CLOUDY,
    "drizzle": DRIZZLE,
    "rain": RAIN,
    "snow": SNOW,
}
TRAFFIC_IMPACTS = {
    "normal": CLEAR + CLOUDY,
    "moderate": DRIZZLE + RAIN,
    "very_high": SNOW,
}

# Flag columns for daylight, freezing rain, snow at or below freezing, and sleet.
WEATHER_FLAGS = ("soleil_leve", "risque_gel_pluie", "risque_gel_neige", "neige_fondue")


def _build_weather_flags(
    time_col: str, is_raining: Column, is_snowing: Column
) -> dict[str, Column]:
    is_daylight = F.col(time_col).between(F.col("sunrise"), F.col("sunset"))
    is_freezing = F.col("temperature_2m") <= 0
    conditions = (
        is_daylight,
        is_freezing & is_raining,
        is_freezing & is_snowing,
        ~is_freezing & is_snowing,
    )
    return dict(zip(WEATHER_FLAGS, map(flag, conditions)))


def weather_flags_from_code(time_col: str = "timestamp_rounded") -> dict[str, Column]:
    """Return the four 0/1 weather flags for an hourly row, detecting rain and snow from the weather code."""
    code = F.col("weather_code")
    return _build_weather_flags(time_col, code.isin(*RAIN), code.isin(*SNOW))


def weather_flags_from_amounts(
    time_col: str = "timestamp_rounded",
) -> dict[str, Column]:
    """Return the four 0/1 weather flags for an hourly row, detecting rain and snow from precipitation amounts."""
    return _build_weather_flags(
        time_col, F.col("precipitation") > 0, F.col("snowfall") > 0
    )


def weather_class(code: Column) -> Column:
    """Map a weather code to its class. Unmapped codes fall back to the code as a string."""
    return F.coalesce(map_to_label(code, WEATHER_CLASSES), code.cast("string"))


def traffic_impact(code: Column) -> Column:
    """Map a weather code to its traffic impact level, or 'unknown' for unmapped and null codes."""
    return F.coalesce(map_to_label(code, TRAFFIC_IMPACTS), F.lit("unknown"))
