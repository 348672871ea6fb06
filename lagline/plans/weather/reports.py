"""Weather data quality checks and the calendar table used by all features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.functions.basic import alias_columns
from lagline.functions.calendar import calendar_flags, date_parts
from lagline.functions.clock import explode_date_range
from lagline.session import ensure_min_partitions
from lagline.sources.schemas import WEATHER_VARIABLES
from lagline.sources.tables import TableReader
from lagline.sources.weather_documents import parse_documents

# Expected coverage: the start date of historical weather, and the forecast horizon in days.
ARCHIVE_START = "2024-01-01"
FORECAST_DAYS = 7


def expected_date_range(kind: Column, as_of: Column) -> tuple[Column, Column]:
    """Return the first and last date that a document of this kind, fetched on `as_of`, should cover."""
    is_archive = kind == "archive"
    start_date = F.when(is_archive, F.lit(ARCHIVE_START).cast("date")).otherwise(as_of)
    return start_date, F.date_add(
        as_of, F.when(is_archive, -1).otherwise(FORECAST_DAYS)
    )


def weather_document_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each weather document's parse status and the number of days missing from its expected date range."""
    parsed_df = parse_documents(
        ensure_min_partitions(TableReader(spark, data_dir)["weather_documents"])
    )
    start_date, end_date = expected_date_range(F.col("kind"), F.to_date("fetched_at"))
    hourly_times = F.when(F.col("status") == "ok", F.col("hourly.time"))
    coverage_df = parsed_df.select(
        "doc_id",
        "status",
        start_date.alias("window_start"),
        end_date.alias("window_end"),
        F.array_size(hourly_times).alias("n_hours"),
        F.array_distinct(hourly_times.cast("array<date>")).alias("dates"),
    )
    n_expected = F.greatest(F.datediff("window_end", "window_start") + 1, F.lit(0))
    n_covered = F.array_size(
        F.filter(
            "dates",
            lambda date: date.between(F.col("window_start"), F.col("window_end")),
        )
    )
    metrics = {
        "first_date": F.array_min("dates"),
        "last_date": F.array_max("dates"),
        "n_missing_days": n_expected - n_covered,
    }
    return coverage_df.withColumns(metrics).drop("dates")


def _get_date_range(weather_hours: DataFrame) -> DataFrame:
    return weather_hours.agg(
        F.to_date(F.min("timestamp_rounded")).alias("first"),
        F.to_date(F.max("timestamp_rounded")).alias("last"),
    )


def weather_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and conflicting hours per kind and date, as they make the hour an unsafe join key."""
    weather_df = TableReader(spark, data_dir)["weather_hours"]
    day_key = ["kind", "calendar_date"]
    variables = F.struct(*WEATHER_VARIABLES)
    with_date_df = weather_df.withColumn(
        "calendar_date", F.to_date("timestamp_rounded")
    )
    hourly_df = with_date_df.groupBy(*day_key, F.hour("timestamp_rounded")).agg(
        F.count("*").alias("n"),
        (F.min(variables) != F.max(variables)).alias("conflicting"),
    )
    daily_df = hourly_df.groupBy(*day_key).agg(
        F.sum("n").alias("n_rows"),
        F.count("*").cast("int").alias("n_hours"),
        F.count_if(F.col("n") > 1).cast("int").alias("n_repeated_hours"),
        F.count_if("conflicting").cast("int").alias("n_conflicting_hours"),
    )
    date_range = _get_date_range(weather_df).select(F.struct("first", "last")).scalar()
    kinds_df = weather_df.select("kind").distinct().withColumn("span", date_range)
    calendar_df = kinds_df.select(
        "kind",
        explode_date_range(F.col("span.first"), F.col("span.last")).alias(
            "calendar_date"
        ),
    )
    n_missing = 24 - F.col("n_hours")
    return (
        calendar_df.join(daily_df, day_key, "left")
        .fillna(0)
        .select(
            *(*day_key, "n_rows", "n_hours"),
            n_missing.alias("n_missing_hours"),
            *("n_repeated_hours", "n_conflicting_hours"),
            ((n_missing == 0) & (F.col("n_repeated_hours") == 0)).alias("is_sound"),
        )
    )


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build date parts and weekend, public holiday and school break flags for the full years the weather data spans."""
    date = F.col("calendar_date")
    start_date = F.trunc("first", "year")
    end_date = F.make_date(F.year("last"), F.lit(12), F.lit(31))
    date_range_df = _get_date_range(TableReader(spark, data_dir)["weather_hours"])
    dates_df = date_range_df.select(
        explode_date_range(start_date, end_date).alias("calendar_date")
    )
    return dates_df.select(
        date,
        *alias_columns(
            date_parts(date) | {"iso_week": F.weekofyear(date)} | calendar_flags(date)
        ),
    )
