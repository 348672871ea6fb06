"""Compare correlations of weather, stop, hour and delay between on-time and late departures."""

from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagline.operators.correlation import compute_correlations
from lagline.operators.weather_join import with_weather
from lagline.session import create_small_df
from lagline.sources.tables import TableReader

WEATHER_FACTORS = (
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "cloud_cover",
    "snowfall",
)
FACTORS = (*WEATHER_FACTORS, "stop_sequence", "hour")
# A correlation over fewer rows than this is too noisy to rank.
MIN_ROWS = 30


def _compare_late_and_on_time(
    correlations: DataFrame, *keys: Column | str
) -> DataFrame:
    is_late = F.col("late")
    correlation = F.col("correlation")
    pivoted = correlations.groupBy(*keys).agg(
        F.max(F.when(~is_late, correlation)).alias("corr_on_time"),
        F.max(F.when(is_late, correlation)).alias("corr_late"),
    )
    return pivoted.withColumn("difference", F.col("corr_late") - F.col("corr_on_time"))


def conditional_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time and late correlation matrices of weather, stop, hour and delay, and their difference.

    Only stop and delay vary within an hour, so departures are pre-aggregated to hourly moments
    before the weather join.
    """
    tables = TableReader(spark, data_dir)
    columns = (*FACTORS, "departure_delay")
    varying_columns = ("stop_sequence", "departure_delay")
    product_columns = {
        (x, y): f"{x}_times_{y}"
        for x, y in combinations_with_replacement(varying_columns, 2)
    }
    departures = tables.departures().withColumn("late", F.col("departure_delay") > 0)
    moments = departures.groupBy(
        "timestamp_rounded", "hour", "late", F.isnull("stop_sequence").alias("no_stop")
    ).agg(
        F.count("*").alias("n"),
        *(F.avg(name).alias(name) for name in varying_columns),
        *(
            F.avg(F.col(x).cast("double") * F.col(y)).alias(name)
            for (x, y), name in product_columns.items()
        ),
    )
    hourly = with_weather(moments, tables["weather_hours"], WEATHER_FACTORS)
    pairs = list(combinations_with_replacement(columns, 2))
    upper_triangle = _compare_late_and_on_time(
        compute_correlations(hourly, ["late"], pairs, "n", product_columns),
        "column_x",
        "column_y",
    )
    cells = [
        (x, y, *sorted((x, y), key=columns.index))
        for x, y in product(columns, repeat=2)
    ]
    matrix = create_small_df(
        spark, cells, "column_x string, column_y string, first string, second string"
    )
    pair_lookup = upper_triangle.withColumnsRenamed(
        {"column_x": "first", "column_y": "second"}
    )
    return matrix.join(pair_lookup, ["first", "second"], "left").drop("first", "second")


def line_correlation_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank factors per line by how much their correlation with delay increases from on-time to late departures."""
    tables = TableReader(spark, data_dir)
    departures = tables.departures().filter(F.col("bus_nbr").isNotNull())
    enriched = with_weather(departures, tables["weather_hours"], WEATHER_FACTORS)
    pairs = [(factor, "departure_delay") for factor in FACTORS]
    correlations = compute_correlations(
        enriched.withColumn("late", F.col("departure_delay") > 0),
        ["bus_nbr", "late"],
        pairs,
    )
    shifts = _compare_late_and_on_time(
        correlations.filter(F.col("n") >= MIN_ROWS),
        "bus_nbr",
        F.col("column_x").alias("feature"),
    )
    rank_window = Window.partitionBy("bus_nbr").orderBy(
        F.round("difference", 9).desc(), "feature"
    )
    return shifts.dropna(subset=["difference"]).withColumn(
        "shift_rank", F.row_number().over(rank_window)
    )
