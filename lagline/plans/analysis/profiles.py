"""Summary statistics and distributions of delays and other columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.functions.basic import alias_columns
from lagline.functions.clock import format_iso_timestamp
from lagline.functions.delay import waiting_time
from lagline.operators.distribution import (
    QUARTILES,
    cumulative_counts,
    describe,
    describe_with_outliers,
    value_counts,
)
from lagline.operators.lookup import null_safe_join
from lagline.operators.weather_join import with_weather
from lagline.session import materialize, create_small_df
from lagline.sources.schemas import (
    OBSERVATION_COLUMNS,
    OBSERVATION_TYPES,
    WEATHER_VARIABLES,
)
from lagline.sources.tables import TableReader

# Departure delay bands: label -> (exclusive lower bound, inclusive upper bound), in seconds.
DELAY_BANDS = {
    "early": (-500, 0),
    "0-1 min": (0, 60),
    "1-2 min": (60, 120),
    "2-5 min": (120, 300),
    "5-10 min": (300, 600),
    ">10 min": (600, 3000),
}
# Histograms: name -> (number of bins, min delay, max delay). Both bounds are inclusive.
HISTOGRAMS = {"all": (50, -(2**31), 2**31), "small": (30, 0, 300)}
# Box plot thresholds in seconds: the cutoff between small and significant delays, and the maximum delay included.
SIGNIFICANT_DELAY, BOX_PLOT_LIMIT = 120, 1200


def _with_overall_rollup(
    by_line: DataFrame, group_column: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by line and `group_column`, plus a rollup over all lines. `scope` identifies the grouping level."""
    scope = F.when(F.grouping("bus_nbr") == 1, "all").otherwise("line")
    return by_line.groupingSets(
        [["bus_nbr", group_column], [group_column]], "bus_nbr", group_column
    ).agg(scope.alias("scope"), *aggregates)


def _ensure_row_per_column(
    stats: DataFrame, column_names: list[str], count_columns: list[str]
) -> DataFrame:
    """Return one row per column name, even for an empty table, filling missing counts with zero."""
    all_columns = create_small_df(
        stats.sparkSession, [[name] for name in column_names], "column_name string"
    )
    return all_columns.join(stats, "column_name", "left").fillna(0, count_columns)


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise departure delay per line and overall: time range, central tendency, spread and percentage late."""
    departures = TableReader(spark, data_dir).departures()
    keys = ["scope", "bus_nbr"]
    value = F.col("value")
    n = F.col("n")

    line_counts = departures.groupBy(
        "bus_nbr", F.col("departure_delay").alias("value")
    ).count()
    counts = _with_overall_rollup(line_counts, "value", F.sum("count").alias("n"))
    delay_stats = describe(
        cumulative_counts(counts, keys),
        keys,
        F.min_by(value, F.struct(-n, value)).alias("mode_delay"),
        F.sum(F.when(value > 0, n).otherwise(0)).alias("n_late"),
    )

    time_bounds = F.min("first_time").alias("first_time"), F.max("last_time").alias(
        "last_time"
    )
    with_bounds = departures.withColumns(
        dict.fromkeys(["first_time", "last_time"], F.col("timestamp_rounded"))
    )
    line_days = with_bounds.groupBy(
        "bus_nbr", F.to_date("timestamp_rounded").alias("date")
    ).agg(*time_bounds)
    daily_bounds = _with_overall_rollup(line_days, "date", *time_bounds)
    time_ranges = daily_bounds.groupBy(*keys).agg(
        *time_bounds, F.count("date").alias("n_days")
    )

    return null_safe_join(delay_stats, time_ranges, keys).select(
        *(*keys, "n", "first_time", "last_time", "n_days"),
        F.col("mean").alias("mean_delay"),
        F.col("median").alias("median_delay"),
        "mode_delay",
        F.col("std").alias("std_delay"),
        F.col("min_value").alias("min_delay"),
        F.col("max_value").alias("max_delay"),
        "n_late",
        (100 * F.col("n_late") / n).alias("late_percent"),
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, spread and exact quartiles for each numeric observation and weather measure."""
    tables = TableReader(spark, data_dir)
    observation_columns = ["stop_sequence", "hour", "arrival_delay", "departure_delay"]
    weather_columns = [name for name in WEATHER_VARIABLES if name != "weather_code"]
    # Weather is constant within an hour, so join it to hourly counts and use those as weights instead of joining every row.
    hourly = with_weather(
        tables["stop_delays"].groupBy("timestamp_rounded").count(),
        tables["weather_hours"],
        weather_columns,
    )
    counts = value_counts(tables["stop_delays"], [], observation_columns).unionByName(
        value_counts(hourly, [], weather_columns, weight="count")
    )
    stats = describe(cumulative_counts(counts, ["column_name"]), ["column_name"]).drop(
        "n_distinct"
    )
    return _ensure_row_per_column(
        stats, observation_columns + weather_columns, ["n", "n_null"]
    )


def value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count and most frequent value of each staging column."""
    observations = TableReader(spark, data_dir)["stop_delays"]
    columns = list(OBSERVATION_COLUMNS)
    # Group on the native types first, so each distinct value is cast to string only once.
    counts = observations.groupingSets([[name] for name in columns], *columns).agg(
        F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in columns)).alias(
            "column_name"
        ),
        F.count("*").alias("copies"),
    )
    string_values = [
        (
            format_iso_timestamp(name)
            if OBSERVATION_TYPES[name] == "timestamp"
            else F.col(name).cast("string")
        )
        for name in columns
    ]
    value = F.col("value")
    non_null_count = F.when(value.isNotNull(), F.col("copies")).otherwise(0)
    aggregates = {
        "n": F.sum(non_null_count),
        "n_null": F.sum("copies") - F.sum(non_null_count),
        "n_distinct": F.count(value),
        "top_value": F.min_by(value, F.struct(-non_null_count, value)),
        "top_count": F.max(non_null_count),
    }
    profile = (
        counts.withColumn("value", F.coalesce(*string_values))
        .groupBy("column_name")
        .agg(*alias_columns(aggregates))
    )
    return _ensure_row_per_column(
        profile, columns, ["n", "n_null", "n_distinct", "top_count"]
    )


def delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of departures in six delay bands, from early to over ten minutes late."""
    delay = F.col("departure_delay")
    counts = {
        label: F.count_if((delay > low) & (delay <= high))
        for label, (low, high) in DELAY_BANDS.items()
    }
    total = sum(counts.values())

    def build_band_struct(band_no: int, label: str, n: Column) -> Column:
        fields = {
            "band_no": F.lit(band_no),
            "band": F.lit(label),
            "n": n,
            "pct": F.try_divide(100 * n, total),
        }
        return F.struct(*alias_columns(fields))

    bands = [
        build_band_struct(band_no, label, n)
        for band_no, (label, n) in enumerate(counts.items(), start=1)
    ]
    return (
        TableReader(spark, data_dir)
        .departures()
        .agg(F.array(*bands).alias("bands"))
        .select(F.inline("bands"))
    )


def delay_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two equal-width departure delay histograms: 50 bins for all delays, and 30 for zero to five minutes."""
    delay = F.col("delay")
    n_bins = F.col("n_bins")
    low = F.col("low")
    range_width = F.col("high") - F.col("low")
    departures = TableReader(spark, data_dir).departures()
    counts = materialize(
        departures.groupBy(
            F.col("departure_delay").cast("bigint").alias("delay")
        ).count()
    )
    histogram_structs = [
        F.when(
            delay.between(min_delay, max_delay),
            F.struct(F.lit(name).alias("histogram"), F.lit(bin_count).alias("n_bins")),
        )
        for name, (bin_count, min_delay, max_delay) in HISTOGRAMS.items()
    ]
    histogram_values = counts.select(
        "*", F.inline(F.array_compact(F.array(*histogram_structs)))
    )
    # If there is only one distinct value, pad the range to one minute to avoid zero-width bins.
    padding = F.when(F.min(delay) == F.max(delay), 30).otherwise(0)
    ranges = histogram_values.groupBy("histogram", "n_bins").agg(
        (F.min(delay) - padding).alias("low"), (F.max(delay) + padding).alias("high")
    )
    bin_no = F.least(
        F.call_function("div", (delay - low) * n_bins, range_width) + 1, n_bins
    ).cast("int")
    with_ranges = null_safe_join(histogram_values, ranges, ["histogram", "n_bins"])
    bin_counts = with_ranges.groupBy("histogram", bin_no.alias("bin_no")).agg(
        F.sum("count").alias("n")
    )
    all_bins = ranges.withColumn("bin_no", F.explode(F.sequence(F.lit(1), n_bins)))
    return all_bins.join(bin_counts, ["histogram", "bin_no"], "left").select(
        "histogram",
        "bin_no",
        ((low + (F.col("bin_no") - 1) * range_width / n_bins) / 60).alias(
            "lower_minutes"
        ),
        ((low + F.col("bin_no") * range_width / n_bins) / 60).alias("upper_minutes"),
        F.coalesce("n", F.lit(0)).alias("n"),
    )


def delay_box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for delays under two minutes and for delays of two to twenty minutes."""
    value, keys = F.col("value"), ["delay_group"]
    delays = (
        TableReader(spark, data_dir)
        .departures()
        .select(F.col("departure_delay").alias("value"))
    )
    counts = (
        delays.filter(value <= BOX_PLOT_LIMIT)
        .groupBy(value)
        .agg(F.count("*").alias("n"))
    )
    labelled = counts.withColumn(
        "delay_group",
        F.when(value < SIGNIFICANT_DELAY, "under_2_min").otherwise("from_2_min"),
    )
    stats = describe_with_outliers(cumulative_counts(labelled, keys), keys)
    return stats.select(
        *keys, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers"
    )


def approx_stop_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p80 and p90 waiting time per line, direction and stop, as a baseline for the models.

    Quantiles come from a bounded-size sketch, with a rank error of at most 0.1% of the group size.
    """
    probabilities = {"p50": 0.5, "p80": 0.8, "p90": 0.9}
    by_stop = (
        TableReader(spark, data_dir)
        .departures()
        .groupBy("bus_nbr", "direction_id", "stop_sequence")
    )
    stats = by_stop.agg(
        F.count("*").alias("n"),
        F.percentile_approx(waiting_time(), list(probabilities.values()), 1000).alias(
            "quantiles"
        ),
    )
    quantiles = {
        name: F.col("quantiles")[index] for index, name in enumerate(probabilities)
    }
    return stats.withColumns(quantiles).drop("quantiles")
