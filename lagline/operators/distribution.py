"""Exact descriptive statistics from value counts.

Rows are first aggregated to one count per group and value. Quantiles are then derived from the
cumulative counts, so no group is ever held in one aggregation buffer or sorted in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagline.functions.basic import alias_columns
from lagline.operators.lookup import null_safe_join
from lagline.operators.ordering import running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def unpivot_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns to long format: the keys, `column_name` and `value` as a double."""
    numeric_df = df.select(*keys, *(F.col(name).cast("double") for name in columns))
    return numeric_df.unpivot(list(keys), list(columns), "column_name", "value")


def value_counts(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Count the occurrences (`n`) of each `value` per group and `column_name`, including nulls.

    If given, `weight` names a column of frequency weights.
    """
    long_df = unpivot_columns(df, [*keys, weight] if weight else keys, columns)
    return long_df.groupBy(*keys, "column_name", "value").agg(
        (F.sum(weight) if weight else F.count("*")).alias("n")
    )


def cumulative_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's cumulative distribution from its value counts (`value`, `n`).

    Adds `n_upto`, the number of non-null values at or below the current one, and the group's
    `n_values`, `n_distinct` and `mean`.
    """
    value = F.col("value")
    measures = {
        "filled": F.when(value.isNotNull(), F.col("n")).otherwise(0),
        "distinct": value.isNotNull().cast("bigint"),
        "mass": value.cast("double") * F.col("n"),
    }
    return running_totals(
        counts_df.withColumns(measures), keys, ["value"], list(measures)
    ).select(
        *counts_df.columns,
        F.col("running_filled").alias("n_upto"),
        F.col("total_filled").alias("n_values"),
        F.col("total_distinct").alias("n_distinct"),
        F.try_divide("total_mass", "total_filled").alias("mean"),
    )


def nth_smallest(rank: Column) -> Column:
    """Aggregate `cumulative_counts` rows to the smallest value with at least `rank` values at or below it."""
    return F.min(F.when(F.col("n_upto") >= rank, F.col("value")))


def quantile(level: float) -> Column:
    """Aggregate `cumulative_counts` rows to the exact quantile at `level`, using linear interpolation."""
    position = (F.col("n_values") - 1) * level
    lower = nth_smallest(F.floor(position) + 1)
    upper = nth_smallest(F.ceil(position) + 1)
    return lower + (upper.cast("double") - lower) * F.max(position % 1)


def describe(
    cumulative_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and linearly interpolated quartiles per group."""
    value = F.col("value")
    n_values = F.max("n_values")
    is_constant = F.col("n_distinct") == 1
    deviation = F.when(is_constant, 0.0).otherwise(value - F.col("mean"))
    stats = {
        "n": n_values,
        "n_null": F.sum("n") - n_values,
        "n_distinct": F.max("n_distinct"),
        "mean": F.max(F.when(is_constant, value).otherwise(F.col("mean"))),
        "std": F.when(
            n_values > 1,
            F.sqrt(F.sum(deviation * deviation * F.col("n")) / (n_values - 1)),
        ),
        "min_value": F.min(value),
        **{name: quantile(level) for name, level in QUARTILES.items()},
        "max_value": F.max(value),
    }
    return cumulative_df.groupBy(*keys).agg(*alias_columns(stats), *extra_aggs)


def describe_with_outliers(
    cumulative_df: DataFrame, keys: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Extend `describe` with box plot whiskers and the number of outliers beyond Tukey's fences."""
    summary_df = describe(cumulative_df, keys)
    q1 = F.col("q1")
    q3 = F.col("q3")
    value = F.col("value")
    fence_offset = (q3 - q1) * IQR_MULTIPLIER
    is_inlier = value.between(
        q1 - fence_offset - tolerance, q3 + fence_offset + tolerance
    )
    counts_df = cumulative_df.select(*keys, "value", F.col("n").alias("copies"))
    return (
        null_safe_join(counts_df, summary_df, keys)
        .groupBy(*keys)
        .agg(
            *(
                F.max(name).alias(name)
                for name in summary_df.columns
                if name not in keys
            ),
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(~is_inlier, F.col("copies")).otherwise(0)).alias("n_outliers"),
        )
    )
