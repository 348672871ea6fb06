"""Data quality metrics for monitoring batches. No baseline is required."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.operators.columns import numeric_columns
from lagline.operators.distribution import (
    QUARTILES,
    cumulative_counts,
    describe_with_outliers,
    value_counts,
)
from lagline.operators.lookup import null_safe_join
from lagline.plans.monitoring.register import store_report
from lagline.sinks.location import resolve_output_dir
from lagline.sources.tables import TableReader

BATCH_KEY = ("dataset", "batch_id")
# Keeps floating-point error from flagging a value on an IQR fence as an outlier.
IQR_FENCE_TOLERANCE = 1e-9


def data_quality(rows: DataFrame, batch: Sequence[str]) -> DataFrame:
    """Compute duplicate row, null and outlier counts and summary statistics per batch and numeric column."""
    keys = [*batch, "column_name"]
    columns = numeric_columns(rows.drop(*batch))
    stats = describe_with_outliers(
        cumulative_counts(value_counts(rows, batch, columns), keys),
        keys,
        IQR_FENCE_TOLERANCE,
    )
    distinct_counts = (
        rows.distinct().groupBy(*batch).agg(F.count("*").alias("n_distinct_rows"))
    )
    n_rows = F.col("n") + F.col("n_null")
    return null_safe_join(stats, distinct_counts, batch).select(
        *keys,
        n_rows.alias("n_rows"),
        (n_rows - F.col("n_distinct_rows")).alias("n_duplicate_rows"),
        F.col("n_null").alias("n_missing"),
        *(
            "n_distinct",
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
            "n_outliers",
        ),
    )


def data_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and store data quality metrics for every batch, including the baseline batches."""
    report = data_quality(TableReader(spark, data_dir)["monitor_rows"], BATCH_KEY)
    return store_report(resolve_output_dir(spark, out_dir), "data_quality", report)
