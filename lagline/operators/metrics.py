"""Delay aggregates and model evaluation metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lagline.functions.basic import alias_columns, ratio_or_zero
from lagline.operators.ordering import running_totals

# Candidate decision thresholds in percent, and the fallback used when none yields a true positive.
THRESHOLDS = range(10, 90)
FALLBACK_THRESHOLD = 50


def partial_delay_aggregates() -> list[Column]:
    """Return additive partial aggregates of departure delay: `n`, `n_late` and `delay_sum`."""
    delay = F.col("departure_delay")
    return alias_columns(
        {
            "n": F.count(delay),
            "n_late": F.count_if(delay > 0),
            "delay_sum": F.sum(delay),
        }
    )


def final_delay_aggregates() -> list[Column]:
    """Return aggregates that roll up `partial_delay_aggregates` rows into `n`, `late_share` and `mean_delay`."""
    n = F.sum("n")
    return alias_columns(
        {
            "n": n,
            "late_share": F.sum("n_late") / n,
            "mean_delay": F.sum("delay_sum") / n,
        }
    )


def pinball_loss(target: Column, prediction: Column, level: float) -> Column:
    """Return the pinball loss, whose mean is minimized when `prediction` is the quantile at `level`."""
    residual = target - prediction
    return F.greatest(residual * level, residual * (level - 1))


def regression_metrics(target: Column, prediction: Column) -> dict[str, Column]:
    """Return aggregates of the error (prediction minus target, in seconds). Both inputs must be non-null."""
    error = prediction - target
    mae = F.avg(F.abs(error))
    mse = F.avg(error * error)
    return {
        "n": F.count("*"),
        "mean_error": F.avg(error),
        "error_std": F.stddev_samp(error),
        "mae": mae,
        "mae_minutes": mae / 60,
        "max_abs_error": F.max(F.abs(error)),
        "rmse": F.sqrt(mse),
        "mape": F.avg(F.abs(F.try_divide(error, target))) * 100,
        "r2": F.when(
            F.min(target) < F.max(target), 1 - F.try_divide(mse, F.var_pop(target))
        ),
        "reliability": F.avg((target <= prediction).cast("double")),
        "mean_prediction": F.avg(prediction),
        "mean_target": F.avg(target),
    }


def threshold_sweep(
    df: DataFrame, keys: Sequence[str], is_positive: Column, probability: Column
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per group and threshold.

    `is_best` marks the lowest threshold with the highest F1. A single scan buckets rows by probability, rounded
    down to a whole percent. Cumulative sums over each group's 101 buckets then give the counts for all thresholds.
    """
    clamped = F.least(F.greatest(probability, F.lit(0.0)), F.lit(1.0))
    nearest_percent = F.rint(clamped * 100).cast("int")
    bucket = F.when(clamped >= nearest_percent / 100, nearest_percent).otherwise(
        nearest_percent - 1
    )
    class_counts = F.struct(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    counts_df = df.groupBy(*keys, bucket.alias("passed")).agg(
        class_counts.alias("classes")
    )
    counts_by_bucket = F.map_from_entries(F.collect_list(F.struct("passed", "classes")))
    histogram_df = counts_df.groupBy(*keys).agg(counts_by_bucket.alias("counts"))
    grid_df = histogram_df.withColumn(
        "threshold_percent", F.explode(F.sequence(F.lit(0), F.lit(100)))
    )

    threshold, tp, fp, fn, f1 = map(
        F.col, ("threshold_percent", "tp", "fp", "fn", "f1")
    )
    threshold_window = Window.partitionBy(*keys).orderBy(threshold)
    full_window = threshold_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)

    def count_class(label: str, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(F.try_element_at("counts", threshold)[label]).over(window), F.lit(0)
        )

    confusion = {
        "tp": count_class("positives", full_window)
        - count_class("positives", preceding_window),
        "fp": count_class("negatives", full_window)
        - count_class("negatives", preceding_window),
        "fn": count_class("positives", preceding_window),
        "tn": count_class("negatives", preceding_window),
    }
    scores = {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
    sweep_df = grid_df.select(*keys, threshold, *alias_columns(confusion)).filter(
        threshold.between(THRESHOLDS[0], THRESHOLDS[-1])
    )
    best = F.first(F.when(f1 > 0, threshold)).over(
        Window.partitionBy(*keys).orderBy(f1.desc(), threshold)
    )
    return sweep_df.withColumns(scores).withColumn(
        "is_best", threshold == F.coalesce(best, F.lit(FALLBACK_THRESHOLD))
    )


def paired_quantile_metrics(
    predictions_df: DataFrame,
    actuals_df: DataFrame,
    join_keys: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Compute metrics over all matching pairs of a prediction (`quantile_percent`, `value`) and an actual `value`.

    The pairs are never materialized, since their number grows quadratically for a hot key. Instead, both sides are
    unioned and sorted, and the metrics are derived from the count and sums of actuals below and above each prediction.
    """
    value = F.col("value")
    actual_count = F.col("seen")
    pred_counts_df = predictions_df.groupBy(
        *join_keys, "quantile_percent", "value"
    ).agg(F.count("*").alias("asked"))
    # Pre-aggregate the actuals so that a hot key reaches the join as one row per value.
    actual_counts_df = actuals_df.groupBy(*join_keys, "value").agg(
        F.count("*").alias("seen")
    )
    matched_actuals_df = actual_counts_df.join(
        predictions_df.select(*join_keys).distinct(), list(join_keys), "left_semi"
    )
    moments_df = matched_actuals_df.withColumns(
        {"sum": actual_count * value, "squares": actual_count * value * value}
    )
    sum_cols = ["seen", "sum", "squares"]
    combined_df = moments_df.unionByName(
        pred_counts_df, allowMissingColumns=True
    ).fillna(0, sum_cols)
    cumulative_df = running_totals(
        combined_df, join_keys, ["value", "quantile_percent"], sum_cols
    )

    n_below = F.col("running_seen")
    n_all = F.col("total_seen")
    sum_below = F.col("running_sum")
    sum_all = F.col("total_sum")
    overprediction = value * n_below - sum_below
    underprediction = (sum_all - sum_below) - value * (n_all - n_below)
    squared_error = F.col("total_squares") - 2 * value * sum_all + value * value * n_all
    level = F.col("quantile_percent") / 100
    n_pairs = F.sum(F.col("asked") * n_all)

    def mean_over_pairs(total: Column) -> Column:
        return F.sum(F.col("asked") * total) / n_pairs

    metrics = {
        "n": n_pairs,
        "reliability": mean_over_pairs(n_below),
        "mae": mean_over_pairs(overprediction + underprediction),
        "rmse": F.sqrt(F.greatest(mean_over_pairs(squared_error), F.lit(0.0))),
        "pinball_loss": mean_over_pairs(
            level * underprediction + (1 - level) * overprediction
        ),
        "mean_prediction": mean_over_pairs(value * n_all),
        "mean_actual": mean_over_pairs(sum_all),
    }
    matched_preds_df = cumulative_df.filter(F.col("asked").isNotNull() & (n_all > 0))
    return matched_preds_df.groupBy(*keys, "quantile_percent").agg(
        *alias_columns(metrics)
    )
