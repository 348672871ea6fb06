"""Exact train/test splits. Each finds the key of the first test row, then labels rows without a shuffle."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagline.operators.ordering import key_at_rank
from lagline.operators.sampling import DEFAULT_SEED, random_order

TEST_FRACTION = Fraction(1, 5)


class SplitLeakageError(ValueError):
    """Raised when a test row precedes a training row."""


def train_size(n_rows: int, test_fraction: Fraction = TEST_FRACTION) -> int:
    """Return the number of training rows out of `n_rows`. The test size is rounded up."""
    return n_rows - math.ceil(n_rows * test_fraction)


def split_label(is_test: Column) -> Column:
    """Return the value of the `split` column: 'test' or 'train'."""
    return F.when(is_test, "test").otherwise("train")


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows of the 'train' or 'test' split."""
    return df.filter(F.col("split") == split_name)


def _is_in_test_split(
    df: DataFrame, order: Sequence[Column], test_fraction: Fraction
) -> Column:
    sort_keys = [key.cast("bigint").alias(f"key_{i}") for i, key in enumerate(order)]
    cutoff = key_at_rank(
        df.select(*sort_keys), lambda n_rows: train_size(n_rows, test_fraction)
    )
    if cutoff is None:
        return F.lit(False)
    return F.array(*sort_keys) >= F.array(
        *(F.lit(value).cast("bigint") for value in cutoff)
    )


def ordered_split(
    df: DataFrame, order: Sequence[Column], test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Add `split`, labeling the last rows in `order` as 'test'. The sort keys must be integers and jointly unique."""
    return df.withColumn(
        "split", split_label(_is_in_test_split(df, order, test_fraction))
    )


def time_split(
    observations_df: DataFrame, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Add `split`, labeling the latest observations as 'test'. Null timestamps sort first."""
    return ordered_split(
        observations_df,
        [F.unix_micros("timestamp_rounded"), F.col("id")],
        test_fraction,
    )


def random_split(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split`, assigned pseudorandomly by hashing `id`."""
    return ordered_split(df, random_order(["id"], seed), test_fraction)


def stratified_split(
    df: DataFrame,
    label_col: str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split`, assigned pseudorandomly by hashing `id` and stratified by a 0/1 label."""
    order = random_order(["id"], seed)
    is_positive = F.col(label_col) == 1
    pos_in_test, neg_in_test = (
        _is_in_test_split(df.filter(cond), order, test_fraction)
        for cond in (is_positive, ~is_positive)
    )
    return df.withColumn(
        "split", split_label(F.when(is_positive, pos_in_test).otherwise(neg_in_test))
    )


def compute_split_bounds(observations_df: DataFrame) -> DataFrame:
    """Return each split's row count and the timestamp and id of its first and last rows in time order."""
    sort_key = F.struct("timestamp_rounded", "id")
    first, last = F.min(sort_key), F.max(sort_key)
    return observations_df.groupBy("split").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("timestamp_rounded").isNull()).alias("n_without_time"),
        F.min("timestamp_rounded").alias("first_time"),
        F.max("timestamp_rounded").alias("last_time"),
        first["id"].alias("first_id"),
        last["id"].alias("last_id"),
    )


def validate_time_split(bounds_df: DataFrame) -> dict[str, int]:
    """Raise `SplitLeakageError` unless all test rows follow all training rows. Return each split's row count."""
    start = F.when(F.col("n_without_time") == 0, F.unix_micros("first_time"))
    epoch_bounds_df = bounds_df.select(
        "*", start.alias("start"), F.unix_micros("last_time").alias("end")
    )
    bounds_by_split = {
        row.split: row
        for row in epoch_bounds_df.fillna(-(2**63), ["start", "end"]).collect()
    }
    if len(bounds_by_split) == 2:
        train = bounds_by_split["train"]
        test = bounds_by_split["test"]
        if (test.start, test.first_id) <= (train.end, train.last_id):
            raise SplitLeakageError(
                f"test row {test.first_id} does not follow train row {train.last_id}"
            )
    return {
        name: bounds_by_split[name].n if name in bounds_by_split else 0
        for name in ("train", "test")
    }
