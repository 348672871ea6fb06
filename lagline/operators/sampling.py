"""Deterministic sampling based on a hash of each row's key, so retries and reruns select the same rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagline.functions.basic import hash_prefixed_keys
from lagline.operators.lookup import null_safe_join
from lagline.session import materialize

DEFAULT_SEED = 42


def random_order(row_key: Sequence[str], seed: int = DEFAULT_SEED) -> list[Column]:
    """Return sort keys for a pseudorandom ordering that depends only on the row key and the seed."""
    return [F.xxhash64(F.lit(seed), *row_key), *map(F.col, row_key)]


def limit_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group in `order`, with the row number in `pick`.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles at most
    `limit` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(*order)
    )
    return df.withColumn("pick", row_number).filter(F.col("pick") <= limit)


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    row_key: Sequence[str],
    sample_size: int,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return exactly `sample_size` random rows per group, with `group_size`, and the groups too small to sample."""
    sizes_df = materialize(df.groupBy(*keys).agg(F.count("*").alias("group_size")))
    has_enough_rows = F.col("group_size") >= sample_size
    sampled_df = limit_per_group(df, keys, random_order(row_key, seed), sample_size)
    return null_safe_join(
        sampled_df, sizes_df.filter(has_enough_rows), keys
    ), sizes_df.filter(~has_enough_rows)
