"""Row numbers, running totals and order statistics without a window over a whole table or group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lagline.session import materialize, create_small_df

_SLICE = "_slice"
_SERIAL = "_serial"
_CARRY = "_carry"

# `key_at_rank` narrows its candidates by this many bits per scan, until few enough remain to sort.
_RADIX_BITS = 10
_MAX_SORT_ROWS = 5_000


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive 1-based row numbers in `order`. Return the result and its row count.

    Each range partition numbers its own rows, and per-partition counts give the offsets. Range
    boundaries are sampled, so the partitions are materialized before being read twice.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumns(
            {_SLICE: F.spark_partition_id(), _SERIAL: F.monotonically_increasing_id()}
        )
    )
    offsets, total = [], 0
    for partition_id, size, min_id in sorted(
        indexed_df.groupBy(_SLICE).agg(F.count("*"), F.min(_SERIAL)).collect()
    ):
        offsets.append((partition_id, total + 1 - min_id))
        total += size
    joined_df = indexed_df.join(
        create_small_df(df.sparkSession, offsets, f"{_SLICE} int, _shift bigint"),
        _SLICE,
    )
    return (
        joined_df.select(
            *df.columns, (F.col(_SERIAL) + F.col("_shift")).alias(output_col)
        ),
        total,
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add `running_<col>`, the inclusive cumulative sum per group, and `total_<col>` for each of `sum_cols`.

    A plain window would sort each group in one task. Instead, range partitioning spreads large groups
    across partitions. Each partition gets one carry row per group with the sum of the preceding
    partitions, and is then summed independently.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(_SLICE, F.spark_partition_id())
    )
    group_window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = partitioned_df.groupBy(*keys, _SLICE).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    carry_df = subtotals_df.select(
        *keys,
        _SLICE,
        F.lit(True).alias(_CARRY),
        *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in sum_cols),
    )
    running_window = (
        Window.partitionBy(*keys, _SLICE)
        .orderBy(F.desc_nulls_last(_CARRY), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {f"running_{name}": F.sum(name).over(running_window) for name in sum_cols}
    sums |= {
        f"total_{name}": F.first(f"total_{name}").over(running_window)
        for name in sum_cols
    }
    totals_df = partitioned_df.unionByName(
        carry_df, allowMissingColumns=True
    ).withColumns(sums)
    return totals_df.filter(F.col(_CARRY).isNull()).drop(_SLICE, _CARRY)


def key_at_rank(keys_df: DataFrame, rank_fn: Callable[[int], int]) -> Row | None:
    """Return the row at 0-based rank `rank_fn(row count)`, ordering by the integer columns of `keys_df`, nulls first.

    Uses radix selection: each scan counts the candidates in about a thousand range buckets and keeps
    the bucket that contains the target rank. No input rows are shuffled, regardless of skew.
    """
    key_cols = keys_df.columns
    aggs = [
        F.count("*").alias("_size"),
        *(F.array(F.min(name), F.max(name)).alias(name) for name in key_cols),
    ]
    stats = keys_df.agg(*aggs).first()
    rank = rank_fn(stats["_size"])
    if not 0 <= rank < stats["_size"]:
        return None
    for name in key_cols:
        converged = False
        while stats["_size"] > _MAX_SORT_ROWS and not converged:
            low, high = (bound or 0 for bound in stats[name])
            digit = F.shiftright(name, max((high - low).bit_length() - _RADIX_BITS, 0))
            buckets = keys_df.groupBy(digit.alias("_digit")).agg(*aggs).collect()
            for stats in sorted(
                buckets, key=lambda row: (row["_digit"] is not None, row["_digit"])
            ):
                if rank < stats["_size"]:
                    break
                rank -= stats["_size"]
            low, high = stats[name]
            keys_df = keys_df.filter(
                F.col(name).isNull() if low is None else F.col(name).between(low, high)
            )
            converged = low == high
    return keys_df.orderBy(*key_cols).offset(rank).first()


def top_n_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int, output_col: str
) -> DataFrame:
    """Return the first `limit` rows in `order`, numbered from 1. Each task emits at most `limit` rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order)))
    )
