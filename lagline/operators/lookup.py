"""Lookup joins that never fan out rows.

Batch joins use no broadcast hint. Spark broadcasts a lookup table whose size is within
`spark.sql.autoBroadcastJoinThreshold`; a larger one is shuffled, and adaptive query execution (AQE)
splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagline.functions.basic import hash_prefixed_keys
from lagline.session import materialize

# Stream-static joins broadcast lookups of up to MAX_BROADCAST_ROWS rows. Larger lookups use a salted join.
MAX_BROADCAST_ROWS = 1_000_000
NUM_SALT_BUCKETS = 64


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that is greatest in `order`. Uses map-side partial aggregation.

    The key columns come from the selected row rather than from the grouping. A downstream join on
    them then shuffles both sides itself, which AQE requires in order to split a skewed partition.
    """
    latest_row = F.max_by(F.struct(*rows.columns), F.struct(*order))
    return (
        rows.groupBy(*hash_prefixed_keys(keys))
        .agg(latest_row.alias("winner"))
        .select("winner.*")
    )


def build_lookup_table(
    records_df: DataFrame, key: str, fields: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty `key` of a timetable file, with `fields` from its last record by `row_no`.

    `scope` lists the columns that identify a timetable when the input contains several.
    """
    valid_df = records_df.filter(F.col(key) != "").select(
        *scope, key, *fields, "row_no"
    )
    return latest_per_key(valid_df, [*scope, key], ["row_no"]).drop("row_no")


def enrich(rows: DataFrame, *lookups: tuple[str, DataFrame]) -> DataFrame:
    """Left-join each (join key, lookup table) pair in order, so a join key may come from an earlier lookup.

    If a lookup column already exists in `rows`, non-null lookup values overwrite the existing ones.
    """
    for key, lookup_df in lookups:
        renames = {
            name: f"_own_{name}"
            for name in lookup_df.columns
            if name != key and name in rows.columns
        }
        rows = rows.withColumnsRenamed(renames).join(lookup_df, key, "left")
        rows = rows.withColumns(
            {name: F.coalesce(name, old) for name, old in renames.items()}
        ).drop(*renames.values())
    return rows


def join_stream(
    stream_df: DataFrame, lookup_df: DataFrame, key: str, row_key: str
) -> DataFrame:
    """Inner-join a stream with a narrow lookup table, which is materialized once.

    Stateful streaming queries run without AQE, so skew is handled here by broadcasting or salting.
    """
    static_df = materialize(lookup_df)
    if static_df.count() <= MAX_BROADCAST_ROWS:
        return stream_df.join(F.broadcast(static_df), key)
    salted_df = static_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return (
        stream_df.withColumn("_salt", F.pmod(F.hash(row_key), NUM_SALT_BUCKETS))
        .join(salted_df, [key, "_salt"])
        .drop("_salt")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, so that null grouping keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
