import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lagline.operators import columns, splits
from lagline.operators.lookup import enrich, null_safe_join, build_lookup_table
from lagline.operators.metrics import paired_quantile_metrics, threshold_sweep
from lagline.operators.ordering import (
    key_at_rank,
    running_totals,
    with_global_row_number,
)
from lagline.session import create_small_df
from tests.builders import utc_datetime, values


def nulls_first(row):
    return [(value is not None, value) for value in row]


def test_global_row_numbers_are_consecutive_across_partitions(spark, like_a_cluster):
    rows = [
        (random.Random(row_id).choice([None, 5, 5, 5, -2, 9]), row_id)
        for row_id in range(500)
    ]
    numbered_df, total = with_global_row_number(
        create_small_df(spark, rows, "key int, id int"), ["key", "id"], "place"
    )
    assert total == 500
    expected = [
        (row_number, *row)
        for row_number, row in enumerate(sorted(rows, key=nulls_first), 1)
    ]
    assert values(numbered_df, "place", "key", "id") == expected


def test_running_totals_distribute_skewed_key_across_partitions(spark, like_a_cluster):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), position, rng.randint(0, 9))
        for position in range(600)
    ]
    totals_df = running_totals(
        create_small_df(spark, rows, "key string, place int, n int"),
        ["key"],
        ["place"],
        ["n"],
    )
    totals, running_rows = Counter(), []
    for key, position, n in rows:
        totals[key] += n
        running_rows.append((position, totals[key], key))
    expected = [
        (position, running_total, totals[key])
        for position, running_total, key in running_rows
    ]
    assert values(totals_df, "place", "running_n", "total_n") == expected
    hot_key_df = totals_df.withColumn("task", F.spark_partition_id()).filter(
        "key = 'hot' AND running_n >= 0"
    )
    assert max(Counter(values(hot_key_df, "task")).values()) < 300


@pytest.mark.parametrize("rank", [0, 5_999, 6_000, 14_321, 29_999])
def test_key_at_rank_handles_skew_nulls_and_extreme_values(spark, rank):
    rng = random.Random(2)
    leading_keys = (
        [None] * 6_000
        + [7] * 16_000
        + [rng.randint(-(2**63), 2**63 - 1) for _ in range(8_000)]
    )
    rows = [(key, rng.randint(-(10**12), 10**12)) for key in leading_keys]
    actual = key_at_rank(
        create_small_df(spark, rows, "a bigint, b bigint"), lambda n_rows: rank
    )
    assert tuple(actual) == sorted(rows, key=nulls_first)[rank]


@pytest.mark.parametrize(
    ("n_rows", "n_test"), [(0, 0), (1, 1), (5, 1), (6, 2), (15, 3), (81_568, 16_314)]
)
def test_ordered_split_holds_out_last_20_percent_rounded_up(spark, n_rows, n_test):
    split_df = splits.ordered_split(spark.range(n_rows), [F.col("id")])
    assert values(splits.filter_split(split_df, "test"), "id") == list(
        range(n_rows - n_test, n_rows)
    )


def test_time_split_validation_detects_leakage(spark):
    def validate_split(*rows):
        split_df = create_small_df(
            spark, rows, "id int, timestamp_rounded timestamp, split string"
        )
        return splits.validate_time_split(splits.compute_split_bounds(split_df))

    noon = utc_datetime("2024-01-01T12")
    assert validate_split(
        (9, None, "train"), (1, noon, "train"), (2, noon, "test")
    ) == {"train": 2, "test": 1}
    for early_test_row in [(0, noon, "test"), (5, None, "test")]:
        with pytest.raises(splits.SplitLeakageError):
            validate_split((1, noon, "train"), (2, noon, "test"), early_test_row)


def test_chained_lookups_use_last_record_per_key(spark):
    trips = [(1, "t", "old"), (2, "t", "new"), (3, "", "never"), (4, None, "never")]
    trip_lookup = build_lookup_table(
        create_small_df(spark, trips, "row_no int, trip string, route string"),
        "trip",
        ["route"],
    )
    route_lookup = create_small_df(
        spark, [("new", "541"), ("own", "14")], "route string, line string"
    )
    df = create_small_df(
        spark,
        [(1, "t", "own"), (2, "", "own"), (3, None, None)],
        "id int, trip string, route string",
    )
    enriched_df = enrich(df, ("trip", trip_lookup), ("route", route_lookup))
    assert values(enriched_df, "id", "route", "line") == [
        (1, "new", "541"),
        (2, "own", "14"),
        (3, None, None),
    ]


def test_null_safe_join_matches_null_keys(spark):
    left_df, right_df = (
        create_small_df(spark, [(None, 1), (0, 2)], f"key int, {name} int")
        for name in "ab"
    )
    assert values(null_safe_join(left_df, right_df, ["key"]), "key", "a", "b") == [
        (None, 1, 1),
        (0, 2, 2),
    ]


def test_conform_to_schema_adds_drops_and_orders_columns(spark):
    df = columns.conform_to_schema(
        create_small_df(spark, [("x", 1)], "extra string, kept int"),
        "added date, kept bigint",
    )
    assert df.dtypes == [("added", "date"), ("kept", "bigint")]
    assert columns.numeric_columns(df) == ["kept"]


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_primary_key_validation_rejects_duplicates_and_nulls(spark, keys):
    with pytest.raises(columns.KeyViolationError):
        columns.validate_primary_key(
            create_small_df(spark, [[key] for key in keys], "id int"), "id"
        )


def test_paired_metrics_scale_to_ten_billion_pairs_without_materializing_them(spark):
    values_df = spark.range(100_000).select(
        F.lit("hot").alias("key"), F.col("id").cast("double").alias("value")
    )
    predictions_df = values_df.withColumn("quantile_percent", F.lit(50))
    metrics = paired_quantile_metrics(
        predictions_df, values_df, ["key"], ["key"]
    ).first()
    assert metrics.n == 10**10
    assert metrics.reliability == pytest.approx(0.500005)
    assert (
        metrics.mae == pytest.approx((10**10 - 1) / 300_000) == 2 * metrics.pinball_loss
    )


def test_probability_equal_to_threshold_is_predicted_positive(spark):
    df = create_small_df(spark, [[percent / 100] for percent in range(101)], "p double")
    sweep_df = threshold_sweep(df, [], F.lit(True), F.col("p"))
    assert values(sweep_df, "threshold_percent", "fn") == [
        (percent, percent) for percent in range(10, 90)
    ]


def test_best_threshold_defaults_to_50_percent_without_positives(spark):
    sweep_df = threshold_sweep(
        create_small_df(spark, [], "p double"), [], F.lit(True), F.col("p")
    )
    assert sweep_df.count() == 80
    assert values(sweep_df.filter("is_best"), "threshold_percent", "f1") == [(50, 0.0)]
