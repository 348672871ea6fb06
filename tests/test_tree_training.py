"""Tests for the histogram trainer: parity with an in-memory reference, and behaviour under interruption and repartitioning."""

import json
import tracemalloc
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from lagline.ml import features
from lagline.ml.features import FeatureSpace
from lagline.ml.trees import FeatureBins, TreeRouter, Tree
from lagline.session import create_small_df
from lagline.sources.tables import TableReader
from tests.builders import utc_datetime, add_row_numbers, values

SCHEMA = "id bigint, x int, z double, constant int, line string, y double"


@pytest.fixture(scope="module")
def problem(spark):
    """Return the encoded DataFrame, feature space, dense matrix and labels of a dataset with nulls and a skewed label."""
    rng = np.random.default_rng(0)
    x = rng.integers(0, 30, 600)
    z = rng.integers(-5, 5, 600) / 2
    lines = rng.choice(["a", "b", "c", "d", None], 600)
    y = (
        4 * x + 60 * (lines == "c") + 15 * z * (x > 20) + rng.exponential(30, 600)
    ).round()
    rows = [(i, x[i], z[i] or None, 1, lines[i], y[i]) for i in range(600)]
    df = create_small_df(spark, rows, SCHEMA)
    feature_space = FeatureSpace.learn(df, ["x", "z", "constant"], ["line"])
    one_hot_columns = [lines == line for line in ("b", "c", "d", None)]
    return (
        feature_space.encode(df),
        feature_space,
        np.column_stack([x, z, np.ones(600), *one_hot_columns]),
        y,
    )


def brute_force_leaves(
    matrix: np.ndarray, gradients: np.ndarray, row_indices: np.ndarray, depth: int
) -> list[np.ndarray]:
    """Return the leaves of a regression tree fit to 0/1 gradients by exhaustive split search in exact arithmetic."""

    def split_score(children) -> Fraction:
        return sum(
            Fraction(int(gradients[child].sum()) ** 2, len(child)) for child in children
        )

    splits = [
        (row_indices[column <= threshold], row_indices[column > threshold])
        for column in matrix[row_indices].T
        for threshold in np.unique(column)[:-1]
    ]
    best_split = max([(row_indices,), *splits], key=split_score)
    if not depth or len(best_split) == 1:
        return [row_indices]
    return [
        leaf
        for child in best_split
        for leaf in brute_force_leaves(matrix, gradients, child, depth - 1)
    ]


def test_skewed_hour_is_split_into_balanced_shards(spark, monkeypatch):
    monkeypatch.setattr(features, "MAX_SHARD_ROWS", 1_000)
    timestamp = F.when(
        F.col("id") % 3 > 0, F.timestamp_seconds(F.col("id") % 500 * 3600)
    )
    observations_df = spark.range(12_000).withColumns(
        {"timestamp_rounded": timestamp, "hour": F.hour(timestamp)}
    )
    shard_sizes = values(
        features.assign_shards(observations_df).groupBy("shard").count(), "count"
    )
    assert (
        len(shard_sizes) == 12
        and sum(shard_sizes) == 12_000
        and max(shard_sizes) < 1_300
    )


def test_rejects_vocabulary_too_large_to_broadcast(problem, monkeypatch):
    monkeypatch.setattr(features, "MAX_CATEGORIES", 4)
    with pytest.raises(ValueError, match="more than 4 categories"):
        FeatureSpace.learn(problem[0], ["x"], ["line"])


@pytest.fixture(scope="module")
def long_hours():
    """Return feature bins, binned rows with up to 70,000 rows per hour, and each row's bin code per column."""
    rng = np.random.default_rng(1)
    run_lengths = np.array([1, 63, 64, 5, 2, 70_000, 129, 30_001, 3])
    bins = FeatureBins(
        [range(39), range(9)], [400, 3, 5], [False, True, False, False, True]
    )
    per_row_codes = [
        rng.integers(0, size, run_lengths.sum(), np.min_scalar_type(size))
        for size in (40, 400, 3)
    ]
    binned_rows = (
        per_row_codes,
        np.stack([rng.integers(0, size, 9, np.uint8) for size in (10, 5)]),
        run_lengths,
    )
    return (
        bins,
        binned_rows,
        np.stack([bins.codes_of(binned_rows, column) for column in range(5)]),
    )


def test_histogram_counts_low_cardinality_columns_in_shared_pass(
    long_hours, monkeypatch
):
    (bins, binned_rows, codes), input_lengths, original_bincount = (
        long_hours,
        [],
        np.bincount,
    )
    groups = np.random.default_rng(2).integers(0, 4, codes.shape[1], np.uint8)
    expected = np.zeros((len(bins.column), 4), int)
    np.add.at(
        expected, (codes + (bins.sizes.cumsum() - bins.sizes)[:, None], groups), 1
    )

    def spy_bincount(indices, *args, **kwargs):
        input_lengths.append(len(indices))
        return original_bincount(indices, *args, **kwargs)

    monkeypatch.setattr(np, "bincount", spy_bincount)
    assert (bins.histogram(binned_rows, groups, 4) == expected).all()
    assert input_lengths.count(len(groups)) == 2


def test_router_evaluates_hourly_splits_per_hour_and_routes_rows_correctly(
    long_hours, monkeypatch
):
    (bins, binned_rows, codes), expanded_columns, original_codes_of = (
        long_hours,
        [],
        FeatureBins.codes_of,
    )

    def spy_codes_of(bins, rows, column):
        expanded_columns.append(column)
        return original_codes_of(bins, rows, column)

    monkeypatch.setattr(FeatureBins, "codes_of", spy_codes_of)
    stumps = [Tree(np.array([split])) for split in range(len(bins.column))]
    router = TreeRouter(bins, binned_rows, stumps)
    for stump, column, low, high in zip(
        stumps, bins.column, bins.lowest_left, bins.highest_left
    ):
        assert (
            router.leaves(stump) == ((codes[column] < low) | (codes[column] > high))
        ).all()
    assert expanded_columns == [0, 2, 3]


def test_vocabulary_looks_up_weather_once_per_distinct_hour(spark, data, monkeypatch):
    hours = [utc_datetime("2024-04-01T08:00"), utc_datetime("2024-04-01T09:00"), None]
    lookup_row_counts = []
    original_with_weather = features.with_weather
    observations = [
        {"bus_nbr": line, "timestamp_rounded": hour}
        for line in ("7", "10", None)
        for hour in hours[::2]
    ]
    weather = [
        {"kind": "archive", "timestamp_rounded": hour, "weather_code": hour.hour}
        for hour in hours[:2]
    ]
    tables = TableReader(
        spark,
        data.add(
            stop_delays=add_row_numbers("id", observations),
            weather_hours=add_row_numbers("weather_id", weather),
        ),
    )

    def spy_with_weather(df, *args):
        lookup_row_counts.append(df.count())
        return original_with_weather(df, *args)

    monkeypatch.setattr(features, "with_weather", spy_with_weather)
    feature_space = FeatureSpace.of_departures(
        tables["stop_delays"], tables["weather_hours"]
    )
    assert list(feature_space.categories.values()) == [
        ["10", "7", "missing"],
        ["missing"],
        ["8", "missing"],
    ]
    assert lookup_row_counts == [2]
