"""Evaluate the models on held-out sample data. Most must meet their quality targets even with few trees."""

import json
import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from lagline.ml.features import CATEGORICAL_INPUTS, NUMERIC_FEATURES
from lagline.plans.analysis.samples import stratified_group_sample
from lagline.plans.analysis.sql import CHRONOLOGICAL_SPLIT
from lagline.plans.modelling import matrices
from lagline.plans.modelling.sql import FEATURE_MATRIX
from lagline.plans.transit.loads import dump_replay_load, history_line_load
from lagline.sinks.snapshots import SnapshotTable
from tests.builders import utc_datetime, add_row_numbers, stop, values
from tests.comparison import run_sql


def to_pandas_by_id(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("id", verify_integrity=True).sort_index()


def split_train_test(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


def build_dense_matrix(data_dir: str) -> pd.DataFrame:
    pdf = run_sql(FEATURE_MATRIX, data_dir).to_pandas().set_index("id").sort_index()
    one_hot_columns = [f"{name}_hot" for name in CATEGORICAL_INPUTS]
    return pd.get_dummies(
        pdf, columns=one_hot_columns, prefix="", prefix_sep="", dtype=float
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores[labels.index].rank()[labels == 1].mean() - (n_positive + 1) / 2) / (
        len(labels) - n_positive
    )


def most_correlated_feature(features: pd.DataFrame, label: pd.Series) -> str:
    return features.loc[:, features.nunique() > 1].corrwith(label).abs().idxmax()


def pinball_loss(targets: pd.Series, predictions, quantile: float) -> float:
    return np.maximum(
        quantile * (targets - predictions), (quantile - 1) * (targets - predictions)
    ).mean()


@pytest.fixture(scope="module")
def matrix(sample_data) -> pd.DataFrame:
    return build_dense_matrix(sample_data)


def test_stored_vectors_contain_all_features_in_metadata_order(
    spark, awkward_data, out
):
    matrices.training_feature_matrix(spark, awkward_data, out.uri)
    matrices.serving_feature_alignment(spark, awkward_data, out.uri)
    training_table = SnapshotTable(out / "feature_matrix")
    serving_table = SnapshotTable(out / "serving_matrix")
    feature_names = training_table.notes()["features"]
    expected = build_dense_matrix(awkward_data).drop(columns="target")
    assert (
        sorted(feature_names) == sorted(expected.columns)
        and serving_table.notes()["features"] == feature_names
    )

    def to_feature_vector(row) -> list[float]:
        return [*row[-1 - len(NUMERIC_FEATURES) : -1], *row.indicators.toArray()]

    np.testing.assert_allclose(
        list(map(to_feature_vector, training_table.read().orderBy("id").collect())),
        expected[feature_names],
    )
    for row in serving_table.read().collect():
        features = dict(zip(feature_names, to_feature_vector(row), strict=True))
        active_indicators = {
            name for name in feature_names[len(NUMERIC_FEATURES) :] if features[name]
        }
        assert active_indicators == {
            row[f"{name}_hot"] for name in CATEGORICAL_INPUTS
        } - {None}
        assert (
            features["hour_cos"],
            features["soleil_leve"],
            features["est_weekend"],
        ) == (row.hour_cos, 0, 0)


def test_saved_vocabulary_is_not_extended_by_new_categories(spark, data, out):
    observations = add_row_numbers(
        "id", ({"bus_nbr": line, "departure_delay": 0} for line in ("1", "2", "3"))
    )
    data_dir = data.add(stop_delays=observations[:2], prediction_logs=observations)
    matrices.category_vocabulary(spark, data_dir, out.uri)
    data.add(stop_delays=observations[2:])
    aligned_df = matrices.serving_feature_alignment(spark, data_dir, out.uri)
    assert values(aligned_df, "id", "bus_nbr_hot", "n_unknown") == [
        (1, None, 0),
        (2, "bus_nbr_2", 0),
        (3, None, 1),
    ]
