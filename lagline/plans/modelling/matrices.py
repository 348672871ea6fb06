"""Jobs that build the model input tables: feature matrix, category vocabulary and scaled features."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagline.functions.basic import alias_columns
from lagline.functions.delay import waiting_time
from lagline.ml.features import (
    CYCLIC_FEATURES,
    WEATHER_MEASURES,
    FeatureSpace,
    Scaler,
    category_counts,
    numeric_feature_columns,
    with_hourly_features,
)
from lagline.operators.splits import filter_split, time_split
from lagline.operators.weather_join import with_weather
from lagline.session import ensure_min_partitions
from lagline.sinks.location import resolve_output_dir
from lagline.sinks.snapshots import SnapshotTable, VersionStore
from lagline.sources.tables import TableReader

VOCABULARY_TABLE = "category_vocabulary"


def training_feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the quantile models' input: waiting-time target, imputed numeric features and one-hot categories.

    The returned rows hold the name of each active one-hot indicator. The `feature_matrix` table also
    stores all indicators as a vector and records the ordered feature list.
    """
    tables = TableReader(spark, data_dir)
    feature_space = FeatureSpace.of_departures(
        tables.departures(), tables["weather_hours"]
    )
    encoded = feature_space.encode(
        with_hourly_features(
            ensure_min_partitions(tables.departures()), tables["weather_hours"]
        )
    )
    one_hot_columns = feature_space.hot_indicators(encoded)
    table = SnapshotTable(resolve_output_dir(spark, out_dir) / "feature_matrix")
    matrix = feature_space.store_matrix(
        encoded, {"target": waiting_time(), **one_hot_columns}, table
    )
    return matrix.select("id", "target", *feature_space.numeric, *one_hot_columns)


def category_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the vocabulary for line, direction and weather code, with stable one-hot feature names."""
    tables = TableReader(spark, data_dir)
    counts = category_counts(
        with_weather(tables.departures(), tables["weather_hours"], ["weather_code"])
    )
    # The window input is small: one row per line, direction or weather code.
    category_window = Window.partitionBy("column_name").orderBy("category")
    indexed = counts.withColumn("category_no", F.row_number().over(category_window) - 1)
    feature_name = F.when(
        F.col("category_no") > 0, F.concat_ws("_", "column_name", "category")
    )
    table = SnapshotTable(resolve_output_dir(spark, out_dir) / VOCABULARY_TABLE)
    return table.replace(indexed.withColumn("feature_name", feature_name))


def standard_scaled_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise the stop sequence, hour and weather features, filling nulls with 0.

    The scaler is fitted on the train split, and its statistics are saved to `scaler`.
    """
    tables = TableReader(spark, data_dir)
    departures = with_weather(
        time_split(tables.departures()), tables["weather_hours"], WEATHER_MEASURES
    )
    numeric_features = numeric_feature_columns(
        departures, ("stop_sequence", "hour", *WEATHER_MEASURES)
    )
    scaler = Scaler.learn(filter_split(departures, "train"), numeric_features)
    scaler_store = VersionStore(resolve_output_dir(spark, out_dir) / "scaler")
    scaler_store.publish(scaler_store.draft(), asdict(scaler))
    return departures.select(
        "id", "split", *alias_columns(scaler.scaled(numeric_features))
    )


def serving_feature_alignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode logged requests with the training vocabulary and count each request's unseen categories.

    Uses the vocabulary that `category_vocabulary` saved in `out_dir`, or rebuilds it if there is none.
    The `serving_matrix` table also stores all features in training order, with 0 for those missing
    from the log.
    """
    tables = TableReader(spark, data_dir)
    out = resolve_output_dir(spark, out_dir)
    vocabulary_table = SnapshotTable(out / VOCABULARY_TABLE)
    if vocabulary_table.exists():
        feature_space = FeatureSpace.from_vocabulary(vocabulary_table.read())
    else:
        feature_space = FeatureSpace.of_departures(
            tables.departures(), tables["weather_hours"]
        )
    encoded = feature_space.encode(tables["prediction_logs"])
    n_unknown = sum(
        F.isnull(f"{name}_no").cast("int") for name in feature_space.categories
    )
    category_columns = {**feature_space.hot_indicators(encoded), "n_unknown": n_unknown}
    table = SnapshotTable(out / "serving_matrix")
    return feature_space.store_matrix(encoded, category_columns, table).select(
        "id", *category_columns, *CYCLIC_FEATURES
    )
