"""Transform observations or requests into model inputs. Training and scoring share every step."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagline.functions.basic import alias_columns, complex_literal
from lagline.functions.calendar import CALENDAR_FLAGS, calendar_flags, date_parts
from lagline.functions.clock import cyclical_encode
from lagline.functions.weather import WEATHER_FLAGS
from lagline.ml.trees import FeatureBins
from lagline.operators.weather_join import with_weather
from lagline.session import scratch_table, create_small_df
from lagline.sinks.snapshots import SnapshotTable
from lagline.sources.schemas import MODEL_WEATHER_VARIABLES

WEATHER_MEASURES = tuple(
    name for name in MODEL_WEATHER_VARIABLES if name != "weather_code"
)
BASE_FEATURES = (
    "stop_sequence",
    "hour",
    "month",
    "day_of_week",
    *WEATHER_MEASURES,
    *WEATHER_FLAGS,
    *CALENDAR_FLAGS,
)
# Cyclic features: prefix -> (input column, period).
CYCLIC_PERIODS = {
    "hour": ("hour", 24),
    "day": ("day_of_week", 7),
    "month": ("month", 12),
}
CYCLIC_FEATURES = tuple(
    f"{prefix}_{suffix}" for prefix in CYCLIC_PERIODS for suffix in ("sin", "cos")
)
NUMERIC_FEATURES = BASE_FEATURES + CYCLIC_FEATURES
CATEGORICAL_INPUTS = ("bus_nbr", "direction_id", "weather_code")
# Inputs that are constant across all rows of the same hour.
HOURLY_INPUTS = frozenset(NUMERIC_FEATURES + CATEGORICAL_INPUTS) - {
    "stop_sequence",
    "bus_nbr",
    "direction_id",
}

MISSING_CATEGORY = "missing"
# The vocabulary is part of the model and is sent to every task, so its size is capped.
MAX_CATEGORIES = 2**16
# Vocabularies up to this size use an array literal lookup; larger ones use a broadcast join.
MAX_LISTED_CATEGORIES = 32
# Each training task processes one shard. Small inputs are split into shards as small as the minimum.
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 4_000, 1_000_000


def require_rows(n_rows: int) -> None:
    """Raise a clear error if the training set is empty."""
    if n_rows == 0:
        raise ValueError("there are no rows to train on")


def shard_count(rows: DataFrame, n_rows: int) -> int:
    """Return a partition count that bounds task memory and uses as many cores as the row count justifies."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(n_rows / MAX_SHARD_ROWS),
        min(cores, math.ceil(n_rows / MIN_SHARD_ROWS)),
        2,
    )


def assign_shards(observations: DataFrame) -> DataFrame:
    """Partition observations into equal, bounded-size shards clustered by hour, and add a `shard` column.

    This is the only row shuffle that tree training needs, and it runs before feature columns widen
    the rows. A skewed hour is split across several shards.
    """
    n_shards = shard_count(observations, observations.count())
    # Hash the hours so that a time-based split leaves every shard its share of the training rows.
    hashed_df = observations.withColumn(
        "_hour", F.xxhash64("timestamp_rounded", "hour")
    )
    partitioned_df = hashed_df.repartitionByRange(
        n_shards, "_hour", "id"
    ).sortWithinPartitions("_hour")
    return scratch_table(
        partitioned_df.drop("_hour").withColumn("shard", F.spark_partition_id())
    )


def with_hourly_features(
    observations: DataFrame, weather_hours: DataFrame
) -> DataFrame:
    """Add hourly features to each observation: weather, weather flags, date parts and calendar flags.

    They are computed once per hour into a lookup table, which Spark broadcasts if it is small enough.
    """
    date = F.to_date("timestamp_rounded")
    hours_df = observations.select("timestamp_rounded").distinct()
    weather_df = with_weather(
        hours_df, weather_hours, MODEL_WEATHER_VARIABLES + WEATHER_FLAGS
    )
    hourly_features_df = scratch_table(
        weather_df.withColumns(date_parts(date) | calendar_flags(date))
    )
    return observations.join(hourly_features_df, "timestamp_rounded", "left")


def numeric_feature_columns(rows: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Return an expression for each named numeric feature. Nulls and missing input columns default to 0."""
    available = {name: F.col(name) for name in rows.columns}
    for prefix, (name, period) in CYCLIC_PERIODS.items():
        if name in available and f"{prefix}_sin" in names:
            available[f"{prefix}_sin"], available[f"{prefix}_cos"] = cyclical_encode(
                available[name], period
            )
    zero = F.lit(0)
    return {
        name: F.coalesce(available[name], zero) if name in available else zero
        for name in names
    }


def _to_double_array(numeric_cols: Iterable[Column]) -> Column:
    return F.array(*numeric_cols).cast("array<double>")


def _category(rows: DataFrame, name: str) -> Column:
    missing = F.lit(MISSING_CATEGORY)
    return (
        F.coalesce(F.col(name).cast("string"), missing)
        if name in rows.columns
        else missing
    )


def _with_category_index(rows: DataFrame, name: str, vocab: Sequence[str]) -> DataFrame:
    category = _category(rows, name)
    if len(vocab) <= MAX_LISTED_CATEGORIES:
        index = (
            F.array_position(
                complex_literal(list(vocab), "array<string>"), category
            ).cast("int")
            - 1
        )
        return rows.withColumn(f"{name}_no", F.nullif(index, F.lit(-1)))
    vocab_df = create_small_df(
        rows.sparkSession, list(enumerate(vocab)), f"{name}_no int, _category string"
    )
    indexed_df = rows.drop(f"{name}_no").join(
        F.broadcast(vocab_df), category == F.col("_category"), "left"
    )
    return indexed_df.drop("_category")


def category_counts(
    rows: DataFrame, names: Sequence[str] = CATEGORICAL_INPUTS
) -> DataFrame:
    """Count rows (`n`) per `column_name` and `category`. Values are cast to strings; null counts as a category."""
    strings_df = rows.select(*(_category(rows, name).alias(name) for name in names))
    unpivoted_df = strings_df.unpivot([], list(names), "column_name", "category")
    return unpivoted_df.groupBy("column_name", "category").agg(F.count("*").alias("n"))


@dataclass(frozen=True)
class FeatureSpace:
    """The ordered features of a model: numeric features first, then one-hot indicators for the categories.

    Categories are sorted by code point. The first category of each input is dropped as the reference
    level; a category unseen in training also encodes as all zeros.
    """

    numeric: Sequence[str]
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def learn(
        cls,
        rows: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_INPUTS,
    ) -> "FeatureSpace":
        """Fit a feature space to the categories that occur in `rows`."""
        return cls.from_vocabulary(
            category_counts(rows, categorical), numeric, categorical
        )

    @classmethod
    def from_vocabulary(
        cls,
        vocab_df: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_INPUTS,
    ) -> "FeatureSpace":
        """Build a feature space from a vocabulary table with one row per `column_name` and `category`."""
        vocab_rows = vocab_df.orderBy("category").limit(MAX_CATEGORIES + 1).collect()
        if len(vocab_rows) > MAX_CATEGORIES:
            raise ValueError(
                f"{', '.join(categorical)} hold more than {MAX_CATEGORIES} categories"
            )
        categories = {
            name: [row.category for row in vocab_rows if row.column_name == name]
            for name in categorical
        }
        return cls(list(numeric), categories)

    @classmethod
    def of_departures(
        cls,
        departures: DataFrame,
        weather_hours: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
    ) -> "FeatureSpace":
        """Build a feature space from the bus lines, directions and weather codes observed for the departures.

        Weather is looked up once for each hour that has departures.
        """
        routes_df = departures.select("bus_nbr", "direction_id")
        hours_df = departures.select("timestamp_rounded")
        codes_df = category_counts(
            with_weather(hours_df.distinct(), weather_hours, ["weather_code"]),
            ["weather_code"],
        )
        return cls.from_vocabulary(
            category_counts(routes_df.distinct(), routes_df.columns).union(codes_df),
            numeric,
        )

    def bins(self, splits: Sequence[Sequence[float]]) -> FeatureBins:
        """Return the feature bins for tree models, given the split points of each numeric feature."""
        return FeatureBins(
            splits, list(map(len, self.categories.values())), self.hourly
        )

    @property
    def hourly(self) -> list[bool]:
        """For each element of `inputs`, whether it is constant across all rows of the same hour."""
        return [name in HOURLY_INPUTS for name in (*self.numeric, *self.categories)]

    @property
    def names(self) -> list[str]:
        indicators = (
            f"{name}_{category}"
            for name, vocab in self.categories.items()
            for category in vocab[1:]
        )
        return [*self.numeric, *indicators]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add `<input>_no`, the category index of each categorical input (null if unseen), and `inputs`.

        `inputs` is the compact array that the models consume: the numeric features, followed by one
        category index for each one-hot group.
        """
        numeric_cols = numeric_feature_columns(rows, self.numeric)
        for name, vocab in self.categories.items():
            rows = _with_category_index(rows, name, vocab)
        category_indices = (
            F.coalesce(f"{name}_no", F.lit(0)) for name in self.categories
        )
        return rows.withColumn(
            "inputs", _to_double_array([*numeric_cols.values(), *category_indices])
        )

    def hot_indicators(self, encoded_df: DataFrame) -> dict[str, Column]:
        """Return `<input>_hot` for each categorical input: the name of its active indicator, or null if none."""
        return {
            f"{name}_hot": F.when(
                F.col(f"{name}_no") > 0,
                F.concat(F.lit(f"{name}_"), _category(encoded_df, name)),
            )
            for name in self.categories
        }

    def weighted_sum(
        self, numeric_cols: Mapping[str, Column], weights: Sequence[float]
    ) -> Column:
        """Return the dot product of an encoded row's features and `weights`, given in `names` order.

        Each one-hot group costs a single lookup.
        """
        weight_iter = iter(weights)
        terms = [numeric_cols[name] * next(weight_iter) for name in self.numeric]
        for name, vocab in self.categories.items():
            category_weights = complex_literal(
                [0.0, *islice(weight_iter, len(vocab) - 1)], "array<double>"
            )
            terms.append(F.get(category_weights, F.coalesce(f"{name}_no", F.lit(0))))
        return sum(terms)

    def store_vectors(
        self,
        encoded_df: DataFrame,
        columns: Sequence[Column | str],
        table: SnapshotTable,
        output_col: str,
        numeric_cols: Mapping[str, Column],
    ) -> DataFrame:
        """Write `columns` and a sparse Spark ML vector of `numeric_cols` followed by all one-hot indicators.

        Built-in functions write the vector as its underlying struct, which is read back as a `VectorUDT`.
        That is several times faster than `OneHotEncoder` and `VectorAssembler`, which call a UDF per row.
        """
        index_cols, size = [], len(numeric_cols)
        for name, vocab in self.categories.items():
            index_cols.append(
                F.when(
                    F.col(f"{name}_no") > 0, F.col(f"{name}_no") + (size - 1)
                ).otherwise(-1)
            )
            size += len(vocab[1:])
        active_indices = F.array_remove(F.array(*index_cols), -1)
        fields = {
            "type": F.lit(0).cast("tinyint"),
            "size": F.lit(size),
            "indices": F.concat(
                complex_literal(list(range(len(numeric_cols))), "array<int>"),
                active_indices,
            ),
            "values": F.concat(
                _to_double_array(numeric_cols.values()),
                F.array_repeat(F.lit(1.0), F.size(active_indices)),
            ),
        }
        vectors_df = encoded_df.select(
            *columns, F.struct(*alias_columns(fields)).alias(output_col)
        )
        schema = StructType(vectors_df.schema.fields[:-1]).add(
            output_col, VectorUDT(), metadata={"ml_attr": {"num_attrs": size}}
        )
        return table.replace(vectors_df, read_as=schema, features=self.names)

    def store_matrix(
        self,
        encoded_df: DataFrame,
        extra_cols: Mapping[str, Column],
        table: SnapshotTable,
    ) -> DataFrame:
        """Write `id`, `extra_cols` and the feature matrix: a column per numeric feature, then the `indicators` vector.

        The ordered feature list is saved in the table metadata.
        """
        numeric_cols = numeric_feature_columns(encoded_df, self.numeric)
        numeric_cols |= {
            name: numeric_cols[name].cast("double")
            for name in WEATHER_MEASURES
            if name in numeric_cols
        }
        return self.store_vectors(
            encoded_df,
            ["id", *alias_columns(extra_cols), *alias_columns(numeric_cols)],
            table,
            "indicators",
            {},
        )


@dataclass(frozen=True)
class Scaler:
    """Standardises numeric features by mean and population standard deviation. Constant features are only centred."""

    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    @classmethod
    def learn(cls, train: DataFrame, numeric_cols: Mapping[str, Column]) -> "Scaler":
        agg_exprs = (
            F.array(F.avg(column), F.stddev_pop(column))
            for column in numeric_cols.values()
        )
        means, stddevs = {}, {}
        for name, (mean, stddev) in zip(numeric_cols, train.agg(*agg_exprs).first()):
            # Floating-point error from aggregating across tasks can give a constant feature a tiny nonzero stddev.
            is_constant = mean is not None and stddev <= 1e-12 * abs(mean)
            means[name], stddevs[name] = (
                (round(mean, 9), 1.0) if is_constant else (mean, stddev)
            )
        return cls(means, stddevs)

    def scaled(self, numeric_cols: Mapping[str, Column]) -> dict[str, Column]:
        """Return the standardised features, which are null if the scaler was fitted on no rows."""
        return {
            name: (column.cast("double") - self.means[name]) / self.deviations[name]
            for name, column in numeric_cols.items()
        }
