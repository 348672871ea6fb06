"""Schema utilities, surrogate key generation and primary key validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


class KeyViolationError(ValueError):
    """Raised when a primary key contains nulls or duplicates."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail fast with a `ValueError` that lists any missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match `schema`. Missing columns are filled with nulls."""
    existing_cols = {name: F.col(name) for name in df.columns}
    fields = StructType.fromDDL(schema)
    cast_cols = (
        existing_cols.get(field.name, F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in fields
    )
    return df.select(*cast_cols)


def with_non_inlined_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression the optimizer cannot inline into later filters and projections."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def get_max_id(df: DataFrame, key: str = "id") -> int:
    """Return the largest positive id, or 0 if there is none."""
    return max(df.agg(F.max(key)).first()[0] or 0, 0)


def generate_surrogate_key(max_id: int) -> Column:
    """Generate unique ids greater than `max_id` without a shuffle. The ids may have gaps."""
    return F.monotonically_increasing_id() + (max_id + 1)


def validate_primary_key(df: DataFrame, key: str) -> None:
    """Raise `KeyViolationError` if `key` contains nulls or duplicates."""
    violations_df = (
        df.groupBy(key).count().filter((F.col("count") > 1) | F.col(key).isNull())
    )
    row = violations_df.first()
    if row:
        raise KeyViolationError(
            f"{key} must be unique and filled, but {row['count']} row(s) hold {row[key]!r}"
        )


def column_catalog(df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal position, data type and null count, using a single scan."""
    n_rows = F.count("*")
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString().removesuffix("_ntz")).alias(
                "data_type"
            ),
            n_rows.alias("n_rows"),
            (n_rows - F.count(field.name)).alias("n_null"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    catalog_df = df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
    return catalog_df.withColumn("has_nulls", F.col("n_null") > 0)
