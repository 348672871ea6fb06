"""Pearson correlations of many column pairs in one aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagline.functions.basic import alias_columns, complex_literal

ColumnPair = tuple[str, str]

# For each pair, the indices of its values and precomputed products in a row's `numbers` array.
_PAIR_INDICES_TYPE = (
    "array<struct<pair_no: int, x: int, y: int, xx: int, yy: int, xy: int>>"
)


def compute_correlations(
    df: DataFrame,
    keys: Sequence[str],
    pairs: Sequence[ColumnPair],
    weight: str | None = None,
    mean_products: Mapping[ColumnPair, str] | None = None,
) -> DataFrame:
    """Compute `correlation` and `n`, the count of rows where both columns are non-null, per group and pair.

    The correlation is null if either column is constant. The input may be pre-aggregated: each row
    then represents `weight` source rows and holds their means, and `mean_products` maps each pair
    that varies across those source rows to the column holding the mean of x*y.
    """
    products = mean_products or {}
    input_cols = [
        *dict.fromkeys(name for pair in pairs for name in pair),
        *products.values(),
    ]

    def get_indices(pair_no: int, x: str, y: str) -> dict[str, int]:
        sources = {
            "x": x,
            "y": y,
            "xx": products.get((x, x)),
            "yy": products.get((y, y)),
            "xy": products.get((x, y)),
        }
        return {"pair_no": pair_no} | {
            moment: input_cols.index(name) for moment, name in sources.items() if name
        }

    def has_variance(name: str) -> Column:
        return (F.min(name) < F.max(name)) | (
            F.max(F.col(name * 2) - F.col(name) * F.col(name)) > 0
        )

    def comoment(x: str, y: str) -> Column:
        return F.col(x + y) - F.col(x) * F.col(y) / F.col("n")

    row_weight = F.col(weight) if weight else F.lit(1)
    indices = complex_literal(
        [get_indices(pair_no, *pair) for pair_no, pair in enumerate(pairs)],
        _PAIR_INDICES_TYPE,
    )
    packed_df = df.select(
        *keys,
        row_weight.alias("copies"),
        F.array(*input_cols).cast("array<double>").alias("numbers"),
    )
    moments = {name: F.get("numbers", name) for name in ("x", "y")}
    moments |= {
        x + y: F.coalesce(F.get("numbers", x + y), moments[x] * moments[y])
        for x, y in ("xx", "yy", "xy")
    }
    pairs_df = packed_df.select("*", F.inline(indices)).select(
        *keys, "copies", "pair_no", *alias_columns(moments)
    )
    sums_df = (
        pairs_df.dropna(subset=["x", "y"])
        .groupBy(*keys, "pair_no")
        .agg(
            F.sum("copies").alias("n"),
            (has_variance("x") & has_variance("y")).alias("defined"),
            *(F.sum(F.col("copies") * F.col(name)).alias(name) for name in moments),
        )
    )
    column_x, column_y = (
        F.get(complex_literal(list(names), "array<string>"), "pair_no")
        for names in zip(*pairs)
    )
    corr = F.try_divide(
        comoment("x", "y"), F.sqrt(comoment("x", "x") * comoment("y", "y"))
    )
    clamped_corr = (
        F.when((column_x == column_y) | (corr > 1), 1.0)
        .when(corr < -1, -1.0)
        .otherwise(corr)
    )
    return sums_df.select(
        *keys,
        column_x.alias("column_x"),
        column_y.alias("column_y"),
        "n",
        F.when(F.col("defined"), clamped_corr).alias("correlation"),
    )
