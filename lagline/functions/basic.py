"""General-purpose column expressions shared across jobs."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\r\f\v"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def trim_whitespace(value: Column) -> Column:
    """Cast to string and trim surrounding whitespace, to normalize keys that sources pad differently."""
    return F.btrim(value.cast("string"), F.lit(WHITESPACE))


def parse_direction_id(text: Column) -> Column:
    """Parse a timetable direction id as an integer. Values other than '0' and '1' become null."""
    return F.when(text == "0", 0).when(text == "1", 1)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def map_to_label(value: Column, values_by_label: Mapping[str, Sequence]) -> Column:
    """Return the first label whose values include `value`, or null if none match."""
    return F.coalesce(
        *(
            F.when(value.isin(*values), label)
            for label, values in values_by_label.items()
        )
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Convert a name-to-expression mapping into a list of aliased columns for `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Encode a list or dict as a single literal, which keeps query plans and generated code small."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column]:
    """Prefix grouping keys with their hash, so sort-based aggregation resolves most comparisons on the hash alone.

    A downstream join on the original keys then shuffles both sides, which AQE requires to split skewed partitions.
    """
    return [F.xxhash64(*keys), *map(F.col, keys)]


def stable_uuid(*key: Column | str) -> Column:
    """Return a deterministic name-based (version 3) UUID for the key, so a row keeps its UUID across reloads."""
    digest = F.md5(F.to_json(F.struct(*key)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
