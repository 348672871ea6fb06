"""Parse JSON dumps from earlier history runs. Each file contains one array of flat records."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagline.functions.basic import parse_direction_id
from lagline.functions.json_values import json_integer, json_string, parse_json_records
from lagline.operators.columns import with_non_inlined_column

# Keys required for a replay. They are read as VARIANT because their JSON types vary.
RECORD_KEYS = (
    "timestamp",
    "direction_id",
    "stop_sequence",
    "arrival_delay",
    "departure_delay",
)


def get_latest_dumps(dumps_df: DataFrame) -> DataFrame:
    """Return the latest `dump_id` for each `object_name` without reading the `body` column."""
    return dumps_df.groupBy("object_name").agg(F.max("dump_id").alias("dump_id"))


def parse_dumps(dumps_df: DataFrame, extra_keys: Iterable[str] = ()) -> DataFrame:
    """Replace `body` with parsed `records`: null unless it is one complete JSON array. Non-object elements become null."""
    record_schema = (
        f"struct<{', '.join(f'{key}: variant' for key in (*RECORD_KEYS, *extra_keys))}>"
    )
    return with_non_inlined_column(
        dumps_df, "records", parse_json_records(F.col("body"), record_schema)
    ).drop("body")


def explode_dump_records(
    parsed_df: DataFrame,
    extra_parsers: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Return one typed row per record, with null for values of the wrong JSON type. `extra_parsers` maps extra keys to parsers."""
    dump_cols = parsed_df.drop("records").columns
    exploded_df = parsed_df.select(
        *dump_cols, F.posexplode("records").alias("offset", "record")
    )
    record = F.col("record")
    direction = F.coalesce(
        json_string(record.direction_id),
        json_integer(record.direction_id).cast("string"),
    )
    return exploded_df.filter(record.isNotNull()).select(
        *dump_cols,
        (F.col("offset") + 1).alias("record_no"),
        json_integer(record.timestamp, "bigint").alias("timestamp"),
        parse_direction_id(direction).alias("direction_id"),
        *(
            json_integer(record[name]).alias(name)
            for name in ("stop_sequence", "arrival_delay", "departure_delay")
        ),
        *(
            parser(record[key]).alias(key)
            for key, parser in (extra_parsers or {}).items()
        ),
    )
