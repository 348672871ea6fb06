"""Read files landed by download scripts, and database tables, into the input table schemas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.functions.json_values import json_number, json_string, parse_json_records
from lagline.operators.columns import with_non_inlined_column, conform_to_schema
from lagline.session import scratch_table
from lagline.sources.csv_files import read_csv
from lagline.sources.realtime import message_summary
from lagline.sources.schemas import TABLE_SCHEMAS

# Path patterns for each input table. `*` matches within one path segment, and DAY matches a yyyy-MM-dd date.
LANDING_PATH_PATTERNS = {
    "daily_archives": ("history/*/DAY.zip", "timetable/*/DAY.zip"),
    "feed_entities": ("live/*/*.pb",),
    "history_dumps": ("dumps/*/*.json",),
    "weather_documents": ("weather/*/*/*.json",),
    "score_requests": ("requests/*.json",),
    "monitor_rows": ("monitoring/*/*.json",),
}

FILE_STATUS_SCHEMA = """
    file_id bigint, path string, target_table string, status string, reason string, n_records bigint, n_bytes bigint,
    digest string, feed_ts timestamp"""

# Fields of a monitoring batch record: the bus line first, followed by the monitored numeric fields.
_BATCH_FIELDS = (
    "bus_nbr",
    "direction_id",
    "stop_sequence",
    "hour",
    "weather_code",
    "temperature",
    "rain_mm",
)
_BATCH_FIELDS += ("wind_kmh", "is_holiday", "prediction", "late_probability", "target")


def path_part(position: int) -> Column:
    """Return the segment of `path` at the given 1-based position."""
    return F.split_part("path", F.lit("/"), F.lit(position))


def path_day() -> Column:
    return F.substring(path_part(3), 1, 10).try_cast("date")


def content_as_text() -> Column:
    return F.make_valid_utf8(F.col("content").cast("string"))


def target_table() -> Column:
    """Return the input table that `path` maps to, or null if no pattern matches."""

    def matches_pattern(pattern: str) -> Column:
        regex = (
            pattern.replace(".", r"\.")
            .replace("*", "[^/]+")
            .replace("DAY", "[0-9]{4}-[0-9]{2}-[0-9]{2}")
        )
        is_match = F.col("path").rlike(rf"\A{regex}\z")
        return is_match & (F.year(path_day()) > 0) if "DAY" in pattern else is_match

    return F.coalesce(
        *(
            F.when(matches_pattern(pattern), table)
            for table, patterns in LANDING_PATH_PATTERNS.items()
            for pattern in patterns
        )
    )


def _parse_batch_records() -> Column:
    """Parse a monitoring batch's `data` array, or return null if it has none. Non-object elements become null."""
    record_schema = f"struct<{', '.join(f'{name}: variant' for name in _BATCH_FIELDS)}>"
    return parse_json_records(
        F.try_validate_utf8(F.col("content").cast("string")), record_schema, key="data"
    )


def classify_files(
    files_df: DataFrame, previous_status_df: DataFrame | None = None
) -> DataFrame:
    """Return one `FILE_STATUS_SCHEMA` row per file, using a single scan and without shuffling file contents.

    `status` is 'ignored' if the path maps to no table, 'unreadable' with a `reason`, 'repeat' if the path and
    content duplicate a file with a lower id or one already imported in `previous_status_df`, and otherwise
    'imported'. `feed_ts` is a live snapshot's header timestamp, falling back to the file modification time.
    """
    content = F.col("content")
    table = F.col("target_table")
    routed_df = files_df.withColumn("target_table", target_table())
    routed_df = routed_df.withColumn(
        "message", message_summary(F.when(table == "feed_entities", content))
    )
    routed_df = with_non_inlined_column(
        routed_df, "records", F.when(table == "monitor_rows", _parse_batch_records())
    )
    is_valid_batch = F.coalesce(
        F.forall("records", lambda record: record.isNotNull()), F.lit(False)
    )
    metadata_cols = {
        "reason": F.when(table.isNull(), None)
        .when(F.coalesce(F.length(content), F.lit(0)) == 0, "empty")
        .when((table == "feed_entities") & F.col("message").isNull(), "decode_error")
        .when((table == "monitor_rows") & ~is_valid_batch, "no_list_of_objects"),
        "n_records": F.coalesce(
            "message.n_entities", F.array_size("records"), F.lit(1)
        ),
        "n_bytes": F.length(content),
        "digest": F.sha2(F.concat(F.sha2("path", 256).cast("binary"), content), 256),
        "feed_ts": F.coalesce("message.sent_at", "modified_at"),
    }
    metadata_df = scratch_table(
        conform_to_schema(routed_df.withColumns(metadata_cols), FILE_STATUS_SCHEMA)
    )
    digests_df = metadata_df.select("digest", "file_id")
    if previous_status_df is not None:
        digests_df = digests_df.union(
            previous_status_df.filter(F.col("status") == "imported").select(
                "digest", F.lit(-(2**63))
            )
        )
    first_ids_df = (
        digests_df.dropna().groupBy("digest").agg(F.min("file_id").alias("first_id"))
    )
    status = (
        F.when(table.isNull(), "ignored")
        .when(F.col("reason").isNotNull(), "unreadable")
        .when(F.col("first_id") < F.col("file_id"), "repeat")
        .otherwise("imported")
    )
    status_cols = {
        "status": status,
        "n_records": F.when(status == "imported", F.col("n_records")).otherwise(0),
    }
    return conform_to_schema(
        metadata_df.join(first_ids_df, "digest", "left").withColumns(status_cols),
        FILE_STATUS_SCHEMA,
    )


def explode_batch_records(files_df: DataFrame) -> DataFrame:
    """Explode valid monitoring batches into one row per record. Numbers become doubles; mistyped values become null."""
    batch_cols = {
        "batch_id": F.col("file_id"),
        "dataset": path_part(2),
        "sent_at": F.col("modified_at"),
    }
    parsed_df = with_non_inlined_column(
        files_df.withColumns(batch_cols), "records", _parse_batch_records()
    )
    records_df = parsed_df.select(
        *batch_cols, F.posexplode("records").alias("record_no", "record")
    )
    line_field, *numeric_fields = _BATCH_FIELDS
    raw_values = F.array(*(f"record.{name}" for name in numeric_fields))
    numeric_df = with_non_inlined_column(
        records_df, "numbers", F.transform(raw_values, json_number)
    )
    numeric_cols = (
        F.col("numbers")[index].alias(name) for index, name in enumerate(numeric_fields)
    )
    return numeric_df.select(
        *batch_cols,
        "record_no",
        json_string(F.col(f"record.{line_field}")).alias(line_field),
        *numeric_cols,
    )


def read_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read each file's relative `path`, `modified_at`, `length` and `content`, skipping empty and hidden files."""
    root = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(input_dir)
    prefix = (
        root.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(root)
        .toString()
        .rstrip("/")
    )
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    relative_path = F.substr("path", F.lit(len(prefix) + 2)).alias("path")
    return files_df.select(
        relative_path,
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def read_timetable_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read `trips`, `routes` or `stops` from a timetable CSV file. `row_no` follows the row order in the file."""
    records_df = read_csv(spark, path).withColumn(
        "row_no", F.monotonically_increasing_id() + 1
    )
    return conform_to_schema(records_df, TABLE_SCHEMAS[table])


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_col: str = "id",
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a JDBC table over parallel connections, range-partitioned on the integer column `partition_col`."""
    properties = dict(properties or {})
    bounds_query = f"(SELECT min({partition_col}) AS low, max({partition_col}) AS high FROM {table}) bounds"
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=properties
    ).first()
    return spark.read.jdbc(
        url,
        table,
        partition_col,
        lower_bound or 0,
        (upper_bound or 0) + 1,
        num_partitions,
        properties=properties,
    )
