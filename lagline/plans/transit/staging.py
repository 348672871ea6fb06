"""Shared utilities for single-line loads: capped sampling, the archive staging table, its load log and JSON dumps."""

import datetime
import logging
import math
import re
from collections.abc import Callable, Sequence
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagline.functions.clock import month_start
from lagline.operators.columns import conform_to_schema
from lagline.operators.flatten import (
    TIMED_DELAY_FIELDS,
    explode_stop_updates,
    with_hour_bucket,
)
from lagline.operators.sampling import limit_per_group, random_order
from lagline.session import run_concurrently
from lagline.sinks.location import Location
from lagline.sinks.partitioned import PartitionedTable
from lagline.sources.schemas import OBSERVATION_SCHEMA, OBSERVATION_COLUMNS
from lagline.sources.tables import Day, TableReader

log = logging.getLogger(__name__)

DEFAULT_LINE = "541"
DEFAULT_CAP = 3
# The sampling cap applies to each combination of these columns.
CAP_GROUP_COLUMNS = ("timestamp_rounded", "direction_id", "stop_sequence")

STAGING_TABLE = "stg_transport_archive"
LIVE_STAGING_TABLE = "stg_transport_realtime"
# Target record count per file. A dump is a directory of files, each containing one JSON array.
RECORDS_PER_FILE = 100_000
_DUMP_PREFIX = "history_transport_"
# Lineage columns that uniquely identify a staged row. Each origin populates a subset of them.
_LINEAGE_SCHEMA = """
    origin string, line string, archive_id bigint, member_no int, entity_pos int, entity_no bigint, stop_pos int,
    dump_id bigint, record_no int"""

Days = Sequence[datetime.date]
# Matches Spark error messages for corrupt files, column type mismatches and out-of-range values.
_DATA_ERROR_PATTERN = re.compile(
    "is not a Parquet file|can not read class org.apache.parquet|ParquetDecodingException|ChecksumException"
    "|FAILED_TO_UNCOMPRESS|PARQUET_COLUMN_DATA_TYPE_MISMATCH|SQLSTATE: 22"
)


def sample_capped_observations(
    line_updates: DataFrame,
    line: str,
    cap: int,
    group_columns: Sequence[str],
    row_key: Sequence[str],
) -> DataFrame:
    """Explode a line's trip updates and sample up to `cap` stop updates per `group_columns`, hour, direction and stop.

    The feed reports each stop visit many times. Random sampling keeps these repeats from biasing the models.
    """
    observations = explode_stop_updates(with_hour_bucket(line_updates, F.lit(line)))
    return limit_per_group(
        observations, [*group_columns, *CAP_GROUP_COLUMNS], random_order(row_key), cap
    )


def resolve_day_range(
    tables: TableReader,
    table_name: str,
    first_day: Day | None,
    last_day: Day | None,
    where: str = "true",
) -> Days:
    """Return all dates in the inclusive range, defaulting missing bounds to the table's min and max `feed_day`.

    Corrupt files must not fail this step, so their dates are detected only from partition directory names.
    """
    if not (first_day and last_day):
        bounds = (
            tables.readable(table_name)
            .filter(where)
            .agg(F.min("feed_day"), F.max("feed_day"))
            .first()
        )
        partition_names = " ".join(
            partition.name
            for partition in tables.location(table_name).children("feed_day=")
        )
        known_days = [str(day) for day in bounds if day] + re.findall(
            r"\d{4}-\d\d-\d\d", partition_names
        )
        if not known_days:
            return []
        first_day, last_day = first_day or min(known_days), last_day or max(known_days)
    start, end = (
        datetime.date.fromisoformat(str(day)) for day in (first_day, last_day)
    )
    return [
        start + datetime.timedelta(days=offset)
        for offset in range((end - start).days + 1)
    ]


def load_days_with_bisection(
    days: Days, load_batch: Callable[[Days], None]
) -> dict[datetime.date, str]:
    """Load all days in one batch, bisecting on data errors to isolate the failing days.

    Returns the error message for each day with bad data. Any other error, such as unreachable
    storage, is re-raised.
    """
    errors = {}
    pending_batches = [days] if days else []
    while pending_batches:
        batch = pending_batches.pop()
        try:
            load_batch(batch)
        except (Py4JJavaError, PySparkException) as error:
            cause = next(
                filter(_DATA_ERROR_PATTERN.search, str(error).splitlines()), None
            )
            if cause is None:
                raise
            if len(batch) > 1:
                pending_batches += [batch[len(batch) // 2 :], batch[: len(batch) // 2]]
            else:
                log.error("day %s failed and is left out: %s", batch[0], cause)
                errors[batch[0]] = cause
    return errors


def read_staged_observations(out: Location) -> DataFrame:
    """Read the archive staging table for all origins and lines, using the `stop_delays` schema.

    Excludes rows from dumps superseded by a later replayed upload with the same object name.
    """
    staged_df = PartitionedTable(out / STAGING_TABLE, "origin").read(
        f"{_LINEAGE_SCHEMA}, {OBSERVATION_SCHEMA}"
    )
    replay_log = PartitionedTable(out / "load_log/origin=dump", "line")
    replays = replay_log.read("line string, object_name string, dump_id bigint")
    latest_dumps = replays.groupBy("line", "object_name").agg(
        F.max("dump_id").alias("dump_id")
    )
    superseded_dumps = replays.join(latest_dumps, ["line", "dump_id"], "left_anti")
    is_from_dump = F.col("origin") == "dump"
    current_dump_df = staged_df.filter(is_from_dump).join(
        superseded_dumps, ["line", "dump_id"], "left_anti"
    )
    current_df = staged_df.filter(~is_from_dump).unionByName(current_dump_df)
    return current_df.select(
        F.xxhash64(*StructType.fromDDL(_LINEAGE_SCHEMA).names).alias("id"),
        *OBSERVATION_COLUMNS,
    )


class ArchiveStaging:
    """The partition of the archive staging table for one origin and line.

    Progress is tracked per load unit, such as a day or a dump. A unit is logged as 'loaded' after its
    rows are written and is skipped on later runs. Retrying an interrupted unit is idempotent: only the
    missing rows are appended.
    """

    def __init__(
        self,
        out: Location,
        origin: str,
        line: str,
        *,
        schema: str,
        row_key: Sequence[str],
        units: str,
    ):
        self.part = partition_path = f"origin={origin}/line={quote(line, safe='')}"
        self.schema = schema
        self.row_key = row_key
        self.unit_key = StructType.fromDDL(units).names[0]
        self._log_schema = (
            f"{units}, status string, reason string, n_rows bigint, logged_at timestamp"
        )
        self._table = PartitionedTable(out / STAGING_TABLE / partition_path, "period")
        self._log = PartitionedTable(out / "load_log" / partition_path, "status")
        self._dumps = out / "dumps" / partition_path

    def read(self) -> DataFrame:
        return self._table.read(self.schema)

    def read_log(self) -> DataFrame:
        return self._log.read(self._log_schema)

    def loaded_units(self) -> DataFrame:
        return self.read_log().filter(F.col("status") == "loaded").select(self.unit_key)

    def pending(self, source_df: DataFrame) -> DataFrame:
        """Return the rows of `source_df` whose unit has not been loaded yet."""
        return source_df.join(self.loaded_units(), self.unit_key, "left_anti")

    def dump_and_append(self, sampled_df: DataFrame, days: Days) -> None:
        """Write a cached DataFrame to the JSON dump and the staging table concurrently. No-op if it is empty."""
        if n_rows := sampled_df.count():
            run_concurrently(
                sampled_df.sparkSession,
                lambda: self._dump(sampled_df, n_rows, days),
                lambda: self.append(sampled_df),
            )

    def dumps(
        self, first_day: Day | None = None, last_day: Day | None = None
    ) -> list[Location]:
        """List the dumps whose date range overlaps the given range."""
        date_ranges = {
            dump: re.findall(r"\d{4}-\d\d-\d\d", dump.name)
            for dump in self._dumps.children(_DUMP_PREFIX)
        }
        lower_bound = str(first_day or datetime.date.min)
        upper_bound = str(last_day or datetime.date.max)
        return [
            dump
            for dump, (start, end) in date_ranges.items()
            if start <= upper_bound and lower_bound <= end
        ]

    def _dump(self, sampled_df: DataFrame, n_rows: int, days: Days) -> None:
        """Append the sampled rows and their trip details to the dump for this date range, skipping existing keys."""
        records = sampled_df.select(
            *self.row_key,
            F.col("update_ts").alias("timestamp"),
            "trip_id",
            "route_id",
            F.col("direction_id").cast("string"),
            "start_date",
            "vehicle_id",
            *TIMED_DELAY_FIELDS,
            "feed_day",
            "pick",
        )
        dump_dir = self._dumps / f"{_DUMP_PREFIX}{days[0]}-{days[-1]}"
        if dump_dir.exists():
            existing_keys = sampled_df.sparkSession.read.schema(
                records.select(*self.row_key).schema
            ).json(dump_dir.uri)
            records = records.join(existing_keys, list(self.row_key), "left_anti")
        file_buckets = records.groupBy(
            F.pmod(F.xxhash64(*self.row_key), math.ceil(n_rows / RECORDS_PER_FILE))
        )
        json_array = F.to_json(
            F.collect_list(F.struct(*records.columns)), {"ignoreNullFields": "false"}
        )
        json_df = file_buckets.agg(json_array.alias("body"))
        json_df.select("body").write.mode("append").option("maxRecordsPerFile", 1).text(
            dump_dir.uri
        )

    def append(self, df: DataFrame) -> None:
        conformed_df = conform_to_schema(df, self.schema).withColumn(
            "period", month_start("timestamp_rounded")
        )
        self._table.append_missing(conformed_df, self.row_key)

    def log_outcomes(self, units: DataFrame, loaded_df: DataFrame) -> None:
        """Log each unit as 'loaded' if it produced rows, otherwise as 'empty' with its `reason`."""
        row_counts = loaded_df.groupBy(self.unit_key).agg(F.count("*").alias("n_rows"))
        has_rows = F.col("n_rows").isNotNull()
        outcome_columns = {
            "status": F.when(has_rows, "loaded").otherwise("empty"),
            "reason": F.when(~has_rows, F.col("reason")),
            "n_rows": F.coalesce("n_rows", F.lit(0)),
        }
        self._append_log(
            units.join(row_counts, self.unit_key, "left").withColumns(outcome_columns)
        )

    def log_failures(self, units: DataFrame) -> None:
        """Log each unit as 'failed' with its `reason`."""
        self._append_log(units.withColumn("status", F.lit("failed")))

    def _append_log(self, entries: DataFrame) -> None:
        self._log.append(
            conform_to_schema(
                entries.withColumn("logged_at", F.current_timestamp()), self._log_schema
            )
        )
