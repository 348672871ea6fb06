"""Ingestion jobs for the raw files that download scripts write to the landing zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagline.operators.columns import get_max_id
from lagline.operators.flatten import DELAY_FIELDS, flatten_trip_updates
from lagline.operators.lookup import latest_per_key
from lagline.operators.ordering import running_totals, with_global_row_number
from lagline.operators.timetable import get_trips_for_lines
from lagline.plans.transit.staging import (
    DEFAULT_CAP,
    DEFAULT_LINE,
    LIVE_STAGING_TABLE,
    sample_capped_observations,
)
from lagline.session import scratch_table, run_concurrently, create_small_df
from lagline.sinks.exports import set_aside
from lagline.sinks.location import Location, resolve_output_dir
from lagline.sinks.partitioned import PartitionedTable
from lagline.sinks.snapshots import SnapshotTable
from lagline.sources import landed
from lagline.sources.landed import (
    FILE_STATUS_SCHEMA,
    content_as_text,
    path_part,
    target_table,
)
from lagline.sources.realtime import decode_messages
from lagline.sources.schemas import OBSERVATION_COLUMNS, TABLE_SCHEMAS
from lagline.sources.tables import TableReader

_DOWNLOAD_KEY = ["operator_code", "feed_day"]
_FILE_VERSION_KEY = ["path", "modified_at", "length"]


def _read_or_empty(location: Location, schema: str | StructType) -> DataFrame:
    spark = location.spark
    return (
        spark.read.schema(schema).parquet(location.uri)
        if location.exists()
        else create_small_df(spark, [], schema)
    )


def _assign_file_ids(source_dir: str, out: Location) -> DataFrame:
    """Read a directory into the `landed_files` schema, assigning the next sequential IDs to new files."""
    files = landed.read_folder(out.spark, source_dir)
    id_table = out / "landed_file_ids"
    schema = "path string, modified_at timestamp, length bigint, file_id bigint"
    existing_ids = _read_or_empty(id_table, schema)
    new_files = files.drop("content").join(existing_ids, _FILE_VERSION_KEY, "left_anti")
    new_ids, _ = with_global_row_number(new_files, ["modified_at", "path"], "file_id")
    new_ids.withColumn(
        "file_id", F.col("file_id") + get_max_id(existing_ids, "file_id")
    ).write.mode("append").parquet(id_table.uri)
    return files.join(_read_or_empty(id_table, schema), _FILE_VERSION_KEY).drop(
        "length"
    )


class _FileImporter:
    """Append newly imported files to the input tables in `out`, skipping rows written by an interrupted run."""

    def __init__(self, files: DataFrame, file_statuses: DataFrame, out: Location):
        self.files, self.out = files, out
        self.imported = file_statuses.filter(F.col("status") == "imported")

    def _files_of(self, table: str) -> DataFrame:
        return self.files.filter(target_table() == table).join(
            self.imported.select("file_id"), "file_id", "left_semi"
        )

    def _read(self, table: str) -> DataFrame:
        return _read_or_empty(self.out / f"{table}.parquet", TABLE_SCHEMAS[table])

    def _append(self, table: str, rows: DataFrame, *key: str) -> None:
        """Append the rows whose `key` is not already in the table.

        The first key column must hold file IDs. Key columns missing from the table schema are also written.
        """
        table_schema = StructType.fromDDL(TABLE_SCHEMAS[table])
        location = self.out / f"{table}.parquet"
        typed_columns = (
            F.col(field.name).try_cast(field.dataType) for field in table_schema
        )
        rows = rows.select(
            *typed_columns, *(name for name in key if name not in table_schema.names)
        )
        if location.exists():
            recent_rows = _read_or_empty(location, rows.schema).filter(
                F.col(key[0]) >= self.imported.agg(F.min("file_id")).first()[0]
            )
            rows = rows.join(recent_rows.select(*key), list(key), "left_anti").select(
                *rows.columns
            )
        rows.write.mode("append").parquet(location.uri)

    def daily_archives(self) -> None:
        """Pair the history and timetable files of each operator and day, newest first, and append the pairs.

        An unmatched history falls back to the day's latest timetable. An unmatched timetable is paired
        with the latest stored history if that history has no timetable.
        """
        key_columns = {"operator_code": path_part(2), "feed_day": landed.path_day()}
        files = self._files_of("daily_archives").withColumns(key_columns)
        newest_first = Window.partitionBy("path").orderBy(F.desc("file_id"))
        imported_archives = self.imported.filter(
            F.col("target_table") == "daily_archives"
        )
        files = files.join(
            imported_archives.select(
                "file_id", F.row_number().over(newest_first).alias("rank")
            ),
            "file_id",
        )
        history, timetable = (
            files.filter(path_part(1) == file_type)
            .select(*_DOWNLOAD_KEY, "rank", "file_id", "content")
            .withColumnsRenamed({"file_id": f"{file_type}_id", "content": file_type})
            for file_type in ("history", "timetable")
        )
        existing_archives = self._read("daily_archives").join(
            files.select(*_DOWNLOAD_KEY), _DOWNLOAD_KEY, "left_semi"
        )
        all_timetables = (
            existing_archives.select(*_DOWNLOAD_KEY, "archive_id", "timetable")
            .dropna()
            .union(timetable.drop("rank"))
        )
        latest_timetable = latest_per_key(all_timetables, _DOWNLOAD_KEY, ["archive_id"])
        fallback_timetable = latest_timetable.select(
            *_DOWNLOAD_KEY, F.col("timetable").alias("spare")
        )
        latest_history = latest_per_key(
            existing_archives.dropna(subset=["history"]), _DOWNLOAD_KEY, ["archive_id"]
        )
        unmatched_history = latest_history.filter(F.col("timetable").isNull()).select(
            *_DOWNLOAD_KEY, F.col("history").alias("waiting")
        )
        pairs = history.join(timetable, [*_DOWNLOAD_KEY, "rank"], "full").join(
            fallback_timetable, _DOWNLOAD_KEY, "left"
        )
        archive_columns = {
            "archive_id": F.greatest("history_id", "timetable_id"),
            "history": F.coalesce(
                "history", F.when(F.col("rank") == 1, F.col("waiting"))
            ),
            "timetable": F.coalesce("timetable", "spare"),
        }
        self._append(
            "daily_archives",
            pairs.join(unmatched_history, _DOWNLOAD_KEY, "left").withColumns(
                archive_columns
            ),
            "archive_id",
        )

    def feed_entities(self) -> None:
        live_files = self.imported.filter(
            F.col("target_table") == "feed_entities"
        ).select("file_id", "feed_ts", "n_records")
        entity_offset = (
            F.col("running_n_records")
            - F.col("n_records")
            + get_max_id(self._read("feed_entities"), "entity_no")
        )
        running_counts = running_totals(live_files, [], ["file_id"], ["n_records"])
        snapshots = running_counts.select(
            "file_id",
            "feed_ts",
            F.to_date("feed_ts").alias("feed_day"),
            entity_offset.alias("before"),
        )
        contents = self.files.filter(target_table() == "feed_entities").select(
            "file_id", "content"
        )
        files = contents.join(snapshots, "file_id")
        metadata_columns = {
            "entity_no": F.col("before") + F.col("entity_pos"),
            "source": F.lit("live"),
        }
        self._append(
            "feed_entities",
            decode_messages(files).withColumns(metadata_columns),
            "file_id",
            "entity_pos",
        )

    def history_dumps(self) -> None:
        columns = {
            "dump_id": F.col("file_id"),
            "object_name": F.col("path"),
            "body": content_as_text(),
        }
        self._append(
            "history_dumps",
            self._files_of("history_dumps").withColumns(columns),
            "dump_id",
        )

    def weather_documents(self) -> None:
        columns = {
            "doc_id": F.col("file_id"),
            "kind": path_part(2),
            "site": path_part(3),
        }
        columns |= {"fetched_at": F.col("modified_at"), "body": content_as_text()}
        self._append(
            "weather_documents",
            self._files_of("weather_documents").withColumns(columns),
            "doc_id",
        )

    def score_requests(self) -> None:
        columns = {
            "request_id": F.col("file_id"),
            "received_at": F.col("modified_at"),
            "body": content_as_text(),
        }
        self._append(
            "score_requests",
            self._files_of("score_requests").withColumns(columns),
            "request_id",
        )

    def monitor_rows(self) -> None:
        self._append(
            "monitor_rows",
            landed.explode_batch_records(self._files_of("monitor_rows")),
            "batch_id",
            "record_no",
        )


def landed_file_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Incrementally load downloaded files into the input tables in `out_dir` and return the import manifest.

    Files are read from `landing_dir` if given, otherwise from `landed_files`. Each is imported exactly once,
    even if it arrives late. Every file is recorded in the manifest, but only after its rows are written.
    An invalid file does not block the others.
    """
    tables = TableReader(spark, data_dir)
    out = resolve_output_dir(spark, out_dir)
    manifest = PartitionedTable(out / "import_manifest", "status")
    processed_files = manifest.read(FILE_STATUS_SCHEMA)
    files = (
        _assign_file_ids(landing_dir, out) if landing_dir else tables["landed_files"]
    )
    new_ids = scratch_table(
        files.select("file_id", "modified_at").join(
            processed_files, "file_id", "left_anti"
        )
    )
    min_file_id, min_modified_micros = new_ids.agg(
        F.min("file_id"), F.unix_micros(F.min("modified_at"))
    ).first()
    if min_file_id is not None:
        # Every new file satisfies these lower bounds; they let the scan skip the content of most processed files.
        is_recent = F.col("modified_at") >= F.timestamp_micros(
            F.lit(min_modified_micros)
        )
        files = files.filter((F.col("file_id") >= min_file_id) & is_recent)
        new_files = (
            files.join(new_ids, "file_id", "left_semi")
            if manifest.root.exists()
            else files
        )
        file_statuses = scratch_table(landed.classify_files(new_files, processed_files))
        importer = _FileImporter(files, file_statuses, out)
        run_concurrently(
            spark, *(getattr(importer, table) for table in landed.LANDING_PATH_PATTERNS)
        )
        manifest.append(file_statuses)
    return manifest.read(FILE_STATUS_SCHEMA).select(
        "file_id", "path", "target_table", "status", "n_records", "n_bytes"
    )


def raw_live_line_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    line: str = DEFAULT_LINE,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Overwrite the live staging table with one line's capped observations from each operator's latest valid snapshot.

    Snapshots are the live files in `landed_files`. All are validated, and unreadable ones are quarantined in
    `unusable_live_snapshots`. Only the latest snapshots are decoded into columns.
    """
    tables = TableReader(spark, data_dir)
    out = resolve_output_dir(spark, out_dir)
    live_files = tables["landed_files"].filter(
        F.col("path").startswith("live/") & (target_table() == "feed_entities")
    )
    file_statuses = landed.classify_files(live_files)
    unreadable_files = file_statuses.filter(F.col("status") == "unreadable").select(
        "file_id", "path", "reason"
    )
    set_aside(
        unreadable_files, out / "unusable_live_snapshots", "live snapshots are unusable"
    )
    valid_snapshots = file_statuses.filter(F.col("status") == "imported").select(
        path_part(2).alias("operator_code"), "file_id", "feed_ts"
    )
    latest_snapshots = scratch_table(
        latest_per_key(valid_snapshots, ["operator_code"], ["feed_ts", "file_id"])
    )
    entities = decode_messages(
        live_files.select("file_id", "content").join(latest_snapshots, "file_id")
    )
    line_trips = get_trips_for_lines(tables["trips"], tables["routes"], [line])
    updates = flatten_trip_updates(entities, DELAY_FIELDS).join(line_trips, "trip_id")
    sampled = sample_capped_observations(
        updates, line, cap, ["operator_code"], ("file_id", "entity_pos", "stop_pos")
    )
    rows = sampled.select(
        *latest_snapshots.columns,
        *OBSERVATION_COLUMNS,
        "pick",
        "entity_pos",
        "stop_pos",
    )
    return SnapshotTable(out / LIVE_STAGING_TABLE).replace(rows)
