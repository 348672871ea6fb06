"""Builders for test input rows and files. All data is synthetic."""

import datetime
import io
import json
import os
import time
import zipfile
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagline.sources.schemas import TABLE_SCHEMAS


def utc_datetime(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def epoch_seconds(text: str) -> int:
    return int(utc_datetime(text).timestamp())


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples, sorted with nulls first; a single column is returned as scalars."""
    rows = [
        tuple(record.values())
        for record in collect_records(df.select(*columns).orderBy(*columns))
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


class DataFolder:
    """A directory of input tables. Each `add` call writes a new Parquet file per given table; missing fields are null."""

    def __init__(self, root: Path):
        self.root = root
        self.n_files = 0
        for name in TABLE_SCHEMAS:
            (root / f"{name}.parquet").mkdir(parents=True)

    def add(self, **tables: Iterable[dict]) -> str:
        for name, rows in tables.items():
            self.n_files += 1
            path = self.root / f"{name}.parquet" / f"part-{self.n_files:04d}.parquet"
            schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
            pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
            # The streaming file source reads files in order of modification time.
            os.utime(path, (time.time() - 1000 + self.n_files,) * 2)
        return str(self.root)


def add_row_numbers(key_column: str, rows: Iterable[dict]) -> list[dict]:
    return [
        {key_column: row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]


def stop(
    sequence: int | None, delay: int | None = None, stop_id: str | None = None
) -> dict:
    event = None if delay is None else {"delay": delay}
    return {
        "stop_sequence": sequence,
        "stop_id": stop_id,
        "arrival": event,
        "departure": event,
    }


def make_entity(
    entity_no: int,
    trip_id: str,
    reported_at: str,
    stops: list[dict],
    source: str = "archive",
) -> dict:
    update = {
        "trip": {"trip_id": trip_id},
        "timestamp": epoch_seconds(reported_at),
        "stop_time_update": stops,
    }
    feed_metadata = {
        "source": source,
        "feed_day": utc_datetime(reported_at).date(),
        "feed_ts": utc_datetime(reported_at),
    }
    return {
        "entity_no": entity_no,
        "id": f"e{entity_no}",
        "trip_update": update,
        **feed_metadata,
    }


def make_timetable() -> dict[str, list[dict]]:
    """Build a timetable with trips 'out' and 'back' on bus line 541, and trip 'other' on metro line 14."""
    routes = [
        {"route_id": "r1", "route_short_name": "541", "route_type": "700"},
        {"route_id": "r2", "route_short_name": "14", "route_type": "401"},
    ]
    trips = [
        {"trip_id": "out", "route_id": "r1", "direction_id": "0"},
        {"trip_id": "back", "route_id": "r1", "direction_id": "1"},
        {"trip_id": "other", "route_id": "r2", "direction_id": "0"},
    ]
    return {
        "routes": add_row_numbers("row_no", routes),
        "trips": add_row_numbers("row_no", trips),
    }


def make_weather_body(times: list[str], **variables: list) -> str:
    dates = sorted({timestamp[:10] for timestamp in times})
    sunrises, sunsets = (
        [f"{date}T{time_of_day}" for date in dates]
        for time_of_day in ("08:00", "15:00")
    )
    daily = {"time": dates, "sunrise": sunrises, "sunset": sunsets}
    return json.dumps({"hourly": {"time": times, **variables}, "daily": daily})


def make_document(
    doc_id: int,
    fetched_at: str,
    body: str | None,
    kind: str = "archive",
    site: str = "north",
) -> dict:
    return {
        "doc_id": doc_id,
        "site": site,
        "kind": kind,
        "fetched_at": utc_datetime(fetched_at),
        "body": body,
    }


def make_zip(*members: tuple[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()
