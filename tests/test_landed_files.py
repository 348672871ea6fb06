import gzip
import json
import os
from pathlib import Path

import pytest
from lagline.plans.landing import landed_file_import, raw_live_line_refresh
from lagline.plans.monitoring.batches import json_batch_drift
from lagline.sinks.partitioned import PartitionedTable
from lagline.sinks.snapshots import SnapshotTable
from lagline.sources.tables import TableReader
from tests.builders import utc_datetime, day, epoch_seconds, make_timetable, values
from tests.wire_format import encode_feed_message, encode_message

EIGHT_AM_EPOCH = epoch_seconds("2024-04-03T08:00")


def files(
    *contents: tuple[str, str | bytes | None],
    first_id: int = 1,
    modified_at: str = "2024-04-03T04:00"
) -> list[dict]:
    encoded = (
        (path, content.encode() if isinstance(content, str) else content)
        for path, content in contents
    )
    return [
        {
            "file_id": file_id,
            "path": path,
            "modified_at": utc_datetime(modified_at),
            "content": content,
        }
        for file_id, (path, content) in enumerate(encoded, start=first_id)
    ]


def make_snapshot(feed_ts: int, *delays: int, trip_id: str = "out") -> bytes:
    header_and_alert = encode_message(
        (1, encode_message((1, "2.0"), (3, feed_ts))), (2, encode_message((1, "alert")))
    )
    return header_and_alert + encode_feed_message(trip_id, EIGHT_AM_EPOCH, *delays)


def make_batch_json(*temperatures) -> str:
    return json.dumps(
        {"data": [{"temperature": value, "is_holiday": 0} for value in temperatures]}
    )


def write_landed_file(
    path: Path, content: str | bytes, modified_at: str = "2024-04-03T04:00"
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (epoch_seconds(modified_at),) * 2)
    return str(path)


def test_import_reports_status_per_file_and_loads_target_tables(spark, data, out):
    # All malformed inputs below are synthetic.
    cases = [
        (
            "live/north/1.pb",
            gzip.compress(make_snapshot(EIGHT_AM_EPOCH, 5)),
            "imported",
            2,
        ),
        ("live/north/2.pb", make_snapshot(EIGHT_AM_EPOCH, 5)[:-3], "unreadable", 0),
        ("dumps/north/week.json", "[cut", "imported", 1),
        ("dumps/north/week.json", "[cut", "repeat", 0),
        ("dumps/north/week.json", "[]", "imported", 1),
        ("weather/forecast/north/a.json", "{}", "imported", 1),
        ("requests/1.json", "{}", "imported", 1),
        ("requests/2.json", "", "unreadable", 0),
        ("requests/3.json", None, "unreadable", 0),
        ("monitoring/current/a.json", make_batch_json(3.5, "4", 4), "imported", 3),
        ("monitoring/current/b.json", ' {"other": [1], "data": []} ', "imported", 0),
        *(
            ("monitoring/current/c.json", body, "unreadable", 0)
            for body in ("{}", '{"data": [{}, 1]}', '{"data": {}}')
        ),
        *(
            ("monitoring/current/d.json", body, "unreadable", 0)
            for body in (make_batch_json(1)[:-1], make_batch_json(1) + "x", "[]")
        ),
        *(
            ("monitoring/current/e.json", body, "unreadable", 0)
            for body in ('{"Data": []}', '{"data": [null]}')
        ),
        *(
            (path, "x", "ignored", 0)
            for path in (
                "history/north/2024-02-30.zip",
                "Live/a/b.pb",
                "requests/a/b.json",
            )
        ),
    ]
    data_dir = data.add(landed_files=files(*(case[:2] for case in cases)))
    import_log = values(
        landed_file_import(spark, data_dir, out.uri), "file_id", "status", "n_records"
    )
    assert [row[1:] for row in import_log] == [case[2:] for case in cases]
    tables = TableReader(spark, out.uri)
    assert values(
        tables["feed_entities"],
        "entity_no",
        "id",
        "feed_ts",
        "trip_update.trip.trip_id",
    ) == [
        (1, "alert", utc_datetime("2024-04-03T08"), None),
        (2, "e", utc_datetime("2024-04-03T08"), "out"),
    ]
    assert values(tables["history_dumps"], "dump_id", "body") == [
        (3, "[cut"),
        (5, "[]"),
    ]
    assert values(tables["weather_documents"], "kind", "site") == [
        ("forecast", "north")
    ]
    assert values(tables["score_requests"], "request_id", "received_at") == [
        (7, utc_datetime("2024-04-03T04"))
    ]
    assert values(tables["monitor_rows"], "batch_id", "temperature") == [
        (10, None),
        (10, 3.5),
        (10, 4.0),
    ]


def test_import_is_exactly_once_despite_interruptions_backfills_and_late_timetables(
    spark, tmp_path, out, monkeypatch
):
    def run_import():
        return landed_file_import(
            spark, "no table is read", out.uri, landing_dir=str(landing_dir)
        )

    landing_dir = tmp_path / "landing"
    for name, content in [
        ("history/north/2024-04-01.zip", "h1"),
        ("history/north/2024-04-02.zip", "h2"),
    ]:
        write_landed_file(landing_dir / name, content)
    write_landed_file(landing_dir / "timetable/north/2024-04-02.zip", "t2")
    write_landed_file(
        landing_dir / "live/north/first poll.pb", make_snapshot(EIGHT_AM_EPOCH, 5)
    )
    run_import()
    write_landed_file(landing_dir / "timetable/north/2024-04-01.zip", "t1")
    write_landed_file(
        landing_dir / "live/north/backfill.pb", make_snapshot(0, 5), "2023-01-01T00:00"
    )
    write_landed_file(
        landing_dir / "history/north/2024-04-02.zip", "h2", "2024-04-09T00:00"
    )
    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "append", lambda table, df: None)
        run_import()
    assert values(run_import(), "status") == ["imported"] * 6 + ["repeat"]
    tables = TableReader(spark, out.uri)
    assert values(tables["daily_archives"], "feed_day", "history", "timetable") == [
        (day("2024-04-01"), b"h1", None),
        (day("2024-04-01"), b"h1", b"t1"),
        (day("2024-04-02"), b"h2", b"t2"),
    ]
    expected_days = [day("2024-04-03")] * 2 + [day("2023-01-01")] * 2
    assert values(tables["feed_entities"], "entity_no", "feed_day") == list(
        enumerate(expected_days, start=1)
    )


def test_live_refresh_uses_latest_valid_snapshot_per_operator(spark, data, out):
    snapshot_files = files(
        ("live/north/a.pb", make_snapshot(EIGHT_AM_EPOCH + 60, 1)),
        (
            "live/north/tied.pb",
            gzip.compress(make_snapshot(EIGHT_AM_EPOCH + 60, 2, 2, 2, 2)),
        ),
        ("live/north/a.pb", make_snapshot(EIGHT_AM_EPOCH + 60, 1)),
        ("live/north/stale.pb", make_snapshot(EIGHT_AM_EPOCH, 3)),
        # Intentionally truncated.
        ("live/north/cut.pb", make_snapshot(EIGHT_AM_EPOCH + 120, 4)[:-1]),
        ("live/south/old.pb", make_snapshot(epoch_seconds("2024-04-03T03:00"), 5)),
        ("live/south/timeless.pb", make_snapshot(0, 6)),
        ("live/west/old.pb", make_snapshot(EIGHT_AM_EPOCH, 7)),
        ("live/west/metro.pb", make_snapshot(EIGHT_AM_EPOCH + 1, 8, trip_id="other")),
    )
    live_df = raw_live_line_refresh(
        spark, data.add(**make_timetable(), landed_files=snapshot_files), out.uri
    )
    assert values(
        live_df, "operator_code", "file_id", "entity_pos", "departure_delay", "pick"
    ) == [
        *(("north", 2, 2, 2, pick) for pick in (1, 2, 3)),
        ("south", 7, 2, 6, 1),
    ]
    assert values(
        SnapshotTable(out / "unusable_live_snapshots").read(), "file_id", "reason"
    ) == [(5, "decode_error")]
