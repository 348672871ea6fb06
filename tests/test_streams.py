"""Streaming jobs must produce the same table regardless of batching, input order, restarts or replays."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lagline.operators import lookup
from lagline.streaming import feed, sql
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import make_entity, stop, make_timetable, values
from tests.comparison import assert_matches_sql


def split_into_three_batches(
    data, table_name: str, shuffled: bool
) -> tuple[str, list[list[dict]]]:
    tables = generate_edge_case_tables()
    rows = (
        random.Random(5).sample(tables[table_name], len(tables[table_name]))
        if shuffled
        else tables[table_name]
    )
    batch_size = len(rows) // 3 + 1
    return data.add(trips=tables["trips"], routes=tables["routes"]), [
        rows[:batch_size],
        rows[batch_size:-batch_size],
        rows[-batch_size:],
    ]


def test_archive_append_processes_only_new_files(spark, data, out):
    data_dir, batches = split_into_three_batches(data, "feed_entities", shuffled=True)
    data.add(feed_entities=batches[0])
    feed.stream_archive_append(spark, data_dir, out.uri)
    files_before = set(Path(out.uri).rglob("*.parquet"))
    feed.stream_archive_append(spark, data_dir, out.uri)
    assert set(Path(out.uri).rglob("*.parquet")) == files_before
    for batch in batches[1:]:
        data.add(feed_entities=batch)
    appended_df = feed.stream_archive_append(
        spark, data_dir, out.uri, files_per_batch=1
    )
    assert_matches_sql(appended_df, sql.APPENDED_OBSERVATIONS, data_dir)


def test_live_table_is_empty_when_latest_snapshot_has_no_stop_updates(spark, data):
    for entity_no, (report_time, stops) in enumerate(
        [("08:00", [stop(1)]), ("08:02", []), ("08:01", [stop(1)])]
    ):
        data.add(
            feed_entities=[
                make_entity(
                    entity_no, "out", f"2024-04-01T{report_time}", stops, "live"
                )
            ]
        )
    assert feed.stream_live_refresh(
        spark, data.add(**make_timetable()), files_per_batch=1
    ).isEmpty()


def test_hourly_delays_match_sql_when_timetable_is_too_large_to_broadcast(
    spark, awkward_data, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(
        feed.stream_hourly_delay(spark, awkward_data), sql.HOURLY_DELAYS, awkward_data
    )


def test_watermark_drops_late_events(spark, data):
    for entity_no, date in enumerate(
        ["2024-04-01", "2024-04-20", "2024-04-20", "2024-04-01"]
    ):
        data.add(
            feed_entities=[make_entity(entity_no, "out", f"{date}T08:00", [stop(1, 5)])]
        )
    hourly_df = feed.stream_hourly_delay(
        spark, data.add(**make_timetable()), files_per_batch=1, late_limit="7 days"
    )
    assert [n for _, n in values(hourly_df, "timestamp_rounded", "n")] == [1, 2]


def test_group_cap_orders_by_entity_number_not_file_time_and_rejects_late_arrivals(
    spark, data, out
):
    def write_entities(*entity_nos: int) -> str:
        return data.add(
            feed_entities=[
                make_entity(entity_no, "out", "2024-04-01T08:00", [stop(1)])
                for entity_no in entity_nos
            ]
        )

    data.add(**make_timetable())
    for batch in ([3], [6, 7, 8], [2, 4], [9]):
        data_dir = write_entities(*batch)
    capped_df = feed.stream_group_cap(spark, data_dir, out.uri, files_per_batch=1)
    assert values(capped_df, "entity_no", "pick") == [(2, 1), (3, 2), (4, 3)]
    with pytest.raises(StreamingQueryException, match="OutOfOrderError"):
        feed.stream_group_cap(spark, write_entities(1), out.uri)


def test_millisecond_timestamps_are_excluded_and_their_count_is_logged(
    spark, data, caplog
):
    valid_entity, invalid_entity = (
        make_entity(entity_no, "out", "2024-04-01T08:00", [stop(1, 5)])
        for entity_no in (1, 2)
    )
    invalid_entity["trip_update"]["timestamp"] *= 1000
    assert values(
        feed.stream_hourly_delay(
            spark,
            data.add(**make_timetable(), feed_entities=[valid_entity, invalid_entity]),
        ),
        "n",
    ) == [1]
    assert "1 trip updates have a time outside" in caplog.text
