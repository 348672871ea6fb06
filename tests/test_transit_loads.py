import json
import logging
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lagline.functions.json_values import parse_json_variant
from lagline.plans.transit import exports, loads, recovery, reports, sql
from lagline.plans.transit.migration import migrate_staging
from lagline.plans.transit.staging import ArchiveStaging, load_days_with_bisection
from lagline.session import create_small_df
from lagline.sinks.snapshots import SnapshotTable
from lagline.sources.dumps import explode_dump_records, parse_dumps
from lagline.sources.schemas import OBSERVATION_SCHEMA, TABLE_SCHEMAS
from tests.builders import (
    utc_datetime,
    day,
    make_entity,
    epoch_seconds,
    add_row_numbers,
    collect_records,
    stop,
    make_timetable,
    values,
)
from tests.comparison import run_sql

GROUP_COLUMNS = ("timestamp_rounded", "direction_id", "stop_sequence")
THREE_DAY_ENTITIES = [
    make_entity(1, "out", "2024-04-01T08:00", [stop(1, 10)]),
    make_entity(2, "other", "2024-04-02T08:00", [stop(1, 20)]),
    make_entity(3, "back", "2024-04-04T08:00", [stop(1, 30), stop(2, 40)]),
]


@pytest.fixture(params=["sample_data", "awkward_data"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_capped(
    capped_rows: list[dict], candidates: list[dict], group_columns: tuple[str, ...]
) -> None:
    """Assert that each group retains up to three distinct rows from its candidates, numbered from 1."""
    remaining_by_key = {(row["entity_no"], row["stop_pos"]): row for row in candidates}
    for row in capped_rows:
        assert row.items() - remaining_by_key.pop(
            (row["entity_no"], row["stop_pos"])
        ).items() == {("pick", row["pick"])}
    group_sizes = Counter(
        tuple(row[name] for name in group_columns) for row in candidates
    )
    expected = Counter(
        (*key, pick) for key, size in group_sizes.items() for pick in (1, 2, 3)[:size]
    )
    assert (
        capped_rows
        and Counter(
            tuple(row[name] for name in (*group_columns, "pick")) for row in capped_rows
        )
        == expected
    )


def test_history_load_caps_rows_per_group(spark, tables):
    candidates = run_sql(
        f"{sql.LINE_CANDIDATES} WHERE source = 'archive'", tables
    ).to_pylist()
    assert_capped(
        collect_records(loads.history_line_load(spark, tables)),
        candidates,
        ("feed_day", *GROUP_COLUMNS),
    )


def test_live_refresh_caps_rows_per_group_in_latest_snapshot(spark, tables):
    latest_snapshot_filter = "source = 'live' AND feed_ts = (SELECT max(feed_ts) FROM feed_entities WHERE source = 'live')"
    candidates = run_sql(
        f"{sql.LINE_CANDIDATES} WHERE {latest_snapshot_filter}", tables
    ).to_pylist()
    assert_capped(
        collect_records(loads.live_line_refresh(spark, tables)),
        candidates,
        GROUP_COLUMNS,
    )


def test_approx_cardinalities_are_within_tolerance(spark, tables):
    exact_rows = run_sql(sql.LINE_CARDINALITIES, tables).to_pylist()
    exact_by_key = {(row["scope"], row["route_short_name"]): row for row in exact_rows}
    estimates = collect_records(reports.approx_line_cardinalities(spark, tables))
    assert len(estimates) == len(exact_by_key)
    for row in estimates:
        expected = exact_by_key[row["scope"], row["route_short_name"]]
        assert row["n_updates"] == expected["n_updates"]
        for name in ("trips", "vehicles", "stops"):
            assert row[f"approx_{name}"] == pytest.approx(expected[name], rel=0.03)


def test_new_snapshot_replaces_live_table(spark, data, out):
    data_dir = data.add(
        **make_timetable(),
        feed_entities=[
            make_entity(1, "other", "2024-04-01T08:00", [stop(1, 5)] * 3, "live")
        ],
    )
    assert (
        loads.live_line_refresh(spark, data_dir, out.uri, line="14", cap=2).count() == 2
    )
    data.add(
        feed_entities=[
            make_entity(2, "other", "2024-04-01T08:01", [stop(2, 7)], "live")
        ]
    )
    loads.live_line_refresh(spark, data_dir, out.uri, line="14", cap=2)
    assert values(
        SnapshotTable(out / "stg_transport_realtime").read(),
        "bus_nbr",
        "departure_delay",
    ) == [("14", 7)]


def test_history_load_logs_days_writes_dump_and_skips_loaded_days(spark, data, out):
    data_dir = data.add(**make_timetable(), feed_entities=THREE_DAY_ENTITIES)
    assert values(
        loads.history_line_load(spark, data_dir, out.uri, last_day="2024-04-03"),
        "departure_delay",
    ) == [10]
    assert values(
        loads.build_feed_staging(out).read_log(), "feed_day", "status", "reason"
    ) == [
        (day("2024-04-01"), "loaded", None),
        (day("2024-04-02"), "empty", "no_line_rows"),
        (day("2024-04-03"), "empty", "no_entities"),
    ]
    dump_df = spark.read.json(
        f"{out.uri}/dumps/origin=feed/line=541/history_transport_2024-04-01-2024-04-03"
    )
    dump_rows = values(dump_df, "trip_id", "route_id", "direction_id", "timestamp")
    assert dump_rows == [("out", "r1", "0", epoch_seconds("2024-04-01T08"))]
    assert values(
        loads.history_line_load(spark, data_dir, out.uri), "departure_delay"
    ) == [10, 30, 40]


def test_rerun_after_crash_between_write_and_log_creates_no_duplicates(
    spark, data, out, monkeypatch
):
    data_dir = data.add(**make_timetable(), feed_entities=THREE_DAY_ENTITIES)
    with monkeypatch.context() as patcher:
        patcher.setattr(ArchiveStaging, "log_outcomes", lambda *args: None)
        loads.history_line_load(spark, data_dir, out.uri)
    assert values(
        loads.history_line_load(spark, data_dir, out.uri), "departure_delay"
    ) == [10, 30, 40]


def test_line_without_rows_writes_only_load_log(spark, data, out):
    data_dir = data.add(**make_timetable(), feed_entities=THREE_DAY_ENTITIES)
    assert loads.history_line_load(spark, data_dir, out.uri, line="0541").isEmpty()
    assert [entry.name for entry in out.children()] == ["load_log"]


def test_corrupt_file_in_one_day_does_not_block_other_days(spark, data, out):
    data_dir = data.add(**make_timetable())
    feed_path = Path(data_dir, "feed_entities.parquet")
    entities_df = spark.createDataFrame(
        THREE_DAY_ENTITIES, TABLE_SCHEMAS["feed_entities"]
    )
    entities_df.coalesce(1).write.mode("append").partitionBy("feed_day").parquet(
        str(feed_path)
    )
    # Deliberately add a corrupt file to one partition.
    (feed_path / "feed_day=2024-04-02" / "broken.parquet").write_text(
        "not Parquet at all"
    )
    for date_range in ({}, {"first_day": "2024-04-02", "last_day": "2024-04-02"}):
        loads.history_line_load(spark, data_dir, out.uri, **date_range)
    staging = loads.build_feed_staging(out)
    assert values(staging.read(), "departure_delay") == [10, 30, 40]
    assert (
        values(staging.read_log().filter("status = 'failed'"), "feed_day")
        == [day("2024-04-02")] * 2
    )


def test_bisection_propagates_non_data_errors(spark):
    def load(days):
        if day("2024-04-02") in days:
            spark.range(1).select(F.raise_error("storage cannot be reached")).collect()

    with pytest.raises(PySparkException, match="cannot be reached"):
        load_days_with_bisection([day("2024-04-01"), day("2024-04-02")], load)


def test_history_load_round_trips_through_dump(spark, awkward_data, data, out):
    replayed_df = recovery.history_dump_round_trip(spark, awkward_data, out.uri)
    candidates = run_sql(
        f"{sql.LINE_CANDIDATES} WHERE source = 'archive'", awkward_data
    ).to_pylist()
    assert_capped(
        collect_records(replayed_df), candidates, ("feed_day", *GROUP_COLUMNS)
    )
    files_before = set(Path(out.uri).rglob("*"))
    assert (
        recovery.replay_history_dumps(spark, "no input is read", out.uri).count()
        == replayed_df.count()
    )
    assert set(Path(out.uri).rglob("*")) == files_before

    (dump_path,) = Path(out.uri, "dumps").rglob("part-*")
    data_dir = data.add(
        history_dumps=[
            {"dump_id": 1, "object_name": "own", "body": dump_path.read_text()}
        ]
    )
    compared_columns = (*GROUP_COLUMNS, "arrival_delay", "departure_delay")
    assert values(loads.dump_replay_load(spark, data_dir), *compared_columns) == values(
        replayed_df, *compared_columns
    )
    (dump_path.parent / "part-added.txt").write_text('[{"departure_delay": 1}]')
    with pytest.raises(recovery.ReplayMismatchError):
        recovery.history_dump_round_trip(spark, awkward_data, out.uri)


def test_valid_json_over_variant_size_limit_is_not_treated_as_malformed(spark):
    record = json.dumps({"departure_delay": 7, "note": "x" * 100_000})
    records_text = F.repeat(F.lit(f"{record},"), (F.col("id") + 1399).cast("int"))
    bodies_df = spark.range(1).select(
        F.concat(F.lit("["), records_text, F.lit(f"{record}]")).alias("body")
    )
    assert (
        values(explode_dump_records(parse_dumps(bodies_df)), "departure_delay")
        == [7] * 1400
    )
    with pytest.raises(PySparkException, match="sound, but larger"):
        bodies_df.select(
            parse_json_variant(F.concat(F.lit('{"a":'), "body", F.lit("}"))).isNull()
        ).collect()


def test_selected_dumps_are_replayed_once_into_archive_staging_table(spark, data, out):
    def make_dump(object_name: str, delay: int) -> dict:
        record = {"timestamp": epoch_seconds("2024-01-08T09"), "departure_delay": delay}
        return {"object_name": object_name, "body": json.dumps([record])}

    dumps = add_row_numbers(
        "dump_id",
        [make_dump("week-1", 1), make_dump("week-1", 2), make_dump("week-2", 3)],
    )
    data_dir = data.add(
        **make_timetable(), feed_entities=THREE_DAY_ENTITIES[:1], history_dumps=dumps
    )
    assert values(
        loads.dump_replay_load(spark, data_dir, out.uri, object_names=["week-1"]),
        "departure_delay",
    ) == [2]
    assert values(
        loads.dump_replay_load(spark, data_dir, out.uri), "departure_delay"
    ) == [2, 3]
    loads.history_line_load(spark, data_dir, out.uri)
    staging_df = spark.read.schema(OBSERVATION_SCHEMA).parquet(
        f"{out.uri}/stg_transport_archive"
    )
    assert values(staging_df, "origin", "departure_delay") == [
        ("dump", 2),
        ("dump", 3),
        ("feed", 10),
    ]


def test_network_day_reload_preserves_other_days_and_their_ids(spark, data, out):
    data_dir = data.add(**make_timetable(), feed_entities=THREE_DAY_ENTITIES)
    ids_before = dict(
        values(
            loads.all_lines_staging_load(spark, data_dir, out.uri),
            "departure_delay",
            "id",
        )
    )
    data.add(feed_entities=[make_entity(4, "out", "2024-04-02T09:00", [stop(1, 25)])])
    reloaded_df = loads.all_lines_staging_load(
        spark, data_dir, out.uri, first_day="2024-04-02", last_day="2024-04-02"
    )
    assert values(reloaded_df, "departure_delay") == [20, 25]
    rows_after = values(
        spark.read.parquet(f"{out.uri}/stg_transport_network"), "departure_delay", "id"
    )
    assert len({row_id for _, row_id in rows_after}) == len(rows_after) == 5
    assert all(dict(rows_after)[delay] == ids_before[delay] for delay in (10, 30, 40))


def test_day_without_buses_is_exported_unfiltered_with_warning(
    spark, data, out, caplog
):
    metro_entity = make_entity(4, "other", "2024-04-01T09:00", [stop(1, 99)])
    with caplog.at_level(logging.WARNING):
        data_dir = data.add(
            **make_timetable(), feed_entities=[*THREE_DAY_ENTITIES, metro_entity]
        )
        exported_df = exports.bus_history_export(spark, data_dir, out.uri)
    assert values(exported_df, "stop_arrival_delay") == [10, 20, 30, 40]
    assert "no buses on 2024-04-02" in caplog.text
    assert values(
        SnapshotTable(out / "history_route_types").read().filter("route_type = '401'"),
        "n_updates",
    ) == [1, 1]


def test_migration_moves_legacy_rows_and_is_idempotent(spark, out):
    legacy_table = SnapshotTable(out / "old")
    current_table = SnapshotTable(out / "current")
    noon = utc_datetime("2024-01-01T12")
    legacy_schema = (
        "source_id bigint, datetime_rounded timestamp, route_short_name string"
    )
    legacy_df = create_small_df(spark, [(1, noon, "541")], legacy_schema)
    legacy_table.replace(legacy_df)
    current_table.replace(
        create_small_df(spark, [(2, "14")], "source_id bigint, bus_nbr string")
    )
    migrated_df = migrate_staging(legacy_table, current_table)
    assert values(migrated_df, "source_id", "timestamp_rounded", "bus_nbr") == [
        (1, noon, None),
        (2, None, "14"),
    ]
    assert len({row_id for row_id in values(migrated_df, "id") if row_id > 0}) == 2
    assert (
        legacy_table.read().isEmpty()
        and legacy_table.read().columns == legacy_df.columns
    )

    version = current_table.current()
    legacy_table.replace(legacy_df)
    assert values(
        migrate_staging(legacy_table, current_table), "id", "source_id"
    ) == values(migrated_df, "id", "source_id")
    assert current_table.current() == version and legacy_table.read().isEmpty()
