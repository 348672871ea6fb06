from pathlib import Path
from types import SimpleNamespace

import pytest

from lagline.operators.columns import KeyViolationError, validate_primary_key
from lagline.session import get_shared_dir, create_small_df
from lagline.sinks.location import Location, resolve_output_dir
from lagline.sinks.partitioned import PartitionedTable
from lagline.sinks.snapshots import SnapshotTable, VersionStore
from tests.builders import values

SCHEMA = "id int, revision int, part string"


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_df(spark, records, SCHEMA)


def content(table: PartitionedTable) -> list[tuple]:
    return values(table.read(SCHEMA), "id", "revision", "part")


def test_default_output_dir_is_unique_and_under_shared_dir(spark):
    first = resolve_output_dir(spark, None)
    second = resolve_output_dir(spark, None)
    assert first.uri.startswith(get_shared_dir(spark)) and first != second


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_write_json_does_not_overwrite_existing_file(out):
    (out / "note.json").write_json({"stop": "Ängen"})
    with pytest.raises(FileExistsError):
        (out / "note.json").write_json({})
    assert (out / "note.json").read_json() == {"stop": "Ängen"}


def test_failed_snapshot_validation_leaves_table_unchanged(out, rows):
    table = SnapshotTable(out)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, 1, "a")))
    with pytest.raises(KeyViolationError):
        table.replace(
            rows((2, 1, "a"), (2, 2, "a")),
            check=lambda df: validate_primary_key(df, "id"),
        )
    assert values(table.read(), "id") == [1]
    table.replace(rows((3, 1, "a")))
    assert values(table.read(), "id") == [3]


def test_truncate_preserves_columns(out, rows):
    table = SnapshotTable(out)
    table.replace(rows((1, 1, "a")))
    table.truncate()
    assert table.read().isEmpty() and table.read().columns == ["id", "revision", "part"]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_append_missing_inserts_only_new_keys(out, rows, file_format):
    table = PartitionedTable(out, "part", file_format)
    table.append_missing(rows((1, 1, "007"), (2, 1, None)), ["id"])
    table.append_missing(rows((1, 2, "007"), (2, 2, None), (3, 2, "007")), ["id"])
    table.append_missing(rows(), ["id"])
    assert content(table) == [(1, 1, "007"), (2, 1, None), (3, 2, "007")]


def test_replace_partitions_clears_covered_partitions_without_new_rows(out, rows):
    table = PartitionedTable(out, "part")
    table.replace_partitions(rows((1, 1, "a"), (2, 1, "b"), (3, 1, "c")))
    table.replace_partitions(rows((4, 2, "a")), covering=rows((0, 0, "a"), (0, 0, "b")))
    assert content(table) == [(3, 1, "c"), (4, 2, "a")]


def test_upsert_keeps_latest_revision_and_rewrites_only_affected_partitions(out, rows):
    table = PartitionedTable(out, "part")
    table.upsert(
        rows((1, 5, "a"), (1, 4, "a"), (2, 5, "a"), (3, 5, "b")), ["id"], ["revision"]
    )
    files_before = sorted(Path(out.uri, "part=b").iterdir())
    table.upsert(rows((1, 6, "a"), (2, 1, "a"), (4, 1, "a")), ["id"], ["revision"])
    assert content(table) == [(1, 6, "a"), (2, 5, "a"), (3, 5, "b"), (4, 1, "a")]
    assert sorted(Path(out.uri, "part=b").iterdir()) == files_before


def test_upsert_recovers_from_interrupted_partition_overwrite(out, rows, monkeypatch):
    table = PartitionedTable(out, "part")
    table.upsert(rows((1, 1, "a"), (2, 1, "a")), ["id"], ["revision"])
    original_replace = PartitionedTable.replace_partitions

    def replace_partially_then_interrupt(self, merged_df):
        original_replace(self, merged_df.filter("id = 2"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(
            PartitionedTable, "replace_partitions", replace_partially_then_interrupt
        )
        table.upsert(rows((2, 2, "a")), ["id"], ["revision"])
    table.upsert(rows((2, 2, "a")), ["id"], ["revision"])
    assert content(table) == [(1, 1, "a"), (2, 2, "a")]
    assert list(Path(out.uri, "_merges").rglob("*.parquet"))


def test_version_lookup_avoids_listing_with_stale_hint_and_tolerates_corrupt_hint(
    out, monkeypatch
):
    store = VersionStore(out)
    for number in range(3):
        store.note(number=number)
    (store.draft() / "unfinished.json").write_json({})
    (out / "_current.json").write_hint(1)
    with monkeypatch.context() as patcher:
        patcher.delattr(Location, "children")
        assert (store.notes(), store.draft()) == ({"number": 2}, store.folder(5))
    Path(out.uri, "_current.json").write_text("")
    assert (store.notes(), store.draft()) == ({"number": 2}, store.folder(5))
