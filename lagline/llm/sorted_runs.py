"""LSM-style store of previously seen line hashes, organised as sorted runs in levels.

A run is a Parquet directory bucketed and sorted by hash, so a batch is sort-merge joined against it
bucket by bucket and the run is never shuffled. Runs are disjoint and immutable. When a level reaches
`runs_per_level` runs, they are compacted into one run on the next level, so both the run count and
the write amplification grow logarithmically with the number of batches.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame

from lagline.sinks.location import Location
from lagline.sinks.snapshots import VersionStore


class SortedRunStore:
    """Stores each `hash` with its `owner`, the first document that contained it. Supports one writer at a time.

    A small manifest lists the active runs and is replaced only after a run is fully written, so an
    interrupted job loses no data. Compacted runs stay on disk for readers that still reference them.
    """

    def __init__(
        self, root: Location, buckets: int | None = None, runs_per_level: int = 3
    ):
        """`buckets` is fixed when the first run is written and defaults to the number of shuffle partitions."""
        if runs_per_level < 2:
            raise ValueError("a compaction needs at least two runs")
        self.root = root
        self.runs_per_level = runs_per_level
        self._versions = VersionStore(root / "manifest")
        buckets = buckets or int(root.spark.conf.get("spark.sql.shuffle.partitions"))
        self._manifest = self._versions.notes() or {
            "buckets": buckets,
            "levels": {},
            "batches": {},
        }

    @property
    def levels(self) -> dict[str, int]:
        """Mapping from the name of each active run to its level."""
        return self._manifest["levels"]

    def add(self, batch_name: str, hashes_df: DataFrame) -> DataFrame:
        """Insert and return the rows whose hash is not stored yet. `hashes_df` must have one row per hash.

        Idempotent per batch name: replaying a batch returns its original result and inserts nothing.
        """
        if batch_name not in self._manifest["batches"]:
            for run in self.levels:
                hashes_df = hashes_df.join(
                    self.read(run).select("hash").hint("merge"), "hash", "left_anti"
                )
            run = self._write(hashes_df)
            self._publish(
                levels=self.levels | {run: 0},
                batches=self._manifest["batches"] | {batch_name: run},
            )
        self._compact()
        return self.read(self._manifest["batches"][batch_name])

    def read(self, run: str) -> DataFrame:
        with self._table_name() as table:
            bucket_spec = f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._manifest['buckets']} BUCKETS"
            path = (self.root / run).uri.replace("\\", "\\\\").replace("'", "\\'")
            schema = "hash binary, owner bigint"
            self.root.spark.sql(
                f"CREATE TABLE {table} ({schema}) USING parquet {bucket_spec} LOCATION '{path}'"
            )
            return self.root.spark.table(table)

    def _compact(self) -> None:
        level = 0
        while level <= max(self.levels.values()):
            level_runs = [
                run for run, run_level in self.levels.items() if run_level == level
            ]
            if len(level_runs) >= self.runs_per_level:
                merged_run = self._write(
                    reduce(DataFrame.union, map(self.read, level_runs))
                )
                remaining_runs = {
                    run: run_level
                    for run, run_level in self.levels.items()
                    if run_level != level
                }
                self._publish(levels=remaining_runs | {merged_run: level + 1})
            level += 1

    def _write(self, df: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        buckets = self._manifest["buckets"]
        with self._table_name() as table:
            writer = (
                df.repartition(buckets, "hash")
                .write.bucketBy(buckets, "hash")
                .sortBy("hash")
            )
            writer.saveAsTable(table, format="parquet", path=(self.root / run).uri)
        return run

    def _publish(self, **updates) -> None:
        self._versions.publish(self._versions.draft(), self._manifest | updates)
        self._manifest |= updates

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only through its catalog. The table is external, so dropping it keeps the files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.root.spark.sql(f"DROP TABLE IF EXISTS {table}")
