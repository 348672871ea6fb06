"""Incrementally loaded tables, partitioned by a column such as day or month, with writes that are safe to retry."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagline.operators.lookup import latest_per_key
from lagline.session import create_small_df
from lagline.sinks.location import Location
from lagline.sinks.snapshots import VersionStore

_APPLIED_MARKER = "_applied.json"


class PartitionedTable:
    """A plain partitioned directory that any Spark job can read. Concurrent writers are not supported.

    Writes scan only the partitions present in the input, so their cost scales with the input size
    rather than the table size.
    """

    def __init__(
        self, root: Location, partition_col: str, file_format: str = "parquet"
    ):
        self.root = root
        self.partition = partition_col
        self.file_format = file_format

    def read(self, schema: str | StructType) -> DataFrame:
        """Read the table with `schema`, or return an empty DataFrame if it does not exist yet."""
        spark = self.root.spark
        struct_type = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        if not self.root.exists():
            return create_small_df(spark, [], struct_type)
        return (
            spark.read.schema(struct_type)
            .format(self.file_format)
            .load(self.root.uri)
            .select(*struct_type.names)
        )

    def near(self, df: DataFrame, range_col: str | None = None) -> Column:
        """Build a pruning predicate for the partitions in `df` and, optionally, its min/max range of `range_col`.

        Parquet skips files outside that range, so a small batch does not scan a whole month.
        """
        agg_exprs = (
            (F.min(range_col), F.max(range_col)) if range_col else (F.count("*"),)
        )
        partition_values, *bounds = (
            df.groupBy(self.partition).agg(*agg_exprs).toArrow().columns
        )
        predicate = F.col(self.partition).isin(
            sorted(partition_values.drop_null().to_pylist())
        )
        if partition_values.null_count:
            predicate |= F.col(self.partition).isNull()
        if range_col:
            lower_bound = pc.min(bounds[0]).as_py()
            upper_bound = pc.max(bounds[1]).as_py()
            predicate &= (
                F.col(range_col).between(lower_bound, upper_bound)
                | F.col(range_col).isNull()
            )
        return predicate

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by the partition column to avoid small files and split skewed partitions."""
        return df.hint("rebalance", self.partition)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).partitionBy(self.partition)

    def append(self, df: DataFrame) -> None:
        self._writer(self.clustered(df)).mode("append").save(self.root.uri)

    def missing(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        if not self.root.exists():
            return df
        existing_df = self.read(df.schema).filter(self.near(df, key_cols[0]))
        return df.join(
            existing_df.select(*key_cols), list(key_cols), "left_anti"
        ).select(*df.columns)

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append the rows whose key is not in the table yet. This also completes an interrupted append."""
        self.append(self.missing(df, key_cols))

    def replace_partitions(
        self, df: DataFrame, covering: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in `df`, which should already be rebalanced with `clustered`.

        `covering` is the input that `df` was derived from. Its partitions are overwritten even if they
        have no output rows, so a reload never leaves stale rows behind.
        """
        existing_dirs = {
            partition_dir.name: partition_dir
            for partition_dir in self.root.children(f"{self.partition}=")
        }
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.root.uri)
        if covering is None or not existing_dirs:
            return
        input_partitions, written_partitions = (
            frame.select(self.partition).distinct() for frame in (covering, df)
        )
        for (value,) in input_partitions.subtract(written_partitions).collect():
            if stale_dir := existing_dirs.get(f"{self.partition}={value}"):
                df.drop(self.partition).limit(0).write.format(self.file_format).mode(
                    "overwrite"
                ).save(stale_dir.uri)

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> None:
        """Upsert `df`, keeping the existing or incoming row with the greatest `order_cols` values for each key.

        Overwriting partitions is not atomic, so the merged rows are first written to a journal under
        the table directory. An interrupted overwrite is replayed before the next merge.
        """
        journal = VersionStore(self.root / "_merges")
        self._finish_merge(journal, df.schema)
        if not self.root.children(f"{self.partition}="):
            self.append(latest_per_key(df, key_cols, order_cols))
            return
        existing_df = self.read(df.schema).filter(self.near(df))
        entry = journal.draft()
        latest_per_key(existing_df.unionByName(df), key_cols, order_cols).write.parquet(
            (entry / "rows").uri
        )
        journal.publish(entry, {})
        self._finish_merge(journal, df.schema)

    def _finish_merge(self, journal: VersionStore, schema: StructType) -> None:
        entry = journal.current()
        if entry and not (entry / _APPLIED_MARKER).exists():
            merged_df = self.root.spark.read.schema(schema).parquet(
                (entry / "rows").uri
            )
            self.replace_partitions(self.clustered(merged_df))
            (entry / _APPLIED_MARKER).write_json({})
