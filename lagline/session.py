"""Spark session configuration and helpers for caching and materializing intermediate results."""

import os
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings affect results, so they are applied to every session passed to a job.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Lets Spark optimize skewed joins even when that requires an extra shuffle.
FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Defaults for sessions created by this package.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_SKEW_JOIN_KEY: "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, tasks do not need an isolated class loader and Python workers do not need TCP.
LOCAL_MODE_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.unix.domain.socket.enabled": str(sys.platform == "linux").lower(),
}


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    local_settings = LOCAL_MODE_SETTINGS if master and _is_local_master(master) else {}
    builder = SparkSession.builder.appName("lagline").config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a running session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out. It then works in the folder that the
    environment variable `LAGLINE_SCRATCH_DIR` names, or else below its SQL warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_master(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = (
            os.environ.get("LAGLINE_SCRATCH_DIR")
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def get_session_dir(spark: SparkSession) -> str:
    """Return this Spark application's own checkpoint directory under the shared directory."""
    get_shared_dir(spark)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/lagline-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so they survive executor loss. Partitioning is preserved."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _read_materialized(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet, enabling column pruning, predicate pushdown and size statistics."""
    return _read_materialized(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `scratch_table` that writes to a temporary directory, which is deleted on exit."""
    temp_dir = new_scratch_path(spark)
    try:
        yield lambda rows: _read_materialized(rows, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions until exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row processing.

    Large inputs already have enough splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent steps in parallel threads so their Spark tasks can use otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model metrics, with a size known to the query planner."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
