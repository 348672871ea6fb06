"""Migration of staging data from the legacy schema to the current schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagline.operators.columns import (
    validate_primary_key,
    conform_to_schema,
    get_max_id,
    generate_surrogate_key,
)
from lagline.sinks.snapshots import SnapshotTable
from lagline.sources.schemas import OBSERVATION_SCHEMA

CURRENT_SCHEMA = f"id bigint, source_id bigint, {OBSERVATION_SCHEMA}"
# Maps legacy column names to current ones. Any other legacy-only columns are dropped.
RENAMED_COLUMNS = {"datetime_rounded": "timestamp_rounded"}


def align_to_current_schema(df: DataFrame) -> DataFrame:
    """Rename, add and drop columns as needed to match `CURRENT_SCHEMA`."""
    renames = {
        old: new for old, new in RENAMED_COLUMNS.items() if new not in df.columns
    }
    return conform_to_schema(df.withColumnsRenamed(renames), CURRENT_SCHEMA)


def migrate_staging(
    legacy_table: SnapshotTable, current_table: SnapshotTable
) -> DataFrame:
    """Merge `legacy_table` into `current_table`, assign missing surrogate keys, and truncate `legacy_table`.

    Rows are matched on `source_id`, and IDs in `current_table` are preserved. The migration is therefore
    idempotent: an interrupted run can be retried, and rerunning a completed one is a no-op.
    """
    stored_df = current_table.read()
    existing_df = align_to_current_schema(stored_df)
    unmigrated_df = align_to_current_schema(legacy_table.read()).join(
        existing_df, "source_id", "left_anti"
    )
    has_current_schema = stored_df.schema == StructType.fromDDL(CURRENT_SCHEMA)
    if not (
        has_current_schema
        and existing_df.filter(F.col("id").isNull())
        .unionByName(unmigrated_df)
        .isEmpty()
    ):
        combined_df = existing_df.unionByName(
            unmigrated_df.drop("id"), allowMissingColumns=True
        )
        keyed_df = combined_df.withColumn(
            "id", F.coalesce("id", generate_surrogate_key(get_max_id(existing_df)))
        )
        stored_df = current_table.replace(
            keyed_df, check=lambda df: validate_primary_key(df, "id")
        )
    if not legacy_table.read().isEmpty():
        legacy_table.truncate()
    return stored_df
