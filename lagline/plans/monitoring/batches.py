"""Drift detection for JSON batches submitted by clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.operators.ordering import running_totals
from lagline.plans.monitoring.drift import (
    MONITORED_COLUMNS,
    THRESHOLDS,
    baseline_table,
    column_drift,
    with_batch_verdict,
)
from lagline.plans.monitoring.register import store_report
from lagline.session import scratch_table
from lagline.sinks.exports import set_aside
from lagline.sinks.location import resolve_output_dir
from lagline.sources.landed import (
    explode_batch_records,
    classify_files,
    path_part,
    target_table,
)
from lagline.sources.tables import TableReader


def _match_reference_batches(file_statuses: DataFrame) -> DataFrame:
    """Return each `current` file with its `status`, `n_rows` and the latest valid reference file preceding it."""
    is_baseline = (path_part(2) == "reference") & (F.col("status") == "imported")
    running_counts = running_totals(
        file_statuses.withColumn("baselines", is_baseline.cast("int")),
        [],
        ["file_id"],
        ["baselines"],
    )
    baselines = running_counts.filter(is_baseline).select(
        "running_baselines", F.col("file_id").alias("baseline_file_id")
    )
    batches = running_counts.filter(
        (path_part(2) == "current") & (F.col("status") != "repeat")
    )
    is_unreadable = F.col("status") == "unreadable"
    status = (
        F.when(is_unreadable, "unreadable")
        .when(F.col("baseline_file_id").isNull(), "no_baseline")
        .otherwise("ok")
    )
    return batches.join(baselines, "running_baselines", "left").select(
        "file_id",
        status.alias("status"),
        "baseline_file_id",
        F.when(~is_unreadable, F.col("n_records")).alias("n_rows"),
    )


def json_batch_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute drift for each `current` batch in `landed_files` against the reference batch active when it arrived.

    Payloads that are not a JSON object with a list of records are quarantined in `unusable_batches`.
    The latest reference batch is saved as the baseline for subsequent reports.
    """
    out = resolve_output_dir(spark, out_dir)
    is_batch = (target_table() == "monitor_rows") & path_part(2).isin(
        "reference", "current"
    )
    files = TableReader(spark, data_dir)["landed_files"].filter(
        F.col("path").startswith("monitoring/") & is_batch
    )
    file_statuses = scratch_table(classify_files(files))
    unreadable_files = file_statuses.filter(F.col("status") == "unreadable").select(
        "file_id", "path", "reason"
    )
    set_aside(
        unreadable_files, out / "unusable_batches", "monitoring batches are unusable"
    )
    imported_files = file_statuses.filter(F.col("status") == "imported")
    records = scratch_table(explode_batch_records(files).drop("record_no"))
    if (
        latest_baseline_id := imported_files.filter(path_part(2) == "reference")
        .agg(F.max("file_id"))
        .first()[0]
    ) is not None:
        baseline_table(out).replace(
            records.filter(F.col("batch_id") == latest_baseline_id)
        )

    batches = scratch_table(_match_reference_batches(file_statuses))
    is_ok = F.col("status") == "ok"
    batch_pairs = batches.filter(is_ok).select(
        F.col("file_id").alias("batch_id"), "baseline_file_id"
    )
    baselines = records.withColumnRenamed("batch_id", "baseline_file_id").join(
        batch_pairs, "baseline_file_id", "left_semi"
    )
    scores = column_drift(
        baselines, records.join(batch_pairs, "batch_id"), scope="baseline_file_id"
    )
    batch_columns = batches.withColumn(
        "column_name", F.explode(F.lit(list(MONITORED_COLUMNS)))
    )
    scored = batch_columns.join(
        scores.withColumnRenamed("batch_id", "file_id"),
        ["file_id", "column_name"],
        "left",
    )
    report = scored.drop("method").withColumn(
        "drifted", F.when(is_ok, F.coalesce("drifted", F.lit(False)))
    )
    return store_report(
        out,
        "data_drift",
        with_batch_verdict(report, "file_id"),
        batch="file_id",
        **THRESHOLDS,
    )
