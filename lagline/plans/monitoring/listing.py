"""Run the monitoring jobs together and list the reports they store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lagline.plans.monitoring.drift import drift_report, drift_test_suite
from lagline.plans.monitoring.performance import model_performance_report
from lagline.plans.monitoring.quality import data_quality_report
from lagline.plans.monitoring.register import list_stored_reports
from lagline.session import run_concurrently
from lagline.sinks.location import resolve_output_dir


def stored_report_listing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate the drift, drift test, data quality and model performance reports, then list all stored reports."""
    out_uri = resolve_output_dir(spark, out_dir).uri
    jobs = (
        drift_report,
        drift_test_suite,
        data_quality_report,
        model_performance_report,
    )
    run_concurrently(spark, *(partial(job, spark, data_dir, out_uri) for job in jobs))
    return list_stored_reports(spark, data_dir, out_uri)
