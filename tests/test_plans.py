"""Tests for physical plan properties that determine whether a job scales on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagline.cli import discover_jobs
from lagline.operators.timetable import with_trip


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_feed_scan_prunes_unused_nested_fields(spark, sample_data, plan):
    plan_text = plan(discover_jobs()["line_weather_hour_delays"](spark, sample_data))
    (read_schema,) = re.findall(r"ReadSchema: (.*trip_update.*)", plan_text)
    assert "stop_time_update:array<struct<departure:struct<delay:int>>>" in read_schema
    assert "vehicle" not in read_schema
    assert "EqualTo(source,archive)" in plan_text


def test_stop_arrays_are_zipped_once(spark, sample_data, plan):
    assert (
        plan(discover_jobs()["stop_updates_wide"](spark, sample_data)).count(
            "arrays_zip"
        )
        == 1
    )


def test_small_weather_table_is_broadcast_without_shuffling_observations(
    spark, sample_data, plan
):
    plan_text = plan(discover_jobs()["delay_weather_join"](spark, sample_data))
    assert "BroadcastHashJoin" in plan_text
    assert len(re.findall(r"\(\d+\) Exchange", plan_text)) == 1


def test_group_limit_is_applied_before_shuffle(spark, sample_data, plan):
    assert "row_number(), 2, Partial" in plan(
        discover_jobs()["first_two_per_group"](spark, sample_data)
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, like_a_cluster, plan):
    trip_id = (
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.col("id") % 500)
        .cast("string")
        .alias("trip_id")
    )
    updates_df = spark.range(60_000, numPartitions=8).select(F.xxhash64("id"), trip_id)
    trips_df = spark.range(500).select(
        F.col("id").alias("row_no"), F.col("id").cast("string").alias("trip_id")
    )
    joined_df = with_trip(updates_df, trips_df.withColumn("route_id", F.col("trip_id")))
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize(
    "name", ["weather_key_audit", "delay_summary", "conditional_correlations"]
)
def test_global_aggregates_avoid_cross_joins(spark, small_data, plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoop", plan(discover_jobs()[name](spark, small_data))
    )
