import math

import numpy as np
import pandas as pd
import pytest

from lagline.plans.analysis import profiles, samples
from lagline.plans.analysis.sql import DELAYS_WITH_WEATHER
from tests.builders import DataFolder, add_row_numbers, collect_records, values
from tests.comparison import run_sql

GROUP_COLUMNS = list(samples.SAMPLING_GROUP)


@pytest.fixture(params=["sample_data", "awkward_data"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_stratified_sample_selects_two_distinct_rows_per_eligible_group(
    spark, tables, out
):
    with_group_size = run_sql(
        f"SELECT *, count(*) OVER (PARTITION BY {', '.join(GROUP_COLUMNS)}) AS group_size FROM stop_delays",
        tables,
    )
    remaining_by_id = {row["id"]: row for row in with_group_size.to_pylist()}
    eligible_groups = {
        tuple(row[name] for name in GROUP_COLUMNS)
        for row in remaining_by_id.values()
        if row["group_size"] > 1
    }
    sample = collect_records(samples.stratified_group_sample(spark, tables, out.uri))
    assert all(
        row.items() - remaining_by_id.pop(row["id"]).items() == {("pick", row["pick"])}
        for row in sample
    )
    assert len(sample) == 2 * len(eligible_groups)
    sample_keys = {
        tuple(row[name] for name in [*GROUP_COLUMNS, "pick"]) for row in sample
    }
    assert sample_keys == {(*key, pick) for key in eligible_groups for pick in (1, 2)}
    n_undersized = sum(row["group_size"] == 1 for row in remaining_by_id.values())
    assert spark.read.parquet(f"{out.uri}/undersized_groups").count() == n_undersized


def test_sampling_is_unbiased_and_independent_of_input_order(spark, tmp_path):
    rows = add_row_numbers(
        "id",
        ({"stop_sequence": i // 10, "departure_delay": i % 3} for i in range(5000)),
    )
    forward_dir, reversed_dir = (
        DataFolder(tmp_path / str(step)).add(stop_delays=rows[::step])
        for step in (1, -1)
    )
    sampled_ids = values(samples.stratified_group_sample(spark, forward_dir), "id")
    assert sampled_ids == values(
        samples.stratified_group_sample(spark, reversed_dir), "id"
    )
    assert np.bincount(np.array(sampled_ids) % 10) == pytest.approx([100] * 10, abs=35)
    for job in (samples.stratified_class_split, samples.inspection_sample):
        assert sorted(job(spark, forward_dir).collect()) == sorted(
            job(spark, reversed_dir).collect()
        )


def test_inspection_sample_returns_source_rows_joined_with_weather(spark, tables):
    joined_by_id = {
        row["id"]: row for row in run_sql(DELAYS_WITH_WEATHER, tables).to_pylist()
    }
    sample = collect_records(samples.inspection_sample(spark, tables))
    assert sorted(row.pop("sample_no") for row in sample) == list(range(1, 21))
    assert all(row.items() <= joined_by_id.pop(row["id"]).items() for row in sample)
    assert {row["id"] for row in sample} != set(
        values(samples.inspection_sample(spark, tables, seed=1), "id")
    )


def test_stratified_split_holds_out_20_percent_of_each_class(spark, tables):
    split_pdf = (
        samples.stratified_class_split(spark, tables)
        .toArrow()
        .to_pandas()
        .sort_values("id")
    )
    expected = run_sql(
        "SELECT departure_delay > 0 AS late FROM stop_delays WHERE late IS NOT NULL ORDER BY id",
        tables,
    )
    assert split_pdf.is_delayed.tolist() == expected["late"].to_pylist()
    for _, class_pdf in split_pdf.groupby("is_delayed"):
        assert (class_pdf.split == "test").sum() == math.ceil(len(class_pdf) / 5)
    assert (split_pdf.split[: len(split_pdf) // 2] == "test").mean() == pytest.approx(
        0.2, abs=0.03
    )


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, tables):
    keys = ["bus_nbr", "direction_id", "stop_sequence"]
    base_query = f"SELECT {', '.join(keys)}, list(greatest(departure_delay, 0)) AS waits FROM stop_delays"
    groups_pdf = run_sql(
        f"{base_query} WHERE departure_delay IS NOT NULL GROUP BY ALL", tables
    ).to_pandas()
    estimates_pdf = (
        profiles.approx_stop_delay_quantiles(spark, tables).toArrow().to_pandas()
    )
    joined_pdf = pd.merge(estimates_pdf, groups_pdf, on=keys)
    assert len(joined_pdf) == len(groups_pdf) == len(estimates_pdf)
    for row in joined_pdf.itertuples():
        assert row.n == len(row.waits)
        for quantile, value in ((0.5, row.p50), (0.8, row.p80), (0.9, row.p90)):
            assert value in row.waits
            assert (
                (row.waits < value).mean() - 0.01
                <= quantile
                <= (row.waits <= value).mean() + 0.01
            )
