"""Compare each job that can be expressed in SQL with its reference query, on sample and edge-case data."""

import pytest

from lagline.cli import discover_jobs


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("delay_bands", 6),
        ("numeric_profile", 15),
        ("conditional_correlations", 64),
        ("chronological_split", 0),
    ],
)
def test_fixed_shape_reports_keep_row_count_on_empty_tables(spark, data, name, n_rows):
    assert (
        discover_jobs()[name](spark, data.add(stop_delays=[], weather_hours=[])).count()
        == n_rows
    )
