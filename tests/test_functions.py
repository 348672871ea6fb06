import datetime
import math
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lagline.functions import basic, calendar, clock, json_values, tails, weather
from lagline.session import create_small_df
from tests.builders import utc_datetime, day, epoch_seconds, collect_records


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-column function on a list of inputs."""

    def evaluate(column_fn, inputs, data_type):
        df = create_small_df(spark, [[value] for value in inputs], f"x {data_type}")
        return [
            record["y"]
            for record in collect_records(df.select(column_fn(F.col("x")).alias("y")))
        ]

    return evaluate


def test_nearest_hour_rounds_half_up_and_floor_hour_rounds_down(apply):
    seconds = [
        epoch_seconds("2024-04-01T07:29:59"),
        epoch_seconds("2024-04-01T07:30:00"),
        -1801,
        None,
    ]
    expected = [
        utc_datetime("2024-04-01T07"),
        utc_datetime("2024-04-01T08"),
        utc_datetime("1969-12-31T23"),
        None,
    ]
    assert apply(clock.nearest_hour, seconds, "bigint") == expected
    assert apply(clock.floor_hour, seconds[1:3], "bigint") == [
        utc_datetime("2024-04-01T07"),
        utc_datetime("1969-12-31T23"),
    ]


def test_out_of_range_epochs_return_null(apply):
    assert (
        apply(clock.nearest_hour, [2**63 - 1, -(2**63), 1711848600000], "bigint")
        == [None] * 3
    )


def test_local_clock_handles_dst_transitions(apply):
    utc_times = [
        utc_datetime("2024-10-27T00"),
        utc_datetime("2024-10-27T01"),
        utc_datetime("2024-03-31T01"),
    ]
    local_times = [
        utc_datetime("2024-10-27T02"),
        utc_datetime("2024-10-27T02"),
        utc_datetime("2024-03-31T03"),
    ]
    assert apply(clock.local_clock, utc_times, "timestamp") == local_times


def test_cyclical_encoding(apply):
    encoded = apply(
        lambda hour: F.array(*clock.cyclical_encode(hour, 24)), [18, 7, None], "int"
    )
    assert encoded == [[-1.0, 0.0], [0.965925826, -0.258819045], [None, None]]
    assert math.copysign(1, encoded[0][1]) == 1


def test_easter_sunday_matches_pandas(apply):
    years = range(1700, 2200)
    expected = [
        (pd.Timestamp(year, 1, 1) + pd.offsets.Easter()).date() for year in years
    ]
    assert apply(calendar.easter_sunday, years, "int") == expected


def test_public_holidays_in_2024(apply):
    dates = [
        day("2024-01-01") + datetime.timedelta(days=offset) for offset in range(366)
    ]
    holidays = [
        date
        for date, is_holiday in zip(
            dates, apply(calendar.is_public_holiday, dates, "date")
        )
        if is_holiday
    ]
    assert sum(date.weekday() == 6 for date in holidays) == 52
    assert [f"{date:%m-%d}" for date in holidays if date.weekday() != 6] == (
        "01-01 01-06 03-29 04-01 05-01 05-09 06-06 06-21 06-22 11-02 12-24 12-25 12-26 12-31".split()
    )


def test_school_break_bounds_are_inclusive(apply):
    break_dates = [
        f"2024-{date}"
        for date in "01-08 02-26 03-03 04-08 06-10 08-18 11-03 12-21 12-30".split()
    ]
    term_dates = "2024-01-09 2024-02-25 2024-03-04 2024-04-15 2024-06-09 2024-08-19 2024-11-04 2024-12-20".split()
    assert (
        apply(calendar.is_school_break, map(day, break_dates + term_dates), "date")
        == [True] * 9 + [False] * 8
    )


def test_weather_flags_at_boundary_values(spark):
    sunrise = utc_datetime("2024-01-10T08")
    sunset = utc_datetime("2024-01-10T15")
    readings = [
        (sunrise, 0.0, 61),
        (sunset, 0.0, 71),
        (utc_datetime("2024-01-10T16"), 0.1, 71),
        (None, None, 71),
    ]
    schema = "timestamp_rounded timestamp, temperature_2m double, weather_code int, sunrise timestamp, sunset timestamp"
    weather_df = create_small_df(
        spark, [(*reading, sunrise, sunset) for reading in readings], schema
    )
    flags = weather_df.select(*weather.weather_flags_from_code().values()).collect()
    assert list(map(tuple, flags)) == [
        (1, 1, 0, 0),
        (1, 0, 1, 0),
        (0, 0, 0, 1),
        (0, 0, 0, 0),
    ]


def test_rare_weather_codes(apply):
    assert apply(weather.weather_class, [0, 53, 45, None], "int") == [
        "clear",
        "drizzle",
        "45",
        None,
    ]
    expected_impacts = ["normal", "moderate", "very_high", "unknown", "unknown"]
    assert (
        apply(weather.traffic_impact, [3, 53, 75, 45, None], "int") == expected_impacts
    )


def test_parse_json_variant_accepts_only_one_complete_value(apply):
    valid = ["[]", ' \n[1, {"a": 1, "a": 2}]\t']
    # These inputs are intentionally invalid.
    invalid = [
        "[1] x",
        "[1]]",
        "[1],2",
        "[1][2]",
        "[1,]",
        "[1",
        "[NaN]",
        "['a']",
        "{}",
        "",
        None,
    ]
    accepted = apply(
        lambda text: json_values.parse_json_variant(text, "[").isNotNull(),
        valid + invalid,
        "string",
    )
    assert accepted == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (json_values.json_integer, {"7": 7, "-7": -7}),
        (json_values.whole_number, {"7": 7, "-7": -7, "7.0": 7, "7e1": 70, '"007"': 7}),
        (
            json_values.json_string,
            {'"007"': "007", '"-7"': "-7", '"7\\n"': "7\n", '""': ""},
        ),
    ],
)
def test_json_readers_distinguish_types(apply, reader, expected):
    texts = (
        r'7 -7 7.0 7.5 7e1 1e99 2147483648 "007" "-7" "7\n" "" true null [7]'.split()
    )
    assert apply(lambda text: reader(F.parse_json(text)), texts, "string") == [
        expected.get(text) for text in texts
    ]


def test_stable_uuid_is_valid_and_deterministic(apply):
    uuid_a, uuid_a_repeat, uuid_b = map(
        uuid.UUID, apply(basic.stable_uuid, ["a", "a", "b"], "string")
    )
    assert uuid_a == uuid_a_repeat != uuid_b
    assert uuid_a.version == 3


@pytest.mark.parametrize("degrees", [1, 2, 5, 14, 101])
def test_chi_square_tail_matches_numerical_integration(apply, degrees):
    points = [0.5, 3.84, 20.0, 60.0, 130.0, 5000.0]

    def integrate_tail(x: float) -> float:
        grid = np.linspace(x, x + 400, 2_000_001)
        log_density = (
            (degrees / 2 - 1) * np.log(grid)
            - grid / 2
            - degrees / 2 * math.log(2)
            - math.lgamma(degrees / 2)
        )
        return np.trapezoid(np.exp(log_density), grid)

    actual = apply(
        lambda x: tails.chi_square_tail(x, F.lit(degrees)), [0.0, *points], "double"
    )
    assert actual == pytest.approx(
        [1.0, *map(integrate_tail, points)], rel=1e-7, abs=1e-13
    )


def test_kolmogorov_tail_matches_tabulated_values(apply):
    actual = apply(
        tails.kolmogorov_tail, [0.0, 0.16, 0.5, 1.3581, 1.6276, 40.0], "double"
    )
    assert actual == pytest.approx([1, 1, 0.963945, 0.05, 0.01, 0], abs=2e-6)
