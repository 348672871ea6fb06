"""Synthetic edge-case tables with nulls, duplicate rows and keys, boundary values and skewed keys."""

import datetime
import json
import random

from lagline.sources.schemas import MODEL_WEATHER_VARIABLES, WEATHER_TYPES
from tests.builders import (
    utc_datetime,
    day,
    make_document,
    epoch_seconds,
    add_row_numbers,
    make_weather_body,
    make_zip,
)

LINES = ["541", "541", "541", "0541", "541 ", "N7", "n7", "Å1", "", "missing", None]
# Covers both DST transitions, a leap day, Easter Monday, Midsummer Eve and the year boundary.
HOURS = [
    *(
        "2024-03-31T00:00",
        "2024-03-31T01:00",
        "2024-03-31T03:00",
        "2024-10-27T00:00",
        "2024-10-27T01:00",
    ),
    *(
        "2024-10-27T02:00",
        "2024-02-29T08:00",
        "2024-04-01T15:00",
        "2024-06-21T23:00",
        "2024-12-31T23:00",
    ),
    *("2025-01-01T00:00", "2025-01-09T12:00"),
]
SKEWED_HOURS = HOURS + HOURS[6:7] * 5
WEATHER_CODES = [0, 1, 3, 45, 51, 61, 65, 71, 75, 95, None]
DELAYS = [
    -501,
    -500,
    -1,
    0,
    0,
    0,
    1,
    60,
    119,
    120,
    300,
    301,
    600,
    1200,
    1201,
    3000,
    3001,
    None,
]
ROUTE_IDS = ["r1", "r1", "r2", " r2", "r3\t", "r3", "r4", "r5", "", None]
TRIP_IDS = ["t1"] * 5 + ["t2", "t2 ", "t3", "t4", "t5", "t6", "t7", "", None]
STOP_IDS = ["s1", "s1", "s2", "S2", "s3", "", None]


def _random_weather(rng: random.Random) -> dict:
    values_by_type = {
        "double": [None, 0.0, 0.0, 0.1, 2.5, 11.3],
        "int": [None, 0, 37, 100],
    }
    variables = {
        name: rng.choice(values_by_type[data_type])
        for name, data_type in WEATHER_TYPES.items()
    }
    temperature = rng.choice([-4.2, -0.1, 0.0, 0.1, 17.0, None])
    return variables | {
        "temperature_2m": temperature,
        "weather_code": rng.choice(WEATHER_CODES),
        "uv_index": None,
    }


def _random_entity(rng: random.Random) -> dict:
    def maybe_null(value):
        return value if rng.random() < 0.88 else None

    def random_event():
        return maybe_null(
            {
                "delay": rng.choice(DELAYS),
                "time": maybe_null(1711846800),
                "uncertainty": maybe_null(0),
            }
        )

    def random_stop_update():
        stop_fields = {
            "stop_sequence": maybe_null(rng.randint(1, 3)),
            "stop_id": rng.choice([*STOP_IDS, "s9"]),
        }
        return maybe_null(
            {**stop_fields, "arrival": random_event(), "departure": random_event()}
        )

    trip = {
        "trip_id": rng.choice([*TRIP_IDS, "t9"]),
        "route_id": rng.choice([*ROUTE_IDS, "\nr1 ", "r9"]),
        "start_date": rng.choice(["20240331", "", None]),
        "schedule_relationship": maybe_null(0),
    }
    reported_at = epoch_seconds(rng.choice(SKEWED_HOURS)) + rng.choice(
        [-1801, -1800, 0, 1799]
    )
    update = {
        "trip": maybe_null(trip),
        "vehicle": maybe_null({"id": rng.choice(["v1", "v2", "", None])}),
        "timestamp": maybe_null(rng.choice([reported_at] * 8 + [0])),
        "stop_time_update": maybe_null(
            [random_stop_update() for _ in range(rng.randint(0, 5))]
        ),
    }
    return {
        "source": rng.choice(["archive", "archive", "live"]),
        "feed_day": day(rng.choice(["2024-03-30", "2024-03-31", "2024-04-03"])),
        "feed_ts": utc_datetime(rng.choice(HOURS[:3])),
        "id": rng.choice("ab"),
        "trip_update": maybe_null(update),
    }


def _non_bus_day_entity() -> dict:
    update = {
        "trip": {"trip_id": "t9", "route_id": "r9"},
        "timestamp": 0,
        "stop_time_update": [{"stop_sequence": 1}],
    }
    feed_metadata = {
        "source": "archive",
        "feed_day": day("2024-04-05"),
        "feed_ts": utc_datetime(HOURS[0]),
    }
    return {**feed_metadata, "id": "c", "trip_update": update}


def _random_timetable(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    trips = [
        {
            "trip_id": choice(TRIP_IDS),
            "route_id": choice([*ROUTE_IDS, "r9"]),
            "direction_id": choice(["0", "1", "2", "", None]),
        }
        for _ in range(30)
    ]
    routes = [
        {
            "route_id": choice(ROUTE_IDS),
            "route_short_name": choice(LINES),
            "route_type": choice(["700", "401", "900", None]),
        }
        for _ in range(20)
    ]
    trips.append(
        {"trip_id": "t1", "route_id": "r1", "direction_id": "1", "shape_id": "007"}
    )
    routes.append({"route_id": "r1", "route_short_name": "541", "route_type": "700"})
    stops = [
        {
            "stop_id": choice(STOP_IDS),
            "stop_name": choice([" Ängen", None]),
            "stop_lat": choice([59.3, None]),
        }
        for _ in range(12)
    ]
    return {
        name: add_row_numbers("row_no", rows)
        for name, rows in {"trips": trips, "routes": routes, "stops": stops}.items()
    }


def _dumps(rng: random.Random) -> list[dict]:
    def random_record():
        numbers = [-7, 0, 12, 12, 2**31, 5.0, "5", True, None]
        fields = {
            "timestamp": rng.choice(
                [1711848599, 1711848600, 0, 1711848600.0, "1711848600", None]
            ),
            "direction_id": rng.choice([0, 1, "0", "1", 2, "", 1.0, True, None]),
            **{
                name: rng.choice(numbers)
                for name in ("stop_sequence", "arrival_delay", "departure_delay")
            },
            "Timestamp": 5,
            "extra": {"timestamp": 7},
        }
        return dict(rng.sample(sorted(fields.items()), rng.randint(4, 7)))

    mixed_elements = [
        random_record(),
        None,
        3,
        '{"timestamp": 1}',
        [random_record()],
        {},
        random_record(),
    ]
    bodies = [
        json.dumps([random_record() for _ in range(30)], indent=rng.choice([None, 2]))
        for _ in range(4)
    ]
    bodies += [
        json.dumps(mixed_elements),
        "[]",
        " [ ]\n",
        "[1]",
        "",
        None,
        '{"error": 1}',
        bodies[0][:-9],
        bodies[0] + "x",
    ]
    names = ["again.json"] * 2 + [f"week-{i}.json" for i in range(len(bodies))]
    return add_row_numbers(
        "dump_id",
        ({"object_name": name, "body": body} for name, body in zip(names, bodies)),
    )


def _random_documents(rng: random.Random) -> list[dict]:
    def random_body():
        times = rng.choices(HOURS, k=rng.randint(1, 9))
        readings = [_random_weather(rng) for _ in times]
        variable_names = rng.sample(list(WEATHER_TYPES), 11)
        return make_weather_body(
            times,
            **{
                name: [reading[name] for reading in readings] for name in variable_names
            },
        )

    one_hour = {"time": HOURS[6:7], "rain": [1]}
    bodies = [random_body() for _ in range(25)] + [
        *(
            None,
            "",
            "[]",
            '{"error": true}',
            random_body()[:-3],
            make_weather_body([]),
            make_weather_body(HOURS, other=[1]),
        ),
        json.dumps({"hourly": one_hour}),
        json.dumps({"hourly": one_hour, "daily": {"time": None}}),
        json.dumps({"hourly": one_hour, "daily": {"time": []}}),
        json.dumps(
            {"hourly": one_hour, "daily": {"time": ["2024-02-29"], "sunrise": []}}
        ),
    ]
    fetch_times = ["2023-12-30T04:00", "2024-03-28T23:59", "2024-10-28T00:00"]
    return [
        make_document(
            doc_id,
            rng.choice(fetch_times),
            body,
            rng.choice(["archive", "forecast"]),
            rng.choice("aab"),
        )
        for doc_id, body in enumerate(rng.sample(bodies, len(bodies)))
    ]


def _random_stop_visit(rng: random.Random) -> dict:
    choice = rng.choice
    return {
        "bus_nbr": choice(LINES),
        "direction_id": choice([0, 1, 1, 2, None]),
        "stop_sequence": choice([1, 1, 2, 10, None]),
    }


def _random_observation(rng: random.Random) -> dict:
    timestamp = utc_datetime(rng.choice(SKEWED_HOURS)) if rng.random() < 0.9 else None
    return _random_stop_visit(rng) | {
        "arrival_delay": rng.choice(DELAYS),
        "departure_delay": rng.choice([rng.choice(DELAYS), rng.randint(-60, 400)]),
        "timestamp_rounded": timestamp,
        "hour": timestamp.hour if timestamp and rng.random() < 0.9 else None,
    }


def _random_weather_hour(rng: random.Random) -> dict:
    iso_hour = rng.choice(HOURS[:-1])
    daylight = {
        "sunrise": utc_datetime(f"{iso_hour[:10]}T08:00"),
        "sunset": utc_datetime(f"{iso_hour[:10]}T15:00"),
    }
    times = {
        "timestamp_rounded": utc_datetime(iso_hour),
        **(daylight if rng.random() < 0.8 else {}),
    }
    return {
        "kind": rng.choice(["archive", "forecast"]),
        **times,
        **_random_weather(rng),
    }


def _random_request_fields(rng: random.Random) -> tuple[dict, datetime.datetime]:
    timestamp = utc_datetime(rng.choice(SKEWED_HOURS))
    request_fields = {
        "month": timestamp.month,
        "day": timestamp.day,
        "hour": timestamp.hour,
        "day_of_week": rng.randint(0, 6),
    }
    return request_fields, timestamp + datetime.timedelta(
        hours=rng.choice([-5, 48, 49])
    )


def _random_requests(rng: random.Random) -> list[dict]:
    overrides = [
        *(
            {},
            {},
            {},
            {},
            {"bus_nbr": "N7", "stop_sequence": "010"},
            {"direction_id": 1.0},
            {"direction_id": -3},
        ),
        *(
            {"hour": 24},
            {"month": 2, "day": 30},
            {"hour": 7.5},
            {"day": None},
            {"bus_nbr": 541},
            {"day": True},
        ),
        *(
            {"stop_sequence": 2**31},
            {"stop_sequence": "-1"},
            {"month": [1]},
            {"more": {"hour": 99}, "Hour": 99},
        ),
    ]
    requests = []
    for _ in range(150):
        request_fields, received_at = _random_request_fields(rng)
        body = json.dumps(
            {"direction_id": 0, **request_fields, **rng.choice(overrides)}
        )
        requests.append({"received_at": received_at, "body": body})
    requests += [
        {"received_at": utc_datetime(HOURS[0]), "body": body}
        for body in (None, "", "{}", "[{}]", '{"month": 1', "7")
    ]
    requests_with_ids = add_row_numbers("request_id", requests)
    return requests_with_ids + requests_with_ids[:1] * 70 + requests_with_ids[5:20]


def _random_log_entry(rng: random.Random) -> dict:
    request_fields, logged_at = _random_request_fields(rng)
    weather = {
        name: value
        for name, value in _random_weather(rng).items()
        if name in MODEL_WEATHER_VARIABLES
    }
    predictions = {
        f"prediction_p{percentile}": rng.choice([None, 0.0, 60.0, rng.uniform(-9, 400)])
        for percentile in (50, 80, 90)
    }
    overrides = rng.choice(
        [{}] * 8
        + [{"hour": 24}, {"month": None}, {"bus_nbr": "unseen", "weather_code": 99}]
    )
    return {
        **_random_stop_visit(rng),
        **request_fields,
        **weather,
        **predictions,
        "logged_at": logged_at,
        **overrides,
    }


def _random_monitor_rows(rng: random.Random) -> list[dict]:
    def random_row(batch_id: int, dataset: str, **overrides) -> dict:
        choice = rng.choice
        measures = {
            "hour": choice([0, 7, 23, None]),
            "weather_code": choice(WEATHER_CODES),
            "temperature": choice([None, 0.1, round(rng.gauss(batch_id, 8), 1)]),
            "rain_mm": choice([0.0, 0.0, -0.0, 0.3, 85.0]),
            "wind_kmh": 0.1,
            "is_holiday": choice([0, 0, 1, None]),
            "prediction": choice(
                [None, 60.0, rng.uniform(-20, 300), rng.uniform(-20, 300)]
            ),
            "late_probability": choice(
                [None, 0.0, 0.29, 0.57, 0.58, 1.0, rng.random()]
            ),
            "target": choice([None, 0.0, 0.1, 60.0, float(rng.randint(-50, 500))]),
        }
        batch_metadata = {
            "batch_id": batch_id,
            "dataset": dataset,
            "sent_at": utc_datetime(choice(HOURS[:2])),
        }
        return {**batch_metadata, **_random_stop_visit(rng), **measures, **overrides}

    rows = [random_row(rng.choice([1, 2]), "reference") for _ in range(250)]
    rows += [random_row(rng.choice([2, 3, 3]), "current") for _ in range(300)]
    rows += [
        random_row(4, "current", target=None, weather_code=99, wind_kmh=0.2)
        for _ in range(20)
    ]
    rows += [
        random_row(
            5,
            "current",
            target=0.0,
            prediction=3.0,
            late_probability=0.0,
            bus_nbr="never late",
        )
    ]
    rows += [dict(row, batch_id=6, dataset="current") for row in rows[:250]]
    return rows + rows[300:330]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    observations = [_random_observation(rng) for _ in range(1500)]
    payloads = [
        None,
        b"",
        b"PK",
        b"PK\x07\x08",
        b"7z\xbc\xaf\x27\x1c",
        b"<html>no such day</html>",
        make_zip(),
    ]
    downloads = [
        {"operator_code": "x", "feed_day": day("2024-03-30"), "history": payload}
        for payload in payloads
    ]
    return {
        **_random_timetable(rng),
        "daily_archives": add_row_numbers("archive_id", downloads),
        "feed_entities": add_row_numbers(
            "entity_no",
            [*(_random_entity(rng) for _ in range(400)), _non_bus_day_entity()],
        ),
        "history_dumps": _dumps(rng),
        "stop_delays": [
            {"id": 3 * i - 100, **row}
            for i, row in enumerate(observations + observations[:60])
        ],
        "weather_documents": _random_documents(rng),
        "weather_hours": add_row_numbers(
            "weather_id", (_random_weather_hour(rng) for _ in range(60))
        ),
        "score_requests": _random_requests(rng),
        "prediction_logs": [
            {"id": i**2, **_random_log_entry(rng)}
            for i in rng.sample(range(2100), 2001)
        ],
        "monitor_rows": _random_monitor_rows(rng),
    }
