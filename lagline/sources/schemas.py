"""Declared schemas of the input tables."""

# Hourly variables provided by the weather service, with their data types.
WEATHER_TYPES = {
    "temperature_2m": "double",
    "precipitation": "double",
    "rain": "double",
    "snowfall": "double",
    "wind_speed_10m": "double",
    "wind_gusts_10m": "double",
    "weather_code": "int",
    "cloud_cover": "int",
    "shortwave_radiation": "double",
    "dew_point_2m": "double",
    "wind_direction_10m": "int",
    "uv_index": "double",
}
WEATHER_VARIABLES = tuple(WEATHER_TYPES)
# Variables used as model features and stored in the prediction log.
MODEL_WEATHER_VARIABLES = tuple(
    name
    for name in WEATHER_VARIABLES
    if name not in ("shortwave_radiation", "uv_index")
)

# Column types of an observed stop visit in the staging tables.
OBSERVATION_TYPES = {
    "direction_id": "int",
    "stop_sequence": "int",
    "arrival_delay": "int",
    "departure_delay": "int",
    "timestamp_rounded": "timestamp",
    "hour": "int",
    "bus_nbr": "string",
}
OBSERVATION_COLUMNS = tuple(OBSERVATION_TYPES)
OBSERVATION_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in OBSERVATION_TYPES.items()
)

# Maps each predicted percentile to its output column.
PREDICTION_COLUMNS = {50: "prediction_p50", 80: "prediction_p80", 90: "prediction_p90"}

_STOP_EVENT_SCHEMA = "struct<delay: int, time: bigint, uncertainty: int>"
TRIP_UPDATE_SCHEMA = f"""struct<
    trip: struct<trip_id: string, route_id: string, start_date: string, schedule_relationship: int>,
    vehicle: struct<id: string>,
    timestamp: bigint,
    stop_time_update: array<struct<
        stop_sequence: int, stop_id: string, arrival: {_STOP_EVENT_SCHEMA}, departure: {_STOP_EVENT_SCHEMA}>>>"""


def _weather_fields_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} {WEATHER_TYPES[name]}" for name in names)


TABLE_SCHEMAS = {
    "daily_archives": "archive_id bigint, operator_code string, feed_day date, history binary, timetable binary",
    "feed_entities": f"""
        entity_no bigint, source string, feed_day date, feed_ts timestamp, id string, trip_update {TRIP_UPDATE_SCHEMA}""",
    "trips": """
        row_no bigint, route_id string, service_id string, trip_id string, trip_headsign string,
        direction_id string, shape_id string""",
    "routes": """
        row_no bigint, route_id string, agency_id string, route_short_name string, route_long_name string,
        route_type string, route_desc string""",
    "stops": """
        row_no bigint, stop_id string, stop_name string, stop_lat double, stop_lon double, location_type string,
        parent_station string, platform_code string""",
    "history_dumps": "dump_id bigint, object_name string, body string",
    "stop_delays": f"id bigint, {OBSERVATION_SCHEMA}",
    "weather_documents": "doc_id bigint, site string, kind string, fetched_at timestamp, body string",
    "weather_hours": f"""
        weather_id bigint, kind string, timestamp_rounded timestamp, {_weather_fields_ddl(WEATHER_VARIABLES)},
        sunrise timestamp, sunset timestamp""",
    "score_requests": "request_id bigint, received_at timestamp, body string",
    "prediction_logs": f"""
        id bigint, bus_nbr string, direction_id int, stop_sequence int, month int, day int, hour int,
        day_of_week int, {_weather_fields_ddl(MODEL_WEATHER_VARIABLES)},
        prediction_p50 double, prediction_p80 double, prediction_p90 double, logged_at timestamp""",
    "monitor_rows": """
        batch_id bigint, dataset string, sent_at timestamp, bus_nbr string, direction_id int, stop_sequence int,
        hour int, weather_code int, temperature double, rain_mm double, wind_kmh double, is_holiday int,
        prediction double, late_probability double, target double""",
    "landed_files": "file_id bigint, path string, modified_at timestamp, content binary",
}

# Scoring log schema: the `prediction_logs` columns, request fields, and the flags that complete the 24 model features.
PREDICTION_LOG_SCHEMA = f"""{TABLE_SCHEMAS["prediction_logs"]}, request_id bigint, target_time timestamp,
    soleil_leve int, risque_gel_pluie int, risque_gel_neige int, neige_fondue int,
    est_weekend int, est_jour_ferie int, vacances_scolaires int"""
