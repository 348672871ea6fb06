"""DuckDB reference queries for the scoring jobs."""

from lagline.plans.sql import CALENDAR, WEATHER_FLAGS_BY_CODE
from lagline.sources.schemas import MODEL_WEATHER_VARIABLES

_REQUIRED_FIELDS = ("direction_id", "month", "day", "hour", "day_of_week")
_FIELDS = (
    "bus_nbr",
    "direction_id",
    "stop_sequence",
    "month",
    "day",
    "hour",
    "day_of_week",
    "target_time",
)


def _parse_integer_sql(key: str) -> str:
    json_type = f"json_type(document, '$.{key}')"
    raw_value = f"json_extract_string(document, '$.{key}')"
    return f"""CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast({raw_value} AS DOUBLE) % 1 = 0
                      OR {json_type} = 'VARCHAR' AND regexp_full_match({raw_value}, '[0-9]+') THEN try_cast({raw_value} AS INT) END"""


_REQUESTS = f"""(
    WITH typed AS (
        SELECT *, {", ".join(f"{_parse_integer_sql(key)} AS {key}" for key in _REQUIRED_FIELDS)},
               CASE WHEN NOT json_exists(document, '$.bus_nbr') THEN '541'
                    WHEN json_type(document, '$.bus_nbr') = 'VARCHAR' THEN json_extract_string(document, '$.bus_nbr')
               END AS bus_nbr,
               CASE WHEN NOT json_exists(document, '$.stop_sequence') THEN 1 ELSE {_parse_integer_sql("stop_sequence")}
               END AS stop_sequence
        FROM (SELECT DISTINCT request_id, received_at, CASE WHEN json_valid(body) THEN body END AS document
              FROM score_requests)),
    judged AS (
        SELECT *, CASE WHEN hour BETWEEN 0 AND 23
                       THEN try(make_timestamp(year(received_at), month, day, hour, 0, 0))::TIMESTAMPTZ
                  END AS target_time,
               CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                    WHEN NOT list_has_all(json_keys(document), {list(_REQUIRED_FIELDS)}) THEN 'missing'
                    WHEN {" OR ".join(f"{key} IS NULL" for key in _FIELDS[:-1])} THEN 'bad_type'
                    WHEN target_time IS NULL THEN 'bad_date' ELSE 'ok' END AS status
        FROM typed)
    SELECT request_id, received_at, status,
           {", ".join(f"CASE status WHEN 'ok' THEN {key} END AS {key}" for key in _FIELDS)}
    FROM judged)"""

VALIDATED_REQUESTS = f"SELECT * EXCLUDE (received_at) FROM {_REQUESTS}"

ENRICHED_REQUESTS = f"""
WITH valid AS (
    SELECT *, CASE WHEN target_time < received_at - INTERVAL 48 HOUR THEN 'archive' ELSE 'forecast' END AS weather_kind
    FROM {_REQUESTS} WHERE status = 'ok'),
weather AS (
    SELECT kind AS weather_kind, timestamp_rounded AS target_time, {", ".join(MODEL_WEATHER_VARIABLES)}, {WEATHER_FLAGS_BY_CODE}
    FROM weather_hours
    QUALIFY weather_id = max(weather_id) OVER (PARTITION BY kind, timestamp_rounded)
        AND temperature_2m IS NOT NULL AND sunrise IS NOT NULL AND sunset IS NOT NULL)
SELECT request_id, CASE WHEN temperature_2m IS NULL THEN 'no_weather' ELSE 'ok' END AS status, weather_kind,
       {", ".join(f"valid.{key}" for key in _FIELDS)}, weather.* EXCLUDE (weather_kind, target_time),
       (valid.day_of_week IN (5, 6))::INT AS est_weekend, est_jour_ferie, vacances_scolaires
FROM valid LEFT JOIN weather USING (weather_kind, target_time)
LEFT JOIN {CALENDAR} ON calendar_date = valid.target_time::DATE
"""

LATEST_PREDICTIONS = """
SELECT bus_nbr, direction_id, stop_sequence, id, month, day, hour, prediction_p50, prediction_p80, prediction_p90,
       logged_at, count(*) OVER stop AS n_logged, id = max(id) OVER () AS is_newest_overall
FROM prediction_logs WINDOW stop AS (PARTITION BY bus_nbr, direction_id, stop_sequence)
QUALIFY id = max(id) OVER stop
"""
