"""DuckDB SQL reference queries for the expected output of the weather jobs."""

from lagline.plans.sql import CALENDAR, WEATHER_FLAGS_BY_CODE
from lagline.sources.schemas import WEATHER_TYPES

VARIABLES = ", ".join(WEATHER_TYPES)


def _has_length_mismatch_sql(section: str) -> str:
    return f"""len(list_filter(json_extract(document, '$.{section}.*'), lambda list: json_type(list) = 'ARRAY'
        AND json_array_length(list) <> json_array_length(document, '$.{section}.time'))) > 0"""


def _unnest_json_array_sql(path: str, data_type: str) -> str:
    return (
        f"try_cast(unnest(json_extract_string(document, '$.{path}[*]')) AS {data_type})"
    )


_DOCUMENTS = f"""(
    SELECT *, CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                   WHEN json_type(document, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
                     OR json_type(document, '$.daily.time') IS DISTINCT FROM 'ARRAY' THEN 'missing_section'
                   WHEN {_has_length_mismatch_sql("hourly")} OR {_has_length_mismatch_sql("daily")} THEN 'uneven_lists' ELSE 'ok' END AS status
    FROM (SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS document FROM weather_documents))"""

DOCUMENT_HOURS = f"""(
    WITH usable AS (SELECT * FROM {_DOCUMENTS} WHERE status = 'ok')
    SELECT hours.*, sunrise, sunset FROM (
        SELECT doc_id, site, kind, fetched_at,
               generate_subscripts(json_extract(document, '$.hourly.time[*]'), 1)::INT AS hour_pos,
               {_unnest_json_array_sql("hourly.time", "TIMESTAMP")}::TIMESTAMPTZ AS timestamp_rounded,
               {", ".join(f"{_unnest_json_array_sql(f'hourly.{name}', data_type)} AS {name}" for name, data_type in WEATHER_TYPES.items())}
        FROM usable) hours
    LEFT JOIN (
        SELECT doc_id, {_unnest_json_array_sql("daily.time", "DATE")} AS date, {_unnest_json_array_sql("daily.sunrise", "TIMESTAMP")} AS sunrise,
               {_unnest_json_array_sql("daily.sunset", "TIMESTAMP")} AS sunset
        FROM usable) days ON days.doc_id = hours.doc_id AND date = timestamp_rounded::DATE)"""


def _flagged_hours_sql(condition: str) -> str:
    """Build a query for the latest row per site and hour matching `condition`. Omits the UUID, whose values are unspecified."""
    return f"""
    SELECT site, timestamp_rounded, {VARIABLES}, {WEATHER_FLAGS_BY_CODE},
           year, month, day_of_week, est_weekend, est_jour_ferie, vacances_scolaires
    FROM {DOCUMENT_HOURS} JOIN {CALENDAR} ON calendar_date = timestamp_rounded::DATE WHERE {condition}
    QUALIFY row_number() OVER (
        PARTITION BY site, timestamp_rounded ORDER BY fetched_at DESC, doc_id DESC, hour_pos DESC) = 1"""


ARCHIVE_HOURS = _flagged_hours_sql("kind = 'archive'")

FORECAST_HOURS = _flagged_hours_sql(
    f"""doc_id IN (
    SELECT doc_id FROM {_DOCUMENTS} WHERE kind = 'forecast' AND status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY fetched_at DESC, doc_id DESC) = 1)"""
)

HOURS_FLAGGED_BY_AMOUNT = f"""
SELECT doc_id, hour_pos, site, kind, timestamp_rounded AS local_time, temperature_2m, precipitation, snowfall,
       coalesce(timestamp_rounded BETWEEN sunrise AND sunset, false)::INT AS soleil_leve,
       coalesce(temperature_2m <= 0 AND precipitation > 0, false)::INT AS risque_gel_pluie,
       coalesce(temperature_2m <= 0 AND snowfall > 0, false)::INT AS risque_gel_neige,
       coalesce(temperature_2m > 0 AND snowfall > 0, false)::INT AS neige_fondue,
       year, month, day, day_of_week, est_weekend, est_jour_ferie, vacances_scolaires
FROM {DOCUMENT_HOURS} LEFT JOIN {CALENDAR} ON calendar_date = timestamp_rounded::DATE
"""

DOCUMENT_CHECKS = f"""
WITH windows AS (
    SELECT doc_id, status,
           CASE kind WHEN 'archive' THEN DATE '2024-01-01' ELSE fetched_at::DATE END AS window_start,
           fetched_at::DATE + CASE kind WHEN 'archive' THEN -1 ELSE 7 END AS window_end
    FROM {_DOCUMENTS})
SELECT doc_id, status, window_start, window_end, CASE status WHEN 'ok' THEN count(hour_pos)::INT END AS n_hours,
       min(date) AS first_date, max(date) AS last_date,
       CASE status WHEN 'ok' THEN greatest(window_end - window_start + 1, 0)
            - count(DISTINCT date) FILTER (date BETWEEN window_start AND window_end) END::INT AS n_missing_days
FROM windows LEFT JOIN (SELECT doc_id, hour_pos, timestamp_rounded::DATE AS date FROM {DOCUMENT_HOURS}) USING (doc_id)
GROUP BY doc_id, status, window_start, window_end
"""

HOUR_KEY_AUDIT = f"""
WITH hours AS (
    SELECT kind, timestamp_rounded::DATE AS calendar_date, hour(timestamp_rounded), count(*) AS n,
           count(DISTINCT ({VARIABLES})) AS n_versions
    FROM weather_hours GROUP BY ALL),
days AS (
    SELECT kind, unnest(dates)::DATE AS calendar_date FROM (
        SELECT kind, generate_series(min(min(calendar_date)) OVER (), max(max(calendar_date)) OVER (), INTERVAL 1 DAY)
        FROM hours GROUP BY kind) spans(kind, dates))
SELECT kind, calendar_date, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n)::INT AS n_hours,
       24 - n_hours AS n_missing_hours, (count(*) FILTER (n > 1))::INT AS n_repeated_hours,
       (count(*) FILTER (n_versions > 1))::INT AS n_conflicting_hours, n_rows = 24 AND n_hours = 24 AS is_sound
FROM days LEFT JOIN hours USING (kind, calendar_date) GROUP BY kind, calendar_date
"""

HOLIDAY_CALENDAR = f"""
SELECT * FROM {CALENDAR}
WHERE year BETWEEN (SELECT min(year(timestamp_rounded)) FROM weather_hours)
               AND (SELECT max(year(timestamp_rounded)) FROM weather_hours)
"""
