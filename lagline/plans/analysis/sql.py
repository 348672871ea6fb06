"""DuckDB reference queries for the analysis plans."""

from lagline.plans.sql import (
    DELAY_AGGREGATES,
    DEPARTURES,
    DEPARTURES_IN_TIME_ORDER,
    DEPARTURES_WITH_WEATHER,
    OBSERVATIONS_WITH_WEATHER,
    OBSERVED_WEATHER,
    STOP_UPDATES,
    TRIP_AND_ROUTE,
    WEATHER_CLASS,
    WEATHER_FLAGS_BY_CODE,
    unpivot_columns_sql,
)
from lagline.sources.schemas import MODEL_WEATHER_VARIABLES

DELAYS_WITH_WEATHER = f"""
SELECT * FROM stop_delays LEFT JOIN (
    SELECT timestamp_rounded, weather_id, {", ".join(MODEL_WEATHER_VARIABLES)}, {WEATHER_FLAGS_BY_CODE} FROM {OBSERVED_WEATHER}
) USING (timestamp_rounded)
"""

DELAYS_WITH_LOCAL_WEATHER = f"""
SELECT id, local_time, ((epoch(local_time) - epoch(d.timestamp_rounded)) / 3600)::INT AS offset_hours, w.weather_id,
       w.temperature_2m, w.precipitation, w.snowfall, w.weather_code, stored.weather_code AS unconverted_code,
       w.weather_code <> stored.weather_code AS code_changed
FROM (SELECT *, timezone('Europe/Stockholm', timestamp_rounded)::TIMESTAMPTZ AS local_time FROM stop_delays) d
LEFT JOIN {OBSERVED_WEATHER} w ON w.timestamp_rounded = local_time
LEFT JOIN {OBSERVED_WEATHER} stored ON stored.timestamp_rounded = d.timestamp_rounded
"""

FIRST_TWO_PER_GROUP = """
SELECT *, (row_number() OVER (PARTITION BY bus_nbr, hour, direction_id, stop_sequence ORDER BY id))::INT AS pick
FROM stop_delays QUALIFY pick <= 2
"""

CHRONOLOGICAL_SPLIT = (
    f"SELECT id, timestamp_rounded, row_pos, split FROM {DEPARTURES_IN_TIME_ORDER}"
)

SPLIT_BOUNDARIES = f"""
SELECT split, count(*) AS n, count(*) - count(timestamp_rounded) AS n_without_time,
       min(timestamp_rounded) AS first_time,
       max(timestamp_rounded) AS last_time, arg_min(id, row_pos) AS first_id, arg_max(id, row_pos) AS last_id
FROM {DEPARTURES_IN_TIME_ORDER} GROUP BY split
"""

CALENDAR_ORDER_SPLIT = """
SELECT *, CASE WHEN row_number() OVER (ORDER BY month DESC, day_of_week DESC, hour DESC, id DESC)
                    <= ceil(count(*) OVER () / 5) THEN 'test' ELSE 'train' END AS split
FROM (SELECT id, month(timestamp_rounded)::INT AS month, day(timestamp_rounded)::INT AS day,
             (isodow(timestamp_rounded) - 1)::INT AS day_of_week, hour(timestamp_rounded)::INT AS hour,
             coalesce(stop_sequence, 0) AS stop_sequence, coalesce(arrival_delay, 0) / 60 AS arrival_minutes
      FROM stop_delays WHERE timestamp_rounded IS NOT NULL)
"""

DELAY_SUMMARY = f"""
WITH scoped AS (
    SELECT 'line' AS scope, bus_nbr, timestamp_rounded, departure_delay AS delay FROM {DEPARTURES}
    UNION ALL SELECT 'all', NULL, timestamp_rounded, departure_delay FROM {DEPARTURES})
SELECT scope, bus_nbr, count(*) AS n, min(timestamp_rounded) AS first_time, max(timestamp_rounded) AS last_time,
       count(DISTINCT timestamp_rounded::DATE) AS n_days, avg(delay) AS mean_delay, median(delay) AS median_delay,
       first(delay ORDER BY copies DESC, delay) AS mode_delay, stddev_samp(delay) AS std_delay,
       min(delay) AS min_delay, max(delay) AS max_delay, count(*) FILTER (delay > 0) AS n_late,
       100 * n_late / n AS late_percent
FROM (SELECT *, count(*) OVER (PARTITION BY scope, bus_nbr, delay) AS copies FROM scoped) GROUP BY scope, bus_nbr
"""

_MEASURES = """
    stop_sequence hour arrival_delay departure_delay temperature_2m precipitation rain snowfall wind_speed_10m
    wind_gusts_10m cloud_cover shortwave_radiation dew_point_2m wind_direction_10m uv_index"""

NUMERIC_PROFILE = f"""
SELECT column_name, count(value) AS n, count(*) - count(value) AS n_null, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (SELECT {unpivot_columns_sql(_MEASURES)} FROM {OBSERVATIONS_WITH_WEATHER}) GROUP BY column_name
"""

VALUE_PROFILE = """
WITH counts AS (
    SELECT column_name, value, count(*) AS n_all, count(value) AS n_filled
    FROM (SELECT COLUMNS(* EXCLUDE (id, timestamp_rounded))::TEXT,
                 strftime(timestamp_rounded, '%Y-%m-%dT%H:%M:%S+00:00') AS timestamp_rounded FROM stop_delays)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY ALL)
SELECT column_name, sum(n_filled)::BIGINT AS n, sum(n_all - n_filled)::BIGINT AS n_null, count(value) AS n_distinct,
       first(value ORDER BY n_filled DESC, value) AS top_value, max(n_filled) AS top_count
FROM counts GROUP BY column_name
"""

DELAY_BANDS = """
SELECT band_no, band, count(id) AS n, 100 * count(id) / nullif(sum(count(id)) OVER (), 0) AS pct
FROM (VALUES (1, 'early', -500, 0), (2, '0-1 min', 0, 60), (3, '1-2 min', 60, 120), (4, '2-5 min', 120, 300),
             (5, '5-10 min', 300, 600), (6, '>10 min', 600, 3000)) bands(band_no, band, low, high)
LEFT JOIN stop_delays ON departure_delay > low AND departure_delay <= high GROUP BY band_no, band
"""

DELAY_HISTOGRAMS = f"""
WITH members AS (
    SELECT 'all' AS histogram, 50 AS k, departure_delay::BIGINT AS delay FROM {DEPARTURES}
    UNION ALL SELECT 'small', 30, departure_delay FROM stop_delays WHERE departure_delay BETWEEN 0 AND 300),
bins AS (
    SELECT histogram, k, least - 30 * (least = greatest)::INT AS lo, greatest + 30 * (least = greatest)::INT AS hi,
           unnest(generate_series(1, k))::INT AS bin_no
    FROM (SELECT histogram, k, min(delay) AS least, max(delay) AS greatest FROM members GROUP BY ALL))
SELECT b.histogram, bin_no, (lo + (bin_no - 1) * (hi - lo) / b.k) / 60 AS lower_minutes,
       (lo + bin_no * (hi - lo) / b.k) / 60 AS upper_minutes, count(delay) AS n
FROM bins b
LEFT JOIN members m ON m.histogram = b.histogram AND bin_no = least((delay - lo) * b.k // (hi - lo) + 1, b.k)
GROUP BY ALL
"""

DELAY_BOX_PLOT_STATS = """
WITH grouped AS (
    SELECT departure_delay AS delay, CASE WHEN delay < 120 THEN 'under_2_min' ELSE 'from_2_min' END AS delay_group
    FROM stop_delays WHERE departure_delay <= 1200),
boxes AS (
    SELECT delay_group, quantile_cont(delay, 0.25) AS q1, median(delay) AS median, quantile_cont(delay, 0.75) AS q3
    FROM grouped GROUP BY ALL)
SELECT delay_group, count(*) AS n, q1, median, q3, min(delay) FILTER (inside) AS whisker_low,
       max(delay) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, delay BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM grouped JOIN boxes USING (delay_group))
GROUP BY ALL
"""

LINE_WEATHER_HOUR_DELAYS = f"""
SELECT route_short_name AS bus_nbr, hour(nearest_hour)::INT AS hour, {WEATHER_CLASS} AS weather_class, {DELAY_AGGREGATES}
FROM {STOP_UPDATES} u {TRIP_AND_ROUTE} JOIN {OBSERVED_WEATHER} ON timestamp_rounded = nearest_hour
WHERE source = 'archive' AND departure_delay IS NOT NULL AND route_short_name IS NOT NULL AND weather_code IS NOT NULL
GROUP BY ALL
"""

DELAY_BY_HOUR = f"""
SELECT hour, {DELAY_AGGREGATES}, (SELECT avg((departure_delay > 0)::INT) FROM stop_delays) AS overall_late_share,
       (SELECT avg(departure_delay) FROM stop_delays) AS overall_mean_delay
FROM {DEPARTURES} WHERE hour IS NOT NULL GROUP BY hour
"""

DELAY_BY_WEEKDAY = f"""
SELECT (isodow(timestamp_rounded) - 1)::INT AS day_of_week,
       ['Lun', 'Mar', 'Mer', 'Jeu', 'Ven', 'Sam', 'Dim'][isodow(timestamp_rounded)] AS day_name, {DELAY_AGGREGATES}
FROM {DEPARTURES} WHERE timestamp_rounded IS NOT NULL GROUP BY ALL
"""

DELAY_BY_WEATHER_CLASS = f"""
SELECT {WEATHER_CLASS} AS weather_class, {DELAY_AGGREGATES}, avg(departure_delay) / 60 AS mean_delay_minutes
FROM {DEPARTURES_WITH_WEATHER} WHERE weather_code IS NOT NULL GROUP BY ALL
"""

LINE_DELAY_BY_IMPACT = f"""
WITH impacts AS (
    SELECT bus_nbr, CASE WHEN weather_code IN (0, 1, 2, 3) THEN 'normal'
                         WHEN weather_code IN (51, 53, 55, 61, 63, 65) THEN 'moderate'
                         WHEN weather_code IN (71, 73, 75) THEN 'very_high' ELSE 'unknown' END AS impact,
           {DELAY_AGGREGATES}
    FROM {DEPARTURES_WITH_WEATHER} WHERE bus_nbr IS NOT NULL GROUP BY ALL)
SELECT i.*, i.mean_delay - normal.mean_delay AS extra_delay
FROM impacts i LEFT JOIN impacts normal ON normal.bus_nbr = i.bus_nbr AND normal.impact = 'normal'
"""

_FEATURE_COLUMNS = "temperature_2m precipitation wind_speed_10m cloud_cover snowfall stop_sequence hour"


def _correlation_sql(predicate: str, min_rows: int) -> str:
    row_filter = f"FILTER ({predicate} AND x IS NOT NULL AND y IS NOT NULL)"
    return f"""CASE WHEN count(*) {row_filter} >= {min_rows} AND min(x) {row_filter} < max(x) {row_filter}
                     AND min(y) {row_filter} < max(y) {row_filter} THEN corr(x, y) {row_filter} END"""


CONDITIONAL_CORRELATIONS = f"""
SELECT column_x, column_y, {_correlation_sql("departure_delay <= 0", 2)} AS corr_on_time,
       {_correlation_sql("departure_delay > 0", 2)} AS corr_late, corr_late - corr_on_time AS difference
FROM (SELECT *, {unpivot_columns_sql(f"{_FEATURE_COLUMNS} departure_delay", "column_y", "y")}
      FROM (SELECT *, {unpivot_columns_sql(f"{_FEATURE_COLUMNS} departure_delay", "column_x", "x")}
            FROM {DEPARTURES_WITH_WEATHER}))
GROUP BY column_x, column_y
"""

LINE_CORRELATION_SHIFTS = f"""
SELECT *, (row_number() OVER (PARTITION BY bus_nbr ORDER BY round(difference, 9) DESC, feature))::INT AS shift_rank
FROM (SELECT bus_nbr, feature, {_correlation_sql("y <= 0", 30)} AS corr_on_time, {_correlation_sql("y > 0", 30)} AS corr_late,
             corr_late - corr_on_time AS difference
      FROM (SELECT bus_nbr, departure_delay AS y, {unpivot_columns_sql(_FEATURE_COLUMNS, "feature", "x")}
            FROM {DEPARTURES_WITH_WEATHER} WHERE bus_nbr IS NOT NULL)
      GROUP BY bus_nbr, feature)
WHERE difference IS NOT NULL
"""
