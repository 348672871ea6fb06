"""DuckDB reference queries for the expected output of the transit jobs."""

from lagline.plans.sql import (
    ROUTE_LOOKUP,
    STOP_LOOKUP,
    STOP_UPDATES,
    TRIP_AND_ROUTE,
    TRIP_DIRECTION,
    TRIP_LOOKUP,
    TRIP_UPDATES,
)

# Stop updates for line 541, before the sampling cap is applied.
LINE_CANDIDATES = f"""
SELECT u.source, u.feed_day, u.feed_ts, u.entity_no, u.stop_pos, {TRIP_DIRECTION} AS direction_id, u.stop_sequence,
       u.arrival_delay, u.departure_delay, u.nearest_hour AS timestamp_rounded, hour(u.nearest_hour)::INT AS hour,
       CASE WHEN u.nearest_hour IS NOT NULL THEN '541' END AS bus_nbr
FROM {STOP_UPDATES} u JOIN (
    SELECT * FROM trips
    WHERE trip_id <> '' AND route_id IN (SELECT route_id FROM routes WHERE route_short_name = '541')
    QUALIFY row_no = max(row_no) OVER (PARTITION BY trip_id)) t USING (trip_id)
"""

_DUMPS = """(
    SELECT dump_id, object_name, dump_id < max(dump_id) OVER (PARTITION BY object_name) AS replaced,
           CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS elements
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM history_dumps))"""


def _json_integer_sql(key: str, data_type: str = "INT") -> str:
    return f"CASE WHEN json_type(r, '$.{key}') IN ('BIGINT', 'UBIGINT') THEN try_cast(r ->> '{key}' AS {data_type}) END"


REPLAYED_OBSERVATIONS = f"""
SELECT dump_id, record_no,
       CASE json_extract(r, '$.direction_id')::TEXT WHEN '0' THEN 0 WHEN '"0"' THEN 0 WHEN '1' THEN 1 WHEN '"1"' THEN 1
       END AS direction_id,
       {_json_integer_sql("stop_sequence")} AS stop_sequence, {_json_integer_sql("arrival_delay")} AS arrival_delay,
       {_json_integer_sql("departure_delay")} AS departure_delay,
       to_timestamp(floor(({_json_integer_sql("timestamp", "BIGINT")} + 1800) / 3600) * 3600) AS timestamp_rounded,
       hour(timestamp_rounded)::INT AS hour, CASE WHEN timestamp_rounded IS NOT NULL THEN '541' END AS bus_nbr
FROM (SELECT dump_id, unnest(elements) AS r, generate_subscripts(elements, 1)::INT AS record_no
      FROM {_DUMPS} WHERE NOT replaced)
WHERE json_type(r) = 'OBJECT'
"""

DUMP_STATUSES = f"""
SELECT dump_id, object_name,
       CASE WHEN replaced THEN 'replaced' WHEN elements IS NULL THEN 'unreadable'
            WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN status IN ('ok', 'empty') THEN coalesce(n, 0) END AS n_records,
       CASE WHEN status IN ('ok', 'empty') THEN coalesce(n - n_timed, 0) END AS n_without_time
FROM {_DUMPS} LEFT JOIN (
    SELECT dump_id, count(*) AS n, count(timestamp_rounded) AS n_timed FROM ({REPLAYED_OBSERVATIONS}) GROUP BY ALL
) USING (dump_id)
"""

# The surrogate key is excluded because its values are nondeterministic.
NETWORK_OBSERVATIONS = f"""
SELECT entity_no, stop_pos, {TRIP_DIRECTION} AS direction_id, stop_sequence, arrival_delay, departure_delay,
       nearest_hour AS timestamp_rounded, hour(nearest_hour)::INT AS hour,
       CASE WHEN nearest_hour IS NOT NULL THEN route_short_name END AS bus_nbr
FROM {STOP_UPDATES} u {TRIP_AND_ROUTE} WHERE source = 'archive' AND t.trip_id IS NOT NULL
"""

BUS_HISTORY = f"""
SELECT entity_no, stop_pos, feed_day, entity_id, u.trip_id, coalesce(nullif(feed_route_id, ''), t.route_id) AS route_id,
       stop_sequence, stop_id, arrival_delay AS stop_arrival_delay, route_short_name, route_type,
       to_timestamp(update_ts) AS timestamp_dt, date_trunc('hour', to_timestamp(update_ts)) AS timestamp_rounded
FROM {STOP_UPDATES} u LEFT JOIN {TRIP_LOOKUP} t ON t.trip_id = u.trip_id
LEFT JOIN {ROUTE_LOOKUP} r ON r.route_id = coalesce(nullif(feed_route_id, ''), t.route_id)
WHERE source = 'archive'
QUALIFY route_type = '700' OR count(*) FILTER (route_type = '700') OVER (PARTITION BY feed_day) = 0
"""

LIVE_BUSES = f"""
WITH stripped_routes AS (SELECT *, regexp_replace(route_id, '^\\s+|\\s+$', '', 'g') AS stripped FROM routes)
SELECT entity_no, stop_pos, feed_ts, entity_id, trip_id, stripped AS route_id, stop_sequence, stop_id,
       arrival_delay AS stop_arrival_delay, update_ts, route_short_name, route_type
FROM {STOP_UPDATES} JOIN (
    SELECT * FROM stripped_routes WHERE stripped <> '' QUALIFY row_no = max(row_no) OVER (PARTITION BY stripped)
) ON stripped = regexp_replace(feed_route_id, '^\\s+|\\s+$', '', 'g')
WHERE source = 'live' AND route_type IN ('700', '401')
"""

WIDE_STOP_UPDATES = f"SELECT * EXCLUDE (source, feed_day, feed_ts, feed_route_id, nearest_hour) FROM {STOP_UPDATES}"

TRIP_UPDATE_SUMMARIES = f"""
SELECT entity_no, source, feed_day, u.trip_id, nullif(start_date, '') AS start_date, t.route_id, route_short_name,
       direction_id, coalesce(len(stop_list), 0)::INT AS n_stop_updates
FROM {TRIP_UPDATES} u {TRIP_AND_ROUTE}
"""

ENRICHED_BUS_STOPS = f"""
SELECT entity_no, stop_pos, u.trip_id, t.route_id, direction_id, shape_id, route_short_name, stop_sequence, u.stop_id,
       stop_name, stop_lat, stop_lon, arrival_delay, departure_delay
FROM {STOP_UPDATES} u {TRIP_AND_ROUTE} LEFT JOIN {STOP_LOOKUP} s ON s.stop_id = u.stop_id
WHERE route_type = '700'
"""

DAY_STATUSES = f"""
WITH received AS (
    SELECT feed_day, count(*) AS entities, count(trip_update) AS updates,
           sum(len(trip_update.stop_time_update)) AS stops
    FROM feed_entities WHERE source = 'archive' GROUP BY ALL),
on_line AS (
    SELECT feed_day, sum(n) AS candidates, sum(least(n, 3)) AS kept
    FROM (SELECT feed_day, timestamp_rounded, direction_id, stop_sequence, count(*) AS n
          FROM ({LINE_CANDIDATES}) WHERE source = 'archive' GROUP BY ALL)
    GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(feed_day), max(feed_day), INTERVAL 1 DAY))::DATE AS feed_day FROM received)
SELECT feed_day, coalesce(entities, 0) AS n_entities, coalesce(updates, 0) AS n_trip_updates,
       coalesce(stops, 0)::BIGINT AS n_stop_updates, coalesce(candidates, 0)::BIGINT AS n_line_updates,
       coalesce(kept, 0)::BIGINT AS n_kept,
       CASE WHEN n_entities = 0 THEN 'empty' WHEN n_kept = 0 THEN 'no_line_rows' ELSE 'loaded' END AS status
FROM days LEFT JOIN received USING (feed_day) LEFT JOIN on_line USING (feed_day)
"""

LINE_FIELD_COUNTS = f"""
SELECT route_short_name, count(*) AS n_updates, count(vehicle_id) AS n_vehicle_id, count(start_date) AS n_start_date,
       count(stop_id) AS n_stop_id, count(arrival_delay) AS n_arrival_delay,
       count(departure_delay) AS n_departure_delay, count(arrival_uncertainty) AS n_arrival_uncertainty,
       count(update_ts) AS n_timestamp, (rank() OVER (ORDER BY count(*) DESC))::INT AS line_rank
FROM {STOP_UPDATES} u {TRIP_AND_ROUTE} WHERE route_short_name IS NOT NULL GROUP BY route_short_name
"""

LINE_PRESENCE = f"""
SELECT route_short_name, count(*) FILTER (source = 'archive') AS n_archive, count(*) FILTER (source = 'live') AS n_live,
       CASE WHEN n_live = 0 THEN 'archive_only' WHEN n_archive = 0 THEN 'live_only' ELSE 'both' END AS presence
FROM {TRIP_UPDATES} u {TRIP_AND_ROUTE}
WHERE route_short_name IS NOT NULL AND source IN ('archive', 'live') GROUP BY route_short_name
"""

COMMON_LINES = f"""
WITH lines AS ({LINE_PRESENCE})
SELECT route_short_name, n_archive, n_live, (SELECT count(*) FROM lines WHERE n_archive > 0) AS n_archive_lines,
       (SELECT count(*) FROM lines WHERE n_live > 0) AS n_live_lines, count(*) OVER () AS n_common_lines
FROM lines WHERE presence = 'both'
"""

LOOKUP_MATCHES = f"""
SELECT source, feed_day, count(*) AS n_updates, count(*) - count(t.trip_id) AS n_no_trip,
       count(t.trip_id) - count(r.route_id) AS n_no_route, count(*) FILTER (route_type = '700') AS n_bus,
       count(r.route_id) - n_bus AS n_other_type, count(*) - count(s.stop_id) AS n_no_stop,
       count(*) FILTER (feed_route_id <> '' AND t.route_id <> '' AND feed_route_id <> t.route_id) AS n_route_conflict
FROM {STOP_UPDATES} u {TRIP_AND_ROUTE} LEFT JOIN {STOP_LOOKUP} s ON s.stop_id = u.stop_id
GROUP BY source, feed_day
"""

# Exact distinct counts for comparison with the HyperLogLog estimates.
LINE_CARDINALITIES = f"""
SELECT CASE grouping(route_short_name) WHEN 1 THEN 'all' ELSE 'line' END AS scope, route_short_name,
       count(*) AS n_updates, count(DISTINCT u.trip_id) AS trips, count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT stop_id) AS stops
FROM {STOP_UPDATES} u {TRIP_AND_ROUTE} GROUP BY ROLLUP (route_short_name)
"""

TABLE_CATALOG = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, name AS column_name, (cid + 1)::INT AS column_no,
           CASE WHEN type = 'INTEGER' THEN 'int' WHEN type = 'VARCHAR' THEN 'string'
                WHEN type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(type) END AS data_type,
           n_rows, n_rows - n_filled AS n_null, n_rows > n_filled AS has_nulls
    FROM pragma_table_info('{table}') JOIN (
        SELECT * FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {table})
        UNPIVOT (n_filled FOR name IN (COLUMNS(* EXCLUDE (n_rows))))) USING (name)"""
    for table in ("stop_delays", "weather_hours", "prediction_logs")
)

DUPLICATE_ROWS = """
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS n_copies, * EXCLUDE (id)
FROM stop_delays GROUP BY ALL HAVING count(*) > 1
"""
