"""DuckDB reference queries for the streaming output tables after all input has been processed."""

from lagline.plans.sql import (
    DELAY_AGGREGATES,
    STOP_UPDATES,
    TRIP_AND_ROUTE,
    TRIP_DIRECTION,
    TRIP_LOOKUP,
)
from lagline.plans.weather.sql import DOCUMENT_HOURS, VARIABLES

LATEST_SNAPSHOT = f"""
SELECT entity_no, stop_pos, feed_ts, u.trip_id, route_short_name AS bus_nbr, {TRIP_DIRECTION} AS direction_id,
       stop_sequence, stop_id, arrival_delay, departure_delay
FROM {STOP_UPDATES} u {TRIP_AND_ROUTE}
WHERE source = 'live' AND feed_ts = (SELECT max(feed_ts) FROM feed_entities WHERE source = 'live')
"""

APPENDED_OBSERVATIONS = f"""
SELECT entity_no, stop_pos, feed_day, update_ts, trip_id, route_id, direction_id, start_date, vehicle_id, stop_sequence,
       arrival_time, departure_time, arrival_delay, departure_delay
FROM {STOP_UPDATES} JOIN {TRIP_LOOKUP} USING (trip_id) WHERE source = 'archive'
"""

HOURLY_DELAYS = f"""
SELECT route_short_name AS bus_nbr, nearest_hour AS timestamp_rounded, {DELAY_AGGREGATES},
       max(departure_delay) AS max_delay
FROM {STOP_UPDATES} u {TRIP_AND_ROUTE}
WHERE route_short_name IS NOT NULL AND nearest_hour IS NOT NULL AND departure_delay IS NOT NULL GROUP BY ALL
"""

CAPPED_OBSERVATIONS = f"""
SELECT *, (row_number() OVER (
    PARTITION BY bus_nbr, timestamp_rounded, direction_id, stop_sequence ORDER BY entity_no, stop_pos))::INT AS pick
FROM (SELECT entity_no, stop_pos, route_short_name AS bus_nbr, nearest_hour AS timestamp_rounded,
             {TRIP_DIRECTION} AS direction_id, stop_sequence, arrival_delay, departure_delay
      FROM {STOP_UPDATES} u {TRIP_AND_ROUTE} WHERE route_short_name IS NOT NULL)
QUALIFY pick <= 3
"""

MERGED_WEATHER = f"""
SELECT site, kind, timestamp_rounded, doc_id, fetched_at, {VARIABLES} FROM {DOCUMENT_HOURS}
WHERE timestamp_rounded IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site, kind, timestamp_rounded ORDER BY fetched_at DESC, doc_id DESC, hour_pos DESC) = 1
"""
