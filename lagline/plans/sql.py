"""Parts shared by the `sql` modules beside the jobs.

Those state what a job returns in plain DuckDB SQL over the input tables, with no regard for scale.
The jobs never run them; the tests compare the two.
"""

TRIP_LOOKUP = "(SELECT * FROM trips WHERE trip_id <> '' QUALIFY row_no = max(row_no) OVER (PARTITION BY trip_id))"
ROUTE_LOOKUP = "(SELECT * FROM routes WHERE route_id <> '' QUALIFY row_no = max(row_no) OVER (PARTITION BY route_id))"
STOP_LOOKUP = "(SELECT * FROM stops WHERE stop_id <> '' QUALIFY row_no = max(row_no) OVER (PARTITION BY stop_id))"

TRIP_UPDATES = """(
    SELECT entity_no, source, feed_day, feed_ts, id AS entity_id, trip_update.trip.trip_id AS trip_id,
           trip_update.trip.route_id AS feed_route_id, trip_update.trip.start_date AS start_date,
           trip_update.trip.schedule_relationship AS schedule_relationship, trip_update.vehicle.id AS vehicle_id,
           nullif(trip_update.timestamp, 0) AS update_ts,
           to_timestamp(floor((update_ts + 1800) / 3600) * 3600) AS nearest_hour,
           trip_update.stop_time_update AS stop_list
    FROM feed_entities WHERE trip_update IS NOT NULL)"""

STOP_UPDATES = f"""(
    SELECT * EXCLUDE (stop), stop.stop_sequence AS stop_sequence, stop.stop_id AS stop_id,
           stop.arrival.delay AS arrival_delay, stop.arrival.time AS arrival_time,
           stop.arrival.uncertainty AS arrival_uncertainty, stop.departure.delay AS departure_delay,
           stop.departure.time AS departure_time, stop.departure.uncertainty AS departure_uncertainty
    FROM (SELECT * EXCLUDE (stop_list), unnest(stop_list) AS stop, generate_subscripts(stop_list, 1)::INT AS stop_pos
          FROM {TRIP_UPDATES}))"""

# Follows feed rows named `u`, and brings their trip as `t` and its route as `r`.
TRIP_AND_ROUTE = f"""
    LEFT JOIN {TRIP_LOOKUP} t ON t.trip_id = u.trip_id LEFT JOIN {ROUTE_LOOKUP} r ON r.route_id = t.route_id"""
TRIP_DIRECTION = "CASE t.direction_id WHEN '0' THEN 0 WHEN '1' THEN 1 END"

OBSERVED_WEATHER = """(
    SELECT * FROM weather_hours WHERE kind = 'archive'
    QUALIFY weather_id = max(weather_id) OVER (PARTITION BY timestamp_rounded))"""
OBSERVATIONS_WITH_WEATHER = f"(SELECT * FROM stop_delays LEFT JOIN {OBSERVED_WEATHER} USING (timestamp_rounded))"
DEPARTURES = "(SELECT * FROM stop_delays WHERE departure_delay IS NOT NULL)"
DEPARTURES_WITH_WEATHER = (
    f"(SELECT * FROM {OBSERVATIONS_WITH_WEATHER} WHERE departure_delay IS NOT NULL)"
)

DEPARTURES_IN_TIME_ORDER = f"""(
    SELECT *, row_number() OVER (ORDER BY timestamp_rounded NULLS FIRST, id) AS row_pos,
           CASE WHEN row_pos > count(*) OVER () - ceil(count(*) OVER () / 5) THEN 'test' ELSE 'train' END AS split
    FROM {DEPARTURES_WITH_WEATHER})"""

DELAY_AGGREGATES = "count(*) AS n, avg((departure_delay > 0)::INT) AS late_share, avg(departure_delay) AS mean_delay"

WEATHER_CLASS = """
    CASE WHEN weather_code = 0 THEN 'clear' WHEN weather_code IN (1, 2, 3) THEN 'cloudy'
         WHEN weather_code IN (51, 53, 55) THEN 'drizzle' WHEN weather_code IN (61, 63, 65) THEN 'rain'
         WHEN weather_code IN (71, 73, 75) THEN 'snow' ELSE weather_code::TEXT END"""

WEATHER_FLAGS_BY_CODE = """
    coalesce(timestamp_rounded BETWEEN sunrise AND sunset, false)::INT AS soleil_leve,
    coalesce(temperature_2m <= 0 AND weather_code IN (61, 63, 65), false)::INT AS risque_gel_pluie,
    coalesce(temperature_2m <= 0 AND weather_code IN (71, 73, 75), false)::INT AS risque_gel_neige,
    coalesce(temperature_2m > 0 AND weather_code IN (71, 73, 75), false)::INT AS neige_fondue"""

# Easter by the anonymous Gregorian algorithm, with its customary letters.
_EASTER = """(
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
           (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
           (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
           make_date(y, 3, 22) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS easter
    FROM range(1970, 2101) years(y))"""

CALENDAR = f"""(
    SELECT d AS calendar_date, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
           (isodow(d) - 1)::INT AS day_of_week, week(d)::INT AS iso_week, (isodow(d) >= 6)::INT AS est_weekend,
           (isodow(d) = 7 OR d - easter IN (-2, 1, 39)
            OR md IN ('01-01', '01-06', '05-01', '06-06', '12-24', '12-25', '12-26', '12-31')
            OR isodow(d) = 5 AND md BETWEEN '06-19' AND '06-25'
            OR isodow(d) = 6 AND (md BETWEEN '06-20' AND '06-26' OR md BETWEEN '10-31' AND '11-06')
           )::INT AS est_jour_ferie,
           (week(d) IN (9, 15, 44) OR week(d) BETWEEN 24 AND 33 OR md >= '12-21' OR md <= '01-08'
           )::INT AS vacances_scolaires
    FROM (SELECT range::DATE AS d, strftime(range, '%m-%d') AS md
          FROM range(DATE '1970-01-01', DATE '2101-01-01', INTERVAL 1 DAY))
    JOIN {_EASTER} ON y = year(d))"""


def unpivot_columns_sql(
    columns: str, name: str = "column_name", value: str = "value"
) -> str:
    """Select-list items that unpivot the numeric `columns`, given with white space between them."""
    names = columns.split()
    return (
        f"unnest({names}) AS {name}, unnest([{', '.join(names)}]::DOUBLE[]) AS {value}"
    )
