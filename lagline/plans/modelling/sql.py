"""DuckDB reference queries for the feature jobs."""

from lagline.plans.analysis.sql import DELAYS_WITH_WEATHER
from lagline.plans.sql import (
    CALENDAR,
    DEPARTURES_IN_TIME_ORDER,
    DEPARTURES_WITH_WEATHER,
)

_CATEGORICAL_COLUMNS = ["bus_nbr", "direction_id", "weather_code"]
_MEASURES = """
    temperature_2m precipitation rain snowfall wind_speed_10m wind_gusts_10m cloud_cover dew_point_2m
    wind_direction_10m""".split()
_INTEGER_COLUMNS = """
    stop_sequence hour month day_of_week soleil_leve risque_gel_pluie risque_gel_neige neige_fondue
    est_weekend est_jour_ferie vacances_scolaires""".split()

_CYCLICAL_FEATURES = ", ".join(
    f"coalesce(round({trig_func}(2 * pi() * r.{name} / {period}), 9), 0) AS {prefix}_{trig_func}"
    for prefix, name, period in (
        ("hour", "hour", 24),
        ("day", "day_of_week", 7),
        ("month", "month", 12),
    )
    for trig_func in ("sin", "cos")
)

CATEGORY_VOCABULARY = f"""
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS category_no,
       CASE WHEN category_no > 0 THEN column_name || '_' || category END AS feature_name
FROM (SELECT column_name, coalesce(text, 'missing') AS category, count(*) AS n
      FROM (SELECT unnest({_CATEGORICAL_COLUMNS}) AS column_name,
                   unnest([bus_nbr, direction_id::TEXT, weather_code::TEXT]) AS text
            FROM {DEPARTURES_WITH_WEATHER})
      GROUP BY ALL)
"""

_ONE_HOT_COLUMNS = ", ".join(
    f"known_{name}.feature_name AS {name}_hot" for name in _CATEGORICAL_COLUMNS
)
_VOCABULARY_JOINS = " ".join(
    f"""LEFT JOIN vocabulary known_{name}
        ON known_{name}.column_name = '{name}' AND known_{name}.category = coalesce(r.{name}::TEXT, 'missing')"""
    for name in _CATEGORICAL_COLUMNS
)

FEATURE_MATRIX = f"""
WITH vocabulary AS ({CATEGORY_VOCABULARY})
SELECT id, greatest(departure_delay, 0) AS target,
       {", ".join(f"coalesce(r.{name}, 0) AS {name}" for name in _INTEGER_COLUMNS)},
       {", ".join(f"coalesce(r.{name}, 0)::DOUBLE AS {name}" for name in _MEASURES)}, {_CYCLICAL_FEATURES}, {_ONE_HOT_COLUMNS}
FROM (SELECT * FROM ({DELAYS_WITH_WEATHER}) LEFT JOIN {CALENDAR} ON calendar_date = timestamp_rounded::DATE
      WHERE departure_delay IS NOT NULL) r
{_VOCABULARY_JOINS}
"""

SERVING_FEATURES = f"""
WITH vocabulary AS ({CATEGORY_VOCABULARY})
SELECT id, {_ONE_HOT_COLUMNS}, {" + ".join(f"(known_{name}.n IS NULL)::INT" for name in _CATEGORICAL_COLUMNS)} AS n_unknown,
       {_CYCLICAL_FEATURES}
FROM prediction_logs r {_VOCABULARY_JOINS}
"""


def _standard_scale_sql(name: str) -> str:
    value = f"coalesce({name}, 0)"
    mean, stddev, min_value, max_value = (
        f"{agg_func}({value}) FILTER (split = 'train') OVER ()"
        for agg_func in ("avg", "stddev_pop", "min", "max")
    )
    return f"({value} - {mean}) / CASE WHEN {min_value} = {max_value} THEN 1 ELSE {stddev} END AS {name}"


SCALED_FEATURES = f"""
SELECT id, split, {", ".join(map(_standard_scale_sql, ["stop_sequence", "hour", *_MEASURES]))} FROM {DEPARTURES_IN_TIME_ORDER}
"""
