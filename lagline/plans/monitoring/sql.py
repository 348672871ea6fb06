"""DuckDB reference queries for the monitoring jobs."""

from lagline.plans.sql import unpivot_columns_sql

_NUMERIC_COLUMNS = (
    "stop_sequence hour temperature rain_mm wind_kmh prediction late_probability target"
)
_CATEGORICAL_COLUMNS = "direction_id weather_code is_holiday"
_UNPIVOTED_VALUES = f"(SELECT dataset, batch_id, {unpivot_columns_sql(f'{_NUMERIC_COLUMNS} {_CATEGORICAL_COLUMNS}')} FROM monitor_rows)"

BASELINE_STATUS = """
SELECT column_name, CASE WHEN n_rows > 0 THEN 'set' ELSE 'not_set' END AS status, n_rows, n_batches, n_filled
FROM (SELECT count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
             count(COLUMNS(* EXCLUDE (batch_id, dataset, sent_at)))
      FROM monitor_rows WHERE dataset = 'reference')
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows, n_batches))))
"""


def _drift_scores_sql(group_key: str) -> str:
    """Build a subquery for the normalised Wasserstein and Jensen-Shannon distances per `group_key` and column.

    Expects a `compared` table that contains a copy of the baseline for each group.
    """
    return f"""(
    WITH shares AS (
        SELECT {group_key}, column_name, value,
               count_if(is_baseline) / nullif(sum(count_if(is_baseline)) OVER whole, 0) AS p,
               count_if(NOT is_baseline) / nullif(sum(count_if(NOT is_baseline)) OVER whole, 0) AS q
        FROM compared WHERE value IS NOT NULL GROUP BY {group_key}, column_name, value
        WINDOW whole AS (PARTITION BY {group_key}, column_name)),
    steps AS (
        SELECT *, abs(sum(p - q) OVER ordered) * (lead(value) OVER ordered - value) AS area,
               value - sum(p * value) OVER (PARTITION BY {group_key}, column_name) AS deviation
        FROM shares WHERE p + q IS NOT NULL WINDOW ordered AS (PARTITION BY {group_key}, column_name ORDER BY value))
    SELECT {group_key}, column_name, coalesce(sum(area), 0) / greatest(sqrt(sum(p * deviation ^ 2)), 0.001) AS wasserstein,
           sqrt(greatest(sum(CASE WHEN p > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END
                           + CASE WHEN q > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END) / 2, 0)) AS jensen_shannon
    FROM steps GROUP BY ALL)"""


COLUMN_DRIFT = f"""
WITH compared AS (
    SELECT batch_id, column_name, value, false AS is_baseline FROM {_UNPIVOTED_VALUES} WHERE dataset = 'current'
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT batch_id) FROM monitor_rows WHERE dataset = 'current')),
           column_name, value, true
    FROM {_UNPIVOTED_VALUES} WHERE dataset = 'reference'),
scored AS (
    SELECT batch_id, column_name,
           CASE WHEN column_name IN {_CATEGORICAL_COLUMNS.split()} THEN 'jensen_shannon' ELSE 'wasserstein' END AS method,
           CASE method WHEN 'wasserstein' THEN wasserstein ELSE jensen_shannon END AS distance
    FROM (SELECT DISTINCT batch_id, column_name FROM compared WHERE is_baseline)
    LEFT JOIN {_drift_scores_sql("batch_id")} USING (batch_id, column_name))
SELECT batch_id, column_name, method, CASE WHEN distance < 0.000001 THEN 0 ELSE distance END AS score,
       coalesce(distance > 0.1, false) AS drifted, sum(drifted::INT) OVER (PARTITION BY batch_id) / 11 AS drift_share,
       drift_share >= 0.5 AS drift_detected
FROM scored
"""

DRIFT_TESTS = f"""
SELECT batch_id, n_drifted, n_drifted / 11 AS drift_share, n_drifted < 3 AS count_passed,
       n_drifted / 11 < 0.1 AS share_passed,
       CASE WHEN n_drifted IS NULL THEN 'error' WHEN count_passed AND share_passed THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT DISTINCT batch_id FROM monitor_rows WHERE dataset = 'current')
LEFT JOIN (SELECT batch_id, sum(drifted::INT)::INT AS n_drifted FROM ({COLUMN_DRIFT}) GROUP BY ALL) USING (batch_id)
"""

_LOG_COLUMNS = "temperature_2m precipitation wind_speed_10m stop_sequence prediction_p50 prediction_p90"

DRIFT_HISTOGRAMS = f"""
WITH ranges AS (
    SELECT column_name, min(value) AS low, max(value) AS high FROM {_UNPIVOTED_VALUES}
    WHERE dataset = 'reference' AND value IS NOT NULL AND column_name IN {_NUMERIC_COLUMNS.split()} GROUP BY ALL),
placed AS (
    SELECT *, CASE WHEN value < low THEN 0 WHEN value > high THEN 11 WHEN value = high THEN 10
                   ELSE floor((value - low) * 10 / (high - low))::INT + 1 END AS bin_no
    FROM {_UNPIVOTED_VALUES} JOIN ranges USING (column_name) WHERE value IS NOT NULL),
usual AS (
    SELECT column_name, bin_no, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS usual_share
    FROM placed WHERE dataset = 'reference' GROUP BY column_name, bin_no),
counts AS (
    SELECT batch_id, column_name, listed::INT AS bin_no, low, high, count(*) FILTER (listed = own) AS n
    FROM (SELECT * EXCLUDE (bin_no), bin_no AS own, unnest(range(12)) AS listed FROM placed WHERE dataset = 'current')
    GROUP BY ALL)
SELECT batch_id, column_name, bin_no, CASE WHEN bin_no > 0 THEN low + (bin_no - 1) * (high - low) / 10 END AS lower,
       CASE WHEN bin_no < 11 THEN low + bin_no * (high - low) / 10 END AS upper,
       n, n / sum(n) OVER (PARTITION BY batch_id, column_name) AS share, coalesce(usual_share, 0) AS baseline_share
FROM counts LEFT JOIN usual USING (column_name, bin_no)
"""

WINDOW_DRIFT = f"""
WITH windowed AS (
    SELECT id, window_no, {unpivot_columns_sql(_LOG_COLUMNS)}
    FROM (SELECT *, (row_number() OVER (ORDER BY id) + 999) // 1000 AS window_no FROM prediction_logs)),
compared AS (
    SELECT window_no, column_name, value, false AS is_baseline FROM windowed
    UNION ALL SELECT window_no + 1, column_name, value, true FROM windowed)
SELECT window_no, column_name, first_id, last_id, n,
       CASE WHEN wasserstein < 0.000001 THEN 0 ELSE wasserstein END AS score,
       coalesce(wasserstein > 0.1, false) AS drifted
FROM (SELECT window_no, column_name, min(id) AS first_id, max(id) AS last_id, count(value) AS n
      FROM windowed GROUP BY ALL)
LEFT JOIN {_drift_scores_sql("window_no")} USING (window_no, column_name)
"""

DATA_QUALITY = f"""
WITH quartiles AS (
    SELECT dataset, batch_id, column_name, quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM {_UNPIVOTED_VALUES} GROUP BY ALL),
batches AS (SELECT dataset, batch_id, count(*) AS n_different FROM (SELECT DISTINCT * FROM monitor_rows) GROUP BY ALL)
SELECT dataset, batch_id, column_name, count(*) AS n_rows, count(*) - max(n_different) AS n_duplicate_rows,
       count(*) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min_value, q1, median, q3, max(value) AS max_value,
       count(*) FILTER (value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9) AS n_outliers
FROM {_UNPIVOTED_VALUES} JOIN quartiles USING (dataset, batch_id, column_name) JOIN batches USING (dataset, batch_id)
GROUP BY ALL
"""

_ERRORS = "(SELECT *, prediction - target AS error FROM monitor_rows WHERE prediction - target IS NOT NULL)"

MODEL_PERFORMANCE = f"""
SELECT dataset, batch_id, count(*) AS n, avg(error) AS mean_error, stddev_samp(error) AS error_std,
       avg(abs(error)) AS mae, avg(abs(error)) / 60 AS mae_minutes, max(abs(error)) AS max_abs_error,
       sqrt(avg(error ^ 2)) AS rmse, 100 * avg(abs(error / nullif(target, 0))) AS mape,
       CASE WHEN min(target) < max(target) THEN 1 - avg(error ^ 2) / var_pop(target) END AS r2,
       avg((target <= prediction)::INT) AS reliability, avg(prediction) AS mean_prediction, avg(target) AS mean_target
FROM {_ERRORS} GROUP BY ALL
"""

ERROR_PERCENTILES = f"""
SELECT dataset, batch_id, count(*) AS n,
       {", ".join(f"quantile_cont(error, {p / 100}) AS error_p{p}" for p in (1, 5, 25, 50, 75, 95, 99))}
FROM {_ERRORS} GROUP BY ALL
"""

ERROR_GROUPS = f"""
SELECT dataset, batch_id,
       CASE WHEN error <= low THEN 'under' WHEN error >= high THEN 'over' ELSE 'majority' END AS error_group,
       count(*) AS n, min(error) AS min_error, max(error) AS max_error, avg(abs(error)) AS mae,
       avg(temperature) AS mean_temperature, avg(rain_mm) AS mean_rain_mm, avg(wind_kmh) AS mean_wind_kmh,
       avg(stop_sequence) AS mean_stop_sequence
FROM {_ERRORS} JOIN (
    SELECT dataset, batch_id, list(error ORDER BY error)[(count(*) + 19) // 20] AS low,
           list(error ORDER BY error DESC)[(count(*) + 19) // 20] AS high
    FROM {_ERRORS} GROUP BY ALL) USING (dataset, batch_id)
GROUP BY ALL
"""


def _threshold_sweep_sql(group_expr: str) -> str:
    return f"""(
    WITH matrices AS (
        SELECT {group_expr} AS bus_nbr, threshold_percent, count(*) FILTER (predicted AND actual) AS tp,
               count(*) FILTER (predicted AND NOT actual) AS fp, count(*) FILTER (NOT predicted AND actual) AS fn,
               count(*) FILTER (NOT predicted AND NOT actual) AS tn
        FROM (SELECT *, target > 0.1 AS actual, late_probability >= threshold_percent / 100 AS predicted
              FROM (SELECT *, unnest(range(10, 90))::INT AS threshold_percent FROM monitor_rows))
        WHERE target IS NOT NULL AND late_probability IS NOT NULL GROUP BY ALL),
    scored AS (
        SELECT *, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
               2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
        FROM matrices)
    SELECT *, threshold_percent = first(CASE WHEN f1 > 0 THEN threshold_percent ELSE 50 END)
                                  OVER (PARTITION BY bus_nbr ORDER BY f1 DESC, threshold_percent) AS is_best
    FROM scored)"""


THRESHOLD_SWEEP = f"SELECT * EXCLUDE (bus_nbr) FROM {_threshold_sweep_sql('NULL')}"
LINE_CONFUSION_MATRICES = (
    f"SELECT * EXCLUDE (is_best) FROM {_threshold_sweep_sql('bus_nbr')} WHERE is_best"
)

QUANTILE_CALIBRATION = """
WITH asked AS (
    SELECT bus_nbr, direction_id, stop_sequence, unnest([50, 80, 90]) AS quantile_percent,
           unnest([prediction_p50, prediction_p80, prediction_p90]) AS prediction,
           CASE WHEN hour BETWEEN 0 AND 23
                THEN try(make_timestamp(year(logged_at), month, day, hour, 0, 0))::TIMESTAMPTZ END AS timestamp_rounded
    FROM prediction_logs),
pairs AS (
    SELECT *, greatest(departure_delay, 0) AS actual, actual - prediction AS e, quantile_percent / 100 AS q
    FROM asked JOIN stop_delays USING (bus_nbr, direction_id, stop_sequence, timestamp_rounded)
    WHERE prediction IS NOT NULL AND departure_delay IS NOT NULL)
SELECT bus_nbr, quantile_percent, count(*) AS n, avg((actual <= prediction)::INT) AS reliability, avg(abs(e)) AS mae,
       sqrt(avg(e * e)) AS rmse, avg(greatest(q * e, (q - 1) * e)) AS pinball_loss, avg(prediction) AS mean_prediction,
       avg(actual) AS mean_actual
FROM pairs GROUP BY ALL
"""

REPORT_CATALOG = """
SELECT batch_id, report_type, report_type || strftime(created_at, '_%Y%m%d_%H%M%S') AS report_name, created_at, n_rows,
       row_number() OVER (ORDER BY created_at DESC, batch_id DESC, report_type) AS list_no,
       list_no <= 10 AS on_dashboard
FROM (SELECT *, unnest(['data_drift', 'data_quality', 'drift_tests']) AS report_type
      FROM (SELECT batch_id, max(sent_at) AS created_at, count(*) AS n_rows
            FROM monitor_rows WHERE dataset = 'current' GROUP BY ALL))
"""
