"""DuckDB SQL for the exact data-quality jobs."""

from __future__ import annotations

from citysense.plans.typed_sql import TYPED_CATALOG_CTE, TYPED_READINGS_CTE, number_sql, timestamp_sql

READING_QUALITY_PROFILE_SQL = f"""WITH distinct_rows AS (
  SELECT timestamp, node_id, subsystem, sensor, parameter, value_raw, value_hrf, count(*) AS copies
  FROM sensor_readings GROUP BY ALL
)
SELECT node_id, sensor, parameter,
       CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(CASE WHEN {number_sql('value_hrf')} IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_values,
       CAST(sum(CASE WHEN {timestamp_sql('timestamp')} IS NULL THEN copies ELSE 0 END) AS BIGINT) AS bad_timestamps,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       EXISTS (SELECT 1 FROM sensor_catalog c WHERE c.sensor = d.sensor) AS in_catalog
FROM distinct_rows d
GROUP BY node_id, sensor, parameter"""

TEMPERATURE_DAILY_BY_DATE_SQL = f"""WITH {TYPED_READINGS_CTE}
SELECT node_id, CAST(timestamp AS DATE) AS reading_date, count(*) AS reading_count,
       count(value_hrf) AS value_count,
       CASE WHEN count(value_hrf) > 0 THEN
         CAST(sum(CAST(round(value_hrf * 1000000) AS HUGEINT)) AS DOUBLE) / (CAST(count(value_hrf) AS DOUBLE) * 1e6)
       END AS mean_value,
       min(value_hrf) AS min_value, max(value_hrf) AS max_value
FROM typed_readings
WHERE parameter = 'temperature' AND sensor = 'pr103j2' AND timestamp IS NOT NULL
GROUP BY 1, 2"""

NODE_DAILY_COVERAGE_SQL = f"""WITH {TYPED_READINGS_CTE}
SELECT node_id, CAST(timestamp AS DATE) AS reading_date, count(*) AS reading_count,
       count(value_hrf) AS usable_count,
       CAST(count(DISTINCT CASE WHEN value_hrf IS NOT NULL THEN hour(timestamp) END) AS INTEGER) AS hours_reporting,
       count(DISTINCT CASE WHEN value_hrf IS NOT NULL THEN (sensor, parameter) END) AS channels_reporting
FROM typed_readings
WHERE timestamp IS NOT NULL
GROUP BY 1, 2"""

# Each channel's widest catalog range; bounds inclusive.
RANGE_VIOLATIONS_BY_CHANNEL_SQL = f"""WITH {TYPED_READINGS_CTE},{TYPED_CATALOG_CTE},
ranges AS (
  SELECT subsystem, sensor, parameter, min(hrf_minval) AS min_allowed, max(hrf_maxval) AS max_allowed
  FROM typed_catalog GROUP BY 1, 2, 3
)
SELECT r.node_id, r.subsystem, r.sensor, r.parameter, count(*) AS readings, count(r.value_hrf) AS "values",
       count(*) FILTER (WHERE r.value_hrf < g.min_allowed) AS below_min,
       count(*) FILTER (WHERE r.value_hrf > g.max_allowed) AS above_max,
       count(*) FILTER (WHERE r.value_hrf IS NOT NULL AND g.sensor IS NULL) AS unchecked,
       max(g.min_allowed) AS min_allowed, max(g.max_allowed) AS max_allowed
FROM typed_readings r
LEFT JOIN ranges g ON r.subsystem = g.subsystem AND r.sensor = g.sensor AND r.parameter = g.parameter
GROUP BY 1, 2, 3, 4"""
