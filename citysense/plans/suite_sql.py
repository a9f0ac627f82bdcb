"""DuckDB SQL for the report suite: the eleven live reports' rows, tagged and stacked."""

from __future__ import annotations

from citysense.plans import reports_sql
from citysense.plans.ingest_sql import PARSED_LINES_CTE

_LIVE = [
    ("temperature_mean_overall", reports_sql.TEMPERATURE_MEAN_OVERALL_SQL),
    ("concentration_mean_overall", reports_sql.CONCENTRATION_MEAN_OVERALL_SQL),
    ("temperature_mean_hourly", reports_sql.TEMPERATURE_MEAN_HOURLY_SQL),
    ("concentration_mean_hourly", reports_sql.CONCENTRATION_MEAN_HOURLY_SQL),
    ("particulate_mean_hourly", reports_sql.PARTICULATE_MEAN_HOURLY_SQL),
    ("temperature_extremes_daily", reports_sql.TEMPERATURE_EXTREMES_DAILY_SQL),
    ("concentration_extremes_daily", reports_sql.CONCENTRATION_EXTREMES_DAILY_SQL),
    ("particulate_extremes_daily", reports_sql.PARTICULATE_EXTREMES_DAILY_SQL),
    ("temperature_extremes_hourly", reports_sql.TEMPERATURE_EXTREMES_HOURLY_SQL),
    ("concentration_extremes_hourly", reports_sql.CONCENTRATION_EXTREMES_HOURLY_SQL),
    ("particulate_extremes_hourly", reports_sql.PARTICULATE_EXTREMES_HOURLY_SQL),
]

BATCH_REPORT_SUITE_SQL = """SELECT report, CAST(hour_of_day AS INTEGER) AS hour_of_day,
       CAST(day_of_month AS INTEGER) AS day_of_month, CAST(first_timestamp AS TIMESTAMP) AS first_timestamp,
       node_id, parameter, measurement_count, sensor, unit, address, latitude, longitude,
       CAST(mean_value AS DOUBLE) AS mean_value, CAST(max_value AS DOUBLE) AS max_value,
       CAST(min_value AS DOUBLE) AS min_value
FROM (
""" + "\nUNION ALL BY NAME\n".join(f"SELECT '{name}' AS report, * FROM ({sql})" for name, sql in _LIVE) + "\n)"

# The same reports over the readings that the export files' lines hold, as text, in place of the readings table.
REPORTS_FROM_EXPORT_FILES_SQL = f"""WITH {PARSED_LINES_CTE},
sensor_readings AS (
  SELECT v[1] AS timestamp, v[2] AS node_id, v[3] AS subsystem, v[4] AS sensor, v[5] AS parameter,
         v[6] AS value_raw, v[7] AS value_hrf
  FROM valued
)
{BATCH_REPORT_SUITE_SQL}"""
