"""DuckDB SQL for the clean readings and the gas analyses over them."""

from __future__ import annotations

from citysense.plans.feeds_sql import GAS_THRESHOLDS_CTE
from citysense.plans.typed_sql import TYPED_CATALOG_CTE, TYPED_LOCATIONS_CTE, TYPED_READINGS_CTE

# Every match of a reading is ranked, and the first one kept.
_CLEAN_CTE = f"""{TYPED_READINGS_CTE},{TYPED_CATALOG_CTE},{TYPED_LOCATIONS_CTE},
usable AS (
  SELECT DISTINCT timestamp, node_id, subsystem, sensor, parameter, value_raw, value_hrf
  FROM typed_readings WHERE timestamp IS NOT NULL AND value_hrf IS NOT NULL
),
channels AS (
  SELECT subsystem, sensor, parameter, hrf_unit AS unit, hrf_minval, hrf_maxval FROM typed_catalog
  QUALIFY row_number() OVER (PARTITION BY subsystem, sensor, parameter
    ORDER BY hrf_unit NULLS FIRST, hrf_minval NULLS FIRST, hrf_maxval NULLS FIRST) = 1
),
clean AS (
  SELECT u.*, c.unit, c.hrf_minval, c.hrf_maxval,
         u.value_hrf < c.hrf_minval OR u.value_hrf > c.hrf_maxval AS out_of_range,
         l.address, l.lat AS latitude, l.lon AS longitude
  FROM usable u
  LEFT JOIN channels c ON u.subsystem = c.subsystem AND u.sensor = c.sensor AND u.parameter = c.parameter
  LEFT JOIN typed_locations l ON u.node_id = l.node_id
    AND (l.start_timestamp IS NULL OR l.start_timestamp <= u.timestamp)
    AND (l.end_timestamp IS NULL OR u.timestamp < l.end_timestamp)
  QUALIFY row_number() OVER (
    PARTITION BY u.timestamp, u.node_id, u.subsystem, u.sensor, u.parameter, u.value_raw, u.value_hrf
    ORDER BY l.start_timestamp DESC NULLS LAST, l.address NULLS FIRST, l.lat NULLS FIRST, l.lon NULLS FIRST) = 1
)"""

_FAULT = "(value_hrf < hrf_minval - 1.0 OR value_hrf > hrf_maxval)"

BUILD_CLEAN_READINGS_SQL = f"WITH {_CLEAN_CTE}\nSELECT * FROM clean"

# An episode is named by the last quiet time before it.
GAS_ALERT_EPISODES_SQL = f"""WITH {_CLEAN_CTE},{GAS_THRESHOLDS_CTE},
gas AS (
  SELECT c.*, {_FAULT} AS sensor_fault, value_hrf > threshold AS high_concentration
  FROM clean c LEFT JOIN gas_thresholds t ON c.sensor = t.sensor WHERE parameter = 'concentration'
),
flagged AS (
  SELECT 'sensor_fault' AS alert, sensor_fault AS flag, * FROM gas
  UNION ALL SELECT 'high_concentration', high_concentration, * FROM gas
),
times AS (
  SELECT alert, node_id, sensor, timestamp, bool_or(flag) AS alerting,
         min(value_hrf) FILTER (WHERE flag) AS low, max(value_hrf) FILTER (WHERE flag) AS high,
         any_value(address) AS address, any_value(latitude) AS latitude, any_value(longitude) AS longitude
  FROM flagged WHERE flag IS NOT NULL GROUP BY ALL
),
placed AS (
  SELECT *, max(timestamp) FILTER (WHERE NOT alerting) OVER before AS quiet_before,
         min(timestamp) FILTER (WHERE NOT alerting) OVER after AS quiet_after
  FROM times
  WINDOW before AS (PARTITION BY alert, node_id, sensor ORDER BY timestamp),
         after AS (PARTITION BY alert, node_id, sensor ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT alert, node_id, sensor, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       min(quiet_after) AS cleared_at, count(*) AS alerting_times, min(low) AS min_value, max(high) AS max_value,
       arg_min_null(address, timestamp) AS address, arg_min_null(latitude, timestamp) AS latitude,
       arg_min_null(longitude, timestamp) AS longitude
FROM placed WHERE alerting GROUP BY alert, node_id, sensor, quiet_before"""

# Every hour from the first to seven past the last hourly mean is the end of one 8-hour mean.
GAS_DAILY_MAX_8H_MEAN_SQL = f"""WITH {_CLEAN_CTE},
hourly AS (
  SELECT node_id, sensor, date_trunc('hour', timestamp) AS hour, avg(value_hrf) AS mean
  FROM clean WHERE parameter = 'concentration' AND {_FAULT} IS NOT TRUE GROUP BY ALL
),
ends AS (
  SELECT DISTINCT node_id, sensor, hour + to_hours(CAST(later AS INTEGER)) AS last_hour FROM hourly, range(8) AS r(later)
),
means AS (
  SELECT e.node_id, e.sensor, e.last_hour, CASE WHEN count(*) >= 6 THEN avg(h.mean) END AS mean_8h
  FROM ends e JOIN hourly h ON e.node_id = h.node_id AND e.sensor = h.sensor
    AND h.hour BETWEEN e.last_hour - INTERVAL 7 HOUR AND e.last_hour
  GROUP BY ALL
),
days AS (SELECT node_id, sensor, CAST(hour AS DATE) AS reading_date, count(*) AS hours_with_readings FROM hourly GROUP BY ALL)
SELECT d.node_id, d.sensor, d.reading_date, d.hours_with_readings, max(m.mean_8h) AS max_8h_mean
FROM days d JOIN means m ON d.node_id = m.node_id AND d.sensor = m.sensor AND CAST(m.last_hour AS DATE) = d.reading_date
GROUP BY ALL"""


_KNOWN_PLACE = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)"


def _km(a: str, b: str) -> str:
    """Great-circle distance of the places of two relations, by the haversine formula."""
    return (f"2 * 6371 * asin(least(1, sqrt(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + cos(radians({a}.latitude))"
            f" * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))")


# Every two sites are compared in every hour.
TEMPERATURE_AGAINST_NEIGHBOURS_SQL = f"""WITH {_CLEAN_CTE},
hourly AS (
  SELECT node_id, latitude, longitude, date_trunc('hour', timestamp) AS hour, avg(value_hrf) AS mean
  FROM clean WHERE parameter = 'temperature' AND sensor = 'pr103j2' AND out_of_range IS NOT TRUE AND {_KNOWN_PLACE}
  GROUP BY ALL
),
differences AS (
  SELECT a.node_id, a.hour, a.mean - median(b.mean) AS difference
  FROM hourly a JOIN hourly b ON a.hour = b.hour AND a.node_id <> b.node_id AND {_km("a", "b")} <= 5
  GROUP BY a.node_id, a.latitude, a.longitude, a.hour, a.mean
)
SELECT node_id, CAST(hour AS DATE) AS reading_date, count(*) AS hours_compared, avg(difference) AS mean_difference
FROM differences GROUP BY ALL"""

# Every site is tried with every cell in a square around it that is wide enough up to 80 degrees of latitude.
PARTICULATE_MAP_DAILY_SQL = f"""WITH {_CLEAN_CTE},
daily AS (
  SELECT parameter, CAST(timestamp AS DATE) AS reading_date, node_id, latitude, longitude, avg(value_hrf) AS mean
  FROM clean WHERE unit = 'μg/m^3' AND out_of_range IS NOT TRUE AND {_KNOWN_PLACE} GROUP BY ALL
),
sites AS (SELECT DISTINCT node_id, latitude, longitude FROM daily),
cells AS (
  SELECT s.*, CAST(floor(s.latitude * 100) + i AS INTEGER) AS lat_cell, CAST(floor(s.longitude * 100) + j AS INTEGER) AS lon_cell
  FROM sites s, range(-6, 7) AS a(i), range(-30, 31) AS b(j)
),
centres AS (SELECT node_id, lat_cell, lon_cell, (lat_cell + 0.5) / 100 AS latitude, (lon_cell + 0.5) / 100 AS longitude,
                   latitude AS site_latitude, longitude AS site_longitude FROM cells),
near AS (
  SELECT c.*, {_km("c", "s")} AS km FROM centres c
  JOIN sites s ON c.node_id = s.node_id AND c.site_latitude = s.latitude AND c.site_longitude = s.longitude
)
SELECT d.parameter, d.reading_date, n.lat_cell, n.lon_cell, n.latitude, n.longitude, count(*) AS site_count,
       sum(d.mean / pow(greatest(km, 0.1), 2)) / sum(1 / pow(greatest(km, 0.1), 2)) AS mean_value
FROM daily d JOIN near n ON d.node_id = n.node_id AND d.latitude = n.site_latitude AND d.longitude = n.site_longitude
WHERE km <= 5 GROUP BY ALL"""

# Each reading looks up the node's latest weather by an as-of join; the fit is solved by its normal equations.
CORRECT_GAS_FOR_WEATHER_SQL = f"""WITH {_CLEAN_CTE},
gas AS (SELECT * FROM clean WHERE parameter = 'concentration' AND {_FAULT} IS NOT TRUE),
temperatures AS (SELECT node_id, timestamp, avg(value_hrf) AS value FROM clean
  WHERE parameter = 'temperature' AND sensor = 'pr103j2' AND out_of_range IS NOT TRUE GROUP BY ALL),
humidities AS (SELECT node_id, timestamp, avg(value_hrf) AS value FROM clean
  WHERE parameter = 'humidity' AND out_of_range IS NOT TRUE GROUP BY ALL),
paired AS (
  SELECT g.timestamp, g.node_id, g.subsystem, g.sensor, g.value_raw, g.value_hrf, g.unit,
         CASE WHEN g.timestamp - t.timestamp <= INTERVAL 1 HOUR THEN t.value END AS temperature,
         CASE WHEN g.timestamp - h.timestamp <= INTERVAL 1 HOUR THEN h.value END AS humidity
  FROM gas g ASOF LEFT JOIN temperatures t ON g.node_id = t.node_id AND g.timestamp >= t.timestamp
  ASOF LEFT JOIN humidities h ON g.node_id = h.node_id AND g.timestamp >= h.timestamp
),
fits AS (
  SELECT node_id, sensor, count(*) AS n, avg(temperature) AS t, avg(humidity) AS h, var_pop(temperature) AS tt, var_pop(humidity) AS hh,
         covar_pop(temperature, humidity) AS th, covar_pop(temperature, value_hrf) AS ty, covar_pop(humidity, value_hrf) AS hy
  FROM paired WHERE temperature IS NOT NULL AND humidity IS NOT NULL GROUP BY ALL
)
SELECT p.*, value_hrf - (ty * hh - hy * th) / (tt * hh - th * th) * (temperature - t)
                      - (hy * tt - ty * th) / (tt * hh - th * th) * (humidity - h) AS corrected_value
FROM paired p LEFT JOIN fits f ON p.node_id = f.node_id AND p.sensor = f.sensor AND n >= 30 AND tt * hh - th * th > 1e-9 * tt * hh"""

# Every episode reaches all others of its incident, step by step.
GAS_INCIDENTS_SQL = f"""WITH RECURSIVE episodes AS (
  SELECT *, row_number() OVER (ORDER BY sensor, node_id, started_at) AS id FROM ({GAS_ALERT_EPISODES_SQL}) WHERE alert = 'high_concentration'
),
links AS (
  SELECT a.id, b.id AS other FROM episodes a JOIN episodes b ON a.sensor = b.sensor
    AND b.started_at <= a.ended_at + INTERVAL 1 HOUR AND a.started_at <= b.ended_at + INTERVAL 1 HOUR
    AND {_km("a", "b")} <= 3
  WHERE {_KNOWN_PLACE.replace("latitude", "a.latitude").replace("longitude", "a.longitude")}
    AND {_KNOWN_PLACE.replace("latitude", "b.latitude").replace("longitude", "b.longitude")}
),
reached AS (SELECT id, id AS other FROM episodes UNION SELECT r.id, l.other FROM reached r JOIN links l ON r.other = l.id),
incidents AS (SELECT id, min(other) AS incident FROM reached GROUP BY id)
SELECT sensor, min(started_at) AS started_at, arg_min(node_id, (started_at, node_id)) AS first_node, max(ended_at) AS ended_at,
       count(DISTINCT node_id) AS node_count, count(*) AS episode_count, max(max_value) AS max_value
FROM episodes JOIN incidents USING (id) GROUP BY sensor, incident"""
