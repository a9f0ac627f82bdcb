"""DuckDB SQL for decoding feed messages and the alert flags and counts over them."""

from __future__ import annotations

from citysense.plans.feeds_sql import GAS_THRESHOLDS_CTE
from citysense.plans.typed_sql import TYPED_LOCATIONS_CTE, number_sql, timestamp_sql

_FIELDS = ["timestamp", "node_id", "sensor", "parameter", "value_hrf", "hrf_unit",
           "hrf_minval", "hrf_maxval", "address", "latitude", "longitude"]
_NUMERIC = {"value_hrf", "hrf_minval", "hrf_maxval", "latitude", "longitude"}


def _element(i: int) -> str:
    return f"(CASE WHEN decode_ok THEN nullif(json_extract_string(txt, '$[{i}]'), '') END)"


def _typed(i: int, name: str) -> str:
    if name == "timestamp":
        return f"{timestamp_sql(_element(i))} AS {name}"
    if name in _NUMERIC:
        return f"{number_sql(_element(i))} AS {name}"
    return f"{_element(i)} AS {name}"


def decoded_cte(source: str = "feed_messages") -> str:
    """CTEs `raw_messages`, `checked` and `decoded` over a relation with the topic's columns."""
    return f"""
raw_messages AS (
  SELECT "partition", "offset", decode(key) AS event_key, decode(value) AS txt FROM {source}
),
checked AS (
  SELECT *, COALESCE(CASE WHEN json_valid(txt) THEN json_type(txt) = 'ARRAY' AND json_array_length(txt) = 11 END,
                     false) AS decode_ok
  FROM raw_messages
),
decoded AS (
  SELECT "partition", "offset", event_key, decode_ok,
         {', '.join(_typed(i, n) for i, n in enumerate(_FIELDS))}
  FROM checked
)"""


DECODED_CTE = decoded_cte()

DECODE_MESSAGES_SQL = f"WITH {DECODED_CTE}\nSELECT * FROM decoded"

FLAG_OUT_OF_RANGE_SQL = (f"WITH {DECODED_CTE}\nSELECT \"partition\", \"offset\", value_hrf, hrf_minval, hrf_maxval, "
                         "(value_hrf < hrf_minval OR value_hrf > hrf_maxval) AS out_of_range FROM decoded")

FLAG_SENSOR_FAULT_SQL = (f"WITH {DECODED_CTE}\nSELECT \"partition\", \"offset\", value_hrf, hrf_minval, hrf_maxval, "
                         "(value_hrf < hrf_minval - 1.0 OR value_hrf > hrf_maxval) AS sensor_fault FROM decoded")

FLAG_HIGH_CONCENTRATION_SQL = (f"WITH {DECODED_CTE},{GAS_THRESHOLDS_CTE}\n"
                               "SELECT d.\"partition\", d.\"offset\", d.sensor, d.value_hrf, t.threshold, "
                               "(d.value_hrf > t.threshold) AS high_concentration "
                               "FROM decoded d LEFT JOIN gas_thresholds t ON d.sensor = t.sensor")

ALERT_COUNTS_BY_NODE_DATE_SQL = f"""WITH {DECODED_CTE},{GAS_THRESHOLDS_CTE}
SELECT d.node_id, CAST(d.timestamp AS DATE) AS event_date, d.sensor, count(*) AS messages,
       count(*) FILTER (WHERE d.value_hrf < d.hrf_minval OR d.value_hrf > d.hrf_maxval) AS out_of_range_count,
       count(*) FILTER (WHERE d.value_hrf < d.hrf_minval - 1.0 OR d.value_hrf > d.hrf_maxval) AS sensor_fault_count,
       count(*) FILTER (WHERE d.value_hrf > t.threshold) AS high_concentration_count
FROM decoded d LEFT JOIN gas_thresholds t ON d.sensor = t.sensor
WHERE d.decode_ok
GROUP BY 1, 2, 3"""

ADDRESS_LABELS_SQL = f"""WITH {TYPED_LOCATIONS_CTE},
words AS (
  SELECT node_id, address,
         regexp_split_to_array(regexp_replace(address, '^\\s+|\\s+$', '', 'g'), '\\s+') AS w
  FROM typed_locations
)
SELECT node_id, address, w[1] AS label_1, array_to_string(w[1:3], '') AS label_3 FROM words"""

_MONITOR_BASE = f"""WITH {DECODED_CTE}, {GAS_THRESHOLDS_CTE},
raw_value AS (
  SELECT "partition", "offset",
         CASE WHEN decode_ok THEN nullif(json_extract_string(txt, '$[4]'), '') END AS value_text
  FROM checked
),
labelled AS (
  SELECT d.*, v.value_text,
         regexp_split_to_array(regexp_replace(d.address, '^\\s+|\\s+$', '', 'g'), '\\s+') AS w
  FROM decoded d JOIN raw_value v ON d."partition" = v."partition" AND d."offset" = v."offset"
)"""

TEMPERATURE_RANGE_MONITOR_SQL = f"""{_MONITOR_BASE}
SELECT "partition", "offset", event_key, decode_ok, timestamp, node_id, sensor, parameter, value_hrf, hrf_unit,
       hrf_minval, hrf_maxval, address, latitude, longitude, oor AS out_of_range,
       concat_ws(' ', nullif(event_key, ''), nullif(w[1], ''), nullif(parameter, ''),
                 nullif(CASE WHEN oor THEN 'warning' ELSE value_text END, '')) AS line
FROM (SELECT *, (value_hrf < hrf_minval OR value_hrf > hrf_maxval) AS oor FROM labelled)"""

GAS_MONITOR_SQL = f"""{_MONITOR_BASE}
SELECT "partition", "offset", event_key, decode_ok, timestamp, node_id, sensor, parameter, value_hrf, hrf_unit,
       hrf_minval, hrf_maxval, address, latitude, longitude, threshold, fault AS sensor_fault, high AS high_concentration,
       concat_ws(' ', nullif(event_key, ''), nullif(array_to_string(w[1:3], ''), ''), nullif(parameter, ''),
                 CASE WHEN fault THEN 'ERROR - sensor output out of range' END,
                 CASE WHEN high THEN 'Warning - particle concentration is very high:' END,
                 nullif(value_text, ''), 'ppm') AS line
FROM (SELECT l.*, t.threshold,
             (l.value_hrf < l.hrf_minval - 1.0 OR l.value_hrf > l.hrf_maxval) AS fault,
             (l.value_hrf > t.threshold) AS high
      FROM labelled l LEFT JOIN gas_thresholds t ON l.sensor = t.sensor)"""

STREAM_ARCHIVE_FEED_SQL = DECODE_MESSAGES_SQL

# One row per distinct (key, value) message, decoded, without topic positions.
STREAM_FEED_DEDUPLICATED_SQL = (
    f"WITH {decoded_cte('(SELECT DISTINCT key, value, 0 AS "partition", 0 AS "offset" FROM feed_messages)')}\n"
    'SELECT * EXCLUDE ("partition", "offset") FROM decoded'
)

STREAM_CONCENTRATION_EXTREMES_HOURLY_SQL = f"""WITH {DECODED_CTE}
SELECT node_id, sensor, hrf_unit, CAST(hour(timestamp) AS INTEGER) AS hour_of_day, count(*) AS message_count,
       max(value_hrf) AS max_value, min(value_hrf) AS min_value
FROM decoded WHERE decode_ok AND parameter = 'concentration'
GROUP BY 1, 2, 3, 4"""

STREAM_GAS_ALERT_COUNTS_BY_NODE_SQL = f"""WITH {DECODED_CTE},{GAS_THRESHOLDS_CTE}
SELECT d.node_id, count(*) AS messages,
       count(*) FILTER (WHERE d.value_hrf < d.hrf_minval - 1.0 OR d.value_hrf > d.hrf_maxval) AS sensor_faults,
       count(*) FILTER (WHERE d.value_hrf > t.threshold) AS high_concentrations
FROM decoded d LEFT JOIN gas_thresholds t ON d.sensor = t.sensor
WHERE d.decode_ok
GROUP BY 1"""

# Broker and event times in one frame; the first copy of a message is the earliest by broker time.
FEED_DELIVERY_PROFILE_SQL = f"""WITH {DECODED_CTE},
copies AS (
  SELECT m.topic, m."partition", m."offset", m.key, m.value,
         {timestamp_sql("decode(m.key)")} AS event_time,
         epoch_us(m.timestamp) - epoch_us({timestamp_sql("decode(m.key)")}) AS lag_us,
         row_number() OVER (PARTITION BY m.topic, m.key, m.value ORDER BY m.timestamp, m."partition", m."offset") AS copy_no
  FROM feed_messages m
)
SELECT c.topic, c."partition", CAST(c.event_time AS DATE) AS event_date, count(*) AS messages,
       count(*) FILTER (WHERE NOT d.decode_ok) AS undecodable,
       count(*) FILTER (WHERE c.copy_no > 1) AS resent,
       count(*) FILTER (WHERE c.lag_us > 3600000000) AS late,
       CAST(floor(max(c.lag_us) / 1000000) AS BIGINT) AS max_lag_seconds
FROM copies c JOIN decoded d ON c."partition" = d."partition" AND c."offset" = d."offset"
GROUP BY 1, 2, 3"""

_CHANNEL_ORDER = 'd.timestamp DESC, m.timestamp DESC, d."partition" DESC, d."offset" DESC'

STREAM_LATEST_READINGS_SQL = f"""WITH {DECODED_CTE},{GAS_THRESHOLDS_CTE}
SELECT d.node_id, d.sensor, d.parameter, d.timestamp, d.value_hrf, d.hrf_unit, d.address, d.latitude, d.longitude,
       (d.value_hrf < d.hrf_minval - 1.0 OR d.value_hrf > d.hrf_maxval) AS sensor_fault,
       (d.value_hrf > t.threshold) AS high_concentration, d."partition", d."offset"
FROM decoded d JOIN feed_messages m ON d."partition" = m."partition" AND d."offset" = m."offset"
LEFT JOIN gas_thresholds t ON d.sensor = t.sensor
WHERE d.decode_ok AND d.timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.node_id, d.sensor, d.parameter ORDER BY {_CHANNEL_ORDER}) = 1"""

# Both running aggregates, each group once.
COMPACT_RUNNING_AGGREGATES_SQL = f"""
SELECT 'stream_concentration_extremes_hourly' AS result, node_id, sensor, hrf_unit, hour_of_day, message_count,
       max_value, min_value, CAST(NULL AS BIGINT) AS sensor_faults, CAST(NULL AS BIGINT) AS high_concentrations
FROM ({STREAM_CONCENTRATION_EXTREMES_HOURLY_SQL})
UNION ALL
SELECT 'stream_gas_alert_counts_by_node', node_id, NULL, NULL, NULL, messages, NULL, NULL, sensor_faults, high_concentrations
FROM ({STREAM_GAS_ALERT_COUNTS_BY_NODE_SQL})"""

# A message counts once, at its first arrival.
REFRESH_FEED_SUMMARY_SQL = f"""WITH {DECODED_CTE},
first_copies AS (
  SELECT "partition", "offset", CAST(timestamp AS DATE) AS received_on FROM feed_messages
  QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY timestamp, "partition", "offset") = 1
)
SELECT d.node_id, d.sensor, d.parameter, CAST(d.timestamp AS DATE) AS event_date, count(*) AS message_count,
       count(value_hrf) AS value_count, avg(value_hrf) AS mean_value, min(value_hrf) AS min_value,
       max(value_hrf) AS max_value, count(DISTINCT received_on) AS receive_dates
FROM first_copies c JOIN decoded d ON c."partition" = d."partition" AND c."offset" = d."offset"
WHERE d.decode_ok AND d.timestamp IS NOT NULL
GROUP BY 1, 2, 3, 4"""

# A silence begins at a sign of life without another one in the hour after it.
STREAM_SILENT_NODES_SQL = f"""WITH {DECODED_CTE},
heard AS (
  SELECT d.node_id, d.address, CAST(m.timestamp AS TIMESTAMP) AS time, d."partition", d."offset"
  FROM decoded d JOIN feed_messages m ON d."partition" = m."partition" AND d."offset" = m."offset"
  WHERE d.node_id IS NOT NULL
),
followed AS (
  SELECT *, lead(time) OVER (PARTITION BY node_id ORDER BY time, "partition", "offset") AS next FROM heard
)
SELECT node_id, time AS silent_since, next AS heard_again_at, address
FROM followed, (SELECT CAST(max(timestamp) AS TIMESTAMP) AS latest FROM feed_messages)
WHERE coalesce(next, latest) > time + INTERVAL 1 HOUR"""

STREAM_GAS_EXPOSURE_8H_SQL = f"""WITH {decoded_cte('(SELECT DISTINCT key, value, 0 AS "partition", 0 AS "offset" FROM feed_messages)')},
{GAS_THRESHOLDS_CTE},
hourly AS (
  SELECT node_id, sensor, date_trunc('hour', timestamp) AS hour, avg(value_hrf) AS mean FROM decoded
  WHERE parameter = 'concentration' AND timestamp IS NOT NULL AND node_id IS NOT NULL AND sensor IS NOT NULL
    AND value_hrf IS NOT NULL AND (value_hrf < hrf_minval - 1.0 OR value_hrf > hrf_maxval) IS NOT TRUE
  GROUP BY ALL
),
ends AS (
  SELECT DISTINCT node_id, sensor, hour + to_hours(CAST(later AS INTEGER)) AS hour_start FROM hourly, range(8) AS r(later)
),
means AS (
  SELECT e.node_id, e.sensor, e.hour_start, count(*) AS hours_with_readings, CASE WHEN count(*) >= 6 THEN avg(h.mean) END AS mean_8h
  FROM ends e JOIN hourly h ON e.node_id = h.node_id AND e.sensor = h.sensor
    AND h.hour BETWEEN e.hour_start - INTERVAL 7 HOUR AND e.hour_start
  GROUP BY ALL
)
SELECT m.*, t.threshold, mean_8h > t.threshold AS high_exposure FROM means m LEFT JOIN gas_thresholds t ON m.sensor = t.sensor"""
