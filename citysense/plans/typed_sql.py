"""DuckDB SQL restating the typing rules, used to check the Spark jobs.

Each constant is one SELECT over the raw tables registered as views under
their own names (sensor_readings, sensor_catalog, node_locations, ...).  The
`*_CTE` strings are WITH-clause pieces that the other SQL constants share.
They state the same rules as `citysense.functions.parsing` in a second
engine, so a test comparing both checks the rules rather than one
implementation against itself.
"""

from __future__ import annotations

# Plain decimal number text, white space allowed around it.
_NUMBER = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def number_sql(col: str) -> str:
    """SQL text reading `col` as a number by the strict rule."""
    value = f"TRY_CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({col}, '{_NUMBER}') AND isfinite({value}) "
            f"THEN {value} END)")


def timestamp_sql(col: str) -> str:
    """SQL text reading `col` as a time by the strict rule."""
    dashed = f"replace({col}, '/', '-')"
    return (f"(CASE WHEN regexp_full_match({dashed}, '{_TIMESTAMP}') "
            f"THEN try_strptime({dashed}, '%Y-%m-%d %H:%M:%S') END)")


def truncated_sql(expr: str) -> str:
    return f"CAST(CAST(trunc({expr}) AS BIGINT) AS DOUBLE)"


TYPED_READINGS_CTE = f"""
typed_readings AS (
  SELECT {timestamp_sql('timestamp')} AS timestamp, node_id, subsystem, sensor, parameter,
         {number_sql('value_raw')} AS value_raw, {number_sql('value_hrf')} AS value_hrf
  FROM sensor_readings
)"""

TYPED_CATALOG_CTE = f"""
typed_catalog AS (
  SELECT ontology, subsystem, sensor, parameter, hrf_unit,
         {truncated_sql(number_sql('hrf_minval'))} AS hrf_minval,
         {truncated_sql(number_sql('hrf_maxval'))} AS hrf_maxval, datasheet
  FROM sensor_catalog
)"""

UNTRUNCATED_CATALOG_CTE = f"""
typed_catalog AS (
  SELECT ontology, subsystem, sensor, parameter, hrf_unit,
         {number_sql('hrf_minval')} AS hrf_minval,
         {number_sql('hrf_maxval')} AS hrf_maxval, datasheet
  FROM sensor_catalog
)"""

TYPED_LOCATIONS_CTE = f"""
typed_locations AS (
  SELECT node_id, project_id, vsn, address, {number_sql('lat')} AS lat, {number_sql('lon')} AS lon,
         {timestamp_sql('start_timestamp')} AS start_timestamp,
         {timestamp_sql('end_timestamp')} AS end_timestamp
  FROM node_locations
)"""

ENRICHED_CTE = """
enriched AS (
  SELECT r.timestamp, r.node_id, r.subsystem, r.sensor, r.parameter, r.value_raw, r.value_hrf,
         c.hrf_unit AS unit, c.hrf_minval, c.hrf_maxval, l.address, l.lat AS latitude, l.lon AS longitude
  FROM typed_readings r
  LEFT JOIN typed_catalog c ON r.sensor = c.sensor
  LEFT JOIN typed_locations l ON r.node_id = l.node_id
)"""

TYPED_INPUTS_CTES = ",".join([TYPED_READINGS_CTE, TYPED_CATALOG_CTE, TYPED_LOCATIONS_CTE])

TYPED_READINGS_SQL = f"WITH {TYPED_READINGS_CTE}\nSELECT * FROM typed_readings"
TYPED_CATALOG_SQL = f"WITH {TYPED_CATALOG_CTE}\nSELECT * FROM typed_catalog"
TYPED_LOCATIONS_SQL = f"WITH {TYPED_LOCATIONS_CTE}\nSELECT * FROM typed_locations"

ENRICHED_READINGS_SQL = f"WITH {TYPED_INPUTS_CTES},{ENRICHED_CTE}\nSELECT * FROM enriched"

READINGS_WITH_SENSORS_SQL = f"""WITH {TYPED_READINGS_CTE},{TYPED_CATALOG_CTE}
SELECT r.*, c.hrf_unit AS unit, c.hrf_minval, c.hrf_maxval, c.ontology
FROM typed_readings r LEFT JOIN typed_catalog c ON r.sensor = c.sensor"""

READINGS_WITH_LOCATIONS_SQL = f"""WITH {TYPED_READINGS_CTE},{TYPED_LOCATIONS_CTE}
SELECT r.*, l.address, l.lat AS latitude, l.lon AS longitude, l.start_timestamp, l.end_timestamp
FROM typed_readings r LEFT JOIN typed_locations l ON r.node_id = l.node_id"""

TEMPERATURE_READINGS_SQL = (f"WITH {TYPED_READINGS_CTE}\nSELECT * FROM typed_readings "
                            "WHERE parameter = 'temperature' AND sensor = 'pr103j2'")
CONCENTRATION_READINGS_SQL = (f"WITH {TYPED_READINGS_CTE}\nSELECT * FROM typed_readings "
                              "WHERE parameter = 'concentration'")
TRAFFIC_READINGS_SQL = (f"WITH {TYPED_READINGS_CTE}\nSELECT * FROM typed_readings "
                        "WHERE sensor = 'image_detector' AND parameter IN ('car_total', 'person_total')")
PARTICULATE_ROWS_SQL = (f"SELECT * FROM ({READINGS_WITH_SENSORS_SQL}) WHERE unit = 'μg/m^3'")
READINGS_AFTER_CUTOFF_SQL = (f"WITH {TYPED_READINGS_CTE}\nSELECT * FROM typed_readings "
                             "WHERE timestamp > TIMESTAMP '2026-04-15 00:00:00'")
