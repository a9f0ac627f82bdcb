"""DuckDB SQL for the feed jobs and the batch alerts over them, joined row by row."""

from __future__ import annotations

from citysense.plans.typed_sql import (
    ENRICHED_CTE,
    TYPED_CATALOG_CTE,
    TYPED_LOCATIONS_CTE,
    TYPED_READINGS_CTE,
    UNTRUNCATED_CATALOG_CTE,
)

# The default gas thresholds (ppm) as a table.
GAS_THRESHOLDS_CTE = """
gas_thresholds AS (
  SELECT sensor, CAST(threshold AS DOUBLE) AS threshold FROM (VALUES
    ('co', -1.0), ('o3', 0.002), ('h2s', 0.0), ('no2', 0.04), ('so2', 0.09),
    ('oxidizing_gases', 0.5), ('reducing_gases', -0.03)) AS t(sensor, threshold)
)"""

_FEED_SELECT = ("timestamp, node_id, sensor, parameter, value_hrf, unit AS hrf_unit, hrf_minval, hrf_maxval, "
                "address, latitude, longitude")


def feed_sql(where: str, catalog_cte: str = TYPED_CATALOG_CTE) -> str:
    return (f"WITH {TYPED_READINGS_CTE},{catalog_cte},{TYPED_LOCATIONS_CTE},{ENRICHED_CTE}\n"
            f"SELECT {_FEED_SELECT} FROM enriched WHERE {where} ORDER BY timestamp NULLS FIRST")


CONCENTRATION_WHERE = "parameter = 'concentration'"
HUMIDITY_WHERE = "parameter = 'humidity'"

FEED_CONCENTRATION_SQL = feed_sql(CONCENTRATION_WHERE)
FEED_PARTICULATE_SQL = feed_sql("unit = 'μg/m^3'")
FEED_TEMPERATURE_SQL = feed_sql("parameter = 'temperature' AND sensor = 'pr103j2'")

_OUT_OF_RANGE = "(value_hrf < hrf_minval OR value_hrf > hrf_maxval)"
_SENSOR_FAULT = "(value_hrf < hrf_minval - 1.0 OR value_hrf > hrf_maxval)"
_HIGH = "(value_hrf > threshold)"


def with_thresholds_sql(feed: str) -> str:
    return (f"WITH {GAS_THRESHOLDS_CTE}\nSELECT f.*, t.threshold FROM ({feed}) f "
            "LEFT JOIN gas_thresholds t ON f.sensor = t.sensor")


CONCENTRATION_FEED_WITH_THRESHOLDS_SQL = with_thresholds_sql(FEED_CONCENTRATION_SQL)

GAS_ALERTS_FROM_TABLES_SQL = (f"SELECT *, {_SENSOR_FAULT} AS sensor_fault, {_HIGH} AS high_concentration "
                              f"FROM ({CONCENTRATION_FEED_WITH_THRESHOLDS_SQL})")

GAS_ALERTS_UNTRUNCATED_BOUNDS_SQL = (
    f"SELECT *, {_SENSOR_FAULT} AS sensor_fault, {_HIGH} AS high_concentration "
    f"FROM ({with_thresholds_sql(feed_sql(CONCENTRATION_WHERE, UNTRUNCATED_CATALOG_CTE))})"
)

TEMPERATURE_ALERTS_FROM_TABLES_SQL = f"SELECT *, {_OUT_OF_RANGE} AS out_of_range FROM ({FEED_TEMPERATURE_SQL})"

HUMIDITY_RANGE_MONITOR_SQL = (f"SELECT *, {_OUT_OF_RANGE} AS out_of_range "
                              f"FROM ({feed_sql(HUMIDITY_WHERE)})")
