"""DuckDB SQL for every report, written join-first.

The Spark rollup aggregates before it joins; these statements join first and
aggregate afterwards, straight from the report definitions, so comparing the
two checks the eager-aggregation rewrite.  Means are rounded half away from
zero on exact integer micro-units.
"""

from __future__ import annotations

from citysense.plans.typed_sql import ENRICHED_CTE, TYPED_CATALOG_CTE, TYPED_LOCATIONS_CTE, TYPED_READINGS_CTE

_FAMILY_WHERE = {
    "temperature": "parameter = 'temperature' AND sensor = 'pr103j2'",
    "concentration": "parameter = 'concentration'",
    "particulate": "unit = 'μg/m^3'",
    "traffic": "sensor = 'image_detector' AND parameter IN ('car_total', 'person_total')",
}

_BUCKET = {
    "hour": ("hour_of_day", "CAST(hour(timestamp) AS INTEGER)"),
    "day": ("day_of_month", "CAST(day(timestamp) AS INTEGER)"),
    "month": ("month", "CAST(date_trunc('month', timestamp) AS DATE)"),
    "date": ("reading_date", "CAST(timestamp AS DATE)"),
}

_CHANNEL_ENRICHED_CTE = """
enriched AS (
  SELECT r.timestamp, r.node_id, r.subsystem, r.sensor, r.parameter, r.value_raw, r.value_hrf,
         c.hrf_unit AS unit, c.hrf_minval, c.hrf_maxval, l.address, l.lat AS latitude, l.lon AS longitude
  FROM typed_readings r
  LEFT JOIN typed_catalog c ON r.subsystem = c.subsystem AND r.sensor = c.sensor AND r.parameter = c.parameter
  LEFT JOIN typed_locations l ON r.node_id = l.node_id
)"""

PLACES_CTE = """
places AS (
  SELECT node_id, address, lat AS latitude, lon AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id
                                 ORDER BY address ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST) AS pick
    FROM typed_locations) WHERE pick = 1
)"""


def rounded_mean_sql(denominator: str) -> str:
    """Exact mean of value_hrf over `denominator`, rounded half away from zero to 2 places."""
    units = "sum(CAST(round(value_hrf * 1000000) AS HUGEINT))"
    return (f"CASE WHEN {denominator} > 0 AND {units} IS NOT NULL THEN "
            f"CAST(sign({units}) * ((2 * abs({units}) + {denominator} * 10000) // ({denominator} * 20000)) AS DOUBLE) / 100 "
            "END")


def report_sql(family: str, grain: str, measure: str, match: str = "sensor", denominator: str = "rows") -> str:
    """Join-first SQL of one report."""
    enriched = _CHANNEL_ENRICHED_CTE if match == "channel" else ENRICHED_CTE
    bucket = _BUCKET.get(grain)
    group = ["node_id", "parameter", "sensor", "unit"]
    head = ""
    if bucket:
        head = f"{bucket[0]}, min(timestamp) AS first_timestamp, "
        group.append(bucket[0])
    if measure == "mean":
        denom = "count(*)" if denominator == "rows" else "count(value_hrf)"
        measures = f"{rounded_mean_sql(denom)} AS mean_value"
    elif measure == "extremes":
        measures = "max(value_hrf) AS max_value, min(value_hrf) AS min_value"
    else:
        measures = "CAST(sum(CAST(round(value_hrf * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000 AS total_value"
    bucket_select = f", {bucket[1]} AS {bucket[0]}" if bucket else ""
    order = "node_id" + (f", {bucket[0]}" if bucket else "")
    return f"""WITH {TYPED_READINGS_CTE},{TYPED_CATALOG_CTE},{TYPED_LOCATIONS_CTE},{enriched},{PLACES_CTE},
family_rows AS (SELECT *{bucket_select} FROM enriched WHERE {_FAMILY_WHERE[family]}),
grouped AS (
  SELECT {head}node_id, parameter, count(*) AS measurement_count, sensor, unit, {measures}
  FROM family_rows GROUP BY {', '.join(group)}
)
SELECT g.* EXCLUDE ({measures_names(measure)}), p.address, p.latitude, p.longitude, {qualified(measure)}
FROM grouped g LEFT JOIN places p ON g.node_id = p.node_id
ORDER BY {order}"""


def measures_names(measure: str) -> str:
    return {"mean": "mean_value", "extremes": "max_value, min_value", "total": "total_value"}[measure]


def qualified(measure: str) -> str:
    return ", ".join(f"g.{c.strip()}" for c in measures_names(measure).split(","))


# One constant per report: the report's rows as DuckDB computes them.
TEMPERATURE_MEAN_OVERALL_SQL = report_sql("temperature", "overall", "mean")
CONCENTRATION_MEAN_OVERALL_SQL = report_sql("concentration", "overall", "mean")
TEMPERATURE_MEAN_HOURLY_SQL = report_sql("temperature", "hour", "mean")
CONCENTRATION_MEAN_HOURLY_SQL = report_sql("concentration", "hour", "mean")
PARTICULATE_MEAN_HOURLY_SQL = report_sql("particulate", "hour", "mean")
TEMPERATURE_EXTREMES_DAILY_SQL = report_sql("temperature", "day", "extremes")
CONCENTRATION_EXTREMES_DAILY_SQL = report_sql("concentration", "day", "extremes")
PARTICULATE_EXTREMES_DAILY_SQL = report_sql("particulate", "day", "extremes")
TEMPERATURE_EXTREMES_HOURLY_SQL = report_sql("temperature", "hour", "extremes")
CONCENTRATION_EXTREMES_HOURLY_SQL = report_sql("concentration", "hour", "extremes")
PARTICULATE_EXTREMES_HOURLY_SQL = report_sql("particulate", "hour", "extremes")
TRAFFIC_TOTALS_SQL = report_sql("traffic", "overall", "total")
TEMPERATURE_MEAN_DAILY_SQL = report_sql("temperature", "day", "mean")
CONCENTRATION_MEAN_DAILY_SQL = report_sql("concentration", "day", "mean")
PARTICULATE_MEAN_DAILY_SQL = report_sql("particulate", "day", "mean")
PARTICULATE_MEAN_OVERALL_SQL = report_sql("particulate", "overall", "mean")
TEMPERATURE_MEAN_MONTHLY_SQL = report_sql("temperature", "month", "mean")
CONCENTRATION_MEAN_MONTHLY_SQL = report_sql("concentration", "month", "mean")
PARTICULATE_MEAN_MONTHLY_SQL = report_sql("particulate", "month", "mean")
PARTICULATE_MEAN_DAILY_BY_DATE_SQL = report_sql("particulate", "date", "mean")
PARTICULATE_MEAN_HOURLY_CHANNEL_MATCH_SQL = report_sql("particulate", "hour", "mean", match="channel")
TEMPERATURE_MEAN_OVERALL_PRESENT_VALUES_SQL = report_sql("temperature", "overall", "mean", denominator="values")

PREVIEW_REPORT_SQL = (f"SELECT * FROM ({TEMPERATURE_MEAN_HOURLY_SQL}) ORDER BY node_id NULLS FIRST, "
                      "hour_of_day NULLS FIRST, parameter NULLS FIRST, sensor NULLS FIRST, unit NULLS FIRST LIMIT 20")
