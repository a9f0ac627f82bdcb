"""Typing of the raw text tables.

Each function keeps every input row, repeats included, and passes text
columns through untouched (case, spaces and NULLs kept).  Junk never fails a
job: it becomes NULL.  These are projections only, so filters on the
untouched columns still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from citysense.functions.parsing import parse_number, parse_timestamp, truncate_toward_zero


def type_readings(raw: DataFrame) -> DataFrame:
    """Readings with a TIMESTAMP_NTZ time and DOUBLE raw and converted values."""
    return raw.select(
        parse_timestamp("timestamp").alias("timestamp"),
        "node_id",
        "subsystem",
        "sensor",
        "parameter",
        parse_number("value_raw").alias("value_raw"),
        parse_number("value_hrf").alias("value_hrf"),
    )


def type_sensor_catalog(raw: DataFrame, truncate_bounds: bool = True) -> DataFrame:
    """The catalog with DOUBLE bounds, truncated toward zero unless asked not to.

    Truncation reproduces the integer bounds the alert rules were written
    for: `'1.5'` gives 1 and `'999.9'` gives 999.
    """
    low, high = parse_number("hrf_minval"), parse_number("hrf_maxval")
    if truncate_bounds:
        low, high = truncate_toward_zero(low), truncate_toward_zero(high)
    return raw.select(
        "ontology",
        "subsystem",
        "sensor",
        "parameter",
        "hrf_unit",
        low.alias("hrf_minval"),
        high.alias("hrf_maxval"),
        "datasheet",
    )


def type_node_locations(raw: DataFrame) -> DataFrame:
    """Locations with DOUBLE coordinates and TIMESTAMP_NTZ validity times."""
    return raw.select(
        "node_id",
        "project_id",
        "vsn",
        "address",
        parse_number("lat").alias("lat"),
        parse_number("lon").alias("lon"),
        parse_timestamp("start_timestamp").alias("start_timestamp"),
        parse_timestamp("end_timestamp").alias("end_timestamp"),
    )
