"""Data-quality and coverage profiles of the readings.

All of these are aggregations that Spark combines map-side before the
shuffle, so a node that reports a third of all rows costs one partial row
per task rather than a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysense.functions.parsing import parse_number, parse_timestamp
from citysense.functions.rounding import exact_quotient, exact_total, exact_total_holds
from citysense.operators.families import select_temperature
from citysense.operators.joins import broadcast_if_small, dealt_in_parts
from citysense.sources.tables import READING_COLUMNS


def reading_quality_profile(raw_readings: DataFrame, typed_catalog: DataFrame) -> DataFrame:
    """Per node, sensor and parameter as written: rows, unusable values and times, repeats, catalog presence.

    Exact repeats are found by grouping identical raw rows (NULL equal to
    NULL) first.  That shuffle hashes all seven columns, so a hot node spreads
    over every reducer, in parts of limited size; the second aggregation then
    only sees one row per distinct raw row and combines map-side.
    """
    distinct_rows = dealt_in_parts(raw_readings, READING_COLUMNS).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    flagged = distinct_rows.select(
        "node_id", "sensor", "parameter", "copies",
        parse_number("value_hrf").isNull().alias("null_value"),
        parse_timestamp("timestamp").isNull().alias("bad_timestamp"),
    )
    per_channel = flagged.groupBy("node_id", "sensor", "parameter").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(F.col("null_value"), F.col("copies")).otherwise(0)).alias("null_values"),
        F.sum(F.when(F.col("bad_timestamp"), F.col("copies")).otherwise(0)).alias("bad_timestamps"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    known = typed_catalog.select("sensor").distinct().withColumn("in_catalog", F.lit(True))
    return per_channel.join(broadcast_if_small(known), "sensor", "left").select(
        "node_id", "sensor", "parameter",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("null_values").cast("bigint").alias("null_values"),
        F.col("bad_timestamps").cast("bigint").alias("bad_timestamps"),
        (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
    )


def temperature_daily_by_date(readings: DataFrame) -> DataFrame:
    """pr103j2 temperature per node and calendar date: counts, mean, extremes (no joins)."""
    rows = select_temperature(readings).where(F.col("timestamp").isNotNull())
    stats = rows.groupBy("node_id", F.to_date("timestamp").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count("value_hrf").alias("value_count"),
        exact_total("value_hrf").alias("total"),
        F.avg("value_hrf").alias("double_mean"),
        F.min("value_hrf").alias("min_value"),
        F.max("value_hrf").alias("max_value"),
    )
    exact = exact_total_holds(F.col("total"), F.col("value_count"), F.col("max_value"), F.col("min_value"))
    mean = F.when(exact, exact_quotient(F.col("total"), F.col("value_count"))).otherwise(F.col("double_mean"))
    return stats.select(
        "node_id", "reading_date", "reading_count", "value_count",
        F.when(F.col("value_count") > 0, mean).alias("mean_value"),
        "min_value", "max_value",
    )


def temperature_quantiles_hourly(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of pr103j2 temperature per node and hour of day.

    `percentile_approx` keeps a mergeable sketch per group, so memory stays
    bounded however many readings a group has; rank error is about
    1/`accuracy` of the group size.
    """
    rows = select_temperature(readings).where(F.col("timestamp").isNotNull() & F.col("value_hrf").isNotNull())
    stats = rows.groupBy("node_id", F.hour("timestamp").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("value_count"),
        F.percentile_approx("value_hrf", [0.5, 0.95], accuracy).alias("q"),
    )
    return stats.select("node_id", "hour_of_day", "value_count",
                        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def distinct_nodes_by_date(readings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Rows and approximate distinct nodes per calendar date (HyperLogLog++)."""
    rows = readings.where(F.col("timestamp").isNotNull())
    return rows.groupBy(F.to_date("timestamp").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.approx_count_distinct("node_id", relative_error).alias("approx_nodes"),
    )


def node_daily_coverage(readings: DataFrame) -> DataFrame:
    """Per node and calendar date: readings, usable readings, hours and channels reporting.

    A reading is usable when both its time and its value parsed.  Hours are
    collected as a 24-bit mask (`bit_or`), so both aggregation levels keep
    fixed-width buffers and combine map-side; channels (sensor, parameter)
    are counted after a first aggregation per channel, never as a distinct
    set held in one buffer.
    """
    rows = readings.where(F.col("timestamp").isNotNull())
    usable = F.col("value_hrf").isNotNull()
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("timestamp"))
    per_channel = rows.groupBy("node_id", F.to_date("timestamp").alias("reading_date"), "sensor", "parameter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(usable).alias("usable"),
        F.bit_or(F.when(usable, hour_bit).otherwise(F.lit(0))).alias("hours"),
    )
    per_day = per_channel.groupBy("node_id", "reading_date").agg(
        F.sum("rows").alias("reading_count"),
        F.sum("usable").alias("usable_count"),
        F.bit_or("hours").alias("hours"),
        F.count_if(F.col("usable") > 0).alias("channels_reporting"),
    )
    return per_day.select(
        "node_id", "reading_date",
        F.col("reading_count").cast("bigint").alias("reading_count"),
        F.col("usable_count").cast("bigint").alias("usable_count"),
        F.bit_count("hours").cast("int").alias("hours_reporting"),
        F.col("channels_reporting").cast("bigint").alias("channels_reporting"),
    )


def range_violations_by_channel(readings: DataFrame, typed_catalog: DataFrame) -> DataFrame:
    """Per node and full channel: readings below, above or without a valid catalog range.

    A channel (subsystem, sensor, parameter) takes the widest range its
    catalog rows allow: the smallest minimum and the largest maximum, with
    bounds typed as the alert rules read them.  A present value is
    `below_min` under that minimum, `above_max` over that maximum (bounds
    inclusive), and `unchecked` when its channel has no catalog row.  The
    ranges are one row per channel, a size-checked broadcast; the counts
    combine map-side, so a hot node costs one partial row per task.
    """
    keys = ["subsystem", "sensor", "parameter"]
    ranges = typed_catalog.groupBy(*keys).agg(
        F.min("hrf_minval").alias("min_allowed"),
        F.max("hrf_maxval").alias("max_allowed"),
        F.lit(True).alias("in_catalog"),
    )
    value = F.col("value_hrf")
    joined = readings.join(broadcast_if_small(ranges), keys, "left")
    return joined.groupBy("node_id", *keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(value).alias("values"),
        F.count_if(value < F.col("min_allowed")).alias("below_min"),
        F.count_if(value > F.col("max_allowed")).alias("above_max"),
        F.count_if(value.isNotNull() & F.col("in_catalog").isNull()).alias("unchecked"),
        F.max("min_allowed").alias("min_allowed"),
        F.max("max_allowed").alias("max_allowed"),
    )
