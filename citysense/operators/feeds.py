"""Feeds: enriched readings of one family as the eleven columns of the live topic.

A feed is what the monitors consume: each enriched row (catalog and location
fan-out kept) with its time, node, sensor, parameter, value, catalog unit and
bounds, and location, in time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysense.functions.alerts import DEFAULT_GAS_THRESHOLDS, high_concentration, out_of_range, sensor_fault
from citysense.operators.families import Family, family, select_by_unit, unit_sensor_filter
from citysense.operators.joins import MATCH_SENSOR, broadcast_if_small, dimensions_fit_broadcast, enrich_readings

# What a feed takes from the reading itself; the rest comes from the catalog and the locations.
FEED_READING_COLUMNS = ["timestamp", "node_id", "sensor", "parameter", "value_hrf"]


def feed(readings: DataFrame, catalog: DataFrame, locations: DataFrame, fam: str | Family,
         match: str = MATCH_SENSOR, ordered: bool = True) -> DataFrame:
    """The enriched rows of a family as feed columns, by time (NULL first).

    Reading-level family filters are applied before the joins, so they reach
    the scan; unit families are selected after the catalog join.  Where the
    catalog and locations can be broadcast, the readings are dealt out by time
    before the joins and sorted after them: the shuffle then moves readings
    without addresses, and the joins run once.
    """
    fam = family(fam)
    if fam.reading_filter() is not None:
        readings = readings.where(fam.reading_filter())
    if fam.unit is not None:
        columns = readings.columns
        readings, cond = unit_sensor_filter(readings, catalog, fam.unit)
        readings = readings.where(cond).select(*columns)
    small = dimensions_fit_broadcast(catalog, locations, match)
    by_time = ordered and all(small)
    if by_time:
        # Only columns of the feed: others would be read, typed and moved for this order alone.
        readings = readings.repartitionByRange(*time_order(readings.select(*FEED_READING_COLUMNS)))
    rows = enrich_readings(readings, catalog, locations, match, small)
    if fam.unit is not None:
        rows = select_by_unit(rows, fam.unit)
    out = rows.select(
        *FEED_READING_COLUMNS,
        F.col("unit").alias("hrf_unit"), "hrf_minval", "hrf_maxval", "address", "latitude", "longitude",
    )
    if by_time:
        return out.sortWithinPartitions(*time_order(out))
    return in_time_order(out) if ordered else out


def time_order(rows: DataFrame) -> list[Column]:
    """Sort columns: time, NULL first; equal times in a fixed order given by a row hash.

    A global sort puts all rows with one sort key into one range partition.
    The hash of the whole row breaks ties, so the rows of a crowded second,
    or the many rows without a time, are split over several tasks instead of
    landing in one.
    """
    return [F.col("timestamp").asc_nulls_first(), F.xxhash64(*[F.col(c) for c in rows.columns]).asc()]


def in_time_order(rows: DataFrame) -> DataFrame:
    """`rows` sorted by `time_order`."""
    return rows.orderBy(*time_order(rows))


def gas_thresholds(spark, thresholds: dict[str, float] | None = None) -> DataFrame:
    """The per-gas threshold table (sensor, threshold); defaults when none is given."""
    items = sorted((DEFAULT_GAS_THRESHOLDS if thresholds is None else thresholds).items())
    return spark.createDataFrame([(k, float(v)) for k, v in items], "sensor string, threshold double")


def lookup_gas_threshold(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """`rows` plus `threshold`, by exact sensor name; unknown sensors get NULL.

    The table is reduced to one threshold per sensor first, so the lookup
    never repeats a row.
    """
    table = thresholds.groupBy("sensor").agg(F.min("threshold").alias("threshold"))
    cols = rows.columns
    return rows.join(broadcast_if_small(table), "sensor", "left").select(*cols, "threshold")


def annotate_range(rows: DataFrame) -> DataFrame:
    """Add the range monitor's flag `out_of_range` (inclusive bounds)."""
    return rows.withColumn("out_of_range", out_of_range())


def annotate_gas(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add `threshold`, `sensor_fault` and `high_concentration`; nothing is filtered."""
    return (lookup_gas_threshold(rows, thresholds)
            .withColumn("sensor_fault", sensor_fault())
            .withColumn("high_concentration", high_concentration()))
