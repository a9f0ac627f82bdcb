"""Data-quality and coverage jobs over the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citysense.operators import profiles
from citysense.operators.typed import type_readings, type_sensor_catalog
from citysense.sources import tables


def reading_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per node and channel: rows, unusable values and times, exact repeats, catalog presence."""
    return profiles.reading_quality_profile(tables.read_readings(spark, root),
                                            type_sensor_catalog(tables.read_catalog(spark, root)))


def temperature_daily_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Daily pr103j2 temperature statistics per node by calendar date."""
    return profiles.temperature_daily_by_date(type_readings(tables.read_readings(spark, root)))


def temperature_quantiles_hourly_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of pr103j2 temperature per node and hour of day."""
    return profiles.temperature_quantiles_hourly(type_readings(tables.read_readings(spark, root)))


def distinct_nodes_by_date_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct reporting nodes per calendar date."""
    return profiles.distinct_nodes_by_date(type_readings(tables.read_readings(spark, root)))


def node_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per node and calendar date: readings, usable readings, hours and channels reporting."""
    return profiles.node_daily_coverage(type_readings(tables.read_readings(spark, root)))


def range_violations_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per node and full channel: readings below or above the catalog range, or without one."""
    return profiles.range_violations_by_channel(type_readings(tables.read_readings(spark, root)),
                                                type_sensor_catalog(tables.read_catalog(spark, root)))
