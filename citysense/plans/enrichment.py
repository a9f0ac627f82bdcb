"""Jobs that type the raw tables, join them and select reading families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citysense.operators import families, joins
from citysense.operators.typed import type_node_locations, type_readings, type_sensor_catalog
from citysense.plans.inputs import typed_inputs
from citysense.sources import tables


def typed_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Readings with typed time and values, one row per raw row."""
    return type_readings(tables.read_readings(spark, root))


def typed_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """The sensor catalog with bounds truncated toward zero."""
    return type_sensor_catalog(tables.read_catalog(spark, root))


def typed_locations_job(spark: SparkSession, root: str) -> DataFrame:
    """Node locations with numeric coordinates and typed validity times."""
    return type_node_locations(tables.read_locations(spark, root))


def readings_with_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Readings left-joined to catalog rows on sensor name alone."""
    t = typed_inputs(spark, root)
    return joins.join_sensors(t.readings, t.catalog)


def readings_with_locations(spark: SparkSession, root: str) -> DataFrame:
    """Readings left-joined to every location row of their node."""
    t = typed_inputs(spark, root)
    return joins.join_locations(t.readings, t.locations)


def enriched_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings with catalog unit and bounds and node address and coordinates."""
    t = typed_inputs(spark, root)
    return joins.enrich_readings(t.readings, t.catalog, t.locations)


def temperature_readings(spark: SparkSession, root: str) -> DataFrame:
    return families.select_temperature(typed_readings_job(spark, root))


def concentration_readings(spark: SparkSession, root: str) -> DataFrame:
    return families.select_concentration(typed_readings_job(spark, root))


def traffic_readings(spark: SparkSession, root: str) -> DataFrame:
    return families.select_traffic(typed_readings_job(spark, root))


def particulate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Readings joined to the catalog whose catalog unit is micrograms per cubic metre.

    Readings of sensors without such a catalog row are skipped at the scan.
    """
    t = typed_inputs(spark, root)
    columns = t.readings.columns
    readings, cond = families.unit_sensor_filter(t.readings, t.catalog, families.PARTICULATE_UNIT)
    return families.select_particulate(joins.join_sensors(readings.where(cond).select(*columns), t.catalog))


def readings_after_cutoff(spark: SparkSession, root: str, cutoff: str = families.DEFAULT_CUTOFF) -> DataFrame:
    """Readings strictly later than `cutoff`; a text pre-filter lets the scan skip earlier data."""
    raw = families.raw_after_cutoff(tables.read_readings(spark, root), cutoff)
    return families.select_after_cutoff(type_readings(raw), cutoff)
