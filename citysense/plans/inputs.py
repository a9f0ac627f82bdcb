"""Loading a data set folder as typed DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from citysense.operators.typed import type_node_locations, type_readings, type_sensor_catalog
from citysense.sources import csv_files, tables


@dataclass(frozen=True)
class TypedInputs:
    readings: DataFrame
    catalog: DataFrame
    locations: DataFrame


def typed_inputs(spark: SparkSession, root: str, truncate_bounds: bool = True) -> TypedInputs:
    """Readings, catalog and locations of the folder `root`, typed."""
    return TypedInputs(
        readings=type_readings(tables.read_readings(spark, root)),
        catalog=type_sensor_catalog(tables.read_catalog(spark, root), truncate_bounds=truncate_bounds),
        locations=type_node_locations(tables.read_locations(spark, root)),
    )


def typed_inputs_from_csv(spark: SparkSession, readings: str, catalog: str, locations: str,
                          truncate_bounds: bool = True) -> TypedInputs:
    """Readings, catalog and locations read from CSV exports (with headers), typed.

    Columns bind by position to the fixed text layouts; records with a wrong
    field count are dropped.
    """
    return TypedInputs(
        readings=type_readings(csv_files.read_readings_csv(spark, readings)),
        catalog=type_sensor_catalog(csv_files.read_catalog_csv(spark, catalog), truncate_bounds=truncate_bounds),
        locations=type_node_locations(csv_files.read_locations_csv(spark, locations)),
    )
