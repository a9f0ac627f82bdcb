"""Table names, raw schemas and readers for the sensor network's inputs.

A data set is a folder holding one Parquet table per input, named as below.
Every raw column is text, exactly as the export files give it; typing is a
separate, explicit step (see `citysense.operators.typed`).  The raw tables
are read with their known schemas, so no job runs to infer one; the feed
topic is read with its own, since writers store the broker time with or
without a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

READINGS = "sensor_readings"
READING_LINES = "reading_lines"
CATALOG = "sensor_catalog"
LOCATIONS = "node_locations"
FEED_MESSAGES = "feed_messages"

# Column order of the raw CSV layouts; columns bind by position.
READING_COLUMNS = ["timestamp", "node_id", "subsystem", "sensor", "parameter", "value_raw", "value_hrf"]
CATALOG_COLUMNS = ["ontology", "subsystem", "sensor", "parameter", "hrf_unit", "hrf_minval", "hrf_maxval", "datasheet"]
LOCATION_COLUMNS = ["node_id", "project_id", "vsn", "address", "lat", "lon", "start_timestamp", "end_timestamp"]
FEED_COLUMNS = ["timestamp", "node_id", "sensor", "parameter", "value_hrf", "hrf_unit",
                "hrf_minval", "hrf_maxval", "address", "latitude", "longitude"]


def text_schema(columns: list[str]) -> StructType:
    """An all-text, nullable schema with the given column order."""
    return StructType([StructField(name, StringType(), True) for name in columns])


LINES_SCHEMA = StructType([StructField("file_name", StringType(), True), StructField("line_no", LongType(), True),
                           StructField("line", StringType(), True)])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one input table of a data set folder, with `schema` if given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, READINGS, text_schema(READING_COLUMNS))


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATALOG, text_schema(CATALOG_COLUMNS))


def read_locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOCATIONS, text_schema(LOCATION_COLUMNS))


def read_reading_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, READING_LINES, LINES_SCHEMA)


def read_feed_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_MESSAGES)
