"""CSV readers and writers for raw exports, reports and feeds.

Readers bind columns by position to a fixed all-text schema and skip the
header.  Malformed records (a wrong field count) are dropped whatever
columns a query later selects: column pruning is switched off in the parser,
because with it Spark would only check the fields a query reads.

Writers keep text exactly: leading and trailing spaces survive, fields with
commas or quotes are quoted, NULL is an empty field, and an existing output
folder is an error rather than being overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citysense.sources.tables import (
    CATALOG_COLUMNS,
    FEED_COLUMNS,
    LOCATION_COLUMNS,
    READING_COLUMNS,
    text_schema,
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_KEEP_TEXT = {
    "escape": '"',  # a quote inside a quoted field is doubled, as CSV readers expect
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def read_text_csv(spark: SparkSession, path: str, columns: list[str], mode: str = "DROPMALFORMED",
                  line_breaks: bool = False) -> DataFrame:
    """Read CSV files with a header into an all-text DataFrame of `columns`.

    A record is one line, so that large files are read in parts.  With `line_breaks`, quoted fields may hold line
    feeds and carriage returns, and a file is read by one task: for what `write_csv` wrote, a file for each of its tasks.
    """
    reader = spark.read.schema(text_schema(columns)).option("header", "true").option("mode", mode)
    reader = reader.option("columnPruning", "false").option("enforceSchema", "true")
    for k, v in _KEEP_TEXT.items():
        reader = reader.option(k, v)
    if line_breaks:
        reader = reader.option("multiLine", "true").option("lineSep", "\n")
    return reader.csv(path)


def read_readings_csv(spark: SparkSession, path: str, mode: str = "DROPMALFORMED", line_breaks: bool = False) -> DataFrame:
    """Raw readings files: timestamp, node_id, subsystem, sensor, parameter, value_raw, value_hrf."""
    return read_text_csv(spark, path, READING_COLUMNS, mode, line_breaks)


def read_catalog_csv(spark: SparkSession, path: str, mode: str = "DROPMALFORMED") -> DataFrame:
    return read_text_csv(spark, path, CATALOG_COLUMNS, mode)


def read_locations_csv(spark: SparkSession, path: str, mode: str = "DROPMALFORMED") -> DataFrame:
    return read_text_csv(spark, path, LOCATION_COLUMNS, mode)


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A saved feed: eleven text columns with a header."""
    return read_text_csv(spark, path, FEED_COLUMNS, line_breaks=True)


def write_csv(df: DataFrame, path: str, order: list | None = None) -> str:
    """Write `df` as a CSV folder with a header; fails if `path` exists.

    `order` sorts the rows.  Every partition writes its own part, and a
    range-sorted DataFrame keeps its order across the files.
    """
    out = df.orderBy(*order) if order else df
    writer = out.write.mode("errorifexists").option("header", "true")
    for k, v in _KEEP_TEXT.items():
        writer = writer.option(k, v)
    writer.csv(path)
    return path
