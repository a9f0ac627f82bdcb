"""Ingest of raw reading export files: a folder of CSV files, or a table that holds their lines.

The lines of one file, in line order, form a CSV file with a header.  A line
with exactly seven fields becomes a typed reading; any other non-empty,
non-header line is set aside in a quarantine table with its field count, so
together the two account for every line once.  The ingest reads the lines
twice rather than caching them: at scale a second scan is cheaper than
holding every parsed line on executor storage, and only the few lines that
can be malformed are parsed again.  Which lines survive depends
only on the line, never on which columns a later query reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.functions.parsing import parse_number, parse_timestamp
from citysense.sources import tables
from citysense.sources.lines import field_values, raw_fields, strip_carriage_return
from citysense.sources.scratch import new_output_path

READING_FIELDS = len(tables.READING_COLUMNS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Non-header, non-empty lines with their raw field list (NULL when quoting is broken)."""
    clean = strip_carriage_return(F.col("line"))
    return _with_fields(lines.where((F.col("line_no") != 1) & (clean != "")))


def _with_fields(body: DataFrame) -> DataFrame:
    return body.withColumn("fields", raw_fields(strip_carriage_return(F.col("line"))))


def well_formed_readings(parsed: DataFrame) -> DataFrame:
    """Lines with exactly seven fields as raw text readings, keyed by file and, where it is known, line."""
    values, keys = field_values(F.col("fields")), _keys(parsed)
    ok = parsed.where(F.size("fields") == READING_FIELDS).select(*keys, values.alias("v"))
    return ok.select(*keys, *[F.col("v")[i].alias(c) for i, c in enumerate(tables.READING_COLUMNS)])


def _keys(lines: DataFrame) -> list[str]:
    return [c for c in ("file_name", "line_no") if c in lines.columns]


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Lines with a wrong field count (or broken quoting, count NULL), copied unchanged."""
    count = F.when(F.col("fields").isNotNull(), F.size("fields")).cast("int")
    bad = parsed.where(F.col("fields").isNull() | (F.size("fields") != READING_FIELDS))
    return bad.select(*_keys(parsed), "line", count.alias("field_count"))


def maybe_malformed(lines: DataFrame) -> DataFrame:
    """Lines that can have a wrong field count: a superset found without parsing.

    A line without quotes always parses, into one more field than it has
    commas, so only quoted lines and lines without exactly six commas need
    the parser to decide.
    """
    text = strip_carriage_return(F.col("line"))
    commas = F.length(text) - F.length(F.translate(text, ",", ""))
    return lines.where(text.contains('"') | (commas != F.lit(READING_FIELDS - 1)))


def ingest_lines(spark: SparkSession, lines: DataFrame, out: str | None = None) -> tuple[str, str]:
    """Write the typed readings and, next to them, the quarantined lines; returns both paths.

    Two passes over the lines, nothing cached: the first parses every line
    and writes the readings; the second parses only the lines that
    `maybe_malformed` keeps (a few per cent) and writes the quarantine.
    """
    base = out or new_output_path(spark, "ingest")
    readings_path, quarantine_path = f"{base}/readings", f"{base}/quarantine"
    typed_from_raw(well_formed_readings(parse_lines(lines))).write.mode("errorifexists").parquet(readings_path)
    malformed_lines(parse_lines(maybe_malformed(lines))).write.mode("errorifexists").parquet(quarantine_path)
    return readings_path, quarantine_path


def typed_from_raw(raw: DataFrame) -> DataFrame:
    """The typing rules of `type_readings` applied to raw readings with their keys."""
    return raw.select(
        *_keys(raw),
        parse_timestamp("timestamp").alias("timestamp"), "node_id", "subsystem", "sensor", "parameter",
        parse_number("value_raw").alias("value_raw"), parse_number("value_hrf").alias("value_hrf"),
    )


def ingest_reading_files(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the data set's raw export lines; returns the written typed readings."""
    readings_path, _ = ingest_lines(spark, tables.read_reading_lines(spark, root))
    return spark.read.parquet(readings_path)


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the raw export lines; returns the quarantined lines written next to the readings."""
    _, quarantine_path = ingest_lines(spark, tables.read_reading_lines(spark, root))
    return spark.read.parquet(quarantine_path)


HEADER = ",".join(tables.READING_COLUMNS)


@dataclass(frozen=True)
class LoadedFiles:
    """The tables that a folder of export files was loaded to."""

    readings: str   # typed readings, with the path of their file as file_name
    set_aside: str  # all other lines, by kind: malformed, empty or header
    files: str      # per file, how many lines were loaded, set aside as malformed, and empty


def load_export_files(spark: SparkSession, folder: str, out: str | None = None) -> LoadedFiles:
    """Load the CSV files under `folder` as a readings table and account for every line of every file.

    Files may lie in subfolders and are read in parts.  A file's header is recognised by its text; a file without one
    has all its lines counted, and where the header's text comes again, it is loaded like any line of seven fields.
    """
    base = out or new_output_path(spark, "loaded")
    paths = LoadedFiles(*(f"{base}/{name}" for name in ("readings", "set_aside", "files")))
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    lines = text.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    clean = strip_carriage_return(F.col("line"))

    def loaded(body: DataFrame) -> DataFrame:
        return typed_from_raw(well_formed_readings(_with_fields(body)))

    loaded(lines.where(~clean.isin("", HEADER))).write.mode("errorifexists").parquet(paths.readings)
    empty_or_header = lines.where(clean.isin("", HEADER)).select(
        "file_name", "line", F.lit(None).cast("int").alias("field_count"), F.when(clean == "", "empty").otherwise("header").alias("kind"))
    malformed = malformed_lines(_with_fields(maybe_malformed(lines).where(clean != ""))).withColumn("kind", F.lit("malformed"))
    malformed.unionByName(empty_or_header).write.mode("errorifexists").partitionBy("kind").parquet(paths.set_aside)

    others = spark.read.schema("file_name string, line string, field_count int, kind string").parquet(paths.set_aside)
    count = {kind: F.count_if(F.col("kind") == kind) for kind in ("malformed", "empty", "header")}
    by_file = others.groupBy("file_name").agg(*[number.alias(kind) for kind, number in count.items()])
    again = by_file.where("header > 1").select("file_name", F.explode(F.sequence(F.lit(2), "header")), F.lit(HEADER).alias("line"))
    loaded(again).write.mode("append").parquet(paths.readings)
    readings = spark.read.parquet(paths.readings).groupBy("file_name").agg(F.count("*").alias("loaded"))
    readings.join(by_file, "file_name", "full").select(
        "file_name", *[F.coalesce(c, F.lit(0)).alias(name) for c, name in
                       (("loaded", "loaded"), ("malformed", "set_aside"), ("empty", "empty"))]).write.mode(
        "errorifexists").parquet(paths.files)
    return paths
