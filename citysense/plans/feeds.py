"""Feed jobs: family feeds, batch alerts over them, and the feed export and replay.

The monitors' rules are plain column expressions, so the same rules run here
over feeds built from the tables and in `citysense.streaming` over the live
topic; the two must agree row for row.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.functions.parsing import format_number, format_timestamp
from citysense.operators.families import DEFAULT_CUTOFF, raw_after_cutoff, select_after_cutoff
from citysense.operators.feeds import (
    annotate_gas, annotate_range, feed, gas_thresholds, lookup_gas_threshold,
)
from citysense.operators.typed import type_readings
from citysense.plans.inputs import typed_inputs
from citysense.sources import tables
from citysense.sources.csv_files import read_feed_csv, read_readings_csv, write_csv
from citysense.sources.messages import encode_feed, publish_to_folder, read_topic
from citysense.sources.scratch import new_output_path

FEED_TOPIC = "city_sensor_feed"


def family_feed(spark: SparkSession, root: str, family: str, truncate_bounds: bool = True,
                ordered: bool = True) -> DataFrame:
    t = typed_inputs(spark, root, truncate_bounds=truncate_bounds)
    return feed(t.readings, t.catalog, t.locations, family, ordered=ordered)


def feed_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Enriched gas concentration readings as feed columns in time order."""
    return family_feed(spark, root, "concentration")


def feed_particulate(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows with the particulate catalog unit as feed columns in time order."""
    return family_feed(spark, root, "particulate")


def feed_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Enriched pr103j2 temperature readings as feed columns in time order."""
    return family_feed(spark, root, "temperature")


def concentration_feed_with_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """The concentration feed with each gas's threshold attached."""
    return lookup_gas_threshold(feed_concentration(spark, root), gas_thresholds(spark))


def temperature_alerts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The temperature monitor's range rule over the temperature feed built from the tables."""
    return annotate_range(feed_temperature(spark, root))


def gas_alerts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The gas monitor's fault and threshold rules over the concentration feed."""
    return annotate_gas(feed_concentration(spark, root), gas_thresholds(spark))


def gas_alerts_untruncated_bounds(spark: SparkSession, root: str) -> DataFrame:
    """As `gas_alerts_from_tables`, with fractional catalog bounds kept as written."""
    return annotate_gas(family_feed(spark, root, "concentration", truncate_bounds=False), gas_thresholds(spark))


def humidity_range_monitor(spark: SparkSession, root: str) -> DataFrame:
    """The range rule over the humidity feed (any sensor), rows annotated, time ordered."""
    return annotate_range(family_feed(spark, root, "humidity"))


def numbers_as_text(rows: DataFrame) -> DataFrame:
    """`rows` with every DOUBLE column as plain decimal text."""
    return rows.select(*[format_number(c).alias(c) if kind == "double" else F.col(c) for c, kind in rows.dtypes])


def text_feed(spark: SparkSession, root: str, family: str) -> DataFrame:
    """A family feed in time order, all text: time `YYYY-MM-DD HH:MM:SS`, numbers as plain decimals.

    Bounds and coordinates become text before the joins: once for each catalog or location row, not for each reading.
    """
    t = typed_inputs(spark, root)
    rows = feed(t.readings, numbers_as_text(t.catalog), numbers_as_text(t.locations), family)
    return numbers_as_text(rows.withColumn("timestamp", format_timestamp("timestamp")))


def save_feed(spark: SparkSession, root: str, family: str = "concentration", out: str | None = None) -> str:
    """Write a family feed as a CSV folder in time order; returns the folder."""
    path = out or new_output_path(spark, f"feed_{family}")
    return write_csv(text_feed(spark, root, family), path)


def read_saved_feed(spark: SparkSession, path: str) -> DataFrame:
    """A saved feed read back as text, in the order in which it was saved.

    Read together, part files are packed into tasks by size.  So each one is
    read on its own and follows the one before it, and no row is moved.
    """
    whole = read_feed_csv(spark, path)
    parts = sorted(unquote(file) for file in whole.inputFiles())
    return reduce(DataFrame.union, [read_feed_csv(spark, part) for part in parts]) if parts else whole


def export_feed_csv(spark: SparkSession, root: str, family: str = "concentration") -> DataFrame:
    """Save a family feed as CSV for replay and return the saved rows read back as text."""
    return read_saved_feed(spark, save_feed(spark, root, family))


def publish_feed_messages(spark: SparkSession, root: str, topic_path: str | None = None) -> DataFrame:
    """Replay the saved concentration feed as keyed JSON messages to the feed topic.

    Messages go out in time order, as the feed was saved.  Without a broker,
    the topic is a folder in the Kafka column layout; the returned rows are
    the published key and value as text.
    """
    saved = read_saved_feed(spark, save_feed(spark, root, "concentration"))
    topic = topic_path or new_output_path(spark, "topic")
    publish_to_folder(encode_feed(saved), topic, FEED_TOPIC)
    return read_topic(spark, topic).select(F.col("key").cast("string").alias("key"),
                                           F.col("value").cast("string").alias("value"))


def export_recent_readings(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Save readings later than `cutoff` in the raw CSV layout and read them back typed.

    The folder is a reduced data set the batch job reads like any export.
    """
    raw = raw_after_cutoff(tables.read_readings(spark, root), cutoff)
    recent = select_after_cutoff(type_readings(raw), cutoff)
    as_text = recent.select(
        format_timestamp("timestamp").alias("timestamp"), "node_id", "subsystem", "sensor", "parameter",
        format_number("value_raw").alias("value_raw"), format_number("value_hrf").alias("value_hrf"),
    )
    path = write_csv(as_text, new_output_path(spark, "recent_readings"))
    return type_readings(read_readings_csv(spark, path, line_breaks=True))
