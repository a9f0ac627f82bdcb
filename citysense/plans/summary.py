"""A daily summary of the feed, kept current as messages are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.functions.rounding import exact_mean
from citysense.operators.decode import decode_messages
from citysense.operators.delivery import message_digest
from citysense.sources import tables
from citysense.sources.messages import MESSAGE_SCHEMA, in_deliveries
from citysense.sources.scratch import new_output_path
from citysense.sources.unique_messages import add_messages, read_summary

CHANNEL_DAY = ["node_id", "sensor", "parameter", "event_date"]
DELIVERIES = 3


def countable_messages(messages: DataFrame) -> DataFrame:
    """Every decodable message with an event time, with the date when the broker received it."""
    received = messages.withColumn("received_on", F.to_date("timestamp")).withColumn("copy", message_digest())
    rows = decode_messages(received, carry=("received_on", "copy")).where("decode_ok and timestamp is not null")
    fields = ["node_id", "sensor", "parameter", "value_hrf", F.to_date("timestamp").alias("event_date")]
    return rows.select("copy", "received_on", *fields)


def summarize_messages(messages: DataFrame) -> DataFrame:
    """Counts, mean and extremes of messages per channel and event date."""
    return messages.groupBy(*CHANNEL_DAY).agg(
        F.count("*").alias("message_count"), F.count("value_hrf").alias("value_count"),
        exact_mean("value_hrf").alias("mean_value"), F.min("value_hrf").alias("min_value"), F.max("value_hrf").alias("max_value"),
        F.size(F.collect_set("received_on")).cast("long").alias("receive_dates"))


def add_delivery(spark: SparkSession, messages: DataFrame, store: str) -> None:
    """Count a delivery of feed messages into the summary kept under `store`; one delivery at a time may be added."""
    add_messages(spark, countable_messages(messages), ["event_date"], summarize_messages, store)


def feed_summary(spark: SparkSession, store: str) -> DataFrame:
    """The summary as of the last delivery."""
    nothing = countable_messages(spark.createDataFrame([], MESSAGE_SCHEMA))
    return read_summary(spark, store, CHANNEL_DAY, summarize_messages(nothing).schema)


def refresh_feed_summary(spark: SparkSession, root: str, deliveries: int = DELIVERIES, store: str | None = None) -> DataFrame:
    """Add the data set's feed topic to a summary, delivery by delivery in the order of broker time, and return it."""
    store = store or new_output_path(spark, "feed-summary")
    for delivery in in_deliveries(tables.read_feed_messages(spark, root), deliveries):
        add_delivery(spark, delivery, store)
    return feed_summary(spark, store)
