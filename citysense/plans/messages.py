"""Batch jobs over the feed topic: decoding, alert flags, alert counts, address labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.functions.alerts import address_label, high_concentration, out_of_range, sensor_fault
from citysense.operators import delivery
from citysense.operators.decode import decode_messages
from citysense.operators.feeds import gas_thresholds, lookup_gas_threshold
from citysense.plans.enrichment import typed_locations_job
from citysense.sources import tables


def decoded_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the feed topic decoded into typed feed fields."""
    return decode_messages(tables.read_feed_messages(spark, root))


def flag_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Each message flagged when its value lies outside its inclusive range."""
    return decoded_feed(spark, root).select("partition", "offset", "value_hrf", "hrf_minval", "hrf_maxval",
                                            out_of_range().alias("out_of_range"))


def flag_sensor_fault(spark: SparkSession, root: str) -> DataFrame:
    """Each message flagged when more than 1.0 below its minimum or above its maximum."""
    return decoded_feed(spark, root).select("partition", "offset", "value_hrf", "hrf_minval", "hrf_maxval",
                                            sensor_fault().alias("sensor_fault"))


def flag_high_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Each message flagged when its value exceeds its gas's threshold."""
    rows = lookup_gas_threshold(decoded_feed(spark, root), gas_thresholds(spark))
    return rows.select("partition", "offset", "sensor", "value_hrf", "threshold",
                       high_concentration().alias("high_concentration"))


def alert_counts_by_node_date(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages and their range, fault and threshold alerts per node, date and sensor."""
    rows = lookup_gas_threshold(decoded_feed(spark, root).where(F.col("decode_ok")), gas_thresholds(spark))
    return rows.groupBy("node_id", F.to_date("timestamp").alias("event_date"), "sensor").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(out_of_range()).alias("out_of_range_count"),
        F.count_if(sensor_fault()).alias("sensor_fault_count"),
        F.count_if(high_concentration()).alias("high_concentration_count"),
    )


def address_labels(spark: SparkSession, root: str) -> DataFrame:
    """One- and three-word address labels of every location row, as alert lines print them."""
    return typed_locations_job(spark, root).select(
        "node_id", "address", address_label("address", 1).alias("label_1"),
        address_label("address", 3).alias("label_3"),
    )


def feed_delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition and event date: messages, undecodable, re-sent and late (over an hour) ones."""
    return delivery.feed_delivery_profile(tables.read_feed_messages(spark, root))
