"""Delivery health of the feed topic: volume, undecodable, re-sent and late messages.

The live monitors see the topic as the broker delivers it.  This profile
tells, per topic partition and event date, how much of that delivery is
usable: messages that cannot be decoded, re-sent copies of a message already
delivered (same key and value, on any partition) and messages that reached
the broker long after their event time.

Scale: messages are first aggregated per (partition, key, value), a
map-side-combined hash aggregation (the earliest copy is kept as one packed
number, a fixed-width buffer), so a message re-sent many times is one row
per partition.  Finding the first copy of each message is then a window over
at most one row per topic partition, never over the copies themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from citysense.functions.parsing import parse_timestamp
from citysense.operators.decode import decodable

# A message is late when the broker received it more than this long after its event time.
LATE_AFTER_SECONDS = 3600
# Offsets are below this, so (broker microsecond, offset) packs into one DECIMAL(38,0) in order.
_OFFSET_SPAN = 10**19
_EPOCH = "1970-01-01 00:00:00"


def event_time(key: str = "key") -> Column:
    """The message key, the event time as `YYYY-MM-DD HH:MM:SS` text, as TIMESTAMP_NTZ."""
    return parse_timestamp(F.col(key).cast("string"))


def message_digest() -> Column:
    """A digest that is equal for messages with the same key and value bytes, NULL equal to NULL, and no others."""
    part = lambda c: F.coalesce(F.hex(c), F.lit("-"))
    return F.sha2(F.concat(part("key"), F.lit("|"), part("value")), 256)


def broker_time(messages: DataFrame, zone: str = "UTC") -> Column:
    """The broker receive time without zone: as wall-clock time in `zone` if it is an instant, else as stored."""
    if isinstance(messages.schema["timestamp"].dataType, TimestampNTZType):
        return F.col("timestamp")
    return F.convert_timezone(None, F.lit(zone), F.col("timestamp"))


def delivery_lag_seconds(messages: DataFrame, zone: str = "UTC") -> Column:
    """Seconds (DECIMAL, to the microsecond) from the event time to the broker receive time.

    Event times are local times without zone.  A broker time that carries a
    zone (a Kafka source gives an instant) is first turned into wall-clock
    time in `zone`, the city's zone, so the result does not depend on the
    session time zone; a broker time without zone is taken as wall-clock time
    in the same frame as the event times.  The difference of two zone-less
    times is an exact interval that no daylight-saving change affects.
    """
    return (broker_time(messages, zone) - event_time()).cast("interval second").cast("decimal(38,6)")


def broker_micros(messages: DataFrame) -> Column:
    """The broker time in microseconds since 1970 (as written, for a time without zone)."""
    broker = F.col("timestamp")
    if isinstance(messages.schema["timestamp"].dataType, TimestampNTZType):
        seconds = (broker - F.lit(_EPOCH).cast("timestamp_ntz")).cast("interval second").cast("decimal(38,6)")
        return (seconds * F.lit(1_000_000)).cast("decimal(38,0)")
    return F.unix_micros(broker).cast("decimal(38,0)")


def feed_delivery_profile(messages: DataFrame, zone: str = "UTC",
                          late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per topic, partition and event date: messages, undecodable, re-sent and late ones.

    `messages` has the topic's columns (key, value, topic, partition, offset,
    timestamp).  event_date is the date of the key's event time (NULL when the
    key is NULL or not a time).  The first copy of a message is the one the
    broker received first (then lowest partition, then offset); every later
    copy with the same key and value, NULL equal to NULL, counts as re-sent
    on its own partition.  A message is late when it arrived more than
    `late_after_seconds` after its event time (see `delivery_lag_seconds` for
    `zone`); max_lag_seconds is the largest delay, in whole seconds.
    """
    lag = delivery_lag_seconds(messages, zone)
    span = F.lit(str(_OFFSET_SPAN)).cast("decimal(20,0)")
    per_copy_group = messages.groupBy("topic", "partition", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(broker_micros(messages) * span + F.col("offset")).alias("first_here"),
        F.count_if(lag > F.lit(late_after_seconds)).alias("late"),
        F.max(lag).alias("max_lag"),
    )
    micros = F.floor(F.col("first_here") / span)
    first_key = F.struct(micros, F.col("partition"), F.col("first_here") - micros * span)
    same_message = Window.partitionBy("topic", "key", "value")
    marked = per_copy_group.select(
        "topic", "partition", "copies", "late", "max_lag",
        event_time().alias("event_time"),
        decodable().alias("decode_ok"),
        (first_key == F.min(first_key).over(same_message)).alias("holds_first"),
    )
    return marked.groupBy("topic", "partition", F.to_date("event_time").alias("event_date")).agg(
        F.sum("copies").alias("messages"),
        F.sum(F.when(~F.col("decode_ok"), F.col("copies")).otherwise(0)).alias("undecodable"),
        F.sum(F.col("copies") - F.when(F.col("holds_first"), 1).otherwise(0)).alias("resent"),
        F.sum("late").alias("late"),
        F.floor(F.max("max_lag")).alias("max_lag_seconds"),
    ).select(
        "topic", "partition", "event_date",
        *[F.col(c).cast("bigint").alias(c) for c in ["messages", "undecodable", "resent", "late", "max_lag_seconds"]],
    )
