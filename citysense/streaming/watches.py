"""Live watches over the feed that need its history: silent nodes, and lasting gas exposure.

Both keep small tables beside the stream that later messages correct, so that neither the order nor the batches in
which messages arrive matter, and no message is too late.  The tables can be read while the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citysense.functions.rounding import exact_mean
from citysense.operators.clean import AVERAGED_HOURS
from citysense.operators.decode import decode_messages
from citysense.operators.delivery import broker_time, message_digest
from citysense.operators.feeds import lookup_gas_threshold
from citysense.operators.joins import dealt_in_parts
from citysense.sources.messages import MESSAGE_SCHEMA
from citysense.sources.unique_messages import add_messages, read_summary
from citysense.sources.updates import latest_rows, write_update
from citysense.streaming.monitors import Sink, gas_monitor, trigger

# A node is silent after this many seconds without a message.
SILENT_AFTER_SECONDS = 3600
LEAST_HOURS = 6
# Hourly means in one part; each is copied into the eight hours that it counts for.
HOURS_IN_PART = 25_000
NODE_SPANS = "node_id string, spans array<struct<start: timestamp_ntz, last: " \
             "struct<time: timestamp_ntz, partition: int, offset: bigint, address: string>>>"


def _merge_spans(spans: DataFrame, silent_after: int) -> DataFrame:
    """Spans (node_id, start, last) of one node joined where no silence lies between them, as one row per node."""
    in_time = Window.partitionBy("node_id").orderBy("start", "last")
    before = F.max("last.time").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = before.isNull() | (F.col("start") > before + F.make_dt_interval(secs=F.lit(silent_after)))
    numbered = spans.withColumn("starts", starts.cast("int")).withColumn("number", F.sum("starts").over(in_time))
    merged = numbered.groupBy("node_id", "number").agg(F.min("start").alias("start"), F.max("last").alias("last"))
    return merged.groupBy("node_id").agg(F.array_sort(F.collect_list(F.struct("start", "last"))).alias("spans"))


def watch_nodes(messages: DataFrame, sink: Sink, interval: str | None, silent_after: int = SILENT_AFTER_SECONDS,
                zone: str = "UTC") -> StreamingQuery:
    """Keep the spans of time in which each node was heard, by broker time; `silences` reads what lies between them.

    A batch is first reduced to one span per node and clock stretch of `silent_after` seconds, inside which there can
    be no silence, so that a busy node costs a few rows.  The row without a node holds the span of the whole topic.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        heard = decode_messages(batch.withColumn("time", broker_time(batch, zone)), carry=("time",))
        since = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time"))
        stretch = F.floor(since / silent_after)
        last = F.max(F.struct("time", "partition", "offset", "address"))
        spans = heard.where("node_id is not null").groupBy("node_id", stretch.alias("stretch")).agg(
            F.min("time").alias("start"), last.alias("last")).drop("stretch")
        topic = heard.agg(F.min("time").alias("start"), last.alias("last")).where("start is not null").select(
            F.lit(None).cast("string").alias("node_id"), "start", "last")
        new = spans.unionByName(topic)
        known = latest_rows(spark, sink.path, ["node_id"], NODE_SPANS, before=batch_id)
        again = known.join(new.select("node_id").distinct(), known["node_id"].eqNullSafe(new["node_id"]), "left_semi")
        write_update(_merge_spans(new.unionByName(again.select("node_id", F.inline("spans"))), silent_after), sink.path, batch_id)

    writer = messages.writeStream.outputMode("append").option("checkpointLocation", sink.checkpoint)
    return trigger(writer.foreachBatch(write_batch), interval).start()


def silences(spark: SparkSession, path: str, silent_after: int = SILENT_AFTER_SECONDS) -> DataFrame:
    """Every silence so far, those that still last included: since when, until when, and the node's last address."""
    nodes = latest_rows(spark, path, ["node_id"], NODE_SPANS)
    now = nodes.where("node_id is null").select(F.array_max("spans.last.time").alias("now"))
    following = F.transform("spans", lambda s, i: F.struct(
        s["last"]["time"].alias("silent_since"), F.get(F.col("spans"), i + 1)["start"].alias("heard_again_at"), s["last"]["address"].alias("address")))
    # One row with the latest time of the topic.
    gaps = nodes.where("node_id is not null").select("node_id", F.inline(following)).join(F.broadcast(now))
    lasting = F.col("now") > F.col("silent_since") + F.make_dt_interval(secs=F.lit(silent_after))
    return gaps.where(F.col("heard_again_at").isNotNull() | lasting).drop("now").select(
        "node_id", "silent_since", "heard_again_at", "address")


HOUR = ["event_date", "hour_of_day"]


def sound_gas_messages(messages: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The gas readings in a batch of messages that count for exposure, with their hour and a digest of the message."""
    marked = messages.withColumn("received_on", F.to_date("timestamp")).withColumn("copy", message_digest())
    rows = gas_monitor(marked, thresholds, carry=("received_on", "copy")).where(
        (F.col("parameter") == "concentration") & ~F.coalesce("sensor_fault", F.lit(False)))
    return rows.dropna(subset=["timestamp", "node_id", "sensor", "value_hrf"]).select(
        "copy", "received_on", "node_id", "sensor", "value_hrf", F.to_date("timestamp").alias(HOUR[0]), F.hour("timestamp").alias(HOUR[1]))


def _hourly_means(messages: DataFrame) -> DataFrame:
    return messages.groupBy("node_id", "sensor", *HOUR).agg(exact_mean("value_hrf").alias("hourly_mean"))


def watch_exposure(messages: DataFrame, thresholds: DataFrame, sink: Sink, interval: str | None) -> StreamingQuery:
    """Keep each node's hourly mean gas concentrations, copies counted once; `gas_exposure` reads the 8-hour means."""
    def write_batch(batch: DataFrame, _: int) -> None:
        add_messages(batch.sparkSession, sound_gas_messages(batch, thresholds), HOUR, _hourly_means, sink.path)

    writer = messages.writeStream.outputMode("append").option("checkpointLocation", sink.checkpoint)
    return trigger(writer.foreachBatch(write_batch), interval).start()


def gas_exposure(spark: SparkSession, path: str, thresholds: DataFrame, least_hours: int = LEAST_HOURS) -> DataFrame:
    """The mean gas concentration of each clock hour and the seven before it, and whether it exceeds the threshold.

    The mean of fewer than `least_hours` hours is NULL.
    """
    nothing = sound_gas_messages(spark.createDataFrame([], MESSAGE_SCHEMA), thresholds)
    hourly = read_summary(spark, path, ["node_id", "sensor", *HOUR], _hourly_means(nothing).schema)
    hourly = dealt_in_parts(hourly, ["node_id", "sensor"], HOURS_IN_PART)  # the copies made below stay where they are
    start = F.col("event_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour_of_day") + F.col("later"))
    ends = hourly.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(AVERAGED_HOURS - 1)))).groupBy(
        "node_id", "sensor", start.alias("hour_start")).agg(
        F.count("*").alias("hours_with_readings"), exact_mean("hourly_mean").alias("mean"))
    mean = F.when(F.col("hours_with_readings") >= least_hours, F.col("mean"))
    rows = lookup_gas_threshold(ends.withColumn("mean_8h", mean).drop("mean"), thresholds)
    return rows.withColumn("high_exposure", F.col("mean_8h") > F.col("threshold"))
