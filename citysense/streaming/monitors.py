"""Live monitors and running aggregates over the feed topic (Structured Streaming).

Every transform here is the same column logic the batch jobs use, applied to
a streaming DataFrame of topic messages (`key, value, partition, offset,
...`), so a monitor over a replayed topic equals the batch rules row for row.

- The range monitor and the gas monitor annotate every message (nothing is
  filtered) and append rows to a sink.  The gas monitor joins the small
  threshold table as a static side.
- The archive appends every decoded message to a table.
- Running aggregates keep per-key state and emit the updated keys each
  micro-batch; their key space (nodes x sensors x hours) is bounded, so no
  watermark is needed for the state to stay small.

All sinks are checkpointed: a stopped query restarts from its checkpoint
with no lost or repeated rows.  Append sinks use Spark's transactional file
sink; update sinks write each micro-batch under its batch id with overwrite,
so a retried batch replaces its own output rather than adding to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from citysense.functions.alerts import (
    gas_alert_line,
    high_concentration,
    out_of_range,
    range_alert_line,
    sensor_fault,
)
from citysense.functions.parsing import parse_timestamp
from citysense.operators.decode import decode_messages
from citysense.operators.delivery import message_digest
from citysense.operators.feeds import lookup_gas_threshold
from citysense.sources.messages import MESSAGE_SCHEMA
from citysense.sources.updates import write_update

# Micro-batch intervals of the two monitors.
TEMPERATURE_INTERVAL = "30 seconds"
GAS_INTERVAL = "10 seconds"
# Rows each monitor shows per micro-batch on the console.
TEMPERATURE_PREVIEW_ROWS = 25
GAS_PREVIEW_ROWS = 9


def range_monitor(messages: DataFrame) -> DataFrame:
    """Decoded messages with `out_of_range` and the range monitor's alert line."""
    rows = decode_messages(messages, keep_value_text=True).withColumn("out_of_range", out_of_range())
    return rows.withColumn("line", range_alert_line()).drop("value_text")


def gas_monitor(messages: DataFrame, thresholds: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decoded messages with threshold, `sensor_fault`, `high_concentration` and the gas alert line.

    Columns of `messages` named in `carry` are passed on.
    """
    rows = lookup_gas_threshold(decode_messages(messages, keep_value_text=True, carry=carry), thresholds)
    rows = rows.withColumn("sensor_fault", sensor_fault()).withColumn("high_concentration", high_concentration())
    return rows.withColumn("line", gas_alert_line()).drop("value_text")


def archive_rows(messages: DataFrame) -> DataFrame:
    """Every message decoded, undecodable ones included."""
    return decode_messages(messages)


DEDUPLICATED_COLUMNS = ["event_key", "decode_ok", "timestamp", "node_id", "sensor", "parameter", "value_hrf",
                        "hrf_unit", "hrf_minval", "hrf_maxval", "address", "latitude", "longitude"]


def concentration_extremes_hourly(messages: DataFrame) -> DataFrame:
    """Running per-node gas maxima and minima by hour of day."""
    rows = decode_messages(messages).where(F.col("decode_ok") & (F.col("parameter") == "concentration"))
    return rows.groupBy("node_id", "sensor", "hrf_unit", F.hour("timestamp").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.max("value_hrf").alias("max_value"),
        F.min("value_hrf").alias("min_value"),
    )


def gas_alert_counts_by_node(messages: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Running per-node counts of messages, sensor faults and high-concentration warnings."""
    rows = gas_monitor(messages, thresholds).where(F.col("decode_ok"))
    return rows.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("sensor_fault")).alias("sensor_faults"),
        F.count_if(F.col("high_concentration")).alias("high_concentrations"),
    )


CHANNEL = ["node_id", "sensor", "parameter"]
STATUS_VALUES = ["timestamp", "value_hrf", "hrf_unit", "address", "latitude", "longitude",
                 "sensor_fault", "high_concentration", "partition", "offset"]


def latest_readings(messages: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Running status: each channel's message with the latest event time, with its alert flags.

    Of several at that time, the one that the broker received last counts, then the one of the highest partition and
    offset.  The state is one message per channel, so late messages need no watermark and never replace a newer one.
    """
    rows = gas_monitor(messages.withColumn("received_at", F.col("timestamp")), thresholds, carry=("received_at",))
    newest = F.max_by(F.struct(*STATUS_VALUES), F.struct("timestamp", "received_at", "partition", "offset"))
    status = rows.where(F.col("decode_ok") & F.col("timestamp").isNotNull()).groupBy(*CHANNEL).agg(newest.alias("newest"))
    return status.select(*CHANNEL, "newest.*")


@dataclass(frozen=True)
class Sink:
    """Where a streaming query writes: its output folder and its checkpoint folder."""

    path: str
    checkpoint: str

    @staticmethod
    def under(base: str) -> "Sink":
        return Sink(f"{base}/rows", f"{base}/checkpoint")


def trigger(writer, interval: str | None):
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


def start_append(rows: DataFrame, sink: Sink, interval: str | None, name: str | None = None) -> StreamingQuery:
    """Append every row to a Parquet folder, checkpointed.

    `interval` is a processing-time trigger such as "10 seconds"; None
    processes what is available now and stops (a replay or a catch-up run).
    """
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", sink.checkpoint)
    if name:
        writer = writer.queryName(name)
    return trigger(writer, interval).start(sink.path)


def start_update(rows: DataFrame, sink: Sink, interval: str | None, name: str | None = None) -> StreamingQuery:
    """Write each micro-batch's updated groups under `batch_id=<n>`, checkpointed.

    Overwriting the batch's own folder makes a retried batch idempotent; `updates.latest_rows` reads the current
    state back, also while the query runs, and `updates.compact_updates` drops outdated states between two runs.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_update(batch, sink.path, batch_id)

    writer = rows.writeStream.outputMode("update").option("checkpointLocation", sink.checkpoint)
    if name:
        writer = writer.queryName(name)
    return trigger(writer.foreachBatch(write_batch), interval).start()


def start_deduplicated(messages: DataFrame, sink: Sink, interval: str | None) -> StreamingQuery:
    """Archive decoded messages without re-sent copies (same key and value), however late either copy arrives.

    Each micro-batch drops its own copies, then those already written for the
    same event dates, so nothing is held in state and no message is too late.
    Which copy survives is not defined; `deduplicated_feed` reads the result.
    """
    day = F.coalesce(F.date_format(parse_timestamp(F.col("key").cast("string")), "yyyy-MM-dd"), F.lit("none"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("event_date", day)
        unique = dated.dropDuplicates(["key", "value"]).withColumn("copy", message_digest())
        rows = decode_messages(unique, carry=("copy", "event_date"))
        if batch_id:
            # The batch's few event dates keep the rest of the archive out of the scan.
            dates = [r["event_date"] for r in dated.select("event_date").distinct().collect()]
            written = _archive(batch.sparkSession, sink.path).where(F.col("event_date").isin(dates) & (F.col("batch_id") < batch_id))
            rows = rows.join(written, ["event_date", "copy"], "left_anti")
        rows.write.mode("overwrite").partitionBy("event_date").parquet(f"{sink.path}/batch_id={batch_id}")

    writer = messages.writeStream.outputMode("append").option("checkpointLocation", sink.checkpoint)
    return trigger(writer.foreachBatch(write_batch), interval).start()


def _archive(spark: SparkSession, path: str) -> DataFrame:
    """What `start_deduplicated` has stored, read by a known schema since it may hold no rows yet."""
    decoded = decode_messages(spark.createDataFrame([], MESSAGE_SCHEMA)).schema
    schema = StructType(list(decoded)).add("copy", "string").add("event_date", "string").add("batch_id", "long")
    return spark.read.schema(schema).parquet(path)


def deduplicated_feed(spark: SparkSession, path: str) -> DataFrame:
    """The rows that `start_deduplicated` has written."""
    return _archive(spark, path).select(*DEDUPLICATED_COLUMNS)


def start_preview(rows: DataFrame, sink: Sink, rows_per_batch: int, interval: str | None,
                  console: bool = True) -> StreamingQuery:
    """Show the first rows of every micro-batch (by partition and offset) and keep them.

    Only the preview is capped; it is meant to run beside a monitor whose
    sink receives every row.
    """
    def show_batch(batch: DataFrame, batch_id: int) -> None:
        head = batch.orderBy("partition", "offset").limit(rows_per_batch)
        if console:
            head.select("line").show(rows_per_batch, truncate=False)
        head.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{sink.path}/batch={batch_id}")

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", sink.checkpoint)
    return trigger(writer.foreachBatch(show_batch), interval).start()


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an available-now query to finish; raise its error if it failed."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_seconds}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
