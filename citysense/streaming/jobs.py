"""Streaming jobs over a data set's feed topic, run as a replay.

Each job reads the topic as a stream (`feed_messages` of the data set, or a
Kafka topic in production through `read_topic_stream`), runs the monitor or
aggregate into a checkpointed sink under the shared folder, and returns what
the sink holds once every message is processed.  With `interval`, such as
the monitor's own, the query keeps running and the job returns it at once.

`sink` names the folder for rows and checkpoint.  A job started again with
the same sink goes on where it stopped; without a name it gets a new folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citysense.operators.feeds import gas_thresholds
from citysense.sources import tables
from citysense.sources.messages import in_deliveries, read_topic_stream
from citysense.sources.scratch import new_output_path
from citysense.sources.updates import compact_updates, latest_rows, stored_rows
from citysense.streaming import monitors, watches


EXTREMES_KEYS = ["node_id", "sensor", "hrf_unit", "hour_of_day"]
DELIVERIES = 3


def topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """The data set's feed topic as a stream of messages."""
    return read_topic_stream(spark, path=tables.table_path(root, tables.FEED_MESSAGES))


def _run(spark: SparkSession, name: str, start: Callable[[monitors.Sink], StreamingQuery],
         read: Callable[[str], DataFrame], interval: str | None, sink: str | None) -> DataFrame | StreamingQuery:
    """Start a query into its sink; return it if it keeps running, else wait for its end and read the sink."""
    place = monitors.Sink.under(sink or new_output_path(spark, name))
    query = start(place)
    if interval is not None:
        return query
    monitors.run_to_end(query)
    return read(place.path)


def _append_job(spark: SparkSession, rows: DataFrame, name: str, interval: str | None,
                sink: str | None) -> DataFrame | StreamingQuery:
    return _run(spark, name, lambda place: monitors.start_append(rows, place, interval), spark.read.parquet, interval, sink)


def temperature_range_monitor(spark: SparkSession, root: str, interval: str | None = None,
                              sink: str | None = None) -> DataFrame | StreamingQuery:
    """Every feed message with its range check and alert line."""
    return _append_job(spark, monitors.range_monitor(topic_stream(spark, root)), "range_monitor", interval, sink)


def gas_monitor(spark: SparkSession, root: str, interval: str | None = None,
                sink: str | None = None) -> DataFrame | StreamingQuery:
    """Every feed message with sensor-fault and high-concentration flags and alert line."""
    rows = monitors.gas_monitor(topic_stream(spark, root), gas_thresholds(spark))
    return _append_job(spark, rows, "gas_monitor", interval, sink)


def stream_archive_feed(spark: SparkSession, root: str, interval: str | None = None,
                        sink: str | None = None) -> DataFrame | StreamingQuery:
    """Every feed message decoded and appended, exactly once, to a feed table."""
    return _append_job(spark, monitors.archive_rows(topic_stream(spark, root)), "feed_archive", interval, sink)


def stream_feed_deduplicated(spark: SparkSession, root: str, interval: str | None = None,
                             sink: str | None = None) -> DataFrame | StreamingQuery:
    """The feed archive without re-sent copies, for consumers that must not double-count."""
    messages = topic_stream(spark, root)
    return _run(spark, "feed_unique", lambda place: monitors.start_deduplicated(messages, place, interval),
                lambda path: monitors.deduplicated_feed(spark, path), interval, sink)


def _update_job(spark: SparkSession, rows: DataFrame, name: str, keys: list[str], interval: str | None,
                sink: str | None) -> DataFrame | StreamingQuery:
    return _run(spark, name, lambda place: monitors.start_update(rows, place, interval),
                lambda path: latest_rows(spark, path, keys, rows.schema), interval, sink)


def stream_concentration_extremes_hourly(spark: SparkSession, root: str, interval: str | None = None,
                                         sink: str | None = None) -> DataFrame | StreamingQuery:
    """Running per-node gas maxima and minima by hour of day, after all messages."""
    rows = monitors.concentration_extremes_hourly(topic_stream(spark, root))
    return _update_job(spark, rows, "gas_extremes", EXTREMES_KEYS, interval, sink)


def stream_gas_alert_counts_by_node(spark: SparkSession, root: str, interval: str | None = None,
                                    sink: str | None = None) -> DataFrame | StreamingQuery:
    """Running per-node message, fault and warning counts, after all messages."""
    rows = monitors.gas_alert_counts_by_node(topic_stream(spark, root), gas_thresholds(spark))
    return _update_job(spark, rows, "gas_alert_counts", ["node_id"], interval, sink)


def stream_latest_readings(spark: SparkSession, root: str, interval: str | None = None,
                           sink: str | None = None) -> DataFrame | StreamingQuery:
    """Live status: the latest reading of every channel of every node with its alert flags, after all messages."""
    rows = monitors.latest_readings(topic_stream(spark, root), gas_thresholds(spark))
    return _update_job(spark, rows, "latest_readings", monitors.CHANNEL, interval, sink)


def stream_silent_nodes(spark: SparkSession, root: str, interval: str | None = None,
                        sink: str | None = None) -> DataFrame | StreamingQuery:
    """Each time a node fell silent for over an hour: since when, until when, and its last address."""
    messages = topic_stream(spark, root)
    return _run(spark, "heard_nodes", lambda place: watches.watch_nodes(messages, place, interval),
                lambda path: watches.silences(spark, path), interval, sink)


def stream_gas_exposure_8h(spark: SparkSession, root: str, interval: str | None = None,
                           sink: str | None = None) -> DataFrame | StreamingQuery:
    """Each node's 8-hour mean gas concentration hour by hour, corrected as late messages arrive."""
    messages, thresholds = topic_stream(spark, root), gas_thresholds(spark)
    return _run(spark, "gas_exposure", lambda place: watches.watch_exposure(messages, thresholds, place, interval),
                lambda path: watches.gas_exposure(spark, path, thresholds), interval, sink)


def compact_running_aggregates(spark: SparkSession, root: str, deliveries: int = DELIVERIES) -> DataFrame:
    """Run both running aggregates with stops in between, and compact what they stored at every stop.

    The topic arrives in deliveries by broker time.  After each, the streams resume from their checkpoints, take in the
    new messages and stop, and their outdated states are dropped.  Returns the stored rows of both, tagged with the
    name of their query.
    """
    topic, thresholds = new_output_path(spark, "topic"), gas_thresholds(spark)
    aggregates = {
        "stream_concentration_extremes_hourly": (monitors.concentration_extremes_hourly, EXTREMES_KEYS),
        "stream_gas_alert_counts_by_node": (lambda stream: monitors.gas_alert_counts_by_node(stream, thresholds), ["node_id"]),
    }
    sinks = {name: monitors.Sink.under(new_output_path(spark, name)) for name in aggregates}
    for delivery in in_deliveries(tables.read_feed_messages(spark, root), deliveries):
        delivery.write.mode("append").parquet(topic)
        running = [monitors.start_update(aggregate(read_topic_stream(spark, path=topic)), sinks[name], None)
                   for name, (aggregate, _) in aggregates.items()]
        for query in running:
            monitors.run_to_end(query)
        for name, (_, keys) in aggregates.items():
            compact_updates(spark, sinks[name].path, keys)
    extremes, counts = (stored_rows(spark, sinks[name].path).withColumn("result", F.lit(name)) for name in aggregates)
    return extremes.unionByName(counts.withColumnRenamed("messages", "message_count"), allowMissingColumns=True).select(
        "result", *EXTREMES_KEYS, "message_count", "max_value", "min_value", "sensor_faults", "high_concentrations")


def stream_preview(spark: SparkSession, root: str) -> DataFrame:
    """Console preview of both monitors: 25 rows per batch of range alerts, 9 of gas alerts.

    Returns the previewed rows with their monitor and batch.
    """
    messages = topic_stream(spark, root)
    runs = [
        ("temperature", monitors.range_monitor(messages), monitors.TEMPERATURE_PREVIEW_ROWS),
        ("gas", monitors.gas_monitor(messages, gas_thresholds(spark)), monitors.GAS_PREVIEW_ROWS),
    ]
    out = None
    for monitor, rows, n in runs:
        sink = monitors.Sink.under(new_output_path(spark, f"preview_{monitor}"))
        monitors.run_to_end(monitors.start_preview(rows, sink, n, None))
        shown = spark.read.parquet(sink.path).select(
            F.lit(monitor).alias("monitor"), "batch_id", "partition", "offset", "line")
        out = shown if out is None else out.unionByName(shown)
    return out
