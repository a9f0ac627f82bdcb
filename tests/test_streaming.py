"""Streaming monitors over a topic folder: equal to batch, exactly once across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from citysense.operators.feeds import gas_thresholds
from citysense.sources.messages import MESSAGE_SCHEMA, read_topic_stream
from citysense.sources.updates import latest_rows
from citysense.streaming import jobs, monitors

from table_helpers import normalized


@pytest.fixture(scope="module")
def topic_parts(spark, data_root, tmp_path_factory):
    """The sf0.001 topic split into three Parquet files, to be delivered one by one."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(data_root, "sf0.001", "feed_messages.parquet"))
    staged = tmp_path_factory.mktemp("staged")
    parts = []
    for i in range(3):
        out = str(staged / f"part{i}")
        messages.where(F.pmod(F.col("offset"), F.lit(3)) == i).coalesce(1).write.parquet(out)
        parts.append(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")))
    return messages, parts


def deliver(parts, topic):
    os.makedirs(topic, exist_ok=True)
    for p in parts:
        os.link(p, os.path.join(topic, os.path.basename(os.path.dirname(p)) + ".parquet"))


def test_range_monitor_restart_is_exactly_once(spark, topic_parts, tmp_path):
    messages, parts = topic_parts
    topic, sink = str(tmp_path / "topic"), monitors.Sink.under(str(tmp_path / "monitor"))

    deliver(parts[:2], topic)
    stream = read_topic_stream(spark, path=topic, max_files_per_trigger=1)
    monitors.run_to_end(monitors.start_append(monitors.range_monitor(stream), sink, None), 300)
    first = spark.read.parquet(sink.path).count()

    deliver(parts[2:], topic)
    stream = read_topic_stream(spark, path=topic, max_files_per_trigger=1)
    monitors.run_to_end(monitors.start_append(monitors.range_monitor(stream), sink, None), 300)
    monitors.run_to_end(monitors.start_append(monitors.range_monitor(stream), sink, None), 300)

    got = spark.read.parquet(sink.path)
    assert first < messages.count()
    assert got.count() == messages.count()
    batch = monitors.range_monitor(messages)
    assert normalized(tuple(r) for r in got.select(*batch.columns).collect()) == \
        normalized(tuple(r) for r in batch.collect())


def test_running_counts_survive_restart(spark, topic_parts, tmp_path):
    messages, parts = topic_parts
    topic, sink = str(tmp_path / "topic"), monitors.Sink.under(str(tmp_path / "counts"))
    thresholds = gas_thresholds(spark)
    for chunk in (parts[:1], parts[1:]):
        deliver(chunk, topic)
        stream = read_topic_stream(spark, path=topic, max_files_per_trigger=1)
        rows = monitors.gas_alert_counts_by_node(stream, thresholds)
        monitors.run_to_end(monitors.start_update(rows, sink, None), 300)
    got = latest_rows(spark, sink.path, ["node_id"])
    expected = monitors.gas_alert_counts_by_node(messages, thresholds)
    assert normalized(tuple(r) for r in got.select(*expected.columns).collect()) == \
        normalized(tuple(r) for r in expected.collect())


def test_preview_shows_first_rows_of_each_batch(spark, topic_parts, tmp_path):
    messages, parts = topic_parts
    topic, sink = str(tmp_path / "topic"), monitors.Sink.under(str(tmp_path / "preview"))
    deliver(parts, topic)
    stream = read_topic_stream(spark, path=topic, max_files_per_trigger=1)
    monitors.run_to_end(monitors.start_preview(monitors.range_monitor(stream), sink, 9, None, console=False), 300)
    shown = spark.read.parquet(sink.path)
    batches = sorted(r.batch_id for r in shown.select("batch_id").distinct().collect())
    assert len(batches) == len(parts)
    expected = []
    for part in parts:
        head = spark.read.parquet(part).orderBy("partition", "offset").limit(9).collect()
        expected.append([(r.partition, r.offset) for r in head])
    got = sorted([sorted((r.partition, r.offset) for r in shown.where(F.col("batch_id") == b).collect())
                  for b in batches])
    assert got == sorted(sorted(e) for e in expected)


def test_deduplication_drops_copies_across_batches_and_restarts(spark, data_root, tmp_path):
    """The topic in three broker-time slices, the newest first, so that the others are weeks late; with a restart."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(data_root, "sf0.001", "feed_messages.parquet"))
    # Cut the broker-time line between the two copies of two re-sent messages, so those copies
    # land in different micro-batches.
    copies = sorted((r.lo, r.hi) for r in messages.groupBy("key", "value").agg(
        F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"), F.count(F.lit(1)).alias("n")).where("n > 1").collect())
    assert len(copies) >= 2
    cuts = sorted(lo + (hi - lo) / 2 for lo, hi in (copies[len(copies) // 3], copies[2 * len(copies) // 3]))
    slices = [F.col("timestamp") < F.lit(cuts[0]),
              (F.col("timestamp") >= F.lit(cuts[0])) & (F.col("timestamp") < F.lit(cuts[1])),
              F.col("timestamp") >= F.lit(cuts[1])]
    parts = []
    for i, cond in enumerate(slices):
        out = str(tmp_path / "staged" / f"part{i}")
        messages.where(cond).coalesce(1).write.parquet(out)
        parts.append(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")))

    topic, sink = str(tmp_path / "topic"), monitors.Sink.under(str(tmp_path / "unique"))
    for chunk in ([parts[2], parts[0]], [parts[1]]):
        deliver(chunk, topic)
        stream = read_topic_stream(spark, path=topic, max_files_per_trigger=1)
        monitors.run_to_end(monitors.start_deduplicated(stream, sink, None), 300)
    got = monitors.deduplicated_feed(spark, sink.path)
    expected = monitors.archive_rows(messages.dropDuplicates(["key", "value"])).select(*monitors.DEDUPLICATED_COLUMNS)
    assert normalized(tuple(r) for r in got.select(*expected.columns).collect()) == \
        normalized(tuple(r) for r in expected.collect())


def test_deduplication_of_an_empty_topic(spark, tmp_path):
    topic, sink = str(tmp_path / "topic"), monitors.Sink.under(str(tmp_path / "unique"))
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(topic)
    monitors.run_to_end(monitors.start_deduplicated(read_topic_stream(spark, path=topic), sink, None), 300)
    assert monitors.deduplicated_feed(spark, sink.path).count() == 0


def test_a_job_with_a_named_sink_resumes_and_one_with_an_interval_keeps_running(spark, data_root, tmp_path):
    folder, sink = os.path.join(data_root, "sf0.001"), str(tmp_path / "archive")
    rows = jobs.stream_archive_feed(spark, folder, sink=sink).count()
    assert rows > 0
    assert jobs.stream_archive_feed(spark, folder, sink=sink).count() == rows
    query = jobs.stream_archive_feed(spark, folder, interval="1 second", sink=str(tmp_path / "live"))
    assert query.isActive
    query.processAllAvailable()
    query.stop()
    assert spark.read.parquet(str(tmp_path / "live" / "rows")).count() == rows
