"""Live watches fed in parts and out of order, with a restart after each part."""

import os
from datetime import date, datetime, timedelta

import pytest

from citysense.operators.feeds import gas_thresholds
from citysense.plans import messages_sql
from citysense.sources.messages import in_deliveries, read_topic_stream
from citysense.sources.tables import read_feed_messages
from citysense.sources.updates import compact_updates, write_update
from citysense.streaming import jobs, monitors, watches

from table_helpers import duckdb_over, normalized


def fed_backwards(spark, messages, tmp_path, watch, between=lambda path: None):
    """Run a watch over the last third of the topic, then over the middle and the first; returns its sink."""
    topic, sink = str(tmp_path / "topic"), monitors.Sink.under(str(tmp_path / "watch"))
    for delivery in reversed(in_deliveries(messages, 3)):
        delivery.repartition(2).write.mode("append").parquet(topic)
        monitors.run_to_end(watch(read_topic_stream(spark, path=topic, max_files_per_trigger=1), sink), 300)
        between(sink.path)
    return sink.path


def test_silences_do_not_depend_on_the_order_of_messages(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    path = fed_backwards(spark, read_feed_messages(spark, folder), tmp_path, lambda stream, sink: watches.watch_nodes(stream, sink, None),
                         between=lambda path: compact_updates(spark, path, ["node_id"]))
    expected = duckdb_over(folder).execute(messages_sql.STREAM_SILENT_NODES_SQL).fetchall()
    assert normalized(map(tuple, watches.silences(spark, path).collect())) == normalized(expected)


def test_late_messages_correct_the_exposure(spark, data_root, tmp_path):
    folder, thresholds = os.path.join(data_root, "sf0.001"), gas_thresholds(spark)
    path = fed_backwards(spark, read_feed_messages(spark, folder), tmp_path,
                         lambda stream, sink: watches.watch_exposure(stream, thresholds, sink, None))
    whole = jobs.stream_gas_exposure_8h(spark, folder)
    assert normalized(map(tuple, watches.gas_exposure(spark, path, thresholds).collect())) == normalized(map(tuple, whole.collect()))


def test_hourly_means_are_copied_where_they_lie(spark, tmp_path):
    # Made up for the test: hourly means of which one is corrected later, and a store without any.
    def exposure(store, *updates):
        for number, means in enumerate(updates):
            rows = [("n", "o3", date(2026, 3, 1), hour, mean) for hour, mean in means]
            schema = "node_id string, sensor string, event_date date, hour_of_day int, hourly_mean double"
            write_update(spark.createDataFrame(rows, schema), str(tmp_path / store / "summary"), number)
        return watches.gas_exposure(spark, str(tmp_path / store), gas_thresholds(spark))

    found = exposure("some", [(20, 0.0), (21, 1.0), (22, 3.0), (23, 3.0)], [(20, 1.0), (18, 1.0), (19, 3.0)])
    rows = {r["hour_start"]: (r["hours_with_readings"], r["mean_8h"], r["high_exposure"]) for r in found.collect()}
    assert len(rows) == 13
    assert rows[datetime(2026, 3, 1, 22)] == (5, None, None)
    assert rows[datetime(2026, 3, 2, 1)] == (6, 2.0, True)
    assert rows[datetime(2026, 3, 2, 6)] == (1, None, None)
    # Read from the top, the plan copies the means after the last shuffle by node.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning(node_id")
    assert exposure("none").collect() == []


@pytest.mark.parametrize("minutes, silent", [([0, 60, 120], []), ([0, 61], [(0, 61)]), ([0, 30, 200], [(30, 200)])])
def test_silences_begin_after_more_than_an_hour(spark, minutes, silent, tmp_path):
    start = datetime(2026, 3, 1)
    rows = [(start + timedelta(minutes=m), 0, n, "a") for n, m in enumerate(minutes)]
    spans = spark.createDataFrame([("n", r[0], r) for r in rows], "node_id string, start timestamp_ntz, "
                                  "last struct<time: timestamp_ntz, partition: int, offset: bigint, address: string>")
    merged = watches._merge_spans(spans, 3600).first()["spans"]
    found = [((a["last"]["time"] - start).seconds // 60, (b["start"] - start).seconds // 60) for a, b in zip(merged, merged[1:])]
    assert found == silent
