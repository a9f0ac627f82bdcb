"""Tables kept as updates: compaction, interrupted runs, and the feed summary built on them."""

import os

import pytest
from pyspark.sql import functions as F

from citysense.operators.feeds import gas_thresholds
from citysense.plans import summary
from citysense.sources import scratch, unique_messages
from citysense.sources.messages import in_deliveries, read_topic_stream
from citysense.sources.tables import read_feed_messages
from citysense.sources.updates import compact_updates, latest_rows, stored_rows, write_update
from citysense.streaming import monitors

from table_helpers import normalized


def rows_of(df):
    return normalized(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def messages(spark, data_root):
    return read_feed_messages(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    for number, values in enumerate([{"a": 1, "b": 1, None: 1}, {"a": 2, "c": 2}, {"b": 3, None: 3}]):
        write_update(spark.createDataFrame(list(values.items()), "name string, value long"), path, number)
    return path


CURRENT = [("a", 2), ("b", 3), ("c", 2), (None, 3)]


def test_compaction_leaves_one_row_per_key(spark, table):
    assert rows_of(latest_rows(spark, table, ["name"])) == normalized(CURRENT)
    assert stored_rows(spark, table).count() == 7
    assert compact_updates(spark, table, ["name"]) == []
    assert compact_updates(spark, table, ["name"]) == []
    assert rows_of(stored_rows(spark, table).select("name", "value")) == normalized(CURRENT)
    assert [f for f in os.listdir(table) if f.startswith("batch_id")] == []
    write_update(spark.createDataFrame([("a", 9)], "name string, value long"), table, 3)
    assert rows_of(latest_rows(spark, table, ["name"])) == normalized([("a", 9), *CURRENT[1:]])


def test_compaction_stopped_before_or_after_the_snapshot_is_complete(spark, table, monkeypatch):
    half = os.path.join(table, "compacted-2-half")
    spark.createDataFrame([("a", 2)], "name string, value long").write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    assert rows_of(latest_rows(spark, table, ["name"])) == normalized(CURRENT)

    # Folders of other runs stay where they are, but nothing reads them any more.
    monkeypatch.setattr(scratch, "_own_folders", set())
    left = compact_updates(spark, table, ["name"])
    assert sorted(map(os.path.basename, left)) == ["batch_id=0", "batch_id=1", "batch_id=2", "compacted-2-half"]
    assert all(map(os.path.isdir, left))
    assert rows_of(stored_rows(spark, table).select("name", "value")) == normalized(CURRENT)
    assert sorted(compact_updates(spark, table, ["name"])) == sorted(left)


def test_status_table_does_not_depend_on_batches_or_their_order(spark, messages, tmp_path):
    thresholds = gas_thresholds(spark)
    expected = rows_of(monitors.latest_readings(messages, thresholds))
    topic, sink = str(tmp_path / "topic"), monitors.Sink.under(str(tmp_path / "status"))
    for delivery in reversed(in_deliveries(messages, 3)):
        delivery.write.mode("append").parquet(topic)
        rows = monitors.latest_readings(read_topic_stream(spark, path=topic, max_files_per_trigger=1), thresholds)
        monitors.run_to_end(monitors.start_update(rows, sink, None), 300)
        compact_updates(spark, sink.path, monitors.CHANNEL)
    assert rows_of(latest_rows(spark, sink.path, monitors.CHANNEL)) == expected


def test_summary_is_the_same_however_the_feed_is_cut_and_however_often_it_arrives(spark, messages, tmp_path):
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    summary.add_delivery(spark, messages, whole)
    first, second, third = in_deliveries(messages, 3)
    for delivery in (second, first, second, third, first):
        summary.add_delivery(spark, delivery, parts)
    assert rows_of(summary.feed_summary(spark, parts)) == rows_of(summary.feed_summary(spark, whole))


def test_summary_after_a_run_that_stopped_halfway(spark, messages, tmp_path, monkeypatch):
    store, whole = str(tmp_path / "store"), str(tmp_path / "whole")
    first, second = in_deliveries(messages, 2)
    summary.add_delivery(spark, first, store)
    before = rows_of(summary.feed_summary(spark, store))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(unique_messages, "write_update", stop)
        with pytest.raises(InterruptedError):
            summary.add_delivery(spark, second, store)
    assert rows_of(summary.feed_summary(spark, store)) == before
    summary.add_delivery(spark, second, store)
    summary.add_delivery(spark, messages, whole)
    assert rows_of(summary.feed_summary(spark, store)) == rows_of(summary.feed_summary(spark, whole))


def test_a_delivery_rewrites_only_the_dates_that_it_touches(spark, messages, tmp_path):
    store = str(tmp_path / "store")
    summary.add_delivery(spark, messages, store)
    one_day = messages.where(F.col("key").cast("string").startswith("2026-03-05"))
    summary.add_delivery(spark, one_day, store)
    rewritten = stored_rows(spark, f"{store}/summary").where("batch_id = 1").select("event_date").distinct().collect()
    assert [str(r["event_date"]) for r in rewritten] == ["2026-03-05"]


def test_a_summary_of_nothing(spark, messages, tmp_path):
    store = str(tmp_path / "store")
    summary.add_delivery(spark, messages.limit(0), store)
    assert summary.feed_summary(spark, store).count() == 0
