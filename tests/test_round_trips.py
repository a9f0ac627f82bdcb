"""Laws that have no single SQL answer: file and message round trips, batch equal to live, approximations."""

import math
import os
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from citysense.operators.decode import decode_messages
from citysense.operators.feeds import gas_thresholds
from citysense.operators.quantiles import quantiles_between
from citysense.plans import clean, feeds, quality
from citysense.plans.enrichment import temperature_readings, typed_readings_job
from citysense.sources.messages import encode_feed, publish_to_folder, read_topic_stream
from citysense.sources.tables import FEED_COLUMNS
from citysense.streaming import monitors

NUMERIC = ["value_hrf", "hrf_minval", "hrf_maxval", "latitude", "longitude"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data set")
    return path


def as_feed_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_export_feed_csv_reads_back_to_the_feed(spark, folder):
    saved = feeds.export_feed_csv(spark, folder)
    assert saved.columns == FEED_COLUMNS
    typed = saved.select(
        F.col("timestamp").cast("timestamp_ntz"), "node_id", "sensor", "parameter",
        *[F.col(c).cast("double").alias(c) if c in NUMERIC else F.col(c) for c in FEED_COLUMNS[4:]])
    assert as_feed_rows(typed) == as_feed_rows(feeds.feed_concentration(spark, folder))
    times = [r.timestamp for r in saved.collect() if r.timestamp is not None]
    assert times == sorted(times)


def test_published_messages_decode_to_the_feed(spark, folder):
    published = feeds.publish_feed_messages(spark, folder)
    msgs = published.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                            F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"))
    decoded = decode_messages(msgs)
    assert decoded.where(~F.col("decode_ok")).count() == 0
    assert as_feed_rows(decoded.select(*FEED_COLUMNS)) == as_feed_rows(feeds.feed_concentration(spark, folder))


def test_quantiles_meet_rank_bound(spark, folder):
    got = {(r.node_id, r.hour_of_day): r for r in quality.temperature_quantiles_hourly_approx(spark, folder).collect()}
    groups = defaultdict(list)
    for r in temperature_readings(spark, folder).where("timestamp IS NOT NULL AND value_hrf IS NOT NULL").collect():
        groups[(r.node_id, r.timestamp.hour)].append(r.value_hrf)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.value_count == n
        for p, q in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def within_rank_bound(values, count, p50, p95):
    ranks = {}
    for rank, value in enumerate(sorted(values), 1):
        ranks.setdefault(value, []).append(rank)
    bound = 0.01 * len(values)
    return count == len(values) and all(
        min(abs(rank - math.ceil(q * len(values))) for rank in ranks.get(found, [math.inf])) <= bound
        for q, found in ((0.5, p50), (0.95, p95)))


def test_quantiles_of_periods_meet_rank_bound(spark, folder):
    groups, spring = defaultdict(list), defaultdict(list)
    for r in clean.build_clean_readings(spark, folder).collect():
        day = r.timestamp.date()
        for period, start in (("day", day), ("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1)),
                              ("year", day.replace(month=1, day=1))):
            groups[(r.node_id, r.sensor, r.parameter, period, start)].append(r.value_hrf)
        if date(2026, 3, 10) <= day <= date(2026, 4, 5):
            spring[(r.node_id, r.sensor, r.parameter)].append(r.value_hrf)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in clean.channel_quantiles_by_period(spark, folder).collect()}
    assert set(got) == set(groups)
    assert all(within_rank_bound(values, *got[key]) for key, values in groups.items())
    stored = spark.read.parquet(clean.save_daily_sketches(spark, folder))
    some = {tuple(r)[:3]: tuple(r)[3:] for r in quantiles_between(stored, "2026-03-10", "2026-04-05").collect()}
    assert set(some) == set(spring)
    assert all(within_rank_bound(values, *some[key]) for key, values in spring.items())


def test_distinct_nodes_within_five_percent(spark, folder):
    got = {r.reading_date: r for r in quality.distinct_nodes_by_date_approx(spark, folder).collect()}
    exact = typed_readings_job(spark, folder).where("timestamp IS NOT NULL").groupBy(F.to_date("timestamp").alias("d")) \
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("node_id").alias("k")).collect()
    assert set(got) == {r.d for r in exact}
    for r in exact:
        assert got[r.d].reading_count == r.n
        assert abs(got[r.d].approx_nodes - r.k) <= 0.05 * r.k


def monitored(spark, monitor_rows, tmp_path, name):
    """Run a monitor over a topic folder to its end and return what its sink holds."""
    sink = monitors.Sink.under(str(tmp_path / name))
    monitors.run_to_end(monitors.start_append(monitor_rows, sink, None), 600)
    return spark.read.parquet(sink.path)


def published(spark, folder, family, tmp_path):
    """The family feed saved, replayed as messages to a topic folder, and read as a stream."""
    saved = feeds.read_saved_feed(spark, feeds.save_feed(spark, folder, family, out=str(tmp_path / f"feed_{family}")))
    topic = publish_to_folder(encode_feed(saved), str(tmp_path / f"topic_{family}"), feeds.FEED_TOPIC)
    return read_topic_stream(spark, path=topic)


def test_gas_monitor_over_published_feed_equals_batch_alerts(spark, folder, tmp_path):
    stream = published(spark, folder, "concentration", tmp_path)
    live = monitored(spark, monitors.gas_monitor(stream, gas_thresholds(spark)), tmp_path, "gas")
    columns = FEED_COLUMNS + ["threshold", "sensor_fault", "high_concentration"]
    assert live.where(~F.col("decode_ok")).count() == 0
    assert as_feed_rows(live.select(*columns)) == as_feed_rows(feeds.gas_alerts_from_tables(spark, folder).select(*columns))


def test_range_monitor_over_published_feed_equals_batch_alerts(spark, folder, tmp_path):
    stream = published(spark, folder, "temperature", tmp_path)
    live = monitored(spark, monitors.range_monitor(stream), tmp_path, "range")
    columns = FEED_COLUMNS + ["out_of_range"]
    assert live.where(~F.col("decode_ok")).count() == 0
    batch = feeds.temperature_alerts_from_tables(spark, folder).select(*columns)
    assert as_feed_rows(live.select(*columns)) == as_feed_rows(batch)
