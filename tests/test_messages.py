"""Decoding feed messages, encoding them, and the monitors' alert lines.

Messages, node ids and addresses here are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from citysense.operators.decode import decode_messages
from citysense.sources.messages import encode_feed
from citysense.sources.tables import FEED_COLUMNS
from citysense.streaming.monitors import gas_monitor, range_monitor
from citysense.operators.feeds import gas_thresholds

SPACED = ('["2020-09-19 00:00:05", "n000", "pr103j2", "temperature", "21.5", "C", "-55", "80", '
          '"Elm St & 5th Ave", "41.8", "-87.6"]')
COMPACT = '["2020-09-19 00:00:06","n001","opc3","pm2_5","7","\\u03bcg/m^3","0","999","Harbor","",null]'
SHORT = '["2020-09-19 00:00:07","n001","opc3","pm2_5","7","C","0","999","Harbor","41.8"]'
LONG = SHORT[:-1] + ',"-87.6","spare"]'
TRUNCATED = '["2020-09-19 00:00:08","n001"'


def messages(spark, values):
    rows = [(None if v is None else k.encode(), None if v is None else v.encode(), 0, i)
            for i, (k, v) in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, partition int, offset bigint")


def test_decode(spark):
    df = messages(spark, [("2020-09-19 00:00:05", SPACED), ("2020-09-19 00:00:06", COMPACT),
                          ("k", SHORT), ("k", LONG), ("k", TRUNCATED), (None, None)])
    rows = decode_messages(df).orderBy("offset").collect()
    assert [r.decode_ok for r in rows] == [True, True, False, False, False, False]
    first = rows[0]
    assert first.event_key == "2020-09-19 00:00:05"
    assert first.timestamp == dt.datetime(2020, 9, 19, 0, 0, 5)
    assert (first.value_hrf, first.hrf_minval, first.hrf_maxval) == (21.5, -55.0, 80.0)
    assert first.address == "Elm St & 5th Ave"
    second = rows[1]
    assert second.hrf_unit == "μg/m^3"
    assert second.latitude is None and second.longitude is None
    assert all(rows[i][c] is None for i in (2, 3, 4, 5) for c in FEED_COLUMNS)
    assert rows[5].event_key is None


def test_range_and_gas_lines(spark):
    df = messages(spark, [("2020-09-19 00:00:05", SPACED)])
    line = range_monitor(df).first().line
    assert line == "2020-09-19 00:00:05 Elm temperature 21.5"
    hot = SPACED.replace('"21.5"', '"85"')
    assert range_monitor(messages(spark, [("2020-09-19 00:00:05", hot)])).first().line == \
        "2020-09-19 00:00:05 Elm temperature warning"
    gas = SPACED.replace('"pr103j2", "temperature"', '"o3", "concentration"').replace('"21.5"', '"85"')
    row = gas_monitor(messages(spark, [("2020-09-19 00:00:05", gas)]), gas_thresholds(spark)).first()
    assert row.line == ("2020-09-19 00:00:05 ElmSt& concentration ERROR - sensor output out of range "
                        "Warning - particle concentration is very high: 85 ppm")


def test_encode_then_decode_round_trips(spark):
    feed = spark.createDataFrame(
        [("2020-09-19 00:00:05", "n000", "o3", "concentration", "0.0001", "μg/m^3", "0", "20",
          'Mill Rd, Gate "B"', "41.82", "-87.62"),
         ("2020-09-19 00:00:06", "n001", "co", "concentration", None, None, None, None, "  Harbor ", None, None)],
        ", ".join(f"{c} string" for c in FEED_COLUMNS))
    encoded = encode_feed(feed)
    for r in encoded.collect():
        assert len(json.loads(r.value)) == 11
    msgs = encoded.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                          F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"))
    rows = decode_messages(msgs).orderBy("offset").collect()
    assert all(r.decode_ok for r in rows)
    assert rows[0].value_hrf == 0.0001 and rows[0].address == 'Mill Rd, Gate "B"'
    assert rows[1].value_hrf is None and rows[1].address == "  Harbor " and rows[1].hrf_unit is None


TOPIC = "key binary, value binary, topic string, partition int, offset bigint, timestamp {}"


def topic_rows(broker_type):
    """Six made-up deliveries: a re-sent copy on another partition, a late one, junk and NULL keys."""
    t0 = dt.datetime(2026, 3, 8, 1, 59, 0)
    second = dt.timedelta(seconds=1)
    return [
        (b"2026-03-08 01:59:00", SPACED.encode(), "feed", 0, 0, t0 + 2 * second),
        (b"2026-03-08 01:59:00", SPACED.encode(), "feed", 1, 0, t0 + 9 * second),       # re-sent copy
        (b"2026-03-08 01:59:00", SPACED.encode(), "feed", 1, 1, t0 + 10 * second),      # and again
        (b"2026-03-08 01:59:00", TRUNCATED.encode(), "feed", 0, 1, t0 + 3601 * second),  # late, undecodable
        (None, SPACED.encode(), "feed", 0, 2, t0),
        (None, SPACED.encode(), "feed", 1, 2, t0 + second),                             # re-sent, NULL key
    ]


def test_feed_delivery_profile(spark):
    from citysense.operators.delivery import feed_delivery_profile

    df = spark.createDataFrame(topic_rows(None), TOPIC.format("timestamp_ntz"))
    got = {(r.partition, r.event_date): tuple(r)[3:] for r in feed_delivery_profile(df).collect()}
    day = dt.date(2026, 3, 8)
    # messages, undecodable, resent, late, max_lag_seconds
    assert got == {(0, day): (2, 1, 0, 1, 3601), (1, day): (2, 0, 2, 0, 10),
                   (0, None): (1, 0, 0, 0, None), (1, None): (1, 0, 1, 0, None)}


def test_feed_delivery_profile_with_zoned_broker_times(spark):
    from citysense.operators.delivery import feed_delivery_profile

    # Broker instants as a Kafka source gives them: wall-clock times in UTC, read in zone UTC.
    df = spark.createDataFrame(topic_rows(None), TOPIC.format("timestamp_ntz"))
    zoned = df.withColumn("timestamp", F.to_utc_timestamp(F.col("timestamp").cast("string"), "UTC"))
    assert dict(zoned.dtypes)["timestamp"] == "timestamp"
    got = sorted(tuple(r) for r in feed_delivery_profile(zoned, zone="UTC").where("event_date IS NOT NULL").collect())
    assert [r[3:] for r in got] == [(2, 1, 0, 1, 3601), (2, 0, 2, 0, 10)]


def test_publishing_twice_gives_every_message_its_own_position(spark, tmp_path):
    from citysense.sources.messages import publish_to_folder, read_topic

    # Made-up messages.
    messages = spark.range(50).selectExpr("string(id) AS key", "'[]' AS value").repartition(3)
    path = str(tmp_path / "topic")
    for _ in range(3):
        publish_to_folder(messages, path, "feed")
    topic = read_topic(spark, path)
    assert topic.count() == topic.select("partition", "offset").distinct().count() == 150
