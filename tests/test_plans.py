"""Physical plans: filters reach the scan, dimensions are broadcast, no Python runs per row."""

import os
import re

import pytest
from pyspark.sql import functions as F

from citysense.plans.feeds import gas_alerts_from_tables, read_saved_feed, text_feed
from citysense.plans.inputs import typed_inputs
from citysense.plans.reports import build_report
from citysense.plans.messages import alert_counts_by_node_date
from citysense.sources.csv_files import write_csv
from citysense.sources.tables import CATALOG_COLUMNS, FEED_COLUMNS, LOCATION_COLUMNS, READING_COLUMNS, table_path, text_schema


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return typed_inputs(spark, os.path.join(data_root, "sf0.01"))


def test_report_plan(inputs):
    plan = plan_text(build_report(inputs, "temperature_mean_hourly"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    readings_aggregates = [line for line in plan.splitlines() if "Aggregate" in line and "value_hrf" in line]
    assert readings_aggregates and all("HashAggregate" in line for line in readings_aggregates)
    # Only the per-node location summary (a string struct minimum) may sort.
    assert all("address" in line for line in plan.splitlines() if "SortAggregate" in line)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "sensor_readings" in line]
    assert scan, plan
    assert "EqualTo(parameter,temperature)" in scan[0] and "EqualTo(sensor,pr103j2)" in scan[0]
    assert "value_raw" not in scan[0].split("ReadSchema")[1] and "subsystem" not in scan[0].split("ReadSchema")[1]


def test_particulate_report_plan_filters_by_sensor_list(inputs):
    plan = plan_text(build_report(inputs, "particulate_mean_hourly"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "sensor_readings" in line][0]
    assert "In(sensor" in scan or "EqualTo(sensor,opc3)" in scan


def test_feed_plan_stays_in_the_jvm(spark, data_root):
    plan = plan_text(gas_alerts_from_tables(spark, os.path.join(data_root, "sf0.01")))
    assert "BroadcastHashJoin" in plan and "EvalPython" not in plan


def test_message_plan_stays_in_the_jvm(spark, data_root):
    plan = plan_text(alert_counts_by_node_date(spark, os.path.join(data_root, "sf0.01")))
    assert "EvalPython" not in plan and "HashAggregate" in plan


def test_cutoff_reaches_the_scan(spark, data_root):
    from citysense.plans.enrichment import readings_after_cutoff

    plan = plan_text(readings_after_cutoff(spark, os.path.join(data_root, "sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "sensor_readings" in line][0]
    assert "GreaterThanOrEqual(timestamp,2026-04-15 00:00:00)" in scan


def test_delivery_profile_aggregates_by_hash(spark, data_root):
    from citysense.plans.messages import feed_delivery_profile

    plan = plan_text(feed_delivery_profile(spark, os.path.join(data_root, "sf0.01")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan and "EvalPython" not in plan


def test_time_order_splits_rows_without_a_time_over_partitions(spark):
    from pyspark.sql import functions as F

    from citysense.operators.feeds import in_time_order

    # Made-up rows, three in four without a time, as a crowded sort key.
    rows = spark.range(4000).select(
        F.when(F.col("id") % 4 == 0, F.timestamp_seconds(F.col("id")).cast("timestamp_ntz")).alias("timestamp"),
        F.col("id").cast("string").alias("node_id"))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        placed = in_time_order(rows).withColumn("part", F.spark_partition_id())
        untimed_parts = placed.where(F.col("timestamp").isNull()).select("part").distinct().count()
        ordered = [r.timestamp for r in in_time_order(rows).collect()]
    finally:
        spark.conf.set(key, before)
    assert untimed_parts > 1
    assert ordered[:3000] == [None] * 3000
    assert ordered[3000:] == sorted(ordered[3000:])


def test_saved_feed_keeps_its_order_without_moving_rows(spark, tmp_path):
    path = str(tmp_path / "a feed")
    # Later parts are larger, so Spark would read them first; the times are made up for the test.
    rows = spark.range(0, 4000, 1, 8).select(
        F.format_string("2026-03-01 %02d:%02d:%02d", *[(F.col("id") / n).cast("int") % 60 for n in (3600, 60, 1)]).alias("timestamp"),
        *[F.lit("x").alias(c) for c in FEED_COLUMNS[1:8]], F.repeat(F.lit("a"), (F.col("id") / 20).cast("int")).alias("address"),
        F.lit("1").alias("latitude"), F.lit("2").alias("longitude"))
    expected = [r["timestamp"] for r in rows.collect()]
    saved = read_saved_feed(spark, write_csv(rows, path))
    assert [r["timestamp"] for r in saved.collect()] == expected
    assert "Exchange" not in plan_text(saved)


def test_saved_feed_converts_only_what_each_reading_needs(spark, tmp_path):
    # One made-up row for each table.
    tables = {"sensor_readings": (READING_COLUMNS, ["2026/03/01 00:00:09", "n1", "chem", "o3", "concentration", "114", "0.03"]),
              "sensor_catalog": (CATALOG_COLUMNS, ["o", "chem", "o3", "concentration", "ppm", "0", "20.5", "d"]),
              "node_locations": (LOCATION_COLUMNS, ["n1", "p", "v", "A St, B", "41.5", "-87.0", None, None])}
    for name, (columns, row) in tables.items():
        spark.createDataFrame([row], text_schema(columns)).write.parquet(table_path(str(tmp_path), name))
    rows = text_feed(spark, str(tmp_path), "concentration")
    plan = plan_text(rows)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "EqualTo(parameter,concentration)" in line][0]
    assert "value_raw" not in scan.split("ReadSchema")[1] and "subsystem" not in scan.split("ReadSchema")[1]
    # Bounds and coordinates are written out below the joins, once for each catalog or location row.
    assert set(re.findall(r"(\w+)#\d+ as decimal", plan.split("BroadcastHashJoin")[0])) == {"value_hrf"}
    assert [tuple(r) for r in rows.collect()] == [
        ("2026-03-01 00:00:09", "n1", "o3", "concentration", "0.03", "ppm", "0", "20", "A St, B", "41.5", "-87")]
