"""Every exactly-defined job against its DuckDB statement, on a small and an odd data set.

The DuckDB statements join first and aggregate afterwards, straight from
each job's definition, so they check the Spark plans independently.
"""

import os

import pytest

from citysense.plans import (
    clean, clean_sql, enrichment, feeds, feeds_sql, ingest, ingest_sql, messages, messages_sql, quality, quality_sql,
    reports, reports_sql, suite, suite_sql, summary, typed_sql,
)
from citysense.streaming import jobs as stream_jobs

from table_helpers import duckdb_over, normalized

CHECKS = [
    (enrichment.typed_readings_job, typed_sql.TYPED_READINGS_SQL),
    (enrichment.typed_catalog_job, typed_sql.TYPED_CATALOG_SQL),
    (enrichment.typed_locations_job, typed_sql.TYPED_LOCATIONS_SQL),
    (enrichment.enriched_readings, typed_sql.ENRICHED_READINGS_SQL),
    (enrichment.readings_with_sensors, typed_sql.READINGS_WITH_SENSORS_SQL),
    (enrichment.readings_with_locations, typed_sql.READINGS_WITH_LOCATIONS_SQL),
    (enrichment.temperature_readings, typed_sql.TEMPERATURE_READINGS_SQL),
    (enrichment.concentration_readings, typed_sql.CONCENTRATION_READINGS_SQL),
    (enrichment.particulate_rows, typed_sql.PARTICULATE_ROWS_SQL),
    (enrichment.traffic_readings, typed_sql.TRAFFIC_READINGS_SQL),
    (enrichment.readings_after_cutoff, typed_sql.READINGS_AFTER_CUTOFF_SQL),
    (feeds.export_recent_readings, typed_sql.READINGS_AFTER_CUTOFF_SQL),
    (feeds.feed_concentration, feeds_sql.FEED_CONCENTRATION_SQL),
    (feeds.feed_particulate, feeds_sql.FEED_PARTICULATE_SQL),
    (feeds.feed_temperature, feeds_sql.FEED_TEMPERATURE_SQL),
    (feeds.concentration_feed_with_thresholds, feeds_sql.CONCENTRATION_FEED_WITH_THRESHOLDS_SQL),
    (feeds.gas_alerts_from_tables, feeds_sql.GAS_ALERTS_FROM_TABLES_SQL),
    (feeds.gas_alerts_untruncated_bounds, feeds_sql.GAS_ALERTS_UNTRUNCATED_BOUNDS_SQL),
    (feeds.temperature_alerts_from_tables, feeds_sql.TEMPERATURE_ALERTS_FROM_TABLES_SQL),
    (feeds.humidity_range_monitor, feeds_sql.HUMIDITY_RANGE_MONITOR_SQL),
    (messages.decoded_feed, messages_sql.DECODE_MESSAGES_SQL),
    (messages.flag_out_of_range, messages_sql.FLAG_OUT_OF_RANGE_SQL),
    (messages.flag_sensor_fault, messages_sql.FLAG_SENSOR_FAULT_SQL),
    (messages.flag_high_concentration, messages_sql.FLAG_HIGH_CONCENTRATION_SQL),
    (messages.alert_counts_by_node_date, messages_sql.ALERT_COUNTS_BY_NODE_DATE_SQL),
    (messages.address_labels, messages_sql.ADDRESS_LABELS_SQL),
    (messages.feed_delivery_profile, messages_sql.FEED_DELIVERY_PROFILE_SQL),
    (quality.reading_quality_profile, quality_sql.READING_QUALITY_PROFILE_SQL),
    (quality.temperature_daily_by_date, quality_sql.TEMPERATURE_DAILY_BY_DATE_SQL),
    (quality.node_daily_coverage, quality_sql.NODE_DAILY_COVERAGE_SQL),
    (quality.range_violations_by_channel, quality_sql.RANGE_VIOLATIONS_BY_CHANNEL_SQL),
    (clean.build_clean_readings, clean_sql.BUILD_CLEAN_READINGS_SQL),
    (clean.gas_alert_episodes, clean_sql.GAS_ALERT_EPISODES_SQL),
    (clean.gas_incidents, clean_sql.GAS_INCIDENTS_SQL),
    (ingest.ingest_reading_files, ingest_sql.INGEST_READING_FILES_SQL),
    (ingest.quarantine_malformed_lines, ingest_sql.QUARANTINE_MALFORMED_LINES_SQL),
    (suite.batch_report_suite, suite_sql.BATCH_REPORT_SUITE_SQL),
    (reports.preview_report, reports_sql.PREVIEW_REPORT_SQL),
    (stream_jobs.temperature_range_monitor, messages_sql.TEMPERATURE_RANGE_MONITOR_SQL),
    (stream_jobs.gas_monitor, messages_sql.GAS_MONITOR_SQL),
    (stream_jobs.stream_archive_feed, messages_sql.STREAM_ARCHIVE_FEED_SQL),
    (stream_jobs.stream_feed_deduplicated, messages_sql.STREAM_FEED_DEDUPLICATED_SQL),
    (stream_jobs.stream_concentration_extremes_hourly, messages_sql.STREAM_CONCENTRATION_EXTREMES_HOURLY_SQL),
    (stream_jobs.stream_gas_alert_counts_by_node, messages_sql.STREAM_GAS_ALERT_COUNTS_BY_NODE_SQL),
    (stream_jobs.stream_latest_readings, messages_sql.STREAM_LATEST_READINGS_SQL),
    (stream_jobs.stream_silent_nodes, messages_sql.STREAM_SILENT_NODES_SQL),
    (stream_jobs.compact_running_aggregates, messages_sql.COMPACT_RUNNING_AGGREGATES_SQL),
] + [(getattr(reports, name), getattr(reports_sql, f"{name.upper()}_SQL")) for name in reports.REPORTS]

DATA_SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("job, sql", CHECKS, ids=[job.__name__ for job, _ in CHECKS])
def test_job_matches_sql(spark, data_root, data_set, job, sql):
    folder = os.path.join(data_root, data_set)
    if not os.path.isdir(folder):
        pytest.skip(f"no {data_set} data set")
    got = job(spark, folder)
    con = duckdb_over(folder)
    expected = con.execute(sql).fetchall()
    assert got.columns == [d[0] for d in con.description]
    assert normalized(tuple(r) for r in got.collect()) == normalized(expected)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_gas_exposure_matches_sql(spark, data_root, data_set):
    folder = os.path.join(data_root, data_set)
    got = normalized(map(tuple, clean.gas_daily_max_8h_mean(spark, folder).collect()))
    expected = normalized(duckdb_over(folder).execute(clean_sql.GAS_DAILY_MAX_8H_MEAN_SQL).fetchall())
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    # The SQL averages in DOUBLE, which may end in another last digit.
    assert [r[4] for r in got] == [None if r[4] is None else pytest.approx(r[4], rel=1e-12) for r in expected]


# Jobs that return unrounded means, with the number of their key columns.
MEANS = [
    (summary.refresh_feed_summary, messages_sql.REFRESH_FEED_SUMMARY_SQL, 4),
    (clean.temperature_against_neighbours, clean_sql.TEMPERATURE_AGAINST_NEIGHBOURS_SQL, 2),
    (clean.particulate_map_daily, clean_sql.PARTICULATE_MAP_DAILY_SQL, 4),
    (clean.correct_gas_for_weather, clean_sql.CORRECT_GAS_FOR_WEATHER_SQL, 6),
    (stream_jobs.stream_gas_exposure_8h, messages_sql.STREAM_GAS_EXPOSURE_8H_SQL, 3),
]


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("job, sql, keys", MEANS, ids=[job.__name__ for job, _, _ in MEANS])
def test_job_with_means_matches_sql(spark, data_root, data_set, job, sql, keys):
    folder = os.path.join(data_root, data_set)
    got = job(spark, folder)
    con = duckdb_over(folder)
    expected = {r[:keys]: r[keys:] for r in con.execute(sql).fetchall()}
    assert got.columns == [d[0] for d in con.description]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) > 0
    for row in rows:
        for value, other in zip(row[keys:], expected[row[:keys]]):
            # The SQL averages in DOUBLE, which may end in another last digit.
            assert value == (pytest.approx(other, rel=1e-9, abs=1e-9) if isinstance(other, float) else other), row


def test_reports_are_ordered(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = reports.temperature_mean_hourly(spark, folder).collect()
    keys = [(r.node_id, -1 if r.hour_of_day is None else r.hour_of_day) for r in rows]
    assert keys == sorted(keys)
    fed = feeds.feed_concentration(spark, folder).collect()
    times = [r.timestamp for r in fed]
    assert all(t is None for t in times[: sum(t is None for t in times)])
    present = [t for t in times if t is not None]
    assert present == sorted(present)
