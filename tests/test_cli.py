"""The command line drives the same jobs: a report, a feed export and replay, a monitor run."""

import csv
import os

from citysense import cli


def test_report_export_publish_and_monitor(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    cli.main(["report", "temperature_mean_hourly", "--data", data, "--out", str(tmp_path / "report")])
    written = spark.read.option("header", "true").csv(str(tmp_path / "report"))
    assert written.count() > 0
    assert written.columns[:3] == ["hour_of_day", "first_timestamp", "node_id"]

    cli.main(["export-feed", "--data", data, "--out", str(tmp_path / "feed")])
    cli.main(["publish", "--feed", str(tmp_path / "feed"), "--topic-folder", str(tmp_path / "topic")])
    cli.main(["monitor", "gas", "--topic-folder", str(tmp_path / "topic"), "--sink", str(tmp_path / "gas"),
              "--once", "--preview"])
    published = spark.read.parquet(str(tmp_path / "topic")).count()
    monitored = spark.read.parquet(str(tmp_path / "gas" / "rows" / "rows"))
    assert monitored.count() == published
    assert monitored.where("NOT decode_ok").count() == 0


def test_suite_from_csv_exports_equals_suite_from_tables(spark, data_root, tmp_path):
    from citysense.plans.inputs import typed_inputs
    from citysense.plans.suite import run_report_suite
    from citysense.sources import tables
    from citysense.sources.csv_files import write_csv

    data = os.path.join(data_root, "sf0.001")
    paths = {}
    for name in (tables.READINGS, tables.CATALOG, tables.LOCATIONS):
        paths[name] = write_csv(tables.read_table(spark, data, name), str(tmp_path / f"{name}_csv"))
    cli.main(["suite", "--csv", paths[tables.READINGS], paths[tables.CATALOG], paths[tables.LOCATIONS],
              "--out", str(tmp_path / "from_csv")])
    from_tables = run_report_suite(spark, typed_inputs(spark, data), str(tmp_path / "from_tables"), show=False)
    for report in ("temperature_mean_hourly", "particulate_extremes_daily"):
        a = read_parts_in_order(tmp_path / "from_csv" / report)
        b = read_parts_in_order(tmp_path / "from_tables" / report)
        assert a == b
        assert len(a) == from_tables.where(f"report = '{report}'").count()
        keys = [(r[2], -1 if r[0] == "" else int(r[0]), r[3], r[5], r[6]) for r in a]
        assert keys == sorted(keys)


def read_parts_in_order(folder):
    """Rows of a CSV folder, part files in name order, each file's header skipped."""
    rows = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-") and name.endswith(".csv"):
            with open(os.path.join(folder, name), newline="", encoding="utf-8") as f:
                rows += list(csv.reader(f))[1:]
    return rows


def test_profiles_are_written_as_tables(spark, data_root, tmp_path):
    from citysense.plans import messages

    data = os.path.join(data_root, "sf0.001")
    for kind in sorted(cli.PROFILES):
        cli.main(["profile", kind, "--data", data, "--out", str(tmp_path / kind)])
        assert spark.read.parquet(str(tmp_path / kind)).count() > 0
    written = spark.read.parquet(str(tmp_path / "delivery"))
    assert sorted(map(tuple, written.collect()), key=repr) == \
        sorted(map(tuple, messages.feed_delivery_profile(spark, data).collect()), key=repr)


def test_temperature_and_archive_monitors_run_once_over_the_topic(spark, data_root, tmp_path):
    topic = os.path.join(data_root, "sf0.001", "feed_messages.parquet")
    messages = spark.read.parquet(topic).count()
    for kind in ["temperature", "archive"]:
        cli.main(["monitor", kind, "--topic-folder", topic, "--sink", str(tmp_path / kind), "--once"])
        rows = spark.read.parquet(str(tmp_path / kind / "rows" / "rows"))
        assert rows.count() == messages
    assert "line" in spark.read.parquet(str(tmp_path / "temperature" / "rows" / "rows")).columns


def test_live_tables_are_kept_and_compacted(spark, data_root, tmp_path):
    from citysense.operators.feeds import gas_thresholds
    from citysense.sources.updates import latest_rows, stored_rows
    from citysense.streaming import jobs, watches

    data = os.path.join(data_root, "sf0.001")
    for kind in ["status", "silent-nodes", "exposure"]:
        cli.main(["monitor", kind, "--topic-folder", os.path.join(data, "feed_messages.parquet"), "--sink", str(tmp_path / kind), "--once"])
    cli.main(["compact", "status", "--sink", str(tmp_path / "status")])
    status, silent, exposure = (str(tmp_path / kind / "rows" / "rows") for kind in ["status", "silent-nodes", "exposure"])
    assert stored_rows(spark, status).count() == latest_rows(spark, status, cli.TABLE_KEYS["status"]).count() > 0
    assert watches.silences(spark, silent).count() == jobs.stream_silent_nodes(spark, data).count()
    assert watches.gas_exposure(spark, exposure, gas_thresholds(spark)).count() > 0


def test_suite_writes_eleven_report_folders(spark, data_root, tmp_path, capsys):
    from citysense.plans.reports import LIVE_REPORTS

    cli.main(["suite", "--data", os.path.join(data_root, "sf0.001"), "--out", str(tmp_path / "reports")])
    assert sorted(os.listdir(tmp_path / "reports")) == sorted(LIVE_REPORTS)
    for name in LIVE_REPORTS:
        written = spark.read.option("header", "true").csv(str(tmp_path / "reports" / name))
        assert "node_id" in written.columns and written.count() > 0
    assert capsys.readouterr().out.count("report ") == len(LIVE_REPORTS)
