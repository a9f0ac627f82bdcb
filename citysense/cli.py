"""Command line for spark-submit: batch reports, ingest, feed export and replay, live monitors.

    spark-submit --py-files citysense.zip citysense/cli.py suite --data hdfs:///sensors --out hdfs:///reports/2026-04
    ... cli.py report temperature_mean_hourly --data ... --out ...
    ... cli.py ingest --files <folder of CSV exports> --out ...       # or: --data <data set with a table of lines>
    ... cli.py export-feed --data ... --family concentration --out ...
    ... cli.py publish --feed <saved feed folder> --kafka broker:9092 --topic city_sensor_feed
    ... cli.py monitor gas --kafka broker:9092 --topic city_sensor_feed --sink hdfs:///streams/gas --preview
    ... cli.py monitor status --kafka ... --sink hdfs:///streams/status    # live tables; also: silent-nodes, exposure
    ... cli.py compact status --sink hdfs:///streams/status                # while its monitor is stopped
    ... cli.py profile delivery --data ... --out ...     # or: readings, coverage, daily-temperature, range-violations

(`python -m citysense.cli ...` works the same with a local session.)

`--data` is a data set folder of Parquet tables (see the README).  The
session's `spark.checkpoint.dir` should name storage all executors share.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citysense.operators.feeds import gas_thresholds
from citysense.plans import feeds, ingest, messages, quality, reports, suite
from citysense.plans.inputs import typed_inputs, typed_inputs_from_csv
from citysense.sources import tables
from citysense.sources.messages import encode_feed, publish_to_folder, publish_to_kafka, read_topic_stream
from citysense.sources.updates import compact_updates
from citysense.streaming import monitors, watches


# Profiles the command line can write: name -> job over a data set folder.
PROFILES = {
    "readings": quality.reading_quality_profile,
    "coverage": quality.node_daily_coverage,
    "daily-temperature": quality.temperature_daily_by_date,
    "delivery": messages.feed_delivery_profile,
    "range-violations": quality.range_violations_by_channel,
}


# Monitors that keep a table of one current row per key.
TABLE_INTERVAL = "1 minute"
TABLE_KEYS = {"status": monitors.CHANNEL, "silent-nodes": ["node_id"]}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="citysense")
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("suite", help="the eleven live reports, each to its own CSV folder")
    s.add_argument("--data", help="data set folder of Parquet tables")
    s.add_argument("--csv", nargs=3, metavar=("READINGS", "CATALOG", "LOCATIONS"),
                   help="CSV exports instead of a data set folder")
    s.add_argument("--out", required=True)

    r = sub.add_parser("report", help="one report as one CSV folder")
    r.add_argument("name", choices=sorted(reports.REPORTS))
    r.add_argument("--data", required=True)
    r.add_argument("--out", required=True)

    i = sub.add_parser("ingest", help="raw export lines to a typed readings table and a quarantine")
    i.add_argument("--data", help="data set folder with a table of lines")
    i.add_argument("--files", help="folder of CSV export files instead")
    i.add_argument("--out", required=True)

    e = sub.add_parser("export-feed", help="a family feed as CSV in time order")
    e.add_argument("--data", required=True)
    e.add_argument("--family", default="concentration", choices=["concentration", "temperature", "particulate",
                                                                  "humidity"])
    e.add_argument("--out", required=True)

    pub = sub.add_parser("publish", help="replay a saved feed as keyed JSON messages")
    pub.add_argument("--feed", required=True)
    _topic_args(pub)

    pr = sub.add_parser("profile", help="a data-quality or delivery profile as a Parquet table")
    pr.add_argument("kind", choices=sorted(PROFILES))
    pr.add_argument("--data", required=True)
    pr.add_argument("--out", required=True)

    m = sub.add_parser("monitor", help="run a live monitor over the feed topic")
    m.add_argument("kind", choices=["temperature", "gas", "archive", *TABLE_KEYS, "exposure"])
    _topic_args(m)
    m.add_argument("--sink", required=True, help="folder for the output rows and the checkpoint")
    m.add_argument("--once", action="store_true", help="process what is available now, then stop")
    m.add_argument("--preview", action="store_true", help="also print the first rows of every batch")

    c = sub.add_parser("compact", help="drop the outdated rows of a live table")
    c.add_argument("kind", choices=list(TABLE_KEYS))
    c.add_argument("--sink", required=True, help="the folder given to its monitor, which must have stopped")
    return p


def _topic_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--kafka", help="bootstrap servers")
    p.add_argument("--topic", default="city_sensor_feed")
    p.add_argument("--topic-folder", help="a Parquet topic folder instead of Kafka")


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"citysense-{args.command}").getOrCreate()
    if args.command == "suite":
        if args.csv:
            inputs = typed_inputs_from_csv(spark, *args.csv)
        elif args.data:
            inputs = typed_inputs(spark, args.data)
        else:
            raise SystemExit("suite needs --data or --csv")
        suite.run_report_suite(spark, inputs, args.out)
    elif args.command == "report":
        reports.run_report(spark, args.data, args.name, out=args.out)
    elif args.command == "ingest" and args.files:
        ingest.load_export_files(spark, args.files, out=args.out)
    elif args.command == "ingest":
        if not args.data:
            raise SystemExit("ingest needs --data or --files")
        ingest.ingest_lines(spark, tables.read_reading_lines(spark, args.data), out=args.out)
    elif args.command == "export-feed":
        feeds.save_feed(spark, args.data, args.family, out=args.out)
    elif args.command == "publish":
        messages = encode_feed(feeds.read_saved_feed(spark, args.feed))
        if args.kafka:
            publish_to_kafka(messages, args.kafka, args.topic)
        else:
            publish_to_folder(messages, args.topic_folder, args.topic)
    elif args.command == "profile":
        PROFILES[args.kind](spark, args.data).write.mode("errorifexists").parquet(args.out)
    elif args.command == "monitor":
        _monitor(spark, args)
    elif args.command == "compact":
        for folder in compact_updates(spark, monitors.Sink.under(f"{args.sink.rstrip('/')}/rows").path, TABLE_KEYS[args.kind]):
            print(f"no longer read, may be deleted: {folder}")


def _monitor(spark: SparkSession, args) -> None:
    if args.kafka:
        stream = read_topic_stream(spark, kafka={"kafka.bootstrap.servers": args.kafka, "subscribe": args.topic})
    else:
        stream = read_topic_stream(spark, path=args.topic_folder)
    sink = args.sink.rstrip("/")
    if args.kind in (*TABLE_KEYS, "exposure"):
        _keep_table(spark, stream, args.kind, monitors.Sink.under(f"{sink}/rows"), None if args.once else TABLE_INTERVAL).awaitTermination()
        return
    if args.kind == "temperature":
        rows, interval, shown = monitors.range_monitor(stream), monitors.TEMPERATURE_INTERVAL, monitors.TEMPERATURE_PREVIEW_ROWS
    elif args.kind == "gas":
        rows, interval, shown = monitors.gas_monitor(stream, gas_thresholds(spark)), monitors.GAS_INTERVAL, monitors.GAS_PREVIEW_ROWS
    else:
        rows, interval, shown = monitors.archive_rows(stream), monitors.GAS_INTERVAL, 0
    interval = None if args.once else interval
    queries = [monitors.start_append(rows, monitors.Sink.under(f"{sink}/rows"), interval, name=args.kind)]
    if args.preview and shown:
        queries.append(monitors.start_preview(rows, monitors.Sink.under(f"{sink}/preview"), shown, interval))
    for q in queries:
        q.awaitTermination()


def _keep_table(spark: SparkSession, stream: DataFrame, kind: str, sink: monitors.Sink, interval: str | None) -> StreamingQuery:
    """Start the monitor that keeps the live table `kind`."""
    if kind == "status":
        return monitors.start_update(monitors.latest_readings(stream, gas_thresholds(spark)), sink, interval, name=kind)
    if kind == "silent-nodes":
        return watches.watch_nodes(stream, sink, interval)
    return watches.watch_exposure(stream, gas_thresholds(spark), sink, interval)


if __name__ == "__main__":
    main()
