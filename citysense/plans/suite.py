"""The batch report suite: the eleven live reports in one run.

The inputs are typed once and exposed to SQL as `readings`, `sensors` and
`locations`.  One summary of the readings, keyed by node, channel, hour of
day and day of month, is computed once and saved to the shared checkpoint
folder; every report is then a small re-aggregation of it, so the readings
are scanned once for all eleven reports instead of twice per report.  The
catalog fan-out weights and node places are likewise prepared (and their
size checked for broadcast) once.  Each report is previewed (first 20 rows)
and written to its own CSV folder, part files in report order.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.operators.joins import broadcast_each_if_small
from citysense.operators.rollup import DAY, HOUR, catalog_weights, node_places, summarize_readings
from citysense.operators.rollup import report_order
from citysense.plans.ingest import load_export_files
from citysense.plans.inputs import TypedInputs, typed_inputs
from citysense.plans.reports import LIVE_REPORTS, build_report, materialize
from citysense.sources.csv_files import write_csv
from citysense.sources.scratch import new_output_path
from citysense.sources.tables import READING_COLUMNS

SUITE_COLUMNS = ["report", "hour_of_day", "day_of_month", "first_timestamp", "node_id", "parameter",
                 "measurement_count", "sensor", "unit", "address", "latitude", "longitude",
                 "mean_value", "max_value", "min_value"]


def register_views(inputs: TypedInputs) -> None:
    """Expose the typed inputs to SQL as `readings`, `sensors` and `locations`."""
    inputs.readings.createOrReplaceTempView("readings")
    inputs.catalog.createOrReplaceTempView("sensors")
    inputs.locations.createOrReplaceTempView("locations")


def run_report_suite(spark: SparkSession, inputs: TypedInputs, out_root: str, names=LIVE_REPORTS,
                     preview_rows: int = 20, show: bool = True) -> DataFrame:
    """Compute, preview and write each report under `out_root/<name>`.

    Returns all reports' rows tagged with their report name, saved once in
    report order: the per-report previews and CSV writes read that saved
    result without further shuffles.
    """
    register_views(inputs)
    readings = spark.table("readings")
    catalog = spark.table("sensors")
    summary = summarize_readings(readings, catalog, ["temperature", "concentration", "particulate"], [HOUR, DAY])
    # The summary holds at most one row per node, channel, hour and day of
    # month (744 per channel however many readings a hot node sends), far
    # fewer rows than the readings.  Clustering it by node and channel lets
    # every report regroup it (by node, channel and a coarser bucket)
    # without a further shuffle.
    summary = materialize(spark, summary.repartition("node_id", "sensor", "parameter"))
    shared = TypedInputs(readings, catalog, spark.table("locations"))
    weights, places = broadcast_each_if_small(catalog_weights(catalog), node_places(shared.locations))
    built = {name: build_report(shared, name, summary=summary, weights=weights, places=places, ordered=False)
             for name in names}
    # One range-partitioned sort of all reports, saved once: each report is then
    # a run of consecutive partitions already in report order, so previews and
    # writes read it in order with no further shuffle or sort.
    order = [F.col("report").asc()] + report_order(SUITE_COLUMNS)
    rows = materialize(spark, suite_rows(built).orderBy(*order))
    saved = {name: rows.where(F.col("report") == F.lit(name)).select(*report.columns) for name, report in built.items()}
    # The writes don't depend on each other: Spark runs their small jobs side by side while the previews print.
    with ThreadPoolExecutor(max_workers=4) as pool:
        writes = [pool.submit(inheritable_thread_target(spark)(write_csv), one, f"{out_root.rstrip('/')}/{name}")
                  for name, one in saved.items()]
        if show:
            for name, one in saved.items():
                print(f"report {name}")
                one.show(preview_rows, truncate=False)
        for write in writes:
            write.result()
    return rows


def suite_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports' rows in one DataFrame, tagged with the report name."""
    tagged = [df.select(F.lit(name).alias("report"), *df.columns) for name, df in reports.items()]
    union = tagged[0]
    for df in tagged[1:]:
        union = union.unionByName(df, allowMissingColumns=True)
    return union.select(*SUITE_COLUMNS)


def batch_report_suite(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the eleven live reports over the data set `root`; returns their tagged rows."""
    return run_report_suite(spark, typed_inputs(spark, root), out_root or new_output_path(spark, "reports"))


def reports_from_export_files(spark: SparkSession, folder: str, root: str, out: str | None = None) -> DataFrame:
    """Load a folder of raw CSV export files and run the eleven live reports on the loaded readings.

    Catalog and locations come from the data set `root`.  The typed readings, the lines set aside and the account of
    every file are written next to the reports; see `ingest.load_export_files`.
    """
    base = out or new_output_path(spark, "from-exports")
    loaded = load_export_files(spark, folder, f"{base}/loaded")
    readings = spark.read.parquet(loaded.readings).select(*READING_COLUMNS)
    return run_report_suite(spark, replace(typed_inputs(spark, root), readings=readings), f"{base}/reports")
