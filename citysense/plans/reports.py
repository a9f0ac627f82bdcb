"""The report catalogue and report jobs.

Each report is a preset of `citysense.operators.rollup.rollup`.  A job takes
a session and a data set folder, computes its report, writes it as one CSV
folder with a header (rows in report order) and returns the report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from citysense.operators.joins import MATCH_CHANNEL, MATCH_SENSOR
from citysense.operators.rollup import (
    DATE, DAY, EXTREMES, HOUR, MEAN, MONTH, OVERALL, ROWS, TOTAL, VALUES, report_order, rollup,
)
from citysense.plans.inputs import TypedInputs, typed_inputs
from citysense.sources.csv_files import write_csv
from citysense.sources.scratch import new_output_path, shared_folder


@dataclass(frozen=True)
class ReportSpec:
    family: str
    grain: str
    measure: str
    match: str = MATCH_SENSOR
    denominator: str = ROWS


REPORTS: dict[str, ReportSpec] = {
    # The eleven reports of the batch job, in the order it runs them.
    "temperature_mean_overall": ReportSpec("temperature", OVERALL, MEAN),
    "concentration_mean_overall": ReportSpec("concentration", OVERALL, MEAN),
    "temperature_mean_hourly": ReportSpec("temperature", HOUR, MEAN),
    "concentration_mean_hourly": ReportSpec("concentration", HOUR, MEAN),
    "particulate_mean_hourly": ReportSpec("particulate", HOUR, MEAN),
    "temperature_extremes_daily": ReportSpec("temperature", DAY, EXTREMES),
    "concentration_extremes_daily": ReportSpec("concentration", DAY, EXTREMES),
    "particulate_extremes_daily": ReportSpec("particulate", DAY, EXTREMES),
    "temperature_extremes_hourly": ReportSpec("temperature", HOUR, EXTREMES),
    "concentration_extremes_hourly": ReportSpec("concentration", HOUR, EXTREMES),
    "particulate_extremes_hourly": ReportSpec("particulate", HOUR, EXTREMES),
    # Further grains and measures of the same families.
    "traffic_totals": ReportSpec("traffic", OVERALL, TOTAL),
    "temperature_mean_daily": ReportSpec("temperature", DAY, MEAN),
    "concentration_mean_daily": ReportSpec("concentration", DAY, MEAN),
    "particulate_mean_daily": ReportSpec("particulate", DAY, MEAN),
    "particulate_mean_overall": ReportSpec("particulate", OVERALL, MEAN),
    "temperature_mean_monthly": ReportSpec("temperature", MONTH, MEAN),
    "concentration_mean_monthly": ReportSpec("concentration", MONTH, MEAN),
    "particulate_mean_monthly": ReportSpec("particulate", MONTH, MEAN),
    "particulate_mean_daily_by_date": ReportSpec("particulate", DATE, MEAN),
    # Corrected variants: full-channel catalog match, mean over present values.
    "particulate_mean_hourly_channel_match": ReportSpec("particulate", HOUR, MEAN, match=MATCH_CHANNEL),
    "temperature_mean_overall_present_values": ReportSpec("temperature", OVERALL, MEAN, denominator=VALUES),
}

LIVE_REPORTS = list(REPORTS)[:11]


def build_report(inputs: TypedInputs, name: str, summary: DataFrame | None = None,
                 weights: DataFrame | None = None, places: DataFrame | None = None,
                 ordered: bool = True) -> DataFrame:
    """The named report over typed inputs (lazy); shared parts may be passed in."""
    spec = REPORTS[name]
    return rollup(inputs.readings, inputs.catalog, inputs.locations, spec.family, spec.grain, spec.measure,
                  match=spec.match, denominator=spec.denominator, summary=summary,
                  weights=weights if spec.match == MATCH_SENSOR else None, places=places, ordered=ordered)


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute a small result once into the shared checkpoint folder.

    Later actions (preview, CSV write, the caller's collect) read the saved
    rows, in the same order, instead of scanning the readings again, and an
    executor loss cannot send them back to the scan.
    """
    shared_folder(spark)
    return df.checkpoint(eager=True)


def run_report(spark: SparkSession, root: str, name: str, out: str | None = None) -> DataFrame:
    """Compute the named report over the data set `root`, write it as one CSV folder, return it.

    The report is sorted once (range-partitioned, in parallel) and saved; the
    CSV part files and the returned rows both read it in report order.
    """
    report = materialize(spark, build_report(typed_inputs(spark, root), name))
    write_csv(report, out or new_output_path(spark, name))
    return report


def preview(report: DataFrame, rows: int = 20) -> DataFrame:
    """The first `rows` rows of a report in its total order (node, bucket, then the other keys)."""
    return report.orderBy(*report_order(report.columns)).limit(rows)


def temperature_mean_overall(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "temperature_mean_overall")


def concentration_mean_overall(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "concentration_mean_overall")


def temperature_mean_hourly(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "temperature_mean_hourly")


def concentration_mean_hourly(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "concentration_mean_hourly")


def particulate_mean_hourly(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "particulate_mean_hourly")


def temperature_extremes_daily(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "temperature_extremes_daily")


def concentration_extremes_daily(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "concentration_extremes_daily")


def particulate_extremes_daily(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "particulate_extremes_daily")


def temperature_extremes_hourly(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "temperature_extremes_hourly")


def concentration_extremes_hourly(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "concentration_extremes_hourly")


def particulate_extremes_hourly(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "particulate_extremes_hourly")


def traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "traffic_totals")


def temperature_mean_daily(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "temperature_mean_daily")


def concentration_mean_daily(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "concentration_mean_daily")


def particulate_mean_daily(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "particulate_mean_daily")


def particulate_mean_overall(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "particulate_mean_overall")


def temperature_mean_monthly(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "temperature_mean_monthly")


def concentration_mean_monthly(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "concentration_mean_monthly")


def particulate_mean_monthly(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "particulate_mean_monthly")


def particulate_mean_daily_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Particulate means per node by calendar date, not day of month pooled over months."""
    return run_report(spark, root, "particulate_mean_daily_by_date")


def particulate_mean_hourly_channel_match(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "particulate_mean_hourly_channel_match")


def temperature_mean_overall_present_values(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "temperature_mean_overall_present_values")


def preview_report(spark: SparkSession, root: str) -> DataFrame:
    """First 20 rows of the hourly mean temperature report, in total key order."""
    return preview(build_report(typed_inputs(spark, root), "temperature_mean_hourly"), 20)
