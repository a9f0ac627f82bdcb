"""Jobs that build the clean readings table and analyse gas readings by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citysense.operators import clean, incidents, nearby, quantiles, weather
from citysense.operators.feeds import gas_thresholds
from citysense.plans.inputs import TypedInputs, typed_inputs
from citysense.sources.scratch import new_output_path


def save_clean_readings(spark: SparkSession, inputs: TypedInputs, out: str | None = None) -> tuple[str, str]:
    """Write the clean readings and, next to them, the unusable ones; returns both paths."""
    base = out or new_output_path(spark, "clean-readings")
    clean_path, unusable_path = f"{base}/readings", f"{base}/unusable"
    clean.clean_readings(inputs.readings, inputs.catalog, inputs.locations).write.mode("errorifexists").parquet(clean_path)
    inputs.readings.where(~clean.is_usable()).write.mode("errorifexists").parquet(unusable_path)
    return clean_path, unusable_path


def build_clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Save each usable reading once, with its own channel's range and its node's place at the time."""
    return spark.read.parquet(save_clean_readings(spark, typed_inputs(spark, root))[0])


def _clean(spark: SparkSession, root: str, chosen: str = "parameter = 'concentration'",
           together: clean.Together | None = None) -> DataFrame:
    """The clean readings among those `chosen`, by default those of gases."""
    inputs = typed_inputs(spark, root)
    return clean.clean_readings(inputs.readings.where(chosen), inputs.catalog, inputs.locations, together)


def gas_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Gas alerts merged into episodes with start, end and extreme values."""
    return clean.gas_alert_episodes(_clean(spark, root, together=clean.sensor_days()), gas_thresholds(spark))


def gas_incidents(spark: SparkSession, root: str) -> DataFrame:
    """High-concentration episodes of neighbouring nodes joined into incidents."""
    return incidents.gas_incidents(gas_alert_episodes(spark, root))


def gas_daily_max_8h_mean(spark: SparkSession, root: str) -> DataFrame:
    """Highest 8-hour mean gas concentration per node, gas and date."""
    return clean.gas_daily_max_mean(_clean(spark, root))


def temperature_against_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """How far each node's temperature lies from that of nearby nodes, per date: faulty thermometers stand out."""
    return nearby.temperature_against_neighbours(_clean(spark, root, "parameter = 'temperature' AND sensor = 'pr103j2'"))


def particulate_map_daily(spark: SparkSession, root: str) -> DataFrame:
    """The city's daily particulate pollution for every map cell near a node."""
    return nearby.particulate_map_daily(_clean(spark, root, "true"))


def correct_gas_for_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every gas reading with the weather just before it, and without what the weather explains."""
    return weather.correct_gas_for_weather(
        _clean(spark, root, "parameter IN ('concentration', 'temperature', 'humidity')", weather.node_slots()))


def save_daily_sketches(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Store one small summary per channel and date; returns the table's path."""
    path = out or new_output_path(spark, "daily-sketches")
    sketches = quantiles.daily_sketches(_clean(spark, root, "true")).hint("rebalance", "reading_date")
    sketches.write.mode("errorifexists").partitionBy("reading_date").parquet(path)
    return path


def channel_quantiles_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile of every channel per day, week, month and year, from stored daily summaries."""
    return quantiles.quantiles_by_period(spark.read.parquet(save_daily_sketches(spark, root)))
