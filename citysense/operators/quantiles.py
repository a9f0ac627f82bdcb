"""Quantiles of every channel over any period, from one stored sketch per channel and date.

A sketch keeps a sample of its values, chosen so that ranks stay within a known error, and several merge into one with
the same error.  A year is thus answered from its days' sketches, without the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ranks are off by 0.25 % of the values at most (with 99 % confidence), and up to this many values are kept whole.
SKETCH_VALUES = 2048
CHANNEL = ["node_id", "sensor", "parameter"]
PERIODS = ("day", "week", "month", "year")


def daily_sketches(clean: DataFrame) -> DataFrame:
    """One row per channel and date of clean readings: their number and the sketch of their values."""
    return clean.groupBy(*CHANNEL, F.to_date("timestamp").alias("reading_date")).agg(
        F.count("*").alias("value_count"), F.kll_sketch_agg_double("value_hrf", SKETCH_VALUES).alias("sketch"))


def merged_quantiles(sketches: DataFrame, *keys: Column | str) -> DataFrame:
    """Number, median and 95th percentile of the values behind `sketches`, per channel and `keys`."""
    merged = sketches.groupBy(*CHANNEL, *keys).agg(
        F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("sketch", SKETCH_VALUES).alias("sketch"))
    quantile = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p95", 0.95))]
    return merged.select(*[c for c in merged.columns if c != "sketch"], *quantile)


def quantiles_by_period(sketches: DataFrame) -> DataFrame:
    """Quantiles of every day, week (from Monday), month and year that has readings, named by its first date."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("reading_date", p).alias("period_start")) for p in PERIODS[1:]],
                     F.struct(F.lit("day").alias("period"), F.col("reading_date").alias("period_start")))
    return merged_quantiles(sketches.select("*", F.inline(starts)), "period", "period_start")


def quantiles_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Quantiles over the dates from `first` to `last`, both included."""
    return merged_quantiles(sketches.where(F.col("reading_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))))
