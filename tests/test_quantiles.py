"""Quantiles from sketches that are merged over many days."""

import math

from pyspark.sql import functions as F

from citysense.operators.quantiles import daily_sketches, quantiles_by_period


def test_merged_sketches_of_many_values(spark):
    rows = spark.range(300_000).select(
        F.lit("n").alias("node_id"), F.lit("s").alias("sensor"), F.lit("p").alias("parameter"),
        F.expr("timestamp_ntz'2026-01-01' + make_interval(0, 0, 0, cast(id % 60 as int))").alias("timestamp"),
        F.pow((F.col("id") * 7919 % 300_000).cast("double"), F.lit(2)).alias("value_hrf"))
    year = quantiles_by_period(daily_sketches(rows)).where("period = 'year'").first()
    assert year["value_count"] == 300_000
    for found, rank in ((year["p50"], 150_000), (year["p95"], 285_000)):
        assert abs(math.sqrt(found) - rank) <= 3000
