"""Rows dealt into parts of limited size."""

from citysense.operators.joins import dealt_in_parts


def test_more_rows_give_more_parts_not_larger_ones(spark):
    rows = spark.range(20_000).selectExpr("id", "id % 7 AS other")
    sizes = dealt_in_parts(rows, ["id", "other"], part_rows=500).rdd.glom().map(len).collect()
    assert len(sizes) == 40 and sum(sizes) == 20_000 and max(sizes) < 1000


def test_grouping_does_not_move_the_parts_again(spark):
    grouped = dealt_in_parts(spark.range(100).selectExpr("id", "id % 7 AS other"), ["id", "other"]).distinct()
    assert grouped._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
