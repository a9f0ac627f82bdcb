"""Top-k search against all inner products, on small random vectors with ties and unusable rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from citysense.llm.vector_search import nearest_neighbours


def expected(rows, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in usable if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 1.0, 2.0 ** 20])
def test_same_rows_as_all_products(spark, spread):
    rng = random.Random(3)
    middles = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(n, [m + spread * rng.gauss(0, 1) for m in middles[n % 5]]) for n in range(300)]
    rows += [(n, [0.5] * 6) for n in range(300, 420)]
    rows += [(500, None), (505, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (510, [float("nan")] * 6), (515, [float("inf")] * 6),
             (None, [9.0] * 6), (520, []), (525, [2.0]), (300, [0.5] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("Score", F.lit("x"))
    got = nearest_neighbours(table, F.col("vec_id") % 5 == 0, k=4, pivots=6, block=40)
    assert sorted(map(tuple, got.collect())) == expected(rows, 4)


def test_copies_of_one_row_do_not_stand_for_other_neighbours(spark):
    rows = [(1, [100.0, 0.0])] * 6 + [(n, [float(n), 3.0 * n]) for n in range(2, 10)] + [(0, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") == 0, k=5, pivots=40)
    assert [(r["rank"], r["vec_id"]) for r in got.orderBy("rank").collect()] == [(1, 1), (2, 9), (3, 8), (4, 7), (5, 6)]


def test_fewer_rows_than_asked_for_and_none(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 256 * 512)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
