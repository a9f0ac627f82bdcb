"""Parsing, truncation, exact rounding and number formatting rules."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from citysense.functions import (
    exact_total,
    format_number,
    parse_number,
    parse_timestamp,
    rounded_quotient,
    truncate_toward_zero,
)
from citysense.functions.rounding import multiplied_total, total_as_double


@pytest.mark.parametrize(
    "text, expected",
    [
        ("21.4", 21.4), ("  21.40 ", 21.4), ("1e3", 1000.0), ("-0.5", -0.5), ("+3", 3.0), (".5", 0.5),
        ("7.", 7.0), ("NA", None), ("", None), (None, None), ("1,25", None), ("nan", None), ("NaN", None),
        ("inf", None), ("-", None), ("12.3.4", None), ("１２.5", None), ("−12.5", None), ("1d", None),
        ("0x1p3", None), ("1e400", None), ("ERR", None),
    ],
)
def test_parse_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number("t")).first()[0]
    assert got == expected


def test_long_junk_values_parse_to_null(spark):
    # Made-up junk of 200,000 characters; the rule rejects each in one pass over the text.
    junk = ["1" * 200_000 + "x", " " * 200_000 + "1x", "1." + "2" * 200_000 + "e+5x", "1" * 200_000]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in junk], "t string").select(parse_number("t")).collect()]
    assert got == [None, None, None, None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026/03/01 00:00:09", dt.datetime(2026, 3, 1, 0, 0, 9)),
        ("2026-03-01 23:59:59", dt.datetime(2026, 3, 1, 23, 59, 59)),
        ("2026/02/30 10:00:00", None), ("2026/04/31 25:61:00", None), ("04/15/2026 08:00", None),
        ("1774000000", None), ("", None), ("NA", None), (None, None), ("2026-3-1 0:0:9", None),
        ("2026-03-01T00:00:09", None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_timestamp("t").alias("ts")).first()
    assert row.ts == expected


def test_timestamp_has_no_zone(spark):
    df = spark.createDataFrame([("2026/03/08 02:30:00",)], "t string").select(parse_timestamp("t").alias("ts"))
    assert dict(df.dtypes)["ts"] == "timestamp_ntz"
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert df.select(F.hour("ts")).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("text, expected", [("1.5", 1.0), ("999.9", 999.0), ("-0.5", 0.0), (" 50", 50.0),
                                            ("-1.7", -1.0), ("n/a", None), ("", None), ("1e30", 1e30),
                                            ("4503599627370495.5", 4503599627370495.0)])
def test_truncate_bounds(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(truncate_toward_zero(parse_number("t"))).first()[0]
    assert got == expected
    if expected == 0.0:
        assert str(got) == "0.0"


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1.0, 1.01], 1.01),  # 1.005 rounds away from zero
        ([-1.0, -1.01], -1.01),
        ([2.675], 2.68),
        ([0.125, None], 0.06),  # NULL stays in the denominator: 0.0625
        ([None, None], None),
        ([1.0, 2.0, 2.0], 1.67),
        ([0.0001, 0.0001], 0.0),
    ],
)
def test_rounded_mean(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.agg(rounded_quotient(exact_total("v"), F.count(F.lit(1)))).first()[0]
    assert got == expected


def test_rounded_mean_large_group_is_exact(spark):
    # 3 x 10^5 rows of 0.015 and one of 0.0: the exact mean sits just below 0.015.
    df = spark.range(300000).select(F.lit(0.015).alias("v")).union(spark.createDataFrame([(0.0,)], "v double"))
    got = df.agg(rounded_quotient(exact_total("v"), F.count(F.lit(1)))).first()[0]
    assert got == 0.01


@pytest.mark.parametrize("value", [0.0001, 21.4, -87.6, 1e-9, 123456789.125, 4999526.0, 1e25, -0.0])
def test_format_number_reads_back(spark, value):
    row = spark.createDataFrame([(value,)], "v double").select(format_number("v").alias("t")).first()
    assert "E" not in row.t or abs(value) >= 1e20
    assert float(row.t) == value


def test_format_number_writes_plain_digits(spark):
    texts = ["0", "100", "-7", "21.4", "0.001", "0.0005", "0.0000001", "10000000", "-87.62767900000001", "9999999.125",
             "0.012345678901234567", "NaN", "Infinity", None]
    rows = spark.createDataFrame([(t, t and float(t)) for t in texts] + [("0", -0.0)], "t string, v double")
    assert rows.where(~format_number("v").eqNullSafe(F.col("t"))).collect() == []


def test_raw_cutoff_prefilter_keeps_every_later_reading(spark):
    from citysense.operators.families import raw_after_cutoff, select_after_cutoff
    from citysense.operators.typed import type_readings

    times = ["2026/04/14 23:59:59", "2026-04-14 23:59:59", "2026/04/15 00:00:00", "2026-04-15 00:00:00",
             "2026/04/15 00:00:01", "2026-04-15 00:00:01", "2027/01/01 00:00:00", "2026-4-16 00:00:00",
             "2026/02/30 00:00:00", None, "junk"]
    raw = spark.createDataFrame([(t, "n1", "met", "s", "p", "1", "1") for t in times],
                                "timestamp string, node_id string, subsystem string, sensor string, "
                                "parameter string, value_raw string, value_hrf string")
    for cutoff in ["2026-04-15 00:00:00", "2026-04-15 00:00:00.5", "2026-04-14 23:59:59"]:
        exact = select_after_cutoff(type_readings(raw), cutoff).collect()
        filtered = select_after_cutoff(type_readings(raw_after_cutoff(raw, cutoff)), cutoff).collect()
        assert sorted(map(tuple, filtered), key=repr) == sorted(map(tuple, exact), key=repr)
    assert len(select_after_cutoff(type_readings(raw), "2026-04-15 00:00:00").collect()) == 3


def test_rounded_quotient_of_a_too_large_total_is_null_not_an_error(spark):
    df = spark.createDataFrame([(9e37, 3), (10.01, 4)], "t double, n bigint")
    got = df.groupBy("n").agg(rounded_quotient(exact_total("t"), F.first("n")).alias("q")).orderBy("n").collect()
    assert [r.q for r in got] == [None, 2.5]


def test_totals_and_means_keep_every_digit(spark):
    rng = random.Random(5)
    groups = [[0.0049999999], [0.1, 0.2, -0.3], [1e25, 3.0, -1e25], [9007199254740993.0, 0.5], [-0.0049999999999, -1e-20],
              [12345678901.234567, 1e-9], [None], [-2.5, 2.5]]
    for places in range(7, 18):
        groups += [[float(f"{rng.uniform(-1, 1):.{places}f}e{rng.choice([0, 0, 3, 9])}") for _ in range(9)] for _ in range(5)]
    df = spark.createDataFrame([(g, v) for g, values in enumerate(groups) for v in values], "g int, v double")
    total = exact_total("v")
    got = df.groupBy("g").agg(total_as_double(total).alias("total"), total_as_double(multiplied_total(total, F.lit(7))).alias("seven"),
                              rounded_quotient(total, F.count("*")).alias("mean"))
    with localcontext(prec=80):
        for row in got.collect():
            values = [Decimal(repr(v)) for v in groups[row.g] if v is not None]
            if not values:
                assert row.total is None and row.seven is None and row.mean is None
                continue
            mean = (sum(values) / len(groups[row.g])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert (row.total, row.seven, row.mean) == (float(sum(values)), float(7 * sum(values)), float(mean)), groups[row.g]


def test_a_time_is_rewritten_only_once_and_only_if_it_has_the_layout(spark):
    rows = spark.createDataFrame([("2026/03-01 00:00:01",), ("2026-03-01 00/00/01",)], "t string").select(parse_timestamp("t").alias("t"))
    assert [r.t is None for r in rows.collect()] == [False, True]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("replace(") + plan.count("translate(") == 1
