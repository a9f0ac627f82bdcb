"""Alert rules in three-valued logic, thresholds and alert lines."""

import pytest
from pyspark.sql import functions as F

from citysense.functions.alerts import high_concentration, out_of_range, sensor_fault
from citysense.operators.feeds import gas_thresholds, lookup_gas_threshold

CASES = [
    # sensor, value, min, max, out_of_range, sensor_fault, high_concentration
    ("pr103j2", 80.0, -55.0, 80.0, False, False, None),
    ("pr103j2", -55.5, -55.0, 80.0, True, False, None),
    ("o3", 0.002, 0.0, 20.0, False, False, False),
    ("o3", 0.003, 0.0, 20.0, False, False, True),
    ("o3", -1.0, 0.0, 20.0, True, False, False),
    ("o3", -1.5, 0.0, 20.0, True, True, False),
    ("o3", 20.5, 0.0, 20.0, True, True, True),
    ("co", -0.5, 0.0, 5.0, True, False, True),
    ("reducing_gases", 0.1, None, None, None, None, True),
    ("nh3", 0.1, None, None, None, None, None),
    ("o3", None, 0.0, 20.0, None, None, None),
    ("CO", 9.0, 0.0, 5.0, True, True, None),
    ("o3", 25.0, None, 20.0, True, True, True),
]


@pytest.fixture(scope="module")
def flagged(spark):
    rows = spark.createDataFrame([c[:4] for c in CASES],
                                 "sensor string, value_hrf double, hrf_minval double, hrf_maxval double")
    rows = rows.withColumn("i", F.monotonically_increasing_id())
    out = lookup_gas_threshold(rows, gas_thresholds(spark)).select(
        "i", out_of_range().alias("o"), sensor_fault().alias("f"), high_concentration().alias("h"))
    return [(r.o, r.f, r.h) for r in out.orderBy("i").collect()]


def test_flags(flagged):
    assert flagged == [c[4:] for c in CASES]


def test_threshold_lookup_never_repeats_rows(spark):
    rows = spark.createDataFrame([("co",), ("co",), ("nh3",)], "sensor string")
    doubled = gas_thresholds(spark).union(gas_thresholds(spark))
    out = lookup_gas_threshold(rows, doubled)
    assert sorted((r.sensor, r.threshold) for r in out.collect()) == [("co", -1.0), ("co", -1.0), ("nh3", None)]


def test_custom_thresholds(spark):
    rows = spark.createDataFrame([("co", 1.0)], "sensor string, value_hrf double")
    out = lookup_gas_threshold(rows, gas_thresholds(spark, {"co": 2.0}))
    assert out.select(high_concentration()).first()[0] is False


def test_address_labels(spark):
    from citysense.functions.alerts import address_label

    # Made-up addresses, one with a 100,000-space gap between its words.
    addresses = ["Elm St & 5th Ave", "  padded\tname  ", "   ", "", None, "one", "a" + " " * 100_000 + "b"]
    df = spark.createDataFrame([(a,) for a in addresses], "address string")
    got = [tuple(r) for r in df.select(address_label("address", 1), address_label("address", 3)).collect()]
    assert got == [("Elm", "ElmSt&"), ("padded", "paddedname"), ("", ""), ("", ""), (None, None),
                   ("one", "one"), ("a", "ab")]
