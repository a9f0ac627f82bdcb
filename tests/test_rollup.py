"""Report rollups on small hand-built tables with known answers.

Sensor names, ranges, nodes and addresses here are made up for the tests.
"""

import datetime as dt

import pytest

from citysense.operators.rollup import rollup
from citysense.operators.typed import type_node_locations, type_readings, type_sensor_catalog

READING = "timestamp string, node_id string, subsystem string, sensor string, parameter string, value_raw string, value_hrf string"
CATALOG = "ontology string, subsystem string, sensor string, parameter string, hrf_unit string, hrf_minval string, hrf_maxval string, datasheet string"
LOCATION = "node_id string, project_id string, vsn string, address string, lat string, lon string, start_timestamp string, end_timestamp string"

CATALOG_ROWS = [
    ("/met/temperature", "met", "pr103j2", "temperature", "C", "-55", "80", None),
    ("/dust/pm2_5", "dust", "pm_a", "pm2_5", "μg/m^3", "0", "150", None),
    ("/dust/pm10", "dust", "pm_a", "pm10", "μg/m^3", "0", "300", None),
    ("/dust/bins", "dust", "pm_a", "bins", "counts", "0", None, None),
    ("/cam/car_total", "cam", "image_detector", "car_total", "counts", "0", None, None),
    ("/cam/person_total", "cam", "image_detector", "person_total", "counts", "0", None, None),
    ("/dust/pm2_5", "dust", "pm_b", "pm2_5", "µg/m^3", "0", "150", None),  # micro sign, not Greek mu
]
LOCATION_ROWS = [
    ("n000", "demo", "000", "Elm St & 5th Ave", "41.80", "-87.60", "2023/01/01 00:00:00", None),
    ("n004", "demo", "004", "Canal St North", "41.84", "-87.64", "2023/01/01 00:00:00", "2024/01/15 00:00:00"),
    ("n004", "demo", "004", "Canal St South", "41.74", "-87.65", "2024/01/15 00:00:00", None),
]


def tables(spark, readings):
    return (type_readings(spark.createDataFrame(readings, READING)),
            type_sensor_catalog(spark.createDataFrame(CATALOG_ROWS, CATALOG)),
            type_node_locations(spark.createDataFrame(LOCATION_ROWS, LOCATION)))


TEMPERATURE = [
    ("2020/09/19 01:00:00", "n000", "met", "pr103j2", "temperature", "1", "10"),
    ("2020/09/19 01:30:00", "n000", "met", "pr103j2", "temperature", "1", "NA"),
    ("2020/09/20 01:00:00", "n000", "met", "pr103j2", "temperature", "1", "20"),
    ("2020/10/19 02:00:00", "n000", "met", "pr103j2", "temperature", "1", "40"),
]


def stats(df, bucket=None, measure="mean_value"):
    out = {}
    for r in df.collect():
        key = r[bucket] if bucket else None
        out[key] = (r.measurement_count, r[measure]) if measure != "extremes" else (r.measurement_count, r.min_value, r.max_value)
    return out


def test_overall_mean_counts_null_rows(spark):
    t = tables(spark, TEMPERATURE)
    assert stats(rollup(*t, "temperature")) == {None: (4, 17.5)}
    assert stats(rollup(*t, "temperature", denominator="values")) == {None: (4, 23.33)}
    assert stats(rollup(*t, "temperature", measure="extremes"), measure="extremes") == {None: (4, 10.0, 40.0)}


def test_time_grains(spark):
    t = tables(spark, TEMPERATURE)
    assert stats(rollup(*t, "temperature", "hour"), "hour_of_day") == {1: (3, 10.0), 2: (1, 40.0)}
    assert stats(rollup(*t, "temperature", "day"), "day_of_month") == {19: (3, 16.67), 20: (1, 20.0)}
    assert stats(rollup(*t, "temperature", "month"), "month") == {dt.date(2020, 9, 1): (3, 10.0),
                                                                 dt.date(2020, 10, 1): (1, 40.0)}
    hourly = rollup(*t, "temperature", "hour").collect()
    assert hourly[0].first_timestamp == dt.datetime(2020, 9, 19, 1, 0)
    assert (hourly[0].address, hourly[0].latitude, hourly[0].longitude) == ("Elm St & 5th Ave", 41.8, -87.6)
    assert hourly[0].unit == "C"


def test_particulate_fan_out_and_channel_match(spark):
    bins = [("2020/09/19 01:00:00", "n000", "dust", "pm_a", "bins", "7", "7")]
    t = tables(spark, bins)
    rows = rollup(*t, "particulate").collect()
    assert [(r.parameter, r.unit, r.measurement_count, r.mean_value) for r in rows] == [("bins", "μg/m^3", 2, 7.0)]
    assert rollup(*t, "particulate", match="channel").count() == 0


def test_micro_sign_unit_is_not_particulate(spark):
    t = tables(spark, [("2020/09/19 01:00:00", "n000", "dust", "pm_b", "pm2_5", "7", "7")])
    assert rollup(*t, "particulate").count() == 0


def test_traffic_total_multiplies_fan_out(spark):
    t = tables(spark, [("2020/09/19 01:00:00", "n004", "cam", "image_detector", "car_total", "3", "3")])
    rows = rollup(*t, "traffic", measure="total").collect()
    assert [(r.measurement_count, r.total_value) for r in rows] == [(4, 12.0)]
    assert rows[0].address == "Canal St North"


def test_values_too_large_for_exact_sums_fall_back_to_double(spark):
    # Made-up faulty readings: 4e40 does not fit the exact sum.
    huge = [("2020/09/19 01:00:00", "n000", "met", "pr103j2", "temperature", "1", "1e25"),
            ("2020/09/19 01:10:00", "n000", "met", "pr103j2", "temperature", "1", "3"),
            ("2020/09/19 02:00:00", "n000", "met", "pr103j2", "temperature", "1", "-4e40"),
            ("2020/09/19 03:00:00", "n000", "met", "pr103j2", "temperature", "1", "2.5")]
    t = tables(spark, huge)
    assert stats(rollup(*t, "temperature", "hour"), "hour_of_day") == {1: (2, 5e24), 2: (1, -4e40), 3: (1, 2.5)}
    cars = [("2020/09/19 01:00:00", "n004", "cam", "image_detector", "car_total", "1", "1e30"),
            ("2020/09/19 01:00:00", "n004", "cam", "image_detector", "car_total", "1", "1")]
    rows = rollup(*tables(spark, cars), "traffic", measure="total").collect()
    assert [(r.measurement_count, r.total_value) for r in rows] == [(8, 4e30)]


def test_daily_statistics_with_values_far_beyond_whole_numbers(spark):
    from citysense.operators.profiles import temperature_daily_by_date

    huge = [("2020/09/19 01:00:00", "n000", "met", "pr103j2", "temperature", "1", "1e35"),
            ("2020/09/19 02:00:00", "n000", "met", "pr103j2", "temperature", "1", "1e35"),
            ("2020/09/20 01:00:00", "n000", "met", "pr103j2", "temperature", "1", "1.25"),
            ("2020/09/20 02:00:00", "n000", "met", "pr103j2", "temperature", "1", "NA")]
    readings, _, _ = tables(spark, huge)
    got = {r.reading_date.day: (r.reading_count, r.value_count, r.mean_value)
           for r in temperature_daily_by_date(readings).collect()}
    assert got == {19: (2, 2, 1e35), 20: (2, 1, 1.25)}


def test_unknown_sensor_and_missing_location_form_null_groups(spark):
    gas = [("2020/09/19 01:00:00", "n009", "chem", "nh3", "concentration", "1", "0.1"),
           (None, "n009", "chem", "nh3", "concentration", "1", "0.3")]
    t = tables(spark, gas)
    rows = rollup(*t, "concentration", "hour").collect()
    assert [(r.hour_of_day, r.unit, r.address, r.measurement_count, r.mean_value) for r in rows] == [
        (None, None, None, 1, 0.3), (1, None, None, 1, 0.1)]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_result_does_not_depend_on_partitioning(spark, parts):
    t = tables(spark, TEMPERATURE * 5)
    readings = t[0].repartition(parts)
    assert stats(rollup(readings, t[1], t[2], "temperature", "hour"), "hour_of_day") == {1: (15, 10.0), 2: (5, 40.0)}


@pytest.mark.parametrize("hot_rows,max_hot_keys", [(2, 100), (0, 100), (10**9, 100), (2, 0)])
def test_salted_join_equals_broadcast_join(spark, hot_rows, max_hot_keys):
    from citysense.operators.joins import join_dimension

    readings, catalog, locations = tables(spark, TEMPERATURE * 3 + [
        ("2020/09/19 01:00:00", "n004", "cam", "image_detector", "car_total", "3", "3"),
        ("2020/09/19 01:00:00", "n009", "cam", "image_detector", "car_total", "3", "3"),
        ("2020/09/19 02:00:00", None, "cam", "image_detector", "car_total", "4", "4"),
        ("2020/09/19 03:00:00", None, "cam", "image_detector", "car_total", "5", "5")])
    side = locations.select("node_id", "address")
    broadcast = join_dimension(readings, side, ["node_id"])
    salted = join_dimension(readings, side, ["node_id"], max_rows=0, salt_buckets=4,
                            hot_rows=hot_rows, max_hot_keys=max_hot_keys)
    assert "SortMergeJoin" in salted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, broadcast.collect()), key=repr)
    assert salted.count() == 3 * 4 + 2 + 1 + 2


def test_broadcast_check_counts_bytes(spark):
    from citysense.operators.joins import fits_broadcast

    # Two rows, the second with a 1,000-character address made up for the test.
    df = spark.createDataFrame([("n001", "a"), ("n002", "x" * 1000)], "node_id string, address string")
    assert fits_broadcast(df, max_rows=2, max_bytes=10_000)
    assert not fits_broadcast(df, max_rows=1, max_bytes=10_000)
    assert not fits_broadcast(df, max_rows=2, max_bytes=1_000)
    assert fits_broadcast(df.where("false"), max_rows=0, max_bytes=0)


def test_broadcast_checks_of_several_tables_run_as_one_query(spark):
    from citysense.operators.joins import broadcast_each_if_small, fit_broadcast

    small = spark.range(3).selectExpr("id AS node")
    large = spark.range(50).selectExpr("id AS node", "repeat('x', 100) AS address")
    assert fit_broadcast([small, large, small], max_rows=10) == [True, False, True]
    hinted = broadcast_each_if_small(small, large, max_rows=10)
    plans = [df._jdf.queryExecution().analyzed().toString() for df in hinted]
    assert "ResolvedHint" in plans[0] and "ResolvedHint" not in plans[1]


def test_range_violations_by_channel(spark):
    from citysense.operators.profiles import range_violations_by_channel

    rows = [("2020/09/19 01:00:00", "n000", "met", "pr103j2", "temperature", "1", v) for v in ["10", "-60", "90", "80", "NA"]]
    rows += [("2020/09/19 01:00:00", "n000", "chem", "pr103j2", "temperature", "1", "500"),  # no such channel
             ("2020/09/19 01:00:00", "n001", "dust", "pm_a", "bins", "1", "-1")]           # range 0 to open
    readings, catalog, _ = tables(spark, rows)
    got = {(r.node_id, r.subsystem, r.sensor, r.parameter):
           (r.readings, r["values"], r.below_min, r.above_max, r.unchecked, r.min_allowed, r.max_allowed)
           for r in range_violations_by_channel(readings, catalog).collect()}
    assert got == {
        ("n000", "met", "pr103j2", "temperature"): (5, 4, 1, 1, 0, -55.0, 80.0),
        ("n000", "chem", "pr103j2", "temperature"): (1, 1, 0, 0, 1, None, None),
        ("n001", "dust", "pm_a", "bins"): (1, 1, 1, 0, 0, 0.0, None),
    }


def test_a_missing_partial_total_is_not_left_out_of_the_sum(spark):
    # A made-up summary: two partial groups of one hour, the first with an overflowed (NULL) exact total.
    from decimal import Decimal

    _, catalog, locations = tables(spark, TEMPERATURE)
    summary = spark.createDataFrame(
        [("n000", "pr103j2", "temperature", 1, 19, 1, 1, (None, None), 30.0, 30.0, 30.0, dt.datetime(2020, 9, 19, 1)),
         ("n000", "pr103j2", "temperature", 1, 20, 1, 1, (Decimal(10), Decimal(0)), 10.0, 10.0, 10.0, dt.datetime(2020, 9, 20, 1))],
        "node_id string, sensor string, parameter string, hour_of_day int, day_of_month int, rows bigint, "
        "`values` bigint, total struct<whole decimal(38,0), fraction decimal(27,26)>, double_total double, max_value double, min_value double, "
        "first_timestamp timestamp_ntz")
    rows = rollup(None, catalog, locations, "temperature", "hour", summary=summary).collect()
    assert [(r.hour_of_day, r.measurement_count, r.mean_value) for r in rows] == [(1, 2, 20.0)]


def test_a_total_too_large_for_exact_rounding_falls_back_to_double(spark):
    # A made-up summary row: 9 x 10^37 fits the exact sum but not its rounding.
    from decimal import Decimal

    _, catalog, locations = tables(spark, TEMPERATURE)
    summary = spark.createDataFrame(
        [("n000", "pr103j2", "temperature", 1, 19, 1000000, 1000000, (Decimal("9" + "0" * 37), Decimal(0)), 9e37, 9e31, 9e31,
          dt.datetime(2020, 9, 19, 1))],
        "node_id string, sensor string, parameter string, hour_of_day int, day_of_month int, rows bigint, "
        "`values` bigint, total struct<whole decimal(38,0), fraction decimal(27,26)>, double_total double, max_value double, min_value double, "
        "first_timestamp timestamp_ntz")
    rows = rollup(None, catalog, locations, "temperature", "hour", summary=summary).collect()
    assert [(r.measurement_count, r.mean_value) for r in rows] == [(1000000, 9e31)]
