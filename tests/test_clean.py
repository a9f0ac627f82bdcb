"""Clean readings kept together for later groupings, and what is grouped where they lie."""

import os
import re
from datetime import datetime, timedelta

from citysense.operators import weather
from citysense.operators.clean import clean_readings, sensor_days
from citysense.plans import clean
from citysense.plans.inputs import typed_inputs

from table_helpers import normalized


def shuffles_by(rows, *columns):
    """How many shuffles in the plan of `rows` deal by all of `columns`."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"(?<!Broadcast)Exchange hashpartitioning\((.*)\)", plan)
    return sum(all(f"{c}#" in k for c in columns) for k in keys)


def test_readings_kept_together_are_the_same_readings(spark, data_root):
    inputs = typed_inputs(spark, os.path.join(data_root, "sf0.001"))
    columns = inputs.readings.columns
    # Made up for the test: repeated readings, and some without a sensor, subsystem, raw value or time.
    odd = inputs.readings.limit(50)
    for missing in ("sensor", "subsystem", "value_raw", "timestamp"):
        odd = odd.unionByName(inputs.readings.limit(20).selectExpr(*[f"if(true, null, {c}) {c}" if c == missing else c for c in columns]))
    readings = inputs.readings.unionByName(odd)
    for some in (readings, readings.where("false")):
        plain, together = (clean_readings(some, inputs.catalog, inputs.locations, t) for t in (None, sensor_days()))
        assert together.columns == plain.columns
        assert normalized(map(tuple, together.collect())) == normalized(map(tuple, plain.collect()))


def test_episodes_are_merged_within_a_date_where_the_readings_lie(spark, data_root):
    episodes = clean.gas_alert_episodes(spark, os.path.join(data_root, "sf0.001"))
    # One deals the readings, the other merges episodes across dates.
    assert shuffles_by(episodes, "node_id", "sensor") == 2


def test_weather_is_averaged_where_the_readings_lie(spark, data_root):
    inputs = typed_inputs(spark, os.path.join(data_root, "sf0.001"))
    readings = clean_readings(inputs.readings, inputs.catalog, inputs.locations, weather.node_slots())
    # The one that deals the readings.
    assert shuffles_by(weather.mean_weather(readings), "node_id") == 1


def test_the_latest_value_is_found_across_slots(spark):
    # Times made up for the test, in seconds after the start of a slot of 80; values may be 10 seconds old.
    start = datetime(1970, 1, 1) + timedelta(seconds=8000)

    def frame(rows, value):
        return spark.createDataFrame([(n, start + timedelta(seconds=s), v) for n, s, v in rows],
                                     f"node_id string, timestamp timestamp_ntz, {value}")

    rows = frame([("a", 0, 1), ("a", 5, 2), ("a", 6, 3), ("a", 50, 4), ("b", 3, 5), (None, 3, 6), ("a", 5, 2)], "id int")
    others = frame([("a", -5, 1.0), ("a", 40, None), ("a", 50, 2.0), ("a", 51, 3.0), ("b", -8, 4.0), (None, -7, 5.0)], "warmth double")
    found = weather.latest_before(rows, others, ["warmth"], within_seconds=10)
    assert found.columns == ["node_id", "timestamp", "id", "warmth"]
    assert sorted((r.id, r.warmth) for r in found.collect()) == [
        (1, 1.0), (2, 1.0), (2, 1.0), (3, None), (4, 2.0), (5, None), (6, 5.0)]
