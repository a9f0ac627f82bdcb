"""Clean readings and what is computed from them: alert episodes and 8-hour gas exposure.

A clean reading is a usable one, counted once, with the unit and range of its
own channel and the place where its node stood at its time.  Unlike the
reports' enrichment, no join multiplies a reading, so repeated rows in any
input change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysense.functions.alerts import sensor_fault
from citysense.functions.rounding import exact_mean
from citysense.operators.feeds import annotate_gas
from citysense.operators.joins import READING_OUTPUT, dealt_in_parts, fit_broadcast, join_dimension
from citysense.sources.scratch import saved

ALERTS = ("sensor_fault", "high_concentration")
AVERAGED_HOURS = 8
EPOCH = "DATE'1970-01-01'"


# Rows of one part where groupings follow that each sort it again.
GROUPED_PART_ROWS = 200_000


@dataclass(frozen=True)
class Together:
    """Readings equal in `columns` and in `stretch`, an expression of their time.

    The stretch keeps these groups small however long a sensor has been reporting.
    """

    columns: tuple[str, ...]
    stretch: Column


def sensor_days() -> Together:
    """The readings of one node and sensor on one date."""
    return Together(("node_id", "sensor"), F.to_date("timestamp"))


def is_usable():
    """Whether a typed reading has both a time and a value."""
    return F.col("timestamp").isNotNull() & F.col("value_hrf").isNotNull()


def _place_by_time() -> Column:
    """A node's `places` as stretches (since, until, place) without overlap: the latest-starting place that covers each."""
    starts, ends = (F.transform("places", lambda p: p[c]) for c in ("start_timestamp", "end_timestamp"))
    changes = F.array_sort(F.array_distinct(F.filter(F.concat(starts, ends), lambda t: t.isNotNull())))

    def place_from(since: Column) -> Column:
        covering = F.filter("places", lambda p: (p.start_timestamp.isNull() | (p.start_timestamp <= since))
                            & (p.end_timestamp.isNull() | since.isNull() | (since < p.end_timestamp)))
        latest = F.array_max(F.transform(covering, lambda p: p.start_timestamp))
        return F.array_min(F.transform(
            F.filter(covering, lambda p: p.start_timestamp.eqNullSafe(latest)),
            lambda p: F.struct(p.address.alias("address"), p.latitude.alias("latitude"), p.longitude.alias("longitude"))))

    before_all = F.array(F.lit(None).cast("timestamp_ntz"))
    return F.transform(F.concat(before_all, changes), lambda since, i: F.struct(
        since.alias("since"), F.get(changes, i).alias("until"), place_from(since).alias("place")))


def clean_readings(readings: DataFrame, catalog: DataFrame, locations: DataFrame,
                   together: Together | None = None) -> DataFrame:
    """Each usable typed reading once, with its channel's unit and range and its node's place at that time.

    The catalog is reduced to one row per channel and the locations to one
    row per node, which holds the node's place for every stretch of time
    between two changes; each reading picks the stretch that holds its time.
    With `together`, the readings that it names stay in one partition, so that
    later groupings by them need no shuffle of their own.
    """
    channels = catalog.groupBy("subsystem", "sensor", "parameter").agg(
        F.min(F.struct(F.col("hrf_unit").alias("unit"), "hrf_minval", "hrf_maxval")).alias("channel"))
    nodes = locations.groupBy("node_id").agg(F.collect_set(F.struct(
        "address", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        "start_timestamp", "end_timestamp")).alias("places")).select("node_id", _place_by_time().alias("stretches"))
    channels_small, nodes_small = fit_broadcast([channels, nodes])
    if together is None:
        rows = dealt_in_parts(readings, READING_OUTPUT).where(is_usable()).select(*READING_OUTPUT).distinct()
    else:
        rows = dealt_in_parts(readings, [*together.columns, together.stretch], GROUPED_PART_ROWS).where(is_usable())
        # Equal readings have equal stretches; naming the stretch here tells Spark that they are in one partition.
        rows = rows.select(*READING_OUTPUT, together.stretch.alias("__stretch")).distinct()
    rows = join_dimension(rows, channels, ["subsystem", "sensor", "parameter"], small=channels_small)
    rows = join_dimension(rows, nodes, ["node_id"], small=nodes_small)

    time = F.col("timestamp")
    holding = F.filter("stretches", lambda s: (s.since.isNull() | (s.since <= time)) & (s.until.isNull() | (time < s.until)))
    rows = rows.withColumn("place", F.get(holding, F.lit(0))["place"])
    low, high = F.col("channel.hrf_minval"), F.col("channel.hrf_maxval")
    return rows.select(
        *READING_OUTPUT, "channel.unit", "channel.hrf_minval", "channel.hrf_maxval",
        ((F.col("value_hrf") < low) | (F.col("value_hrf") > high)).alias("out_of_range"),
        "place.address", "place.latitude", "place.longitude")


def _merge_runs(times: DataFrame, keys: list[str]) -> DataFrame:
    """Consecutive rows of one state `alerting`, within `keys` and in time order, merged into one row."""
    in_time = Window.partitionBy(*keys).orderBy("started_at")
    changed = ~F.col("alerting").eqNullSafe(F.lag("alerting").over(in_time))
    return (times.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(in_time))
            .groupBy(*keys, "run", "alerting").agg(
                F.min_by("place", "started_at").alias("place"),
                F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                F.sum("alerting_times").alias("alerting_times"),
                F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")).drop("run"))


def gas_alert_episodes(clean: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Runs of alerting times per alert, node and gas, with no quiet time between them.

    Runs are merged within each calendar date first and across dates after
    that, so that a sensor with very many readings is not sorted as a whole:
    the second step only sees changes of state.  All steps within a date run
    without a shuffle if `clean` keeps `sensor_days` together.
    """
    gas = annotate_gas(clean.where(F.col("parameter") == "concentration"), thresholds)
    flagged = gas.select(
        "node_id", "sensor", "timestamp", "value_hrf", F.struct("address", "latitude", "longitude").alias("place"),
        F.explode(F.array(*[F.struct(F.lit(a).alias("alert"), F.col(a).alias("flag")) for a in ALERTS])).alias("a"))
    value = F.when(F.col("a.flag"), F.col("value_hrf"))
    times = flagged.where(F.col("a.flag").isNotNull()).groupBy(
        F.col("a.alert").alias("alert"), "node_id", "sensor", F.to_date("timestamp").alias("day"),
        F.col("timestamp").alias("started_at")).agg(
        F.bool_or("a.flag").alias("alerting"), F.min("place").alias("place"),
        F.min(value).alias("min_value"), F.max(value).alias("max_value"))
    times = times.withColumn("ended_at", F.col("started_at")).withColumn("alerting_times", F.lit(1).cast("bigint"))
    channel = ["alert", "node_id", "sensor"]
    daily = _merge_runs(times, [*channel, "day"]).drop("day")
    runs = _merge_runs(daily, channel)
    cleared = F.lead("started_at").over(Window.partitionBy(*channel).orderBy("started_at"))
    return runs.withColumn("cleared_at", cleared).where("alerting").select(
        *channel, "started_at", "ended_at", "cleared_at", "alerting_times", "min_value", "max_value",
        "place.address", "place.latitude", "place.longitude")


def gas_daily_max_mean(clean: DataFrame, least_hours: int = 6) -> DataFrame:
    """Highest 8-hour mean gas concentration per node, gas and date, faulty readings left out.

    Every hourly mean is counted into the eight clock hours whose 8-hour mean
    it belongs to.  An 8-hour mean needs `least_hours` hourly means and belongs
    to the date of its last hour, whether or not that hour has readings.
    """
    sound = clean.where((F.col("parameter") == "concentration") & ~F.coalesce(sensor_fault(), F.lit(False)))
    hour = F.datediff(F.to_date("timestamp"), F.expr(EPOCH)) * 24 + F.hour("timestamp")
    hourly = saved(sound.groupBy("node_id", "sensor", hour.alias("hour")).agg(exact_mean("value_hrf").alias("hourly_mean")))
    hourly = dealt_in_parts(hourly, ["node_id", "sensor"])  # the copies made below stay where they are
    later = F.explode(F.sequence(F.lit(0), F.lit(AVERAGED_HOURS - 1))).alias("later")
    ends = hourly.select("node_id", "sensor", "hour", "hourly_mean", later).groupBy(
        "node_id", "sensor", (F.col("hour") + F.col("later")).alias("last_hour")).agg(
        F.count("*").alias("hours"), exact_mean("hourly_mean").alias("mean"), F.max(F.col("later") == 0).alias("has_readings"))
    day = F.date_add(F.expr(EPOCH), F.floor(F.col("last_hour") / 24).cast("int")).alias("reading_date")
    return ends.groupBy("node_id", "sensor", day).agg(
        F.count_if("has_readings").alias("hours_with_readings"),
        F.max(F.when(F.col("hours") >= least_hours, F.col("mean"))).alias("max_8h_mean")).where("hours_with_readings > 0")
