"""Gas readings with the temperature and humidity just before them, and without what these explain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysense.functions.alerts import sensor_fault
from citysense.functions.rounding import exact_mean
from citysense.operators.clean import Together
from citysense.operators.joins import join_dimension
from citysense.sources.scratch import saved

LONGEST_GAP_SECONDS = 3600
LEAST_FITTED = 30
# Length of a slot of time, in longest gaps.
SLOT_GAPS = 8
WEATHER = ("temperature", "humidity")
TEMPERATURE_SENSOR = "pr103j2"


def latest_before(rows: DataFrame, others: DataFrame, values: list[str], within_seconds: int) -> DataFrame:
    """`rows` with each of `values` as of the latest of `others` that has it, at or before the row's time.

    Both have node_id and timestamp; older values than `within_seconds` give NULL.  Time is cut into slots of several
    times that length, and a row only needs its own slot and the end of the one before, which is copied: a busy node is
    spread over as many tasks as it has slots, and none sees its whole history.
    """
    kept = [c for c in rows.columns if c not in values]
    carried = [c for c in kept if c not in ("node_id", "timestamp")]
    left = rows.select("node_id", "timestamp", _slot(within_seconds).alias("slot"), F.struct(*carried).alias("row"),
                       *[F.lit(None).cast(others.schema[v].dataType).alias(v) for v in values])
    needed_in = F.sequence(_slot(within_seconds), _slot(within_seconds, later=within_seconds))
    right = others.select("node_id", "timestamp", F.explode(needed_in).alias("slot"),
                          F.lit(None).cast(left.schema["row"].dataType).alias("row"), *values)
    # At one time, the others come first.
    order = Window.partitionBy("node_id", "slot").orderBy("timestamp", F.col("row").isNotNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(value: str) -> Column:
        seen = F.when(F.col(value).isNotNull(), F.struct(_seconds().alias("at"), F.col(value).alias("value")))
        return F.last(seen, ignorenulls=True).over(so_far)

    found = left.unionByName(right).select(
        "node_id", "timestamp", "row", _seconds().alias("now"), *[latest(v).alias(v) for v in values]).where("row is not null")
    return found.select(*[f"row.{c}" if c in carried else c for c in kept],
                        *[F.when(F.col("now") - F.col(v)["at"] <= within_seconds, F.col(v)["value"]).alias(v) for v in values])


def _seconds() -> Column:
    """Seconds since 1970 of `timestamp`, a time without zone."""
    time = F.col("timestamp")
    return F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def _slot(within_seconds: int, later: int = 0) -> Column:
    """The number of the slot that holds the time `later` seconds after `timestamp`."""
    return F.floor((_seconds() + later) / (SLOT_GAPS * within_seconds))


def node_slots(within_seconds: int = LONGEST_GAP_SECONDS) -> Together:
    """The readings of one node in one slot of time."""
    return Together(("node_id",), _slot(within_seconds))


def mean_weather(clean: DataFrame, within_seconds: int = LONGEST_GAP_SECONDS) -> DataFrame:
    """Each node's mean temperature and humidity at every time that has either, readings out of range left out.

    The slot is part of the time; grouping by it as well saves a shuffle where `clean` keeps `node_slots` together.
    """
    chosen = ((F.col("parameter") == "temperature") & (F.col("sensor") == TEMPERATURE_SENSOR)) | (F.col("parameter") == "humidity")
    return clean.where(chosen & ~F.coalesce("out_of_range", F.lit(False))).groupBy(
        "node_id", _slot(within_seconds).alias("slot"), "timestamp").agg(
        *[exact_mean(F.when(F.col("parameter") == kind, F.col("value_hrf"))).alias(kind) for kind in WEATHER]).drop("slot")


def correct_gas_for_weather(clean: DataFrame, within_seconds: int = LONGEST_GAP_SECONDS, least_fitted: int = LEAST_FITTED) -> DataFrame:
    """Every sound gas reading with its node's latest temperature and humidity, and corrected for both.

    `clean` holds the clean readings of gases, temperature and humidity.  Per node and gas, a plane through the
    readings against temperature and humidity is fitted by least squares; a corrected reading is the one that the
    plane expects at average weather, plus the reading's own deviation.  It is NULL without temperature or humidity,
    with fewer than `least_fitted` readings, or where the weather did not vary enough to tell the two apart.
    """
    gas = clean.where((F.col("parameter") == "concentration") & ~F.coalesce(sensor_fault(), F.lit(False))).select(
        "timestamp", "node_id", "subsystem", "sensor", "value_raw", "value_hrf", "unit")
    weather = mean_weather(clean, within_seconds)
    paired = saved(latest_before(gas, weather, list(WEATHER), within_seconds))  # read twice: for the fit and for its use

    t, h, y = "temperature", "humidity", "value_hrf"
    fits = paired.where(F.col(t).isNotNull() & F.col(h).isNotNull()).groupBy("node_id", "sensor").agg(
        F.count("*").alias("fitted"), F.avg(t).alias("mean_t"), F.avg(h).alias("mean_h"), F.var_pop(t).alias("tt"), F.var_pop(h).alias("hh"),
        F.covar_pop(t, h).alias("th"), F.covar_pop(t, y).alias("ty"), F.covar_pop(h, y).alias("hy"))
    area = F.col("tt") * F.col("hh") - F.col("th") * F.col("th")
    unique = (F.col("fitted") >= least_fitted) & (area > 1e-9 * F.col("tt") * F.col("hh"))
    slopes = fits.where(unique).select(
        "node_id", "sensor", "mean_t", "mean_h", ((F.col("ty") * F.col("hh") - F.col("hy") * F.col("th")) / area).alias("by_t"),
        ((F.col("hy") * F.col("tt") - F.col("ty") * F.col("th")) / area).alias("by_h"))
    corrected = F.col(y) - F.col("by_t") * (F.col(t) - F.col("mean_t")) - F.col("by_h") * (F.col(h) - F.col("mean_h"))
    return join_dimension(paired, slopes, ["node_id", "sensor"]).select(*paired.columns, corrected.alias("corrected_value"))
