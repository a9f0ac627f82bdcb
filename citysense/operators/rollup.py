"""Report rollups: per-node statistics of a reading family by time bucket.

A report is defined over enriched rows (readings x catalog x locations, see
`citysense.operators.joins.enrich_readings`): it groups them by node,
parameter, sensor, catalog unit and an optional time bucket, and counts every
joined row, so catalog and location fan-out multiply counts and totals.

Joining first would multiply the largest table before aggregating it.  The
rollup aggregates first instead (eager aggregation):

1. Filter the readings to the family and aggregate them by node, sensor,
   parameter and bucket, keeping rows, present values, an exact total
   (and a DOUBLE one for groups holding values too large for it), extremes
   and the earliest time.  All buffers are fixed width, so Spark
   uses a hash aggregate with a map-side partial step; a hot node is
   combined before the shuffle.
2. Reduce the catalog to one row per match key and unit with its row count
   k, and the locations to one row per node with its row count m and its
   smallest (address, latitude, longitude).
3. Join the small aggregate to both, multiply counts and totals by k and m,
   and re-aggregate per unit.  Means and extremes are unchanged by fan-out.

The output equals the join-first definition row for row, including NULL key
groups, while the fact table is read once and never multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysense.functions.rounding import (
    exact_total, exact_total_holds, multiplied_total, rounded_quotient, sum_of_totals, total_as_double,
)
from citysense.operators.families import Family, family, unit_sensor_filter
from citysense.operators.joins import (
    MATCH_CHANNEL, MATCH_SENSOR, broadcast_each_if_small, broadcast_if_small, catalog_keys,
)

OVERALL = "overall"
HOUR = "hour"
DAY = "day"
MONTH = "month"
DATE = "date"

# Output column of each time bucket.
BUCKET_COLUMNS = {HOUR: "hour_of_day", DAY: "day_of_month", MONTH: "month", DATE: "reading_date"}

MEAN = "mean"
EXTREMES = "extremes"
TOTAL = "total"

ROWS = "rows"
VALUES = "values"

def bucket_expr(grain: str) -> Column:
    """The time bucket of a reading: hour of day, day of month, calendar month or calendar date."""
    ts = F.col("timestamp")
    if grain == HOUR:
        return F.hour(ts)
    if grain == DAY:
        return F.dayofmonth(ts)
    if grain == MONTH:
        return F.trunc(F.to_date(ts), "month")
    if grain == DATE:
        return F.to_date(ts)
    raise ValueError(f"unknown grain {grain!r}")


def summarize_readings(readings: DataFrame, catalog: DataFrame, families, grains=(OVERALL,),
                       match: str = MATCH_SENSOR) -> DataFrame:
    """Step 1: aggregate typed readings of the given families by node, channel and buckets.

    The summary can feed several reports: pass every family and every grain
    they need, then hand it to `rollup(..., summary=...)`.
    """
    fams = [family(f) for f in families]
    conds: list[Column] = []
    keep_all = False
    for fam in fams:
        cond = fam.reading_filter()
        if fam.unit is not None:
            readings, unit_cond = unit_sensor_filter(readings, catalog, fam.unit)
            cond = unit_cond if cond is None else (cond & unit_cond)
        if cond is None:
            keep_all = True
        else:
            conds.append(cond)
    if not keep_all and conds:
        where = conds[0]
        for c in conds[1:]:
            where = where | c
        readings = readings.where(where)

    keys = [F.col("node_id"), F.col("sensor"), F.col("parameter")]
    if match == MATCH_CHANNEL:
        keys.append(F.col("subsystem"))
    keys += [bucket_expr(g).alias(BUCKET_COLUMNS[g]) for g in grains if g != OVERALL]
    return readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value_hrf").alias("values"),
        exact_total("value_hrf").alias("total"),
        F.sum("value_hrf").alias("double_total"),
        F.max("value_hrf").alias("max_value"),
        F.min("value_hrf").alias("min_value"),
        F.min("timestamp").alias("first_timestamp"),
    )


def catalog_weights(catalog: DataFrame, match: str = MATCH_SENSOR) -> DataFrame:
    """Step 2a: catalog rows per match key and unit (the join fan-out k)."""
    keys = catalog_keys(match)
    return catalog.groupBy(*keys, F.col("hrf_unit").alias("unit")).agg(F.count(F.lit(1)).alias("unit_rows"))


def node_places(locations: DataFrame) -> DataFrame:
    """Step 2b: per node, its location row count m and smallest (address, latitude, longitude).

    Structs compare field by field with NULL first, so the choice is total
    and does not depend on row order.
    """
    return locations.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("place_rows"),
        F.min(F.struct(F.col("address"), F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))).alias("place"),
    )


def rollup(readings: DataFrame, catalog: DataFrame, locations: DataFrame, fam: str | Family,
           grain: str = OVERALL, measure: str = MEAN, *, match: str = MATCH_SENSOR,
           denominator: str = ROWS, summary: DataFrame | None = None,
           weights: DataFrame | None = None, places: DataFrame | None = None,
           ordered: bool = True) -> DataFrame:
    """One report over typed readings, catalog and locations.

    - `fam`: a family name (`temperature`, `concentration`, `particulate`,
      `traffic`, `humidity`) or a `Family`.
    - `grain`: `overall`, `hour` (hour of day pooled over days), `day` (day of
      month pooled over months), `month` (calendar month) or `date` (calendar
      date).
    - `measure`: `mean` (rounded half away from zero to 2 places),
      `extremes` (max and min) or `total` (sum over joined rows).
    - `match`: `sensor` joins the catalog on sensor name alone; `channel`
      also compares subsystem and parameter.
    - `denominator`: `rows` divides the sum by every joined row, NULL values
      included; `values` divides by the present values only.
    - `summary`: a precomputed `summarize_readings` output covering this
      family and grain, shared between reports.
    - `weights`, `places`: precomputed `catalog_weights` and `node_places`
      (already hinted for broadcast where small), shared between reports.
    - `ordered`: sort by node, bucket and the other keys (`report_order`);
      pass False when the caller sorts or writes the rows itself.
    """
    fam = family(fam)
    exact_grain = summary is None
    if exact_grain:
        summary = summarize_readings(readings, catalog, [fam], [grain], match)
    cond = fam.reading_filter()
    if cond is not None and not exact_grain:
        summary = summary.where(cond)
    bucket = BUCKET_COLUMNS.get(grain)
    if grain != OVERALL and bucket is None:
        raise ValueError(f"unknown grain {grain!r}")
    bucket_keys = [bucket] if bucket else []
    sub_keys = ["subsystem"] if match == MATCH_CHANNEL else []

    stats = [
        F.sum("rows").alias("rows"),
        F.sum("values").alias("values"),
        sum_of_totals(F.col("total"), F.col("values")).alias("total"),
        F.sum("double_total").alias("double_total"),
        F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"),
        F.min("first_timestamp").alias("first_timestamp"),
    ]
    if exact_grain:
        per_channel = summary
    else:
        per_channel = summary.groupBy("node_id", "sensor", "parameter", *sub_keys, *bucket_keys).agg(*stats)

    if weights is None and places is None:
        weights, places = broadcast_each_if_small(catalog_weights(catalog, match), node_places(locations))
    elif weights is None:
        weights = broadcast_if_small(catalog_weights(catalog, match))
    elif places is None:
        places = broadcast_if_small(node_places(locations))
    how = "left"
    if fam.unit is not None:
        weights = weights.where(F.col("unit") == F.lit(fam.unit))
        how = "inner"
    joined = per_channel.join(weights, catalog_keys(match), how)
    k = F.coalesce(F.col("unit_rows"), F.lit(1)).cast("decimal(20,0)")
    per_unit = joined.groupBy("node_id", "parameter", "sensor", "unit", *bucket_keys).agg(
        F.sum(F.col("rows") * k).cast("bigint").alias("rows"),
        F.sum(F.col("values") * k).cast("bigint").alias("values"),
        sum_of_totals(multiplied_total(F.col("total"), k), F.col("values")).alias("total"),
        F.sum(F.col("double_total") * k.cast("double")).alias("double_total"),
        F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"),
        F.min("first_timestamp").alias("first_timestamp"),
    )

    placed = per_unit.join(places, "node_id", "left")
    m = F.coalesce(F.col("place_rows"), F.lit(1))

    # Groups holding a value too large for the exact sum fall back to DOUBLE.
    exact = exact_total_holds(F.col("total"), F.col("values"), F.col("max_value"), F.col("min_value"))
    if measure == MEAN:
        if denominator not in (ROWS, VALUES):
            raise ValueError(f"denominator must be {ROWS!r} or {VALUES!r}")
        wide = F.round(F.col("double_total") / F.col(denominator), 2)
        exact_mean = rounded_quotient(F.col("total"), F.col(denominator))
        mean = F.when(exact & exact_mean.isNotNull(), exact_mean).otherwise(wide)
        measures = [mean.alias("mean_value")]
    elif measure == EXTREMES:
        measures = [F.col("max_value"), F.col("min_value")]
    elif measure == TOTAL:
        scaled = total_as_double(multiplied_total(F.col("total"), m))
        wide = F.col("double_total") * m.cast("double")
        measures = [F.when(exact & scaled.isNotNull(), scaled).otherwise(wide).alias("total_value")]
    else:
        raise ValueError(f"unknown measure {measure!r}")

    head = [F.col(bucket), F.col("first_timestamp")] if bucket else []
    out = placed.select(
        *head,
        F.col("node_id"),
        F.col("parameter"),
        (F.col("rows") * m).alias("measurement_count"),
        F.col("sensor"),
        F.col("unit"),
        F.col("place.address").alias("address"),
        F.col("place.latitude").alias("latitude"),
        F.col("place.longitude").alias("longitude"),
        *measures,
    )
    return out.orderBy(*report_order(out.columns)) if ordered else out


def report_order(columns: list[str]) -> list[Column]:
    """The total order of a report: node, time bucket(s), parameter, sensor, unit; NULL first."""
    bucket = [c for c in BUCKET_COLUMNS.values() if c in columns]
    return [F.col(c).asc_nulls_first() for c in ["node_id", *bucket, "parameter", "sensor", "unit"]]
