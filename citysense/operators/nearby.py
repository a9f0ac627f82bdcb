"""Comparisons of nodes with those around them: temperature against neighbours, and the city's particulate map.

A site is a node at one place; a node that moved has several.  Sites near one another are found through a grid of
cubes as wide as the distance asked for: seen from the earth's centre, two places that close lie in the same cube or
in adjacent ones, at any latitude and across the date line.  Each site therefore only meets those of its surroundings.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysense.functions.rounding import exact_mean
from citysense.operators.joins import broadcast_if_small, join_dimension
from citysense.sources.scratch import saved

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_KM = 5.0
CELLS_PER_DEGREE = 100
# A site closer to a map cell's centre counts as being this far from it.
LEAST_KM = 0.1
# Sites of one cube are compared with those around it in parts of about this many pairs.
COMPARED_AT_ONCE = 1 << 21
PARTICULATE_UNIT = "μg/m^3"
SITE = ["node_id", "latitude", "longitude"]


def has_known_place() -> Column:
    """Whether a row's coordinates are a place on earth; 0, 0 stands for an unknown one."""
    latitude, longitude = F.col("latitude"), F.col("longitude")
    return F.coalesce((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180) & ((latitude != 0) | (longitude != 0)), F.lit(False))


def distance_km(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """The great-circle distance of two places (latitude, longitude), by the haversine formula."""
    (lat_a, lon_a), (lat_b, lon_b) = ((F.radians(x), F.radians(y)) for x, y in (a, b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), F.lit(2)) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), F.lit(2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _from_centre() -> tuple[Column, Column, Column]:
    """A row's place as (x, y, z) in km from the earth's centre."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    place = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return tuple(x * EARTH_RADIUS_KM for x in place)


def cube_of(km: float) -> list[Column]:
    """The cube (x, y, z) of edge `km`, counted from the earth's centre, that holds a row's place."""
    return [F.floor(x / km).alias(name) for x, name in zip(_from_centre(), "xyz")]


def cubes_within(km: float, edge: float) -> Column:
    """The cubes of edge `edge` that hold a row's place or come within `km` of it, as an array of (x, y, z)."""
    reach = km + 1e-6  # places exactly `km` apart, whatever the rounding
    xs, ys, zs = (F.sequence(F.floor((x - reach) / edge), F.floor((x + reach) / edge)) for x in _from_centre())
    return F.flatten(F.transform(xs, lambda x: F.flatten(F.transform(ys, lambda y: F.transform(
        zs, lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z")))))))


def cubes_around() -> Column:
    """A row's cube and those that touch it, as an array of (x, y, z)."""
    return F.array(*[F.struct(*[(F.col(name) + d).alias(name) for name, d in zip("xyz", step)])
                     for step in itertools.product((-1, 0, 1), repeat=3)])


def site_pairs(sites: DataFrame, km: float) -> DataFrame:
    """Every two sites of different nodes at most `km` apart, in both orders: a site's columns, and the other's as `near_*`."""
    places = sites.select(*SITE, *cube_of(km))
    others = places.select(*[F.col(c).alias(f"near_{c}") for c in SITE], F.inline(cubes_around()))
    near = distance_km((F.col("latitude"), F.col("longitude")), (F.col("near_latitude"), F.col("near_longitude"))) <= km
    return places.join(others, list("xyz")).where((F.col("node_id") != F.col("near_node_id")) & near).drop(*"xyz")


def _differences(km: float, rows: pd.DataFrame) -> pd.DataFrame:
    """For one date: how far each `home` row's mean lies from the median of the other nodes' within `km` in its hour."""
    site = rows.groupby(SITE, sort=False).ngroup().to_numpy()
    _, first = np.unique(site, return_index=True)
    node = pd.factorize(rows["node_id"])[0][first]
    latitude, longitude = (np.radians(rows[c].to_numpy()[first]) for c in SITE[1:])
    hour, mean, home = (rows[c].to_numpy() for c in ("hour_of_day", "mean", "home"))
    hours = [at[np.argsort(mean[at], kind="stable")] for at in (np.flatnonzero(hour == h) for h in np.unique(hour))]
    at_home, found = np.unique(site[home]), []
    step = max(1, COMPARED_AT_ONCE // len(first))
    for part in (at_home[i:i + step] for i in range(0, len(at_home), step)):
        half = np.sin((latitude - latitude[part, None]) / 2) ** 2 + np.cos(latitude[part, None]) * np.cos(latitude) * np.sin(
            (longitude - longitude[part, None]) / 2) ** 2
        near = (2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(half), 1)) <= km) & (node != node[part, None])
        for at in hours:  # in order of their means
            own = at[np.isin(site[at], part)]
            rank = near[np.searchsorted(part, site[own])][:, site[at]].cumsum(axis=1, dtype=np.int32)
            count = rank[:, -1]
            own, rank, count = own[count > 0], rank[count > 0], count[count > 0]
            low, high = (mean[at[(rank > k[:, None]).argmax(axis=1)]] for k in ((count - 1) // 2, count // 2))
            found.append((own, mean[own] - (0.5 * low + 0.5 * high)))
    own, difference = map(np.concatenate, zip(*found))
    return pd.DataFrame({"node_id": rows["node_id"].to_numpy()[own], "reading_date": rows["reading_date"].iat[0], "difference": difference})


def temperature_against_neighbours(clean: DataFrame, km: float = NEIGHBOUR_KM) -> DataFrame:
    """Per node and date: how far its hourly mean temperature lies from the median of its neighbours', on average.

    `clean` holds clean temperature readings.  Neighbours are the sites of other nodes within `km` that have readings
    in the same hour; hours without any are left out, as are readings out of range or without a known place.

    Every cube of a date gets the hourly means of the cubes around it and compares them there, so what is moved grows
    with the number of sites and not with that of their pairs.
    """
    sound = clean.where(has_known_place() & ~F.coalesce("out_of_range", F.lit(False)))
    hourly = sound.groupBy(*SITE, F.to_date("timestamp").alias("reading_date"), F.hour("timestamp").alias("hour_of_day")).agg(
        exact_mean("value_hrf").alias("mean"))
    hourly = saved(hourly.select("*", *cube_of(km)))  # read twice below: one row per site and hour
    own = F.struct(*"xyz")
    around = hourly.select("*", F.explode(cubes_around()).alias("cube")).withColumn("home", F.col("cube") == own).drop(*"xyz")
    block = ["cube", "reading_date"]
    taken = hourly.select(own.alias("cube"), "reading_date").distinct()
    compared = around.join(broadcast_if_small(taken), block, "left_semi").groupBy(*block).applyInPandas(
        lambda rows: _differences(km, rows), "node_id string, reading_date date, difference double")
    return compared.groupBy("node_id", "reading_date").agg(
        F.count("*").alias("hours_compared"), exact_mean("difference").alias("mean_difference"))


def _cells_around(km: float, cells_per_degree: int) -> Column:
    """The map cells whose centre may lie within `km` of a row's place, as an array of (lat_cell, lon_cell)."""
    angle = km / EARTH_RADIUS_KM
    degrees = math.degrees(angle)
    half_turn = 180 * cells_per_degree

    def cell(place: Column) -> Column:
        return F.floor(place * cells_per_degree).cast("int")

    lat_cells = F.sequence(F.greatest(cell(F.col("latitude") - degrees), F.lit(-half_turn // 2)),
                           F.least(cell(F.col("latitude") + degrees), F.lit(half_turn // 2 - 1)))
    # Where the circle reaches a pole, it touches every longitude.
    clear_of_poles = F.abs("latitude") + degrees < 89.99
    width = F.when(clear_of_poles, F.degrees(F.asin(F.lit(math.sin(angle)) / F.cos(F.radians("latitude")))))
    lon_cells = F.when(clear_of_poles, F.sequence(cell(F.col("longitude") - width), cell(F.col("longitude") + width))).otherwise(
        F.sequence(F.lit(-half_turn), F.lit(half_turn - 1)))
    across = F.transform(lon_cells, lambda c: (F.pmod(c + half_turn, F.lit(2 * half_turn)) - half_turn).cast("int"))
    return F.flatten(F.transform(lat_cells, lambda a: F.transform(across, lambda b: F.struct(a.alias("lat_cell"), b.alias("lon_cell")))))


def particulate_map_daily(clean: DataFrame, km: float = NEIGHBOUR_KM, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Per parameter, date and map cell near a site: the sites' daily means, weighted by the inverse square of distance.

    `clean` holds clean particulate readings.  A cell is mapped if a site with readings of that date lies within `km`
    of its centre.  Readings out of range or without a known place are left out.
    """
    sound = clean.where(has_known_place() & (F.col("unit") == PARTICULATE_UNIT) & ~F.coalesce("out_of_range", F.lit(False)))
    daily = sound.groupBy("parameter", F.to_date("timestamp").alias("reading_date"), *SITE).agg(exact_mean("value_hrf").alias("mean"))
    daily = saved(daily)  # read twice below: one row per site, parameter and date
    centre = [(F.col(c) + 0.5) / cells_per_degree for c in ("lat_cell", "lon_cell")]
    cells = daily.select(*SITE).distinct().select(*SITE, F.inline(_cells_around(km, cells_per_degree)))
    away = distance_km((F.col("latitude"), F.col("longitude")), tuple(centre))
    cells = cells.withColumn("km", away).where(F.col("km") <= km).withColumn(
        "weight", 1 / F.pow(F.greatest("km", F.lit(LEAST_KM)), F.lit(2)))
    cell = ["parameter", "reading_date", "lat_cell", "lon_cell"]
    return join_dimension(daily, cells, SITE, "inner").groupBy(*cell).agg(
        F.count("*").alias("site_count"),
        (F.sum(F.col("weight") * F.col("mean")) / F.sum("weight")).alias("mean_value")).select(
        *cell, centre[0].alias("latitude"), centre[1].alias("longitude"), "site_count", "mean_value")
