"""Gas incidents: high-concentration episodes of neighbouring nodes, joined so that one cloud is reported once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysense.operators.components import connected_components
from citysense.operators.nearby import EARTH_RADIUS_KM, cubes_within, has_known_place
from citysense.sources.scratch import saved

INCIDENT_KM = 3.0
PAUSE_SECONDS = 3600
# Episodes are compared within cubes this many times as wide as the distance that links them.
REGION = 4
# Pairs of episodes that are compared at once.
COMPARED_AT_ONCE = 1 << 20


def _microseconds(time: str) -> Column:
    """A time without zone as microseconds since 1970."""
    seconds = F.datediff(F.to_date(time), F.expr("DATE'1970-01-01'")).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("second"), time) * 1_000_000).cast("long")


def _joined(km: float, rows: pd.DataFrame) -> pd.DataFrame:
    """Links (node, other) that join the episodes of one gas, date and region: one for each episode but a group's first.

    Starting from one episode, all that are linked with it are taken out of the rest, then all that are linked with
    those, and so on.  Where few are left, they are compared all at once.
    """
    name, latitude, longitude, start, end = (rows[c].to_numpy() for c in ("id", "latitude", "longitude", "start", "end"))
    latitude, longitude = np.radians(latitude), np.radians(longitude)

    def close(some: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        i, j = np.nonzero((start[others] <= end[some, None]) & (start[some, None] <= end[others]))
        a, b = some[i], others[j]
        half = np.sin((latitude[b] - latitude[a]) / 2) ** 2 + np.cos(latitude[a]) * np.cos(latitude[b]) * np.sin(
            (longitude[b] - longitude[a]) / 2) ** 2
        near = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(half), 1)) <= km
        return i[near], j[near]

    rest, nodes, firsts = np.arange(len(rows)), [], []
    while len(rest) ** 2 > COMPARED_AT_ONCE:
        first, reached, rest = rest[0], rest[:1], rest[1:]
        while len(reached) and len(rest):
            step = max(1, COMPARED_AT_ONCE // len(rest))
            found = np.zeros(len(rest), dtype=bool)
            found[close(reached[-step:], rest)[1]] = True
            nodes.append(rest[found])
            firsts.append(np.full(len(nodes[-1]), first))
            reached, rest = np.concatenate([reached[:-step], rest[found]]), rest[~found]
    i, j = close(rest, rest)
    group, before = np.arange(len(rest)), None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, i, before[j])
        group = group[group]
    nodes, firsts = np.concatenate([*nodes, rest]), np.concatenate([*firsts, rest[group]])
    joined = nodes != firsts
    return pd.DataFrame({"node": name[nodes[joined]], "other": name[firsts[joined]]})


def linked_episodes(episodes: DataFrame, km: float = INCIDENT_KM, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Pairs (node, other) that join those of `episodes` (id, sensor, place, times) of one gas close in space and time.

    Episodes meet by gas, region and date: two that are close enough share a date between the start of either and the
    end of its pause, and each lies in or near the other's region.  Not every two close ones give a pair, only enough
    to join them all, so the pairs grow with the episodes and not with their square.
    """
    pause = F.make_dt_interval(secs=F.lit(pause_seconds))
    placed = episodes.where(has_known_place()).select(
        "id", "sensor", "latitude", "longitude", _microseconds("started_at").alias("start"),
        (_microseconds("ended_at") + pause_seconds * 1_000_000).alias("end"), cubes_within(km, REGION * km).alias("regions"),
        F.explode(F.sequence(F.to_date("started_at"), F.to_date(F.col("ended_at") + pause))).alias("date"))
    met = placed.withColumn("region", F.explode("regions")).drop("regions")
    return met.groupBy("sensor", "date", "region").applyInPandas(lambda rows: _joined(km, rows), "node long, other long")


def gas_incidents(episodes: DataFrame, km: float = INCIDENT_KM, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """High-concentration episodes linked directly or through others, as one row per incident.

    Episodes without a known place are incidents of their own.
    """
    high = episodes.where(F.col("alert") == "high_concentration").drop("alert")
    high = saved(high.withColumn("id", F.monotonically_increasing_id()))
    components = connected_components(linked_episodes(high, km, pause_seconds)).withColumnRenamed("node", "id")
    return high.join(components, "id", "left").groupBy("sensor", F.coalesce("component", "id").alias("incident")).agg(
        F.min("started_at").alias("started_at"), F.min_by("node_id", F.struct("started_at", "node_id")).alias("first_node"),
        F.max("ended_at").alias("ended_at"), F.count_distinct("node_id").alias("node_count"), F.count("*").alias("episode_count"),
        F.max("max_value").alias("max_value")).drop("incident")
