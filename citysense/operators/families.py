"""Reading families and row selectors.

A family says which readings a report or feed is about.  Most families are a
filter on the reading itself; the particulate family is defined by the
catalog unit, so it can only be decided after the catalog join.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysense.operators.joins import broadcast_if_small

# Catalog unit of particulate matter: micrograms per cubic metre written with
# Greek small mu (U+03BC).  The look-alike micro sign (U+00B5) is a different
# unit string and does not match.
PARTICULATE_UNIT = "μg/m^3"

DEFAULT_CUTOFF = "2026-04-15 00:00:00"

# Largest number of sensor names turned into an IN filter on the readings.
SENSOR_LIST_LIMIT = 1000


@dataclass(frozen=True)
class Family:
    """A named selection of readings.

    `parameters` and `sensors` restrict the reading's own columns (None means
    any); `unit` restricts the joined catalog unit (None means any).
    """

    name: str
    parameters: tuple[str, ...] | None = None
    sensors: tuple[str, ...] | None = None
    unit: str | None = None

    def reading_filter(self) -> Column | None:
        """Filter on reading columns, or None when the family has none."""
        conds = []
        if self.parameters is not None:
            conds.append(_equals_any(F.col("parameter"), self.parameters))
        if self.sensors is not None:
            conds.append(_equals_any(F.col("sensor"), self.sensors))
        if not conds:
            return None
        out = conds[0]
        for c in conds[1:]:
            out = out & c
        return out


def _equals_any(c: Column, values: tuple[str, ...]) -> Column:
    return c == F.lit(values[0]) if len(values) == 1 else c.isin(list(values))


TEMPERATURE = Family("temperature", parameters=("temperature",), sensors=("pr103j2",))
CONCENTRATION = Family("concentration", parameters=("concentration",))
PARTICULATE = Family("particulate", unit=PARTICULATE_UNIT)
TRAFFIC = Family("traffic", parameters=("car_total", "person_total"), sensors=("image_detector",))
HUMIDITY = Family("humidity", parameters=("humidity",))

FAMILIES = {f.name: f for f in (TEMPERATURE, CONCENTRATION, PARTICULATE, TRAFFIC, HUMIDITY)}


def family(name_or_family: str | Family) -> Family:
    if isinstance(name_or_family, Family):
        return name_or_family
    try:
        return FAMILIES[name_or_family]
    except KeyError:
        raise ValueError(f"unknown family {name_or_family!r}; known: {sorted(FAMILIES)}") from None


def select_family(readings: DataFrame, fam: str | Family) -> DataFrame:
    """Typed readings of a family defined on reading columns."""
    fam = family(fam)
    cond = fam.reading_filter()
    if fam.unit is not None:
        raise ValueError(f"family {fam.name!r} is selected by catalog unit; use select_by_unit on joined rows")
    return readings if cond is None else readings.where(cond)


def select_temperature(readings: DataFrame) -> DataFrame:
    """Parameter `temperature` from sensor `pr103j2` only (not humidity or board sensors)."""
    return select_family(readings, TEMPERATURE)


def select_concentration(readings: DataFrame) -> DataFrame:
    """Parameter `concentration`, any gas sensor, known or not."""
    return select_family(readings, CONCENTRATION)


def select_traffic(readings: DataFrame) -> DataFrame:
    """Car and person counts from the image detector."""
    return select_family(readings, TRAFFIC)


def select_by_unit(joined: DataFrame, unit: str = PARTICULATE_UNIT, unit_column: str = "unit") -> DataFrame:
    """Joined rows whose catalog unit is exactly `unit` (no case or Unicode folding)."""
    return joined.where(F.col(unit_column) == F.lit(unit))


def select_particulate(joined: DataFrame) -> DataFrame:
    """Joined rows whose catalog unit is micrograms per cubic metre (Greek mu)."""
    return select_by_unit(joined, PARTICULATE_UNIT)


def select_after_cutoff(readings: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Readings strictly later than `cutoff`, a time without zone; NULL times are dropped."""
    return readings.where(F.col("timestamp") > F.lit(cutoff).cast("timestamp_ntz"))


def raw_after_cutoff(raw: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Raw readings that may be later than `cutoff`: a superset, for the Parquet scan.

    Raw times that type at all are fixed-width `YYYY-MM-DD HH:MM:SS` or
    `YYYY/MM/DD HH:MM:SS` text, and `/` sorts after `-`, so a time later
    than the cutoff has text no smaller than the cutoff's whole second in
    dash form.  This plain text comparison reaches the scan and its
    row-group statistics; apply `select_after_cutoff` after typing for the
    exact rows.
    """
    whole_second = datetime.fromisoformat(cutoff).strftime("%Y-%m-%d %H:%M:%S")
    return raw.where(F.col("timestamp") >= F.lit(whole_second))


def unit_sensor_filter(readings: DataFrame, catalog: DataFrame, unit: str) -> tuple[DataFrame, Column]:
    """A condition keeping readings whose sensor has a catalog row with `unit`.

    Only such readings can join to a row with that unit, so this is a safe
    pre-filter before the catalog join.  A short sensor list (the catalog is a
    small dimension) becomes an IN filter that reaches the Parquet scan; a
    long one becomes a flag from a size-checked broadcast join.  Returns the
    (possibly flagged) readings and the condition.
    """
    unit_sensors = catalog.where(F.col("hrf_unit") == F.lit(unit)).select("sensor").distinct()
    names = [r.sensor for r in unit_sensors.limit(SENSOR_LIST_LIMIT + 1).collect()]
    if len(names) <= SENSOR_LIST_LIMIT:
        return readings, (F.col("sensor").isin(names) if names else F.lit(False))
    flag = f"__unit_match_{len(readings.columns)}"
    flagged = readings.join(broadcast_if_small(unit_sensors.withColumn(flag, F.lit(True))), "sensor", "left")
    return flagged, F.col(flag).isNotNull()
