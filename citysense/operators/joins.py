"""Enrichment joins of readings with the sensor catalog and node locations.

Both joins are left outer equi-joins that keep every match: a reading with k
catalog rows for its sensor and m location rows for its node yields
max(k,1) x max(m,1) enriched rows.  Validity times of locations are ignored.

Scale: the catalog and the location list are dimension tables.  They are
broadcast only after a check of their row count and of the bytes their
values take.  Past the limit the join becomes a shuffle join that salts hot
keys only: fact rows are counted per join key (a map-side partial aggregate,
so a hot key costs one row per task), and each key holding more than
`HOT_KEY_ROWS` fact rows is spread over `SALT_BUCKETS` buckets, its fact rows
by a hash of their content and its dimension rows copied to every bucket.
Other keys keep one bucket and their dimension rows are not copied, so a node
holding a third of all readings is spread over many tasks while the
dimension is not multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysense.sources.scratch import shared_folder

# Largest dimension table that is shipped to every executor: rows, and bytes
# (each row's JSON text plus 8 bytes per field, above its in-memory size).
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# A join key with more fact rows than this is hot and gets salted.
HOT_KEY_ROWS = 1_000_000
# Buckets for rows with a NULL key, and for every key when too many are hot to list them.
SALT_BUCKETS = 64

# Rows of one part where a grouping keeps nearly all of its rows in memory.
PART_ROWS = 500_000

MATCH_SENSOR = "sensor"
MATCH_CHANNEL = "channel"


def _size_check(df: DataFrame, tag: int, max_rows: int) -> DataFrame:
    size = F.octet_length(F.to_json(F.struct(*[df[c] for c in df.columns]))) + F.lit(8 * len(df.columns))
    return df.limit(max_rows + 1).agg(F.lit(tag).alias("tag"), F.count(F.lit(1)).alias("rows"),
                                      F.sum(size).alias("bytes"))


def fit_broadcast(dfs: list[DataFrame], max_rows: int = BROADCAST_ROW_LIMIT,
                  max_bytes: int = BROADCAST_BYTE_LIMIT) -> list[bool]:
    """For each of `dfs`: at most `max_rows` rows whose values take at most `max_bytes`?

    One query checks them all.  It reads at most `max_rows + 1` rows of each
    and returns one aggregate row per table, so it stays cheap on a large one.
    """
    checks = [_size_check(df, i, max_rows) for i, df in enumerate(dfs)]
    union = checks[0]
    for check in checks[1:]:
        union = union.unionByName(check)
    stats = {r["tag"]: r for r in union.collect()}
    return [stats[i]["rows"] <= max_rows and (stats[i]["bytes"] or 0) <= max_bytes for i in range(len(dfs))]


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                   max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True if `df` has at most `max_rows` rows whose values take at most `max_bytes`."""
    return fit_broadcast([df], max_rows, max_bytes)[0]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`df` with a broadcast hint if it passes `fits_broadcast`, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def broadcast_each_if_small(*dfs: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> list[DataFrame]:
    """Each of `dfs` with a broadcast hint if it passes the size check, checked in one query."""
    return [F.broadcast(df) if small else df for df, small in zip(dfs, fit_broadcast(list(dfs), max_rows))]


def dealt_in_parts(rows: DataFrame, keys: list[str], part_rows: int = PART_ROWS) -> DataFrame:
    """`rows` dealt by `keys` into as many parts as it takes to keep each near `part_rows` rows.

    For groupings by `keys` in which most groups hold one row: combining rows before the shuffle would then only fill
    memory, and more so the larger the files are.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // part_rows))
    return rows.repartition(parts, *keys)


def _any_null(keys: list[str]) -> Column:
    cond = F.col(keys[0]).isNull()
    for k in keys[1:]:
        cond = cond | F.col(k).isNull()
    return cond


def join_dimension(fact: DataFrame, dim: DataFrame, keys: list[str], how: str = "left",
                   max_rows: int = BROADCAST_ROW_LIMIT, salt_buckets: int = SALT_BUCKETS,
                   hot_rows: int = HOT_KEY_ROWS, max_hot_keys: int = BROADCAST_ROW_LIMIT,
                   small: bool | None = None) -> DataFrame:
    """Join a fact table to a dimension table on `keys`, keeping the USING-join columns.

    A dimension that passes `fits_broadcast(dim, max_rows)` is broadcast.  A
    larger one is joined by a shuffle that salts the hot keys (more than
    `hot_rows` fact rows): the result is the same rows, but no single task
    has to take every fact row of a hot key.  Fact rows with a NULL key match
    nothing and are spread too.  If more than `max_hot_keys` keys are hot,
    every key is salted.  `small` passes the result of a size check already
    made on `dim` (see `fit_broadcast`).
    """
    if small is None:
        small = fits_broadcast(dim, max_rows)
    if small:
        return fact.join(F.broadcast(dim), keys, how)
    salt, parts = "__salt", "__parts"
    # As many buckets for a hot key as it takes to keep each near `hot_rows` fact rows.
    hot_keys = fact.groupBy(*keys).count().where(F.col("count") > F.lit(hot_rows)).select(
        *keys, F.greatest(F.ceil(F.col("count") / F.lit(max(hot_rows, 1))), F.lit(2)).cast("int").alias(parts))
    # Saved once to the shared checkpoint folder: the size check and both joins read the saved keys
    # instead of counting the fact table again.
    shared_folder(fact.sparkSession)
    hot_keys = hot_keys.checkpoint(eager=True)
    if fits_broadcast(hot_keys, max_hot_keys):
        listed = F.broadcast(hot_keys)
        fact_parts = F.when(_any_null(keys), F.lit(salt_buckets)).otherwise(F.coalesce(parts, F.lit(1)))
        fact_hot = fact.join(listed, keys, "left").select(*[F.col(c) for c in fact.columns], fact_parts.alias(parts))
        dim_hot = dim.join(listed, keys, "left").select(
            *[F.col(c) for c in dim.columns], F.coalesce(parts, F.lit(1)).alias(parts))
    else:
        fact_hot = fact.withColumn(parts, F.lit(salt_buckets))
        dim_hot = dim.withColumn(parts, F.lit(salt_buckets))
    bucketed = fact_hot.withColumn(
        salt, F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.col(parts)).cast("int")).drop(parts)
    spread = dim_hot.withColumn(salt, F.explode(F.sequence(F.lit(0), F.col(parts) - 1))).drop(parts)
    return bucketed.join(spread, keys + [salt], how).drop(salt)


def catalog_keys(match: str) -> list[str]:
    """Columns a reading and a catalog row must share to match."""
    if match == MATCH_SENSOR:
        return ["sensor"]
    if match == MATCH_CHANNEL:
        return ["subsystem", "sensor", "parameter"]
    raise ValueError(f"match must be {MATCH_SENSOR!r} or {MATCH_CHANNEL!r}, not {match!r}")


def _catalog_side(catalog: DataFrame, match: str, extra: list[str]) -> DataFrame:
    keys = catalog_keys(match)
    cols = [F.col(k) for k in keys] + [F.col("hrf_unit").alias("unit"), F.col("hrf_minval"), F.col("hrf_maxval")]
    cols += [F.col(c) for c in extra]
    return catalog.select(*cols)


def join_sensors(readings: DataFrame, catalog: DataFrame, match: str = MATCH_SENSOR) -> DataFrame:
    """Typed readings left-joined to typed catalog rows: unit, bounds and ontology added."""
    side = _catalog_side(catalog, match, ["ontology"])
    return join_dimension(readings, side, catalog_keys(match)).select(
        *READING_OUTPUT, "unit", "hrf_minval", "hrf_maxval", "ontology"
    )


def _location_side(locations: DataFrame, with_times: bool) -> DataFrame:
    cols = [F.col("node_id"), F.col("address"), F.col("lat").alias("latitude"), F.col("lon").alias("longitude")]
    if with_times:
        cols += [F.col("start_timestamp"), F.col("end_timestamp")]
    return locations.select(*cols)


def join_locations(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Typed readings left-joined to every location row of their node."""
    side = _location_side(locations, with_times=True)
    return join_dimension(readings, side, ["node_id"]).select(
        *READING_OUTPUT, "address", "latitude", "longitude", "start_timestamp", "end_timestamp"
    )


READING_OUTPUT = ["timestamp", "node_id", "subsystem", "sensor", "parameter", "value_raw", "value_hrf"]
ENRICHED_OUTPUT = READING_OUTPUT + ["unit", "hrf_minval", "hrf_maxval", "address", "latitude", "longitude"]


def dimensions_fit_broadcast(catalog: DataFrame, locations: DataFrame, match: str = MATCH_SENSOR) -> list[bool]:
    """Whether the catalog and the locations, as `enrich_readings` joins them, can be broadcast."""
    return fit_broadcast([_catalog_side(catalog, match, []), _location_side(locations, with_times=False)])


def enrich_readings(readings: DataFrame, catalog: DataFrame, locations: DataFrame,
                    match: str = MATCH_SENSOR, small: list[bool] | None = None) -> DataFrame:
    """Readings with their catalog unit and bounds and their node's address and coordinates.

    `parameter` and `sensor` always come from the reading.  With
    `match="sensor"` a catalog row matches on sensor name alone, so a sensor
    with several channels repeats each of its readings once per channel;
    `match="channel"` also compares subsystem and parameter.  `small` passes
    the result of `dimensions_fit_broadcast` where it is known.
    """
    catalog_side = _catalog_side(catalog, match, [])
    location_side = _location_side(locations, with_times=False)
    catalog_small, locations_small = small or dimensions_fit_broadcast(catalog, locations, match)
    with_catalog = join_dimension(readings, catalog_side, catalog_keys(match), small=catalog_small)
    return join_dimension(with_catalog, location_side, ["node_id"], small=locations_small).select(*ENRICHED_OUTPUT)
