"""Tables of one current row per key, kept as numbered updates and, from time to time, a snapshot in their place.

A running aggregate or a refreshed summary writes only the rows that changed, each time under `batch_id=<n>`.  Every
row holds the whole state of its key, so that the newest row of each key is the current table.  Compaction writes
these rows as a snapshot, which replaces all updates up to its number from the moment it is complete: a compaction
stopped earlier changes nothing, and one stopped later only leaves files that nothing reads any more.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citysense.sources.messages import locate
from citysense.sources.scratch import own_folder, remove_own_folder

_UPDATE = re.compile(r"batch_id=(\d+)")
_SNAPSHOT = re.compile(r"compacted-(\d+)-\w+")


def write_update(rows: DataFrame, path: str, number: int) -> None:
    """Store changed rows as update `number`; storing it again replaces it, so that a repeated batch adds nothing."""
    rows.write.mode("overwrite").parquet(own_folder(f"{path}/batch_id={number}"))


def _stored(spark: SparkSession, path: str) -> tuple[dict[str, int], dict[str, int], set[str]]:
    """The folders of updates and of snapshots with their numbers, and those of the snapshots that are complete."""
    fs, root = locate(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    updates, snapshots = ({f"{path}/{name}": int(found[1]) for name in names if (found := kind.fullmatch(name))}
                          for kind in (_UPDATE, _SNAPSHOT))
    return updates, snapshots, {s for s in snapshots if fs.exists(locate(spark, f"{s}/_SUCCESS")[1])}


def last_update(spark: SparkSession, path: str) -> int:
    """The highest number used so far, -1 for a new table."""
    updates, snapshots, _ = _stored(spark, path)
    return max([-1, *updates.values(), *snapshots.values()])


def stored_rows(spark: SparkSession, path: str, schema: StructType | str | None = None, before: int | None = None) -> DataFrame:
    """The rows of the newest snapshot and of all updates after it, with `batch_id`; `schema` serves an empty table.

    `before` leaves out the updates from that number on.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    updates, snapshots, complete = _stored(spark, path)
    newest = max(complete, key=snapshots.get, default=None)
    later = [u for u, number in updates.items()
             if (newest is None or number > snapshots[newest]) and (before is None or number < before)]
    parts = []
    if newest:
        parts.append(spark.read.parquet(newest).withColumn("batch_id", F.lit(snapshots[newest]).cast("long")))
    if later:
        reader = spark.read.option("basePath", path)
        reader = reader.schema(StructType(list(schema)).add("batch_id", "long")) if schema else reader
        parts.append(reader.parquet(*later).withColumn("batch_id", F.col("batch_id").cast("long")))
    if not parts:
        if schema is None:
            raise FileNotFoundError(f"no rows are stored under {path}")
        return spark.createDataFrame([], StructType(list(schema)).add("batch_id", "long"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: StructType | str | None = None,
                before: int | None = None) -> DataFrame:
    """The newest row of every key: the current table.

    `max_by` combines map-side, so a key updated in every one of many batches never lands in one task as a whole.
    """
    rows = stored_rows(spark, path, schema, before)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__newest"))
    return newest.select(*keys, *[F.col(f"__newest.{c}").alias(c) for c in values])


def compact_updates(spark: SparkSession, path: str, keys: list[str]) -> list[str]:
    """Replace all stored updates by one current row per key; whoever writes updates must have stopped meanwhile.

    Outdated folders that this process wrote are removed.  Those of earlier runs are returned: nothing reads them
    any more, and the storage's owner may delete them.
    """
    updates, snapshots, complete = _stored(spark, path)
    current = max([snapshots[s] for s in complete], default=-1)
    last = max([current, *updates.values()])
    if last > current:
        latest_rows(spark, path, keys).write.parquet(own_folder(f"{path}/compacted-{last}-{uuid.uuid4().hex[:12]}"))
        outdated = [*updates, *snapshots]
    else:
        newest = max(complete, key=snapshots.get, default=None)
        outdated = [*updates, *(s for s in snapshots if s != newest)]
    return [folder for folder in outdated if not remove_own_folder(spark, folder)]
