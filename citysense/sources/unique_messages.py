"""Summaries of messages that each count once, however often, late or in whatever order they are delivered.

Two tables lie under a summary's folder.  `messages` holds, by time slot, the few columns that count of every message
and a digest that tells copies apart; a delivery only adds to it.  `summary` holds the summary's rows as numbered
updates (see `updates`).  A delivery summarises the slots that it touches again, from their stored messages, and leaves
all others alone.

A message counts because it is stored, not because its delivery ran, so that a delivery can be added again, or after a
run that stopped at any point, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citysense.sources.messages import folder_exists
from citysense.sources.scratch import saved
from citysense.sources.updates import last_update, latest_rows, write_update


def _once(rows: DataFrame, slot: list[str]) -> DataFrame:
    """One row per message: copies differ in nothing but the date of their arrival."""
    others = [c for c in rows.columns if c not in (*slot, "copy", "received_on")]
    return rows.groupBy(*slot, "copy").agg(F.min("received_on").alias("received_on"), *[F.any_value(c).alias(c) for c in others])


def add_messages(spark: SparkSession, arrived: DataFrame, slot: list[str], summarize: Callable[[DataFrame], DataFrame],
                 store: str) -> None:
    """Add messages to the store, and summarise again what they touch.

    `arrived` has a digest `copy`, the date `received_on`, the columns `slot` that name a message's time slot, and
    whatever `summarize` reads.  Its result has the slot among its keys.  One delivery at a time may be added.
    """
    arrived = saved(_once(arrived, slot))
    # Stretches of time: their number does not grow with the messages.
    touched = [r["slot"] for r in arrived.select(F.concat_ws(" ", *slot).alias("slot")).distinct().collect()]
    if not touched:
        return
    path = f"{store}/messages"
    schema = StructType([f for f in arrived.schema if f.name not in slot] + [arrived.schema[c] for c in slot])

    def stored() -> DataFrame:
        return spark.read.schema(schema).parquet(path).where(F.concat_ws(" ", *slot).isin(touched))

    new = arrived
    if folder_exists(spark, path):
        known = stored().select(*slot, "copy", F.col("received_on").alias("known_on"))
        same = [arrived[c] == known[c] for c in (*slot, "copy")]
        new = arrived.join(known, [*same, known["known_on"] <= arrived["received_on"]], "left_anti")
    # Rebalancing splits a crowded slot over several files and merges small ones.
    new.hint("rebalance", *slot).write.mode("append").partitionBy(*slot).parquet(path)
    write_update(summarize(_once(stored(), slot)), f"{store}/summary", last_update(spark, f"{store}/summary") + 1)


def read_summary(spark: SparkSession, store: str, keys: list[str], schema: StructType) -> DataFrame:
    """The current summary; `updates.compact_updates` drops the outdated rows behind it."""
    return latest_rows(spark, f"{store}/summary", keys, schema)
