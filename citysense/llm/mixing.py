"""Mixing: order documents so that every stretch of the training stream holds each source at its target weight.

Each source's documents form blocks.  The stream is a row of slots, one block
each.  As in proportionate-fair scheduling, a source of weight w may place its
i-th block (from 0) no earlier than slot floor(i / w) and must place it before
slot ceil((i + 1) / w); taking the released block with the earliest deadline
in every slot meets all deadlines, so no source is ever a whole block ahead
of or behind its weight.

Weights are taken as the exact fractions that they are, so nothing adds up
over a long stream.  Slots are dealt on the driver, which handles one number a
block and saves them in parts.  A document's place follows from its number within its source, which comes from counts per
hash bucket and a numbering within each bucket: no source, however large, is
numbered by a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysense.llm.tables import read_documents
from citysense.sources.scratch import new_output_path

BLOCK_DOCUMENTS = 8
FLATTENING = 0.7
BUCKETS_PER_PARTITION = 8
SAVED_BLOCKS = 1 << 20


def flattened_weights(counts: DataFrame, exponent: float = FLATTENING) -> DataFrame:
    """Target weights that favour small sources: each source's share of the documents to the power `exponent`."""
    return counts.select("source", F.pow("documents", F.lit(exponent)).alias("weight"))


def deal_slots(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int, int]]:
    """(source, block, slot) for every block of every source, by slot; both are numbered from 0.

    A source that has run out leaves its slots to blocks that are released by then, or empty.
    """
    ratios = [w.as_integer_ratio() for w in weights]
    common = max((below for _, below in ratios), default=1)  # all are powers of two
    shares = [above * (common // below) for above, below in ratios]
    total, slot = sum(shares), 0
    waiting = [(0, k, 0) for k in range(len(shares))]  # release, source, block
    released: list[tuple[int, int, int]] = []  # deadline, source, block
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, k, turn = heappop(waiting)
            heappush(released, (-(-(turn + 1) * total // shares[k]), k, turn))
        _, k, turn = heappop(released)
        yield k, turn, slot
        slot += 1
        if turn + 1 < blocks[k]:
            heappush(waiting, ((turn + 1) * total // shares[k], k, turn + 1))


def saved_slots(wanted: DataFrame, block: int) -> DataFrame:
    """(source, turn, slot) for every block of `wanted` (source, weight, documents), saved to shared storage."""
    spark = wanted.sparkSession
    path = new_output_path(spark, "source-slots")
    sources = wanted.orderBy("source").collect()
    names = pa.array([r["source"] for r in sources], pa.string())
    dealt = deal_slots([r["weight"] for r in sources], [-(-r["documents"] // block) for r in sources])
    while part := list(islice(dealt, SAVED_BLOCKS)):
        number, turn, slot = (pa.array(x, pa.int64()) for x in zip(*part))
        table = pa.table({"source": names.take(number), "turn": turn, "slot": slot})
        spark.createDataFrame(table).write.mode("append").parquet(path)
    schema = "source string, turn bigint, slot bigint"
    return spark.read.schema(schema).parquet(path) if sources else spark.createDataFrame([], schema)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, source: str = "source",
                block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """`docs` with `slot` and `position`, the order in which to train on them.

    `weights` (source, weight) gives target weights; without it they follow from the sources' sizes, flattened.
    Sources without a weight, or with none above zero, count with the smallest weight given.  Every row is kept:
    once a source has run out its slots stay empty and the others keep their proportions.  Positions are distinct;
    within a source the order is pseudo-random but fixed.  A NULL source is a source of its own.  Repeated rows
    each get a place; an empty table gives an empty result.  Input columns named like the two results are replaced.
    """
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [c for c in docs.columns if c.lower() not in ("slot", "position")]
    mixed = F.xxhash64(*[F.col(f"`{c}`") for c in names])
    # NULL and the name of a source can't meet: a name starts with "=".
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), mixed.alias("mixed"),
                       F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("source"))
    rows = rows.withColumn("bucket", F.pmod("mixed", F.lit(buckets)).cast("int"))
    path = new_output_path(spark, "source-counts")
    rows.groupBy("source", "bucket").agg(F.count("*").alias("documents")).write.parquet(path)
    counts = spark.read.schema("source string, bucket int, documents bigint").parquet(path)
    before = counts.select("source", "bucket", "documents", (F.sum("documents").over(
        Window.partitionBy("source").orderBy("bucket")) - F.col("documents")).alias("before"))

    totals = counts.groupBy("source").agg(F.sum("documents").alias("documents"))
    if weights is None:
        wanted = totals.join(flattened_weights(totals), "source")
    else:
        given = weights.where((F.col("weight") > 0) & (F.col("weight") < float("inf"))).select(
            F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"),
            F.col("weight").cast("double").alias("weight"))
        least = F.min("weight").over(Window.partitionBy(F.lit(0)))
        wanted = totals.join(given, "source", "left").select(
            "source", F.coalesce("weight", least, F.lit(1.0)).alias("weight"), "documents")
    # The slots of the blocks that each bucket's documents of a source lie in.
    first, last = F.floor(F.col("before") / block), F.floor((F.col("before") + F.col("documents") - 1) / block)
    turns = before.select("source", "bucket", "before", F.explode(F.sequence(first, last)).alias("turn"))
    plan = turns.join(saved_slots(wanted, block), ["source", "turn"]).groupBy("source", "bucket", "before").agg(
        F.sort_array(F.collect_list("slot")).alias("slots"))

    numbered = rows.withColumn(
        "number", F.row_number().over(Window.partitionBy("bucket", "source").orderBy("mixed")) - 1)
    number = F.col("number") + F.col("before")
    slot = F.get("slots", (F.floor(number / block) - F.floor(F.col("before") / block)).cast("int"))
    placed = numbered.join(plan, ["bucket", "source"]).select(
        "row", slot.cast("long").alias("slot"), (slot * block + number % block).cast("long").alias("position"))
    return placed.select(*[F.col("row").getField(c).alias(c) for c in names], "slot", "position")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a training stream that flattens the sources' sizes."""
    return mix_sources(read_documents(spark, root).select("doc_id", "source", "n_chars"))
