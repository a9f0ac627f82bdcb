"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysense.sources.scratch import new_output_path, own_folder, remove_own_folder


def connected_components(edges: DataFrame, node: str = "node", other: str = "other") -> DataFrame:
    """(`node`, component): the smallest node reachable from each node on an edge (`node`, `other`) that is not itself it.

    Every round hooks each node's larger neighbours to its smallest one, and then all of its smaller neighbours to the
    smallest of these, until nothing changes: about as many rounds as the logarithm of the longest path.  Rounds are
    saved to the shared folder, so that a lost executor costs one of them, and only the last one stays there.
    """
    spark, written = edges.sparkSession, []

    def saved(df: DataFrame) -> DataFrame:
        path = own_folder(new_output_path(spark, "links"))
        df.write.parquet(path)
        written.append(path)
        return spark.read.schema(df.schema).parquet(path)

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(node, other).cast("decimal(38,0)"))).first())

    current = saved(edges.select(F.greatest(node, other).alias(node), F.least(node, other).alias(other))
                    .where(F.col(node) != F.col(other)).distinct())
    before = None
    while before != (now := state(current)):
        before = now
        both = current.unionByName(current.select(F.col(other).alias(node), F.col(node).alias(other)))
        least = both.groupBy(node).agg(F.least(F.min(other), F.col(node)).alias("least"))
        hooked = both.join(least, node).where(F.col(other) > F.col(node)).select(F.col(other).alias(node), F.col("least").alias(other))
        lower = saved(hooked.where(F.col(node) != F.col(other)).distinct())
        joined = lower.join(lower.groupBy(node).agg(F.min(other).alias("least")), node)
        current = saved(joined.select(F.col(other).alias(node), F.col("least").alias(other))
                        .unionByName(joined.select(node, F.col("least").alias(other))).where(F.col(node) != F.col(other)).distinct())
        while len(written) > 1:
            remove_own_folder(spark, written.pop(0))
    return current.select(node, F.col(other).alias("component"))
