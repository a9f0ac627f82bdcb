"""Exact top-k search by inner product: a Voronoi join of query vectors with all vectors.

Every vector belongs to the cell of its nearest pivot.  Two numbers per cell,
its size and radius, bound the inner product of any query with anything in
it: the product with the pivot, give or take the query's length times the
radius.  The cells' lower bounds give each query a score that its k-th best
match reaches at least; only cells whose upper bound reaches it can matter,
and only to these are the query's copies sent.  Cells are cut into blocks of
limited size, solved one by one, and the blocks' best rows are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysense.llm.tables import EMBEDDINGS
from citysense.sources.scratch import new_output_path
from citysense.sources.tables import read_table

NEIGHBOURS = 5
QUERY_EVERY = 50
SCALE = 256
PIVOTS = 32
BLOCK_VECTORS = 1 << 15
BLOCK_QUERIES = 1 << 15


def whole_numbers(vector: Column) -> Column:
    """floor(256 x) of every component; NULL for a vector that is NULL or holds a NULL or non-finite component."""
    bad = F.exists(vector, lambda x: F.coalesce(
        F.isnan(x) | (F.abs(x.cast("double")) == float("inf")), F.lit(True)))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    if len(vectors) and min(map(len, vectors)) == width:
        return np.stack(vectors.to_numpy()).astype(np.int64)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating-point arithmetic is used where it is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * queries.shape[1]
    if largest < 2.0 ** 53:
        return (queries.astype(np.float64) @ data.astype(np.float64).T).astype(np.int64)
    return queries @ data.T


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k best rows of a block, ties to smaller ids, its own id left out."""
    order = np.argsort(ids, kind="stable")
    ids, data = ids[order], data[order]
    found = []
    for start in range(0, len(queries), 256):
        part = query_ids[start:start + 256]
        scores = _products(queries[start:start + 256], data)
        for query_id, row in zip(part, scores):
            others = np.flatnonzero(ids != query_id)
            if len(others) > k:
                values = row[others]
                least = np.partition(values, len(values) - k)[len(values) - k]
                others = others[values >= least]
                others = others[np.argsort(-row[others], kind="stable")[:k]]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[others], "score": row[others]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, pivots: int = PIVOTS,
                       block: int = BLOCK_VECTORS) -> DataFrame:
    """The k highest-scoring other rows of `vectors` (vec_id, embedding) for each row that `is_query` marks.

    Returns (query_id, rank, vec_id, score), all rows if there are fewer than k, ties to smaller ids.  NULL vectors
    and those with a NULL or non-finite component take no part, nor do rows without an id; vectors shorter than
    others count as ending in zeros.  Equal vectors under different ids all take part; repeated rows of one id are
    one row.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("v"),
                            F.coalesce(is_query, F.lit(False)).alias("is_query")).where("vec_id is not null and v is not null")
    # Cells count each id once, as the search does.
    usable = usable.groupBy("vec_id").agg(F.min("v").alias("v"), F.max("is_query").alias("is_query"))
    # The pivots: a fixed number of vectors, those whose ids hash lowest.
    chosen = [r["v"] for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]
    width = max(usable.agg(F.max(F.size("v"))).first()[0] or 1, 1)
    centres = _matrix(pd.Series(chosen, dtype=object), width).astype(np.float64)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = _matrix(batch["v"], width).astype(np.float64)
            squares = (data ** 2).sum(1)[:, None] - 2 * data @ centres.T + (centres ** 2).sum(1)
            cell = squares.argmin(1)
            distance = np.sqrt(((data - centres[cell]) ** 2).sum(1))
            yield batch.assign(cell=cell.astype("int32"), distance=distance)

    path = new_output_path(spark, "vector-cells")
    schema = "vec_id long, v array<long>, is_query boolean, cell int, distance double"
    (usable.mapInPandas(assign, schema) if chosen else usable.selectExpr("*", "0 cell", "0D distance")).write.parquet(path)
    placed = spark.read.schema(schema).parquet(path)

    # One row per cell: bounded by the number of pivots.
    cells = placed.groupBy("cell").agg(F.count("*").alias("size"), F.max("distance").alias("radius")).toPandas()
    blocks = np.maximum(1, -(-cells["size"].to_numpy() // block))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, sizes = cells["cell"].to_numpy(), cells["size"].to_numpy()
        for batch in batches:
            queries = _matrix(batch["v"], width).astype(np.float64)
            middle = queries @ centres[numbers].T
            # A little more than the exact reach, against rounding.
            reach = np.sqrt((queries ** 2).sum(1))[:, None] * cells["radius"].to_numpy() * (1 + 1e-9) + 1e-6 * (1 + abs(middle))
            for i, (low, high) in enumerate(zip(middle - reach, middle + reach)):
                order = np.argsort(-low)
                enough = np.searchsorted(np.cumsum(sizes[order]), k + 1)  # one of them may be the query itself
                needed = np.flatnonzero(high >= low[order[enough]]) if enough < len(order) else range(len(numbers))
                for c in needed:
                    yield pd.DataFrame({"query_id": batch["vec_id"].iat[i], "q": [batch["v"].iat[i]] * blocks[c],
                                        "cell": numbers[c], "part": np.arange(blocks[c])})

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(route([batch]))
            for start in range(0, len(found), 2000):
                yield pd.concat(found[start:start + 2000])

    parts = F.get(F.lit(blocks_by_cell(cells["cell"], blocks)), F.col("cell"))
    asked = placed.where("is_query").select("vec_id", "v")
    shares = max(1, -(-asked.count() // BLOCK_QUERIES))
    queries = asked.mapInPandas(joined, "query_id long, q array<long>, cell int, part int").withColumn(
        "share", F.pmod(F.xxhash64("query_id"), F.lit(shares)).cast("int"))
    data = placed.select(
        "vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id"), parts).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _best(left["query_id"].to_numpy(), _matrix(left["q"], width), right["vec_id"].to_numpy(),
                     _matrix(right["v"], width), k)

    key = ["cell", "part", "share"]
    local = queries.groupBy(*key).cogroup(data.groupBy(*key)).applyInPandas(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def blocks_by_cell(cells: pd.Series, blocks: np.ndarray) -> list[int]:
    """The number of blocks at each cell's position, 1 for cells without vectors."""
    out = [1] * (int(cells.max()) + 1 if len(cells) else 1)
    for cell, n in zip(cells, blocks):
        out[cell] = int(n)
    return out


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches, among all embeddings, of every embedding whose id is divisible by 50."""
    vectors = read_table(spark, root, EMBEDDINGS).select("vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("vec_id") % QUERY_EVERY == 0)
