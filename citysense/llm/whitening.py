"""Whitening of embeddings: their leading principal components, scaled to variance 1.

Spark sums the covariance; what is left is a matrix as wide as the vectors.  Its eigenvectors come from contour
integration: a quadrature of solved systems (zI - V)Y around an interval keeps only the directions whose eigenvalues
lie inside, and a small eigenproblem in their span separates them.  The inertia of V - xI counts the eigenvalues above
x beforehand, which places the intervals and shows afterwards that none is missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.llm.tables import EMBEDDINGS
from citysense.sources.scratch import new_output_path
from citysense.sources.tables import read_table

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
IN_ONE_INTERVAL = 8
NODES = 8
# Rounds of integration end at this residual, relative to the eigenvalues, or after so many.
PRECISION, ROUNDS = 2e-15, 40
LONGEST = 2**63 - 1


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `bound`: the positive pivots of a symmetric elimination."""
    rest = matrix - bound * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        i = int(diagonal.argmax())
        off = np.abs(rest - np.diag(np.diag(rest)))
        a, b = np.unravel_index(off.argmax(), off.shape)
        if diagonal[i] == 0 and off[a, b] == 0:
            break
        # Two rows at once where no diagonal entry is large enough: one positive and one negative eigenvalue.
        taken = [i] if diagonal[i] >= 0.64 * off[a, b] else [int(a), int(b)]
        positive += rest[i, i] > 0 if len(taken) == 1 else 1
        left = np.setdiff1d(np.arange(len(rest)), taken)
        side = rest[np.ix_(left, taken)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(rest[np.ix_(taken, taken)], side.T)
        rest = (rest + rest.T) / 2
    return int(positive)


def _cut_below(matrix: np.ndarray, wanted: int, low: float, high: float) -> tuple[float, float, int]:
    """A bound in the gap below the `wanted` largest eigenvalues, the smallest of these, and their number.

    Equal eigenvalues stay on one side, so that there may be more than `wanted`.
    """
    bottom = low
    while high - low > 1e-14 * high and low < (low + high) / 2 < high:
        middle = (low + high) / 2
        low, high = (middle, high) if eigenvalues_above(matrix, middle) >= wanted else (low, middle)
    smallest, count = low, eigenvalues_above(matrix, low)
    free = smallest  # no eigenvalue lies between `free` and `smallest`
    while free - bottom > (smallest - free) / 4 + 1e-14 * smallest:
        middle = (bottom + free) / 2
        bottom, free = (middle, free) if eigenvalues_above(matrix, middle) > count else (bottom, middle)
    return (free + smallest) / 2, smallest, count


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The eigenvectors, as columns, of the `count` eigenvalues between two bounds."""
    size = len(matrix)
    width = min(size, 2 * count + 4)
    start = np.random.default_rng(0).standard_normal((size, width))
    points, weights = np.polynomial.legendre.leggauss(NODES)
    angles = np.pi * (points + 1) / 2
    centre, radius = (low + high) / 2, (high - low) / 2
    best = (np.inf, start[:, :0])
    for _ in range(ROUNDS):
        projected = np.zeros((size, width))
        for angle, weight in zip(angles, weights):
            turn = np.exp(1j * angle)
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, start.astype(complex))
            projected += weight * radius / 2 * (turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        start = basis @ small
        within = (values > low) & (values <= high)
        error = np.linalg.norm(matrix @ start[:, within] - start[:, within] * values[within]) if within.sum() == count else np.inf
        best = min(best, (error, start[:, within]), key=lambda x: x[0])
        if error < PRECISION * high:
            break
    if best[1].shape[1] != count:
        raise ArithmeticError(f"not all {count} eigenvalues between {low} and {high} were found")
    return best[1]


def leading_components(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Directions without variance, to double precision, are left out, so that there may be fewer than `most`.
    """
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    least = 1e-13 * trace
    wanted = min(most, eigenvalues_above(matrix, least))
    largest = _cut_below(matrix, 1, least, trace * (1 + 1e-9))[1]
    vectors, high, done = [], None, 0
    while done < wanted:
        low, _, count = _cut_below(matrix, min(done + IN_ONE_INTERVAL, wanted), least, high or trace * (1 + 1e-9))
        vectors.append(_inside(matrix, low, high or largest + (largest - low) / 4, count - done))
        high, done = low, count
    # One more small eigenproblem makes vectors of different intervals orthogonal as well.
    basis = np.linalg.qr(np.concatenate(vectors, axis=1))[0]
    values, small = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted], (basis @ small)[:, ::-1][:, :wanted]


def whole_numbers(vector: Column) -> Column:
    """floor(64 x) + 1000000 of every entry; NULL for a vector that is NULL or holds a NULL or non-finite entry."""
    bad = F.exists(vector, lambda x: F.coalesce(F.isnan(x) | (F.abs(x.cast("double")) == float("inf")), F.lit(True)))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE) + OFFSET))


def _rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; missing last entries count as 0 before scaling."""
    if len(vectors) and min(map(len, vectors)) == width:
        return np.stack(vectors.to_numpy()).astype(np.int64)
    out = np.full((len(vectors), width), OFFSET, dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _summed_products(rows: DataFrame, width: int, side: int, values) -> np.ndarray:
    """The sum, over all rows, of the outer product of `values(batch)` with itself; `side` is its length.

    Each task sums its own rows, and Spark adds up the tasks' entries.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((side, side))
        for batch in batches:
            part = values(_rows(batch["x"], width))
            total += part.T @ part
        i, j = np.triu_indices(side)
        yield pd.DataFrame({"i": i, "j": j, "total": total[i, j]})

    out = np.zeros((side, side))
    for i, j, total in rows.select("x").mapInPandas(partial, "i int, j int, total double").groupBy("i", "j").agg(
            F.sum("total")).collect():
        out[i, j] = out[j, i] = total
    return out


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Each usable row of `vectors` (vec_id, embedding) on every leading component, scaled to variance 1.

    Mean, covariance and components are those of the distinct vectors, `n` in number, of whole numbers
    x = floor(64 c) + 1000000.  `deviation` is the sum of (n x - S)^2 over a vector's entries, S being the sums over
    the distinct vectors: exact, and NULL if it does not fit a long.  `explained` is the component's share of the
    variance; `identity_error`, the same in all rows, the largest error in the covariance of the whitened vectors.

    NULL vectors, those with NULL or non-finite entries and rows without an id are left out.  Repeated rows are all returned; shorter
    vectors count as ending in zeros.  There are fewer components where the vectors vary in fewer directions, and no
    rows where they don't vary at all or the table is empty.  The covariance has as many entries as the square of a
    vector's length, and the driver holds it.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("x")).where("vec_id is not null and x is not null")
    path = new_output_path(spark, "distinct-vectors")
    usable.select("x").distinct().write.parquet(path)
    fitted = spark.read.schema("x array<long>").parquet(path)

    n, width = fitted.agg(F.count("*"), F.max(F.size("x"))).first()
    width = width or 0
    sums = np.full(width, n * OFFSET, dtype=object)
    for place, total in fitted.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(
            F.sum((F.col("value") - OFFSET).cast("decimal(38,0)"))).collect():
        sums[place] += int(total)
    middle = np.array([int(s) // max(n, 1) for s in sums], dtype=np.int64)
    rest = np.array([int(s) - n * int(m) for s, m in zip(sums, middle)], dtype=np.int64)  # n times the mean's fraction

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - middle) - rest / n

    covariance = _summed_products(fitted, width, width, centred) / max(n, 1)
    eigenvalues, components = leading_components(covariance, most)
    scaled = components / np.sqrt(eigenvalues)
    found = len(eigenvalues)
    error = np.abs(_summed_products(fitted, width, found, lambda x: centred(x) @ scaled) / max(n, 1) - np.eye(found)).max(initial=0.0)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _rows(batch["x"], width)
            away = x - middle
            if n * (int(np.abs(away).max(initial=0)) + 1) * width**0.5 < 2**31.5:
                deviation = ((n * away - rest) ** 2).sum(1).tolist()
            else:
                exact = [sum((n * int(a) - int(r)) ** 2 for a, r in zip(row, rest)) for row in away]
                deviation = [d if d <= LONGEST else None for d in exact]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": pd.array(deviation, dtype="Int64"),
                                "whitened": list(centred(x) @ scaled)})

    placed = usable.mapInPandas(project, "vec_id long, deviation long, whitened array<double>")
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in eigenvalues]) if found else F.array().cast("array<double>")
    return placed.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings of a data set folder on their 16 leading components."""
    return whiten(read_table(spark, root, EMBEDDINGS).select("vec_id", "embedding"))
