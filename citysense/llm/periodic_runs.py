"""Periodic runs in texts: stretches of words that repeat with a fixed period, such as a looping chat answer.

A run of period p and at least 2p words holds a position i that p divides, with equal words at i and i + p.  Such
pairs are a harmonic grid, about n ln n for n words.  From each pair whose words are equal, the run reaches as far
as the texts before and after both positions agree.  These lengths come from a sorted sample of suffixes: those at
positions in a difference cover.  Any two positions reach the cover together within 20 words, which are compared
one by one; from there the smallest common prefix between the two places in sorted order tells the rest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.llm.tables import read_documents

LEAST_WORDS = 12
# Of any two positions modulo 21, some common shift below 21 moves both into the cover.
CYCLE = 21
COVER = np.array([0, 1, 4, 14, 16])
GRID = 1 << 16
WORDS_AT_ONCE = 1 << 19


def _shift_table() -> np.ndarray:
    """For positions i and j by their remainders: the common shift that moves both into the cover."""
    start = np.zeros(CYCLE, dtype=np.int64)
    for a in COVER:
        for b in COVER:
            start[(b - a) % CYCLE] = a
    i, j = np.indices((CYCLE, CYCLE))
    return (start[(j - i) % CYCLE] - i) % CYCLE


SHIFT = _shift_table()
PLACE_IN_COVER = np.searchsorted(COVER, np.arange(CYCLE))


class CommonPrefixes:
    """Lengths of common prefixes of any two suffixes of `words`, which must end in a word found nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.table: np.ndarray | None = None

    def _sort_sample(self) -> None:
        """Sort the sampled suffixes block by block, and keep the common prefixes of neighbours for range minima."""
        step = len(COVER)
        cycles = -(-len(self.words) // CYCLE)
        padded = np.full((cycles + 1) * CYCLE, -1, dtype=np.int32)
        padded[:len(self.words)] = self.words
        sample = (np.arange(cycles)[:, None] * CYCLE + COVER).ravel()
        sample = sample[sample < len(self.words)]
        blocks = np.lib.stride_tricks.sliding_window_view(padded, CYCLE)[sample]
        blocks = np.ascontiguousarray(blocks).view(f"V{4 * CYCLE}").ravel()
        rank = np.unique(blocks, return_inverse=True)[1].ravel().astype(np.int64)
        # Each level ranks twice as many blocks as the one before it.
        levels, width, size = [rank], 1, len(sample)
        while levels[-1].max() < size - 1:
            after = np.zeros(size, dtype=np.int64)
            after[:max(size - step * width, 0)] = levels[-1][step * width:] + 1
            levels.append(np.unique(levels[-1] * (size + 1) + after, return_inverse=True)[1].ravel())
            width *= 2
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(size - 1, dtype=np.int32)
        for level in reversed(levels):
            same = level[a] == level[b]
            common[same] += width
            a[same] += step * width
            b[same] += step * width
            width //= 2
        rows = [common]
        while 2 ** len(rows) < size:
            half, last = 2 ** (len(rows) - 1), rows[-1]
            rows.append(np.minimum(last, np.concatenate([last[half:], np.zeros(min(half, len(last)), dtype=np.int32)])))
        self.table = np.stack(rows)

    def _compare(self, i: np.ndarray, j: np.ndarray, length: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Go on word by word from `length`, for at most `most` words; returns which pairs were equal throughout."""
        equal = np.ones(len(i), dtype=bool)
        active = np.flatnonzero(most > 0)
        for done in range(1, CYCLE):
            if not len(active):
                break
            same = self.words[i[active] + length[active]] == self.words[j[active] + length[active]]
            equal[active[~same]] = False
            active = active[same]
            length[active] += 1
            active = active[most[active] > done]
        return equal

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For each pair of different positions, how many words from there on agree."""
        length = np.zeros(len(i), dtype=np.int64)
        together = np.flatnonzero(self._compare(i, j, length, SHIFT[i % CYCLE, j % CYCLE]))
        if len(together):
            if self.table is None:
                self._sort_sample()
            a, b, known = i[together], j[together], length[together]
            first, last = (self.rank[x // CYCLE * len(COVER) + PLACE_IN_COVER[x % CYCLE]] for x in (a + known, b + known))
            first, last = np.minimum(first, last), np.maximum(first, last)
            row = np.frexp((last - first).astype(np.float64))[1] - 1
            known += CYCLE * np.minimum(self.table[row, first], self.table[row, last - (1 << row)]).astype(np.int64)
            self._compare(a, b, known, np.full(len(a), CYCLE - 1))
            length[together] = known
        return length


def _grid(low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (j - p, j) with `low` <= j < `high` and p a divisor of j, in the order of j."""
    period = np.arange(1, high, dtype=np.int64)
    first = np.maximum(-(-low // period), 1) * period
    counts = np.maximum((high - 1 - first) // period + 1, 0)
    period, first = np.repeat(period, counts), np.repeat(first, counts)
    number = np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)
    later = first + number * period
    order = np.argsort(later, kind="stable")
    return (later - period)[order], later[order]


@lru_cache(maxsize=1)
def _first_grid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grid of the first positions, and how many of its pairs a text of each length has."""
    earlier, later = _grid(0, GRID)
    return earlier, later, np.searchsorted(later, np.arange(GRID + 1))


def _equal_pairs(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The grid's pairs with equal words, in portions of limited size."""
    earlier, later, ends = _first_grid()
    end = ends[min(len(words), GRID)]
    for low in range(0, len(words), GRID):
        i, j = (earlier[:end], later[:end]) if low == 0 else _grid(low, min(low + GRID, len(words)))
        same = np.flatnonzero(words[i] == words[j])
        if len(same):
            yield i[same], j[same]


def find_runs(texts: list[np.ndarray], least: int = LEAST_WORDS) -> list[np.ndarray]:
    """Each text's runs as rows (start, length, period), by start and then period; words are given as numbers from 0."""
    # Every text lies between words of its own, so that no common prefix leaves it.
    highest = max((int(x.max()) for x in texts if len(x)), default=0)
    marks = highest + 1 + np.arange(len(texts) + 1, dtype=np.int32)
    joined = np.concatenate([part for mark, text in zip(marks, texts) for part in ([mark], text)] + [marks[-1:]]).astype(np.int32)
    starts = np.cumsum([1] + [len(x) + 1 for x in texts])
    forward, backward = CommonPrefixes(joined), CommonPrefixes(joined[::-1])
    end = len(joined) - 1

    def extend(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        after, before, period = forward.lengths(i, j), backward.lengths(end - i + 1, end - j + 1), j - i
        run = after + before >= np.maximum(period, least - period)
        start, stop = (i - before)[run], (j + after)[run]
        return np.unique(np.stack([start, stop - start, period[run]], axis=1), axis=0)

    found, waiting, size = [], [], 0
    for start, text in zip(starts, texts):
        for i, j in _equal_pairs(text):
            waiting.append((i + start, j + start))
            size += len(i)
            if size >= WORDS_AT_ONCE:
                found.append(extend(*map(np.concatenate, zip(*waiting))))
                waiting, size = [], 0
    if waiting:
        found.append(extend(*map(np.concatenate, zip(*waiting))))
    runs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), dtype=np.int64)
    # One stretch is found for several multiples of its period: the smallest comes first.
    if len(runs):
        runs = runs[np.r_[True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cuts, cuts[1:], starts)]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside runs and those of each run's first period, unless another run drops them."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[n] for n in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def _solve(texts: list[list[bytes]], least: int) -> pd.DataFrame:
    numbers = defaultdict(count().__next__)
    coded = [np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words)) for words in texts]
    runs = find_runs(coded, least)
    return pd.DataFrame({"starts": [r[:, 0] for r in runs], "lengths": [r[:, 1] for r in runs],
                         "periods": [r[:, 2] for r in runs],
                         "collapsed": [_without_repeats(words, r) for words, r in zip(texts, runs)]})


def collapse_runs(docs: DataFrame, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """`docs` with `runs` (start, length, period: word numbers from 0) and `collapsed`, the words without repetitions.

    Words are stretches without ASCII white space.  A run has at least `least` words and twice its smallest period and
    can't be extended; `collapsed` keeps its first period.  Runs may overlap: a word that any of them drops is dropped.
    A NULL, empty or blank text has no runs and collapses to an empty text.  Texts of any length are searched whole.
    Repeated rows are all kept; an empty table gives an empty result.  Input columns named like a result are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    own = docs.select(*[F.col(f"`{c}`") for c in kept])
    added = {"starts": "array<bigint>", "lengths": "array<bigint>", "periods": "array<bigint>", "collapsed": "binary"}

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, size, texts = 0, 0, []
            for n, body in enumerate(batch.iloc[:, -1], 1):
                texts.append((body or b"").split())  # bytes are split at ASCII white space only
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or n == len(batch):
                    rows = batch.iloc[first:n, :-1].reset_index(drop=True)
                    yield pd.concat([rows, _solve(texts, least).add_prefix("__")], axis=1)
                    first, size, texts = n, 0, []

    schema = ", ".join([*(f"`{x.name}` {x.dataType.simpleString()}" for x in own.schema),
                        *(f"__{name} {kind}" for name, kind in added.items())])
    solved = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).cast("binary").alias("__body")).mapInPandas(solve, schema)
    runs = F.arrays_zip(F.col("__starts").alias("start"), F.col("__lengths").alias("length"), F.col("__periods").alias("period"))
    return solved.select(*[F.col(f"`{c}`") for c in kept], runs.alias("runs"), F.col("__collapsed").cast("string").alias("collapsed"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of several longest runs, the first counts.  Without a run, its columns are NULL and `runs_sha256` is that of an
    empty text.  `exponent_milli` says how often the period fits into the run, in thousandths, rounded down.
    """
    solved = collapse_runs(docs.select("doc_id", F.col("text").alias("body")), "body")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("rate"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return solved.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.back")).alias("start"), "longest.length", (-F.col("longest.rate")).alias("period"),
        F.floor(F.lit(1000) * F.col("longest.length") / -F.col("longest.rate")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")


def find_document_runs(spark: SparkSession, root: str) -> DataFrame:
    """Periodic runs of every document of a data set folder."""
    return summarize_runs(read_documents(spark, root))
