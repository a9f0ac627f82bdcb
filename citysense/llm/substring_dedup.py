"""Repeated-passage removal: drop every byte that lies in a 100-byte string which also starts earlier in the corpus.

The corpus is parsed into phrases.  A rolling hash over a few bytes picks
triggers: the smallest hash within reach of each 100-byte string.  All strings
that share a trigger form a phrase, so phrases overlap by 99 bytes, every
string lies in exactly one phrase, and equal strings always lie in phrases of
the same trigger.  The dictionary (distinct phrases) is far smaller than a
repetitive corpus, and the parse (where each phrase occurs) gives corpus
order: a phrase seen before is dropped whole, and a phrase whose trigger
occurs in no other phrase is kept whole.

What remains are phrases that agree in part, at the edges of copied passages.
They are parsed again with longer triggers, hence shorter phrases, and
finally string by string, which settles every start.  The dictionary is thus
ordered by ever longer prefixes, as prefix doubling builds a suffix array, but
only where order decides anything.  Spark groups the phrases by trigger;
repeats within one input batch are settled before the shuffle, so thousands of
copies of a text send one phrase each time, not thousands.

Phrases and strings are compared by 64-bit hashes: two within one trigger for
phrases, one for single strings at passage edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysense.llm.tables import read_documents, text_or_empty
from citysense.sources.scratch import new_output_path

STRING_BYTES = 100
TRIGGER_BYTES = (32, 88, 100)
ROWS_AT_ONCE = 2000
BYTES_AT_ONCE = 1 << 18
PHRASES_AT_ONCE = 1_000_000

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(0, 2 ** 63, 256, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 2 ** 63, 128, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PHRASES = "t long, h long, doc long, start int, count int, done boolean"


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _hashes(data: np.ndarray, widths: set[int]) -> dict[int, np.ndarray]:
    """Hashes of all strings of the given widths, put together from those of widths 1, 2, 4, ..."""
    powers, size = {1: _BYTE[data]}, 1
    while 2 * size <= max(widths):
        h = powers[size]
        powers[2 * size] = h[:-size] * _FACTORS[size] + h[size:]
        size *= 2
    out = {}
    for width in widths:
        n, at, total = len(data) - width + 1, 0, None
        for size in sorted(powers, reverse=True):
            if width & size:
                part = powers[size][at:at + n]
                total = part if total is None else total * _FACTORS[size] + part
                at += size
        out[width] = _scramble(total)
    return out


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def phrases(pieces: list[np.ndarray], trigger: int) -> tuple[np.ndarray, ...]:
    """Every phrase of some texts of 100 bytes or more: trigger hash, phrase hash, text, first start, number of starts."""
    hashes = _hashes(np.concatenate(pieces), {trigger, STRING_BYTES})
    grams, owner = hashes[trigger], _smallest(hashes[trigger], STRING_BYTES - trigger + 1)
    sizes = np.array([len(x) for x in pieces])
    offsets = np.cumsum(sizes) - sizes
    inside = np.ones(len(owner), dtype=bool)  # strings that reach into the next text do not count
    for end in (offsets + sizes)[:-1]:
        inside[end - STRING_BYTES + 1:end] = False
    at = np.flatnonzero(inside)
    own = owner[at]
    # A phrase ends with its text, or where the smallest hash changes or its place drops out of reach.
    ends = (own[1:] != own[:-1]) | (grams[at[:-1]] == own[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(np.concatenate([[True], ends]))
    count = np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, count)
    text = np.searchsorted(offsets, at[first], side="right") - 1
    return own[first], np.add.reduceat(hashes[STRING_BYTES][at] * _FACTORS[place], first), text, at[first] - offsets[text], count


def _settle_batch(rows: list[tuple]) -> pd.DataFrame:
    """Phrases of a batch, each distinct one once; later copies become finished spans, joined where they touch."""
    t, h, doc, start, count = (np.concatenate(x) for x in zip(*rows))
    order = np.lexsort((start, doc, h, t))
    t, h, doc, start, count = (x[order] for x in (t, h, doc, start, count))
    new = np.concatenate([[True], (t[1:] != t[:-1]) | (h[1:] != h[:-1])])
    leader = np.flatnonzero(new)[np.cumsum(new) - 1]
    again = (doc != doc[leader]) | (start != start[leader])
    order = np.flatnonzero(again)[np.lexsort((start[again], doc[again]))]
    d, s, c = doc[order], start[order], count[order]
    apart = np.concatenate([[True], (d[1:] != d[:-1]) | (s[1:] > s[:-1] + c[:-1])]) if len(d) else np.zeros(0, dtype=bool)
    at = np.flatnonzero(apart)
    ends = np.maximum.reduceat(s + c, at) if len(at) else at
    live = pd.DataFrame({"t": t[new].view(np.int64), "h": h[new].view(np.int64), "doc": doc[new], "start": start[new],
                         "count": count[new], "done": False})
    done = pd.DataFrame({"t": _scramble(d[at].view(np.uint64) + s[at].astype(np.uint64)).view(np.int64), "h": 0,
                         "doc": d[at], "start": s[at], "count": ends - s[at], "done": True})
    return pd.concat([live, done])


def joined(stretches: list) -> list[tuple[int, int]]:
    """Stretches of starts as sorted (start, end), those that touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((x["start"], x["start"] + x["count"]) for x in stretches):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _parser(trigger: int, partly: bool):
    """Parse texts (doc, text), or the stretches of them that `open` lists, into phrases."""

    def parsed(pieces: list[np.ndarray], places: list[tuple[int, int]]) -> tuple[np.ndarray, ...]:
        t, h, text, first, count = phrases(pieces, trigger)
        doc, start = np.array(places, dtype=np.int64).T
        return t, h, doc[text], first + start[text], count

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, pieces, places, size, found = [], [], [], 0, 0
            for i in range(len(batch)):
                if batch["text"].iat[i] is None:
                    continue
                data = np.frombuffer(batch["text"].iat[i].encode(), dtype=np.uint8)
                for start, end in joined(batch["open"].iat[i]) if partly else [(0, len(data))]:
                    piece = data[start:end + STRING_BYTES - 1]
                    if len(piece) >= STRING_BYTES:
                        pieces.append(piece)
                        places.append((batch["doc"].iat[i], start))
                        size += len(piece)
                if size > BYTES_AT_ONCE:
                    rows.append(parsed(pieces, places))
                    found += len(rows[-1][0])
                    pieces, places, size = [], [], 0
                if found > PHRASES_AT_ONCE:
                    yield _settle_batch(rows)
                    rows, found = [], 0
            if pieces:
                rows.append(parsed(pieces, places))
            if rows:
                yield _settle_batch(rows)

    return parse


def _marked(parsed: DataFrame) -> DataFrame:
    """Stretches of starts that are decided or open: (doc, start, count, repeated)."""
    same_trigger = Window.partitionBy("t").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_phrase = Window.partitionBy("t", "h").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.struct("doc", "start")
    return (
        parsed.withColumn("first", F.min(place).over(same_phrase))
        .withColumn("others", F.min("h").over(same_trigger) != F.max("h").over(same_trigger))
        .withColumn("repeated", F.col("done") | (place != F.col("first")))
        .where(F.col("repeated") | F.col("others"))
        .select("doc", "start", "count", "repeated")
    )


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """Stretches of starts (doc, start, count) of all 100-byte strings of `texts` (doc, text) that also start earlier."""
    spark = texts.sparkSession
    marks, found = _marked(texts.mapInPandas(_parser(TRIGGER_BYTES[0], False), PHRASES)), None
    for trigger in TRIGGER_BYTES[1:]:
        path = new_output_path(spark, "phrases")
        marks.write.parquet(path)
        marks = spark.read.schema("doc long, start int, count int, repeated boolean").parquet(path)
        found = marks if found is None else found.unionByName(marks)
        open_starts = marks.where(~F.col("repeated")).groupBy("doc").agg(
            F.collect_list(F.struct("start", "count")).alias("open"))
        # A left join, like the one that removes the bytes, so that Spark moves the texts once for both.
        stretches = texts.join(open_starts, "doc", "left").select(
            "doc", F.when(F.col("open").isNotNull(), F.col("text")).alias("text"), "open")
        marks = _marked(stretches.mapInPandas(_parser(trigger, True), PHRASES))
    return found.unionByName(marks).where("repeated").drop("repeated")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(`doc_id`, n_bytes, n_removed, n_spans, kept) per row of `docs`; `kept` holds the remaining bytes.

    Texts are UTF-8 bytes, NULL counts as empty, and texts under 100 bytes stay whole; strings never cross documents.
    Rows with a NULL id come first, in an order that follows from their texts.  Rows that share an id are one
    document: entirely repeated rows do not count as copies of each other, and a place repeated in one is removed in
    all.  An empty table gives an empty result; other columns are left out.
    """
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-2 ** 62) - F.shiftrightunsigned(F.xxhash64(text), 2))
    texts = docs.select(key.alias("doc"), text_or_empty(text).alias("text"))
    spans = repeated_stretches(texts).groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[begin:begin + ROWS_AT_ONCE]
                rows = []
                for doc, body, spans in zip(part["doc"], part["text"], part["spans"]):
                    data = body.encode()
                    if spans is None:
                        rows.append((doc, len(data), 0, 0, data))
                        continue
                    edges = np.zeros(len(data) + 1, dtype=np.int64)
                    starts = np.array([x["start"] for x in spans])
                    ends = starts + np.array([x["count"] for x in spans]) + STRING_BYTES - 1
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, np.minimum(ends, len(data)), -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                    runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
                    rows.append((doc, len(data), len(data) - len(kept), int(runs), kept))
                yield pd.DataFrame(rows, columns=["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    result = texts.join(spans, "doc", "left").mapInPandas(
        cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.select(F.when(F.col("doc") > -2 ** 62, F.col("doc")).alias(doc_id), "n_bytes", "n_removed", "n_spans", "kept")


def dedup_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes before and removed, removed spans, and the digest of the remaining bytes, per document."""
    cut = remove_repeats(read_documents(spark, root))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
