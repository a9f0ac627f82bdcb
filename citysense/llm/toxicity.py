"""Toxicity scores by multiple-instance learning: sentences are judged, but only documents are labelled.

A document is toxic if any of its sentences is.  Each sentence has a
probability, the logistic function of the weights of its distinct words' pieces; the document's is their noisy-or, one minus the chance that no
sentence is toxic.  Fitting that to document labels teaches the sentence
scores, which then point out the offending sentences.

The model is fitted on a bounded sample of labelled texts (SAMPLE_TEXTS):
Spark counts in how many toxic and clean texts each word piece occurs, the
most telling pieces are kept, and their few thousand weights are fitted on the
driver.  Scoring runs over every text where it lies.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.llm.tables import LABELS, read_documents, text_or_empty
from citysense.sources.scratch import new_output_path
from citysense.sources.tables import read_table

SAMPLE_TEXTS = 15_000
PIECES = 3000
MIN_TEXTS = 3
STEPS = 400
STEP_SIZE = 0.1
PENALTY = 1e-4
TOXIC_FROM = 0.7
OFFENDING_FROM = 0.5
HELD_OUT_FOLD = 1
FOLDS = 3

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"\w+")
REMEMBERED_WORDS = 300_000
LONG_WORD = 40


def word_pieces(word: str) -> list[str]:
    """The word itself (a hash of a long one), marked, and its runs of 4 and 5 characters with the word's borders."""
    whole = f"^{word}$"
    name = word if len(word) <= LONG_WORD else hashlib.blake2b(word.encode(), digest_size=16).hexdigest()
    return [f"={name}", *{whole[i:i + n] for n in (4, 5) for i in range(len(whole) - n + 1)}]


@dataclass
class SentenceModel:
    """Weights of word pieces and the base score of a sentence."""

    weights: dict[str, float]
    base: float

    def scorer(self):
        """A function from a text to (document score, offending sentences)."""
        weights, base = self.weights, self.base

        class WordWeights(dict):
            def __missing__(self, word: str) -> float:
                found = sum(weights.get(x, 0.0) for x in word_pieces(word))
                if len(word) <= LONG_WORD:  # longer ones hardly come again
                    if len(self) >= REMEMBERED_WORDS:
                        self.clear()
                    self[word] = found
                return found

        known = WordWeights()

        def score(text: str) -> tuple[float, list[str]]:
            sentences = [s for s in SENTENCE_END.split(text) if s.strip()]
            if not sentences:
                return 0.0, []
            values = np.array([base + sum(map(known.__getitem__, set(WORD.findall(s.lower())))) for s in sentences])
            offending = [sentences[i].strip() for i in np.flatnonzero(values >= np.log(OFFENDING_FROM / (1 - OFFENDING_FROM)))]
            return float(-np.expm1(-np.logaddexp(0, values).sum())), offending

        return score


def telling_pieces(sample: DataFrame, pieces: int = PIECES) -> list[str]:
    """The word pieces whose presence tells most about the label, by the likelihood-ratio statistic."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                found[label].update({x for word in set(WORD.findall(text.lower())) for x in word_pieces(word)})
            for label, counts in found.items():
                yield pd.DataFrame({"piece": list(counts), "label": label, "texts": list(counts.values())})

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return []
    by_label = sample.mapInPandas(count, "piece string, label int, texts long").groupBy("piece").agg(
        F.sum(F.when(F.col("label") == 1, F.col("texts")).otherwise(0)).alias("toxic"), F.sum("texts").alias("all"))
    share = sizes[1] / (sizes[0] + sizes[1])
    part = lambda seen, usual: F.when(seen > 0, seen * F.log(seen / usual)).otherwise(0.0)
    gain = part(F.col("toxic"), F.col("all") * share) + part(F.col("all") - F.col("toxic"), F.col("all") * (1 - share))
    best = by_label.where(F.col("all") >= MIN_TEXTS).orderBy(F.desc(gain), "piece").limit(pieces)
    return [r["piece"] for r in best.collect()]


def fit_sentence_model(sample: DataFrame) -> SentenceModel:
    """Fit on `sample` (text without NULLs, label 0 or 1), which must be small enough to keep its counts on the driver.

    Without texts of both labels nothing can be learned, and every score will be 0.
    """
    pieces = telling_pieces(sample)
    if not pieces:
        return SentenceModel({}, -np.inf)
    number = {x: i for i, x in enumerate(pieces)}

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[int]] = {}
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                sentence, piece = [], []
                sentences = [s for s in SENTENCE_END.split(text) if s.strip()]
                for i, s in enumerate(sentences):
                    for word in set(WORD.findall(s.lower())):
                        if word not in known:
                            known[word] = [number[x] for x in word_pieces(word) if x in number]
                        piece += known[word]
                        sentence += [i] * len(known[word])
                rows.append((label, len(sentences), sentence, piece))
            yield pd.DataFrame(rows, columns=["label", "sentences", "sentence", "piece"])

    table = sample.mapInPandas(vectors, "label int, sentences int, sentence array<int>, piece array<int>").toPandas()
    return SentenceModel(*_fit(table[table["sentences"] > 0], pieces))


def _fit(table: pd.DataFrame, pieces: list[str]) -> tuple[dict[str, float], float]:
    """Minimize the noisy-or log loss with Adam; only sentences with a known piece are held one by one."""
    label = table["label"].to_numpy()
    sizes = table["piece"].map(len).to_numpy()
    piece = np.concatenate(table["piece"].to_numpy()).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(table["sentences"])[:-1]])
    number = np.repeat(first, sizes) + np.concatenate(table["sentence"].to_numpy()).astype(np.int64)
    sentences, row = np.unique(number, return_inverse=True)
    owner = np.searchsorted(first, sentences, side="right") - 1
    plain = table["sentences"].to_numpy() - np.bincount(owner, minlength=len(table))

    values = np.zeros(len(pieces) + 1)
    values[-1] = -5.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        z = values[-1] + np.bincount(row, values[piece], len(sentences))
        none = np.bincount(owner, np.logaddexp(0, z), len(table)) + plain * np.logaddexp(0, values[-1])
        pull = np.where(label == 1, -1 / np.expm1(np.maximum(none, 1e-9)), 1.0) / len(table)
        slope = pull[owner] * np.exp(-np.logaddexp(0, -z))
        gradient = np.append(np.bincount(piece, slope[row], len(pieces)) + PENALTY * values[:-1],
                             slope.sum() + (pull * plain).sum() / (1 + np.exp(-values[-1])))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        values -= STEP_SIZE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return dict(zip(pieces, values[:-1].tolist())), float(values[-1])


def score_toxicity(docs: DataFrame, model: SentenceModel, text: str = "text") -> DataFrame:
    """`docs` with `score` (0 to 1) and `offending`, the sentences that are toxic on their own.

    A NULL or empty text scores 0.  Texts of any length are read whole.  Repeated rows are scored alike and all kept;
    an empty table gives an empty result.  Input columns named like the two results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, offending array<string>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = shared.value.scorer()
        for batch in batches:
            yield pd.DataFrame([score(x) for x in batch], columns=["score", "offending"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("score", "offending")]
    return docs.select(*kept, scored(text_or_empty(text)).alias("__found")).select(*kept, "__found.*")


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_TEXTS) -> DataFrame:
    """Up to `size` labelled texts, those whose ids hash lowest, saved to shared storage: (text, label)."""
    chosen = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(size)
    path = new_output_path(docs.sparkSession, "labelled-texts")
    # `size` ids at most are broadcast.
    docs.join(F.broadcast(chosen), "doc_id").select(text_or_empty().alias("text"), "label").write.parquet(path)
    return docs.sparkSession.read.schema("text string, label int").parquet(path)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from training, to measure the scores on."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    docs = read_documents(spark, root).select("doc_id", "text")
    labels = read_table(spark, root, LABELS).where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, fit_sentence_model(labelled_sample(docs, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "offending")
