"""Byte-pair encoding and decoding with word ends, as the tokenizers library does for the same vocabulary file.

A text is normalized (NFC, lower case) and cut into words; each word is
encoded on its own.  A short word is held as two contiguous arrays: its parts
and the merge rank of every pair of neighbours.  The smallest rank is found by
a scan, that boundary deleted and the ranks beside it refreshed, until no pair
can merge.  Scans over a dozen numbers beat any tree or heap; only words of
hundreds of characters use a heap, so that they stay fast too.

Words repeat, so each Python worker remembers the words it has encoded, up to
a fixed number.  Texts are encoded where they lie; nothing is shuffled.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.llm.tables import read_documents, text_or_empty

VOCABULARY_FILE = "word_bpe_49k.json"
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
LONG_WORD = 100
REMEMBERED_WORDS = 400_000
ROWS_AT_ONCE = 500


def printable_bytes() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe(dict):
    """Encoder and decoder for one vocabulary; as a dictionary, it maps words to their packed ids."""

    def __init__(self, vocabulary: str):
        """`vocabulary`: the text of a tokenizers file with a BPE model, word ends and byte-level characters."""
        super().__init__()
        file = json.loads(vocabulary)
        ids, end = file["model"]["vocab"], file["model"]["end_of_word_suffix"]
        letters = printable_bytes()
        self.inner = [ids[c] for c in letters]
        self.last = [ids[c + end] for c in letters]
        self.size = len(ids)
        self.merges = {}
        for rank, (left, right) in enumerate(file["model"]["merges"]):
            self.merges.setdefault(ids[left] * self.size + ids[right], (rank, ids[left + right]))
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.names = dict.fromkeys(range(self.size), "") | {v: k for k, v in (ids | self.special).items()}

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        parts = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        packed = array("I", self._merge_long(parts) if len(parts) > LONG_WORD else self._merge(parts)).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= LONG_WORD:
            self[word] = packed
        return packed

    def _merge(self, parts: list[int]) -> list[int]:
        size, merges, never = self.size, self.merges, (len(self.merges), -1)
        ranks = [merges.get(a * size + b, never) for a, b in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best is never:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [best[1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = merges.get(parts[i] * size + parts[i + 1], never)
            if i:
                ranks[i - 1] = merges.get(parts[i - 1] * size + parts[i], never)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, with a heap of pairs and links between the parts."""
        size, merges, n = self.size, self.merges, len(parts)
        after, before, heap = list(range(1, n + 1)), list(range(-1, n - 1)), []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (found := merges.get(parts[i] * size + parts[after[i]])):
                heapq.heappush(heap, (found[0], i, found[1], parts[i], parts[after[i]]))

        for i in range(n):
            offer(i)
        while heap:
            _, i, merged, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue  # one of the two has merged meanwhile
            parts[i], parts[j], after[i] = merged, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [x for x in parts if x >= 0]

    def encode(self, text: str) -> bytes:
        """The text's token ids as packed little-endian unsigned 32-bit integers."""
        if self.split_special and self.split_special.search(text):
            return b"".join(array("I", [self.special[x]]).tobytes() if x in self.special else self._encode(x)
                            for x in self.split_special.split(text))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        if not text.isascii():
            # Each capital sigma becomes the usual small one, also at the end of a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join(map(self.__getitem__, WORD.findall(text.lower())))

    def decode(self, packed: bytes) -> str:
        """The tokens of packed ids, separated by spaces."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


def read_vocabulary(folder: str | None = None) -> str:
    """The text of the vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", decoded: str | None = None) -> DataFrame:
    """`docs` with `tokens` (packed ids) and `n_tokens` and, if `decoded` names a column, the text decoded from them.

    A NULL or empty text has no tokens and decodes to an empty text.  Texts of any length are encoded whole.  Repeated
    rows are all kept; an empty table gives an empty result.  Input columns named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    added = ["tokens", "n_tokens", *([decoded] if decoded else [])]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = WordBpe(shared.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[start:start + ROWS_AT_ONCE]
                out = rows[kept].copy()
                out["tokens"] = [bpe.encode(x) for x in rows["__text"]]
                out["n_tokens"] = [len(x) // 4 for x in out["tokens"]]
                if decoded:
                    out[decoded] = [bpe.decode(x) for x in out["tokens"]]
                yield out

    kept = [c for c in docs.columns if c.lower() not in {x.lower() for x in added}]
    own = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = ", ".join([*(f"`{x.name}` {x.dataType.simpleString()}" for x in own.schema), "tokens binary", "n_tokens bigint",
                        *([f"`{decoded}` string"] if decoded else [])])
    return docs.select(*[F.col(f"`{c}`") for c in kept], text_or_empty(text).alias("__text")).mapInPandas(encode, schema)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    docs = read_documents(spark, root).select("doc_id", F.col("text").alias("body"))
    coded = encode_texts(docs.select("doc_id", "body"), read_vocabulary(), "body", "decoded")
    return coded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
