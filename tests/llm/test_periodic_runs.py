"""Periodic runs against a search of all stretches, on small texts made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from citysense.llm import periodic_runs
from citysense.llm.periodic_runs import collapse_runs, find_runs, summarize_runs


def all_runs(words, least=12):
    """Every run, found by extending each pair of neighbouring periods word by word."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(end - period, start) + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def collapsed(words, runs):
    dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(seed, count=150):
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 6)):
            part = [rng.choice("abcde"[:rng.randint(1, 5)]) for _ in range(rng.randint(1, 40))]
            words += (part * 9)[:rng.randint(1, 5 * len(part))]
        texts.append(words)
    return texts + [[], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 700, list("ab") * 300 + ["c"] + list("ab") * 300]


@pytest.mark.parametrize("seed", [1, 2])
def test_same_runs_as_an_exhaustive_search(seed):
    texts = made_up_texts(seed)
    numbers = [np.array([ord(w) - 97 for w in words], dtype=np.int32) for words in texts]
    for words, got in zip(texts, find_runs(numbers)):
        assert [tuple(r) for r in got.tolist()] == all_runs(words)


def test_texts_longer_than_the_prepared_grid(monkeypatch):
    monkeypatch.setattr(periodic_runs, "GRID", 64)
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 100)
    periodic_runs._first_grid.cache_clear()
    texts = made_up_texts(3, 60)
    numbers = [np.array([ord(w) - 97 for w in words], dtype=np.int32) for words in texts]
    got = find_runs(numbers)
    periodic_runs._first_grid.cache_clear()
    assert [[tuple(r) for r in runs.tolist()] for runs in got] == [all_runs(words) for words in texts]


def test_digests_of_a_table(spark):
    texts = [" ".join(words) for words in made_up_texts(4, 40)]
    texts += [None, "", " \t\r\n\x0b\x0c ", "Ünï x " * 20, "\n\t".join(["la"] * 14) + "\x1cla la", "x" * 5000]
    rows = [(n, text) for n, text in enumerate(texts)] + [(0, texts[0])]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as Runs", "1 as period")
    got = sorted(map(tuple, summarize_runs(table.repartition(3)).collect()))
    expected = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words)
        longest = min(((-length, s, p) for s, length, p in runs), default=None)
        best = (None,) * 4 if longest is None else (longest[1], -longest[0], longest[2], 1000 * -longest[0] // longest[2])
        listed = "".join(f"{s},{length},{p}\n" for s, length, p in runs)
        expected.append((doc_id, len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(),
                         hashlib.sha256(collapsed(words, runs).encode()).hexdigest()))
    assert got == sorted(expected)


def test_other_columns_stay_and_an_empty_table_gives_none(spark):
    table = spark.createDataFrame([("a b " * 10, 7, "x")], "body string, text long, COLLAPSED string")
    row = collapse_runs(table, "body").collect()
    assert [(r["text"], r["collapsed"], [tuple(x) for x in r["runs"]]) for r in row] == [(7, "a b", [(0, 20, 2)])]
    assert summarize_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
