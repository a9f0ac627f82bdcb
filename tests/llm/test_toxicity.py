"""Toxicity learned from document labels; the insults are invented words, and all texts are made up for the test."""

import random

import numpy as np

from citysense.llm.toxicity import SentenceModel, fit_sentence_model, score_toxicity

INSULTS = ["zogwit", "brumf", "klatzer"]


def document(rng, toxic):
    sentences = [" ".join("".join(rng.choices("aeiournst", k=rng.randint(2, 6))) for _ in range(8)) for _ in range(rng.randint(1, 9))]
    if toxic:
        at = rng.randrange(len(sentences))
        sentences[at] += f" {rng.choice(INSULTS)}{rng.choice(['', 'en', 'ish'])} you"
    return ". ".join(sentences) + "."


def test_held_out_texts_and_their_offending_sentences(spark):
    rng = random.Random(1)
    rows = [(document(rng, n % 5 == 0), int(n % 5 == 0)) for n in range(1500)]
    model = fit_sentence_model(spark.createDataFrame(rows[:1000], "text string, label int"))
    test = [(n, *row, "x") for n, row in enumerate(rows[1000:])]
    scored = score_toxicity(spark.createDataFrame(test, "id long, text string, label int, SCORE string"), model)
    assert scored.columns == ["id", "text", "label", "score", "offending"]
    got = scored.collect()
    assert np.mean([(r["score"] >= 0.7) == (r["label"] == 1) for r in got]) > 0.98
    for r in got:
        if r["label"] and r["score"] >= 0.7:
            assert any(x in s for s in r["offending"] for x in INSULTS)


def test_long_runs_of_word_characters_are_read_whole():
    score = SentenceModel({"zogwi": 9.0}, -5.0).scorer()
    glued = "_".join(["plain"] * 30)
    assert score(f"{glued}_zogwit_{glued}")[0] > 0.9 > 0.1 > score(glued)[0]


def test_odd_texts_and_missing_labels(spark):
    clean = spark.createDataFrame([("some text", 0)] * 3, "text string, label int")
    rows = [(None,), ("",), (" \n..",), ("word " * 50_000,), ("word " * 50_000,)]
    docs = spark.createDataFrame(rows, "text string")
    assert [r["score"] for r in score_toxicity(docs, fit_sentence_model(clean)).collect()] == [0.0] * 5
    assert fit_sentence_model(clean.limit(0)).weights == {}
    assert score_toxicity(docs.limit(0), fit_sentence_model(clean)).count() == 0
