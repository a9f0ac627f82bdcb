"""Repeated-passage removal against a search of all 100-byte strings, on texts made up for the test."""

import random

from citysense.llm.substring_dedup import remove_repeats


def expected(texts):
    """`texts`: (id, text) in corpus order."""
    seen, out = set(), []
    for doc, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            string = data[i:i + 100]
            if string in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc, len(data), sum(gone), runs, kept))
    return out


def sample():
    rng = random.Random(11)
    prose = lambda n: "".join(rng.choices("etaoin shrdlué", k=n))
    passage, long, edge = prose(400), prose(3000), prose(100)
    texts = [prose(500), prose(80) + passage + prose(90), passage, prose(3) + passage[50:350] + prose(200) + passage[:160],
             long, long, long[:700] + "X" + long[701:1500] + prose(40) + long[1200:], "ab" * 400, "ab" * 60, "na na " * 200,
             edge + "!", "?" + edge, edge[:-1] + "#", None, "", "short", "é" * 300, "x" + "é" * 60, long]
    for _ in range(60):
        copy = list(long[:900])
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(900)] = rng.choice("etaoin")
        texts.append(prose(rng.randrange(30)) + "".join(copy))
    return texts


def test_same_bytes_go_as_in_a_full_search(spark):
    rows = list(enumerate(sample()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted(remove_repeats(docs).collect())
    assert [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in got] == expected(rows)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    text = "".join(random.Random(2).choices("abcdefgh ", k=300))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, None)], "doc_id long, text string")
    got = sorted(((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeats(docs).collect()))
    assert got == [(0, 0), (1, 0), (1, 0), (2, 300)]
    nameless = spark.createDataFrame([(None, text), (5, text)], "doc_id long, text string")
    assert {(r["doc_id"], r["n_removed"]) for r in remove_repeats(nameless).collect()} == {(None, 0), (5, 300)}
    assert remove_repeats(docs.limit(0)).count() == 0
