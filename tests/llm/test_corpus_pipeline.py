"""The whole pipeline on documents made up for the test: what must go goes, what must stay stays."""

import os
import random

import pytest

import corpus_pipeline
from citysense.sources.scratch import shared_folder


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioutrsnl", k=rng.randint(2, 8))) for _ in range(n))


def test_junk_lines_and_copies_go_and_the_rest_is_encoded(spark, tmp_path):
    rows = [(n, prose(n) + "\nAll rights reserved.", "en", f"s{n % 3}") for n in range(120)]
    rows += [(200 + n, prose(n) + " again", "en", "s1") for n in range(30)]
    rows += [(300 + n, prose(n).replace(" ", "%%% "), "en", "s2") for n in range(8)]
    rows += [(400, None, None, None), (401, "", "en", "s0")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(120))
    assert all(r["n_tokens"] == len(r["tokens"]) // 4 > 0 and "reserved" not in r["decoded"] for r in got)
    assert sorted(r["position"] for r in got) == list(range(120))
    assert len(corpus_pipeline.STAGES) == 5


def test_the_order_of_saved_files_survives_encoding(spark, tmp_path):
    path = str(tmp_path / "mixed")
    docs = spark.range(400).selectExpr("id doc_id", "repeat(concat('word ', id, ' '), int(1 + id)) text", "'en' lang", "'s' source", "1L n_chars")
    docs.repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id").write.parquet(path)
    got = corpus_pipeline.encode_stream(spark, spark.read.parquet(path), "").select("doc_id", "position").collect()
    assert [tuple(r) for r in got] == [(n, n) for n in range(400)]


@pytest.mark.parametrize("rows", [0, 60])
def test_repeated_rows_columns_named_like_results_and_an_empty_table(spark, tmp_path, rows):
    docs = spark.createDataFrame([(n, prose(n), "en", "s", 1, "x", 5) for n in range(rows)] * 2,
                                 "doc_id long, text string, lang string, source string, n_chars long, `Position` string, component_id int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    folder = shared_folder(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(rows))
    assert sorted(r["position"] for r in got) == list(range(rows))
    # Spark names its own checkpoints rdd-*.
    assert [f for f in set(os.listdir(folder)) - before if not f.startswith("rdd-")] == [
        f for f in os.listdir(folder) if f.startswith("word-BPE") and f not in before]


def test_one_large_group_of_near_copies_leaves_one_document(spark):
    rng = random.Random(2)
    words = prose(1, 200).split()
    rows = []
    for n in range(600):
        copy = words[:]
        for _ in range(3):
            copy[rng.randrange(len(copy))] = "changed"
        rows.append((n, " ".join(copy)))
    docs = spark.createDataFrame(rows + [(1000, prose(9)), (None, "x")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(r["doc_id"] or -1 for r in kept) == [-1, -1, 1000]
