"""The jobs over a data set folder: what they return, column by column, recomputed by plain means."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from citysense.llm import line_dedup, toxicity, url_rules, vector_search, word_bpe

BLANKS = " \t\n\x0b\f\r"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_labels_are_never_learned(spark, folder, texts, tmp_path):
    def scores(flipped):
        """Scores after turning round the labels of the held-out documents, or of the others."""
        root = tmp_path / str(flipped)
        spark.read.parquet(f"{folder}/documents.parquet").write.parquet(str(root / "documents.parquet"))
        labels = spark.read.parquet(f"{folder}/labels.parquet")
        turned = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1) == F.lit(flipped)
        labels.withColumn("toxic", F.when(turned, 1 - F.col("toxic")).otherwise(F.col("toxic"))).write.parquet(str(root / "labels.parquet"))
        return {r["doc_id"]: r["score"] for r in toxicity.score_documents(spark, str(root)).collect()}

    rows = toxicity.score_documents(spark, folder).collect()
    plain = {r["doc_id"]: r["score"] for r in rows}
    assert set(plain) == set(texts) and all(0 <= score <= 1 for score in plain.values())
    assert all(r["held_out"] == held_out(r["doc_id"]) and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    assert scores(True) == pytest.approx(plain, abs=1e-6)
    assert scores(False) != pytest.approx(plain, abs=1e-2)


def test_tokens_are_those_of_the_tokenizers_library(spark, folder, texts):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY_FILE))
    library.no_padding()
    library.no_truncation()
    got = {r["doc_id"]: tuple(r)[1:4] for r in word_bpe.encode_documents(spark, folder).collect()}
    assert set(got) == set(texts)
    for doc_id, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[doc_id] == (len(ids), digest(np.array(ids, dtype="<u4").tobytes()), digest(library.decode(ids, skip_special_tokens=False)))


def test_lines_that_ten_documents_share_are_dropped(spark, folder, texts):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    holders = Counter(k for text in texts.values() for k in {key(line) for line in text.split("\n")} if k)
    got = {r["doc_id"]: tuple(r)[1:4] for r in line_dedup.dedup_document_lines(spark, folder).collect()}
    expected = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if holders[key(line)] < 10]
        expected[doc_id] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    assert got == expected
    assert any(dropped for _, dropped, _ in expected.values())


def test_five_best_matches_of_every_fiftieth_vector(spark, folder):
    rows = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    expected = []
    for query in (i for i in rows if i % 50 == 0):
        best = sorted((-int(np.dot(rows[query], v)), i) for i, v in rows.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r)[:4] for r in vector_search.search_embeddings(spark, folder).collect()) == sorted(expected)


def test_hosts_and_paths_of_pages(spark, folder):
    urls = {r["page_id"]: r["url"] or "" for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = url_rules.judge_pages(spark, folder).collect()
    assert {r["page_id"] for r in rows} == set(urls) and {r["verdict"] for r in rows} <= {"allow", "block"}
    for r in rows:
        rest = urls[r["page_id"]].partition("://")[2]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        path = rest[end:].split("?")[0].split("#")[0]
        assert (r["host"], r["path"]) == (rest[:end].lower(), path)
