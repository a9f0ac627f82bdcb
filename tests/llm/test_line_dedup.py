"""Common lines against a plain count; the texts are made up for the test."""

from collections import Counter

from pyspark.sql import functions as F

from citysense.llm.line_dedup import LineRuns, drop_common_lines, without_common_lines

WS = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WS))


def expected(texts, least):
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if seen[key(x)] < least]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def sample():
    texts = [f"  Terms apply \nbody {n}\n\nbody {n}" for n in range(8)] + ["TERMS APPLY", "terms apply\r\nown", None, ""]
    texts += ["Été"] * 9 + ["été"] * 9 + ["nine\nnine"] * 9 + [" terms apply"]
    return texts + ["\n".join(f"long {n}" for n in range(5000)) + "\nterms apply\n"]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("N_lines", F.lit("x"))


def test_lines_of_ten_documents_go(spark):
    texts = sample()
    got = without_common_lines(table(spark, texts), batches=3)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert [tuple(r)[1:] for r in got.orderBy("doc_id").collect()] == expected(texts, 10)


def test_runs_agree_whatever_the_batches(spark):
    texts = sample()
    docs = table(spark, texts)
    runs = LineRuns(spark, fan_out=2)
    for n in range(7):
        runs.add(docs.where(F.col("doc_id") % 7 == n))
    assert len(runs.levels) > 2 and all(len(level) < 2 for level in runs.levels)
    assert runs.common_keys().count() == runs.common_keys().distinct().count()
    got = drop_common_lines(docs, runs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == expected(texts, 10)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a\nb")] * 10 + [(1, "a\nc"), (1, "d")], "doc_id long, text string")
    got = sorted(r["text"] for r in without_common_lines(docs).collect())
    assert got == [""] * 10 + ["c", "d"]
    assert without_common_lines(docs.limit(0)).count() == 0
