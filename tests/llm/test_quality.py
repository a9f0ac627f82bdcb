"""Text statistics against a plain count, and rejection of junk among ordinary texts made up for the test."""

import random
import re
from collections import Counter

from citysense.llm.quality import STATISTICS, judge_quality, with_text_statistics

WS = " \t\n\x0b\f\r"


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if x.strip(WS)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            inside.update(range(i, i + 5))
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), failed)


def prose(seed, n=80):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioutrsnl", k=rng.randint(2, 8))) for _ in range(n)]
    return " ".join(words[:n // 2]) + "\n" + " ".join(words[n // 2:])


def test_statistics_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a b c d e", "a b c d e " * 3, "x\n x\nx\nx ", "a<b>|#*$%& c", "é é \x1c z",
             "w " * 20_000, prose(1, 20_000)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(40)]
    rows = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "id long, text string, N_Words string")
    got = with_text_statistics(rows).orderBy("id").collect()
    assert [tuple(r[c] for c in [*STATISTICS, "base_failed"]) for r in got] == [expected(t) for t in texts]


def test_junk_goes_and_prose_stays(spark):
    rows = [(n, prose(n, 60 + n % 90), "en", "big" if n % 3 else None) for n in range(600)]
    junk = [(1000 + n, " ".join(w + "%%$" for w in prose(n).split()), "en", "big") for n in range(60)]
    short = [(2000, "too short", "en", None), (2001, None, None, None), (2002, prose(7), None, "lone")]
    docs = spark.createDataFrame(rows + junk + short + rows[:1], "doc_id long, text string, lang string, source string")
    got = judge_quality(docs)
    assert got.columns == [*docs.columns, *STATISTICS, "base_failed", "distance", "kept"]
    kept = sorted(r["doc_id"] for r in got.where("kept").collect())
    assert kept == sorted([0, 2002, *range(600)])
    assert got.count() == docs.count()


def test_one_statistic_is_enough_to_reject(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("aeioutrsnl", k=rng.randint(2, 8)))
    # 40 different lines of 4 words, 60 more that repeat them, dealt so that hardly any 5 words follow each other twice.
    lines = [" ".join(word() for _ in range(4)) for _ in range(40)]
    repeated_lines = lines + rng.sample(lines, 40) + rng.sample(lines, 20)
    fresh = [word() for _ in range(162)]
    repeated_words = fresh + fresh[:19]
    rows = [(n, prose(n, 60 + n % 90)) for n in range(300)]
    rows += [(1000, "\n".join(repeated_lines)), (1001, " ".join(repeated_words[:-1] + ["x"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' lang", "'s' source")
    got = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    assert all(got[n]["kept"] for n in range(300))
    assert got[1000]["n_dup_lines"] == 60 and got[1000]["n_repeat_words"] < 20
    assert got[1001]["n_dup_lines"] == 0 and 0.18 < got[1001]["n_repeat_words"] / got[1001]["n_words"] < 0.2
    for n in (1000, 1001):
        assert not got[n]["base_failed"] and not got[n]["kept"]


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
