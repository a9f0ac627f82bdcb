"""Order of sources in the training stream: complete, distinct, and never a block away from the weights."""

from itertools import islice

import pytest
from pyspark.sql import functions as F

from citysense.llm.mixing import deal_slots, mix_sources


def weights(spark, pairs):
    return spark.createDataFrame(pairs, "source string, weight double")


@pytest.mark.parametrize("given", [[5.0, 3.3, 1.1, 0.001, 2.0, 2.0], [0.5] + [0.5 / 99] * 99, [1.0] * 1500, [1 / 3, 2 / 3]])
def test_no_source_is_a_block_away_from_its_weight(given):
    length, used = 6000, [0] * len(given)
    shares = [w / sum(given) for w in given]
    for t, (source, turn, slot) in enumerate(islice(deal_slots(given, [length] * len(given)), length)):
        assert slot == t and turn == used[source]
        used[source] += 1
        if t % 7 == 0 or len(given) < 10:
            assert all(abs(n - share * (t + 1)) < 1 + 1e-6 for n, share in zip(used, shares))


def test_more_sources_than_a_thousand(spark):
    docs = spark.range(6000).selectExpr("id", "concat('s', id % 1200) source")
    assert mix_sources(docs, block=2).select("position").distinct().count() == 6000


def test_every_row_gets_a_place_of_its_own(spark):
    rows = [(n, "big" if n % 3 else ("s%d" % (n % 7)), "t") for n in range(2000)] + [(None, None, None)] * 20 + [(1, "", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("Slot", F.lit(1))
    mixed = mix_sources(docs, weights(spark, [("big", 1.0), ("s0", 1.0), (None, 0.5)]), block=4)
    assert mixed.columns == ["doc_id", "source", "text", "slot", "position"]
    got = mixed.collect()
    assert sorted(repr(tuple(r)[:3]) for r in got) == sorted(map(repr, rows))
    assert len({r["position"] for r in got}) == len(rows)
    owners = {}
    for r in got:
        assert r["slot"] == r["position"] // 4
        owners.setdefault(r["slot"], set()).add(r["source"])
    assert all(len(sources) == 1 for sources in owners.values())


def test_flattened_sizes_by_default_and_an_empty_table(spark):
    docs = spark.range(900).select("id", F.when(F.col("id") < 800, "big").otherwise("small").alias("source"))
    first = mix_sources(docs).where("position < 400").groupBy("source").count().collect()
    share = {r["source"]: r["count"] / 400 for r in first}
    assert share["small"] == pytest.approx(100 ** 0.7 / (100 ** 0.7 + 800 ** 0.7), abs=0.03)
    assert mix_sources(docs.limit(0)).count() == 0
