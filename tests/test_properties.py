"""Properties checked on many generated rows at once against plain Python computations.

All generated text, names and values here are made up for the tests.
"""

import csv
import io
import json
import os
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from citysense.functions import exact_total, parse_number, rounded_quotient
from citysense.operators.decode import decode_messages
from citysense.plans.ingest import parse_lines, well_formed_readings
from citysense.plans.inputs import typed_inputs
from citysense.operators.rollup import rollup
from citysense.sources.messages import encode_feed
from citysense.sources.tables import FEED_COLUMNS, READING_COLUMNS

RNG = random.Random(20260301)


def test_rounded_mean_equals_decimal_arithmetic(spark):
    rows, expected = [], {}
    for g in range(400):
        n = RNG.randint(1, 12)
        places = RNG.randint(0, 5)
        values = []
        for _ in range(n):
            if RNG.random() < 0.15:
                values.append(None)
            else:
                values.append(round(RNG.uniform(-2000, 2000), places))
        # Force exact halves now and then: two values whose mean ends in 5 at the third place.
        if g % 7 == 0:
            values = [1.0, 1.01] if g % 14 else [-2.675, -2.675]
        rows += [(g, v) for v in values]
        total = sum(Decimal(repr(v)) for v in values if v is not None)
        has_value = any(v is not None for v in values)
        expected[g] = (float((total / len(values)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
                       if has_value else None)
    df = spark.createDataFrame(rows, "g int, v double")
    got = df.groupBy("g").agg(rounded_quotient(exact_total("v"), F.count(F.lit(1))).alias("m"))
    assert {r.g: r.m for r in got.collect()} == expected


_NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def python_number(text):
    if text is None or not _NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if abs(value) != float("inf") else None


def test_parse_number_equals_python_rule(spark):
    alphabet = "0123456789+-.eE ,xNa\t１−"
    texts = ["".join(RNG.choice(alphabet) for _ in range(RNG.randint(0, 8))) for _ in range(3000)]
    texts += [None, "", " ", "1e309", "-1e-400", "00012", "+.5e+2"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_number("t").alias("v")).collect()}
    assert got == {i: python_number(t) for i, t in enumerate(texts)}


def _field():
    pool = ["", "a", "hx2", "12.5", "1,25", 'say "hi"', "  padded ", "Köhler", "x" * 40, '"', ",", 'a""b']
    return RNG.choice(pool)


def test_csv_lines_parse_like_python_csv(spark):
    lines, expected = [], {}
    for i in range(2, 1500):
        fields = [_field() for _ in range(RNG.choice([6, 7, 7, 7, 8]))]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(("f.csv", i, buf.getvalue()))
        if len(fields) == 7 and buf.getvalue() != "":
            expected[i] = tuple(f if f != "" else None for f in fields)
    df = spark.createDataFrame([("f.csv", 1, ",".join(READING_COLUMNS))] + lines,
                               "file_name string, line_no bigint, line string")
    got = {r.line_no: tuple(r[c] for c in READING_COLUMNS) for r in well_formed_readings(parse_lines(df)).collect()}
    assert got == expected


def test_encoding_then_decoding_returns_every_field(spark):
    pieces = ['"', "\\", ",", " ", "μg/m^3", "Café", " ", "𝔘", "null", "[", "]", "\t", "a b  c"]
    rows = []
    for i in range(500):
        row = ["2026-03-01 00:00:%02d" % (i % 60)]
        for _ in FEED_COLUMNS[1:]:
            row.append(None if RNG.random() < 0.1 else "".join(RNG.choice(pieces) for _ in range(RNG.randint(1, 4))))
        rows.append(tuple(row))
    feed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS))
    encoded = encode_feed(feed)
    for r in encoded.limit(50).collect():
        assert len(json.loads(r.value)) == 11
    msgs = encoded.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                          F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"))
    decoded = decode_messages(msgs, keep_value_text=True)
    assert decoded.where(~F.col("decode_ok")).count() == 0
    texts = sorted(((r.node_id, r.sensor, r.parameter, r.value_text, r.hrf_unit, r.address)
                    for r in decoded.collect()), key=repr)
    want = sorted(((r[1], r[2], r[3], r[4], r[5], r[8]) for r in rows), key=repr)
    assert texts == want


def test_hourly_counts_add_up_to_overall(spark, data_root):
    inputs = typed_inputs(spark, os.path.join(data_root, "sf0.001"))
    for fam in ("temperature", "concentration", "particulate"):
        overall = rollup(inputs.readings, inputs.catalog, inputs.locations, fam)
        hourly = rollup(inputs.readings, inputs.catalog, inputs.locations, fam, "hour")
        keys = ["node_id", "parameter", "sensor", "unit"]
        summed = hourly.groupBy(*keys).agg(F.sum("measurement_count").alias("n")).select(
            *[F.col(k).alias(f"h_{k}") for k in keys], "n")
        same_key = [overall[k].eqNullSafe(summed[f"h_{k}"]) for k in keys]
        joined = overall.join(summed, same_key, "full_outer")
        assert joined.where(F.col("n").isNull() | F.col("measurement_count").isNull()).count() == 0
        assert joined.where(F.col("n") != F.col("measurement_count")).count() == 0


def test_salted_dimension_join_equals_brute_force_left_join(spark):
    from citysense.operators.joins import join_dimension

    # One made-up key holds about a third of the fact rows; some keys are NULL, some have no
    # dimension row, some have several.
    keys = [f"k{i}" for i in range(12)]
    fact = []
    for i in range(3000):
        r = RNG.random()
        key = "k0" if r < 0.33 else (None if r < 0.36 else RNG.choice(keys + ["k99"]))
        fact.append((key, i, RNG.choice(["a", "b", None])))
    dim = [(k, f"{k}-{j}") for k in keys[:9] for j in range(1 + keys.index(k) % 3)] + [(None, "null-key")]
    expected = []
    for key, i, tag in fact:
        matches = [place for k, place in dim if k is not None and k == key] or [None]
        expected += [(key, i, tag, place) for place in matches]
    fact_df = spark.createDataFrame(fact, "node string, seq int, tag string")
    dim_df = spark.createDataFrame(dim, "node string, place string")
    for hot_rows, buckets, max_hot_keys in [(500, 8, 100), (0, 3, 100), (10**9, 4, 100), (100, 5, 0)]:
        got = join_dimension(fact_df, dim_df, ["node"], max_rows=0, salt_buckets=buckets,
                             hot_rows=hot_rows, max_hot_keys=max_hot_keys)
        assert sorted(map(tuple, got.select("node", "seq", "tag", "place").collect()), key=repr) == \
            sorted(expected, key=repr)
