"""Files and messages as other programs write and read them; all contents are made up for the test."""

import csv
import glob
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from citysense.functions.parsing import format_number, parse_timestamp
from citysense.operators.decode import decodable
from citysense.operators.joins import join_dimension
from citysense.sources.csv_files import read_feed_csv, read_locations_csv, read_readings_csv, write_csv
from citysense.sources.lines import strip_carriage_return
from citysense.sources.tables import FEED_COLUMNS, LOCATION_COLUMNS, READING_COLUMNS

ADDRESSES = ['Gate "F", Orchard', 'Orchard Ct, Gate "F"', '"quoted"', ' padded ', "plain", 'a\\"b', "back\\"]


def test_csv_of_other_writers_and_readers(spark, tmp_path):
    rows = [[f"n{i}", "p", "v", a, "1", "2", "s", "e"] for i, a in enumerate(ADDRESSES)]
    with open(tmp_path / "nodes.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([LOCATION_COLUMNS, *rows])
    table = read_locations_csv(spark, str(tmp_path / "nodes.csv"))
    assert sorted(list(r) for r in table.collect()) == rows
    out = write_csv(table, str(tmp_path / "out"))
    back = [r for part in glob.glob(f"{out}/*.csv") for r in list(csv.reader(open(part, newline="", encoding="utf-8")))[1:]]
    assert sorted(back) == rows
    with pytest.raises(AnalysisException):
        write_csv(table, out)


@pytest.mark.parametrize("columns, read", [(FEED_COLUMNS, read_feed_csv),
                                           (READING_COLUMNS, lambda *a: read_readings_csv(*a, line_breaks=True))])
def test_saved_text_keeps_its_line_breaks(spark, tmp_path, columns, read):
    texts = ["a\nb", "a\rb", "\r\n", "\n", "x\r", 'q"\n,"', "plain", None]
    rows = [(str(n), text, *["1"] * (len(columns) - 3), text) for n, text in enumerate(texts)]
    table = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))
    saved = write_csv(table.repartition(3), str(tmp_path / "saved"))
    assert sorted(map(tuple, read(spark, saved).collect()), key=lambda r: r[0]) == rows


def test_only_arrays_of_eleven_strings_decode(spark):
    good = json.dumps(["é", None, 'a"b', "\\", *"1234567"])
    bad = [good.replace('"', "'"), good + " x", good + good, json.dumps(list(range(11))), json.dumps({"a": 1}), good[:-1],
           json.dumps(["x"] * 10), "", "null"]
    rows = [(good.encode(), True), (f" {good}\n".encode(), True), (good.encode()[:-2] + b'\xff"]', False), (None, False)]
    table = spark.createDataFrame(rows + [(x.encode(), False) for x in bad], "value binary, ok boolean")
    assert table.where(decodable() != F.col("ok")).count() == 0


def test_line_ends_are_not_part_of_times_and_only_one_is_cut(spark):
    row = spark.range(1).select(parse_timestamp(F.lit("2026-03-01 00:00:00\n")), strip_carriage_return(F.lit("a\r\r"))).first()
    assert tuple(row) == (None, "a\r")


@pytest.mark.parametrize("value", [0.0033333333333333335, 1e-20, 5e-324, 1.7e308, 0.0001, 21.0, -0.1])
def test_written_numbers_read_back(spark, value):
    assert float(spark.range(1).select(format_number(F.lit(value))).first()[0]) == value


def test_larger_keys_get_more_buckets(spark):
    fact = spark.range(3000).select(F.when(F.col("id") < 2500, "a").when(F.col("id") < 2900, "b").otherwise("c").alias("k"), "id")
    dim = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    joined = join_dimension(fact, dim, ["k"], max_rows=0, hot_rows=100)
    counts = {r["v"]: r["count"] for r in joined.groupBy("v").count().collect()}
    assert counts == {1: 2500, 2: 400, None: 100}
