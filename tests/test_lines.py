"""Parsing CSV export lines and reading CSV files with malformed records.

The CSV content here is made up for the tests.
"""

from citysense.plans.ingest import malformed_lines, parse_lines, typed_from_raw, well_formed_readings
from citysense.sources.csv_files import read_readings_csv

HEADER = "timestamp,node_id,subsystem,sensor,parameter,value_raw,value_hrf"

LINES = [
    (1, HEADER),
    (2, "2026/03/01 00:00:09,n1,met,hx2,humidity,2736,70.9"),
    (3, '2026/03/01 00:00:10,n1,met,hx2,humidity,138,"1,25"'),
    (4, "2026/03/01 00:00:11,n1,met,hx2,humidity,2736"),
    (5, "2026/03/01 00:00:12,n1,met,hx2,humidity,2736,70.9,extra"),
    (6, "2026/03/01 00:00:13,n1,met,hx2,humidity,2736,70.9\r"),
    (7, ""),
    (8, ',n1,met,"say ""hi""",humidity,,NA'),
    (9, '2026/03/01 00:00:14,n1,met,"hx2,humidity,1,2'),
    (10, "2026/03/01 00:00:15,n1,met,hx2,humidity,1,2,"),
    (11, '2026/03/01 00:00:16,n1,met,h"x2,humidity,1,2'),
    (12, '2026/03/01 00:00:17,n1,met,"hx2"x,humidity,1,2'),
]


def test_ingest_and_quarantine_partition_the_lines(spark):
    lines = spark.createDataFrame([("f.csv", n, l) for n, l in LINES], "file_name string, line_no bigint, line string")
    parsed = parse_lines(lines)
    good = {r.line_no: r for r in typed_from_raw(well_formed_readings(parsed)).collect()}
    bad = {r.line_no: r.field_count for r in malformed_lines(parsed).collect()}
    assert sorted(good) == [2, 3, 6, 8, 11]
    assert bad == {4: 6, 5: 8, 9: None, 10: 8, 12: None}
    assert good[11].sensor == 'h"x2'
    assert good[3].value_hrf is None and good[3].value_raw == 138.0
    assert good[6].value_hrf == 70.9
    assert good[8].timestamp is None and good[8].sensor == 'say "hi"' and good[8].value_raw is None


def test_csv_reader_drops_bad_records_whatever_is_selected(spark, tmp_path):
    path = tmp_path / "readings.csv"
    path.write_text("\n".join([HEADER, "2026/03/01 00:00:09,n1,met,hx2,humidity,2736,NA",
                               "2026/03/01 00:00:11,n1,met,hx2,humidity,2736",
                               "2026/03/01 00:00:12,n1,met,hx2,humidity,2736,70.9,extra"]) + "\n")
    df = read_readings_csv(spark, str(path))
    assert df.count() == 1
    assert df.select("node_id").count() == 1
    assert df.collect()[0].value_hrf == "NA"


def test_very_long_lines_parse_without_failing(spark):
    # Made-up junk: a 200,000-character quoted address, 100,000 quote pairs, 100,000 commas,
    # and unclosed quoting after a long field.
    long_text = "a,b " * 50_000
    lines = [
        (2, f'2026/03/01 00:00:09,n1,met,"{long_text}",humidity,1,2'),
        (3, '2026/03/01 00:00:09,n1,met,"' + '""' * 100_000 + '",humidity,1,2'),
        (4, "," * 100_000),
        (5, "2026/03/01 00:00:09,n1,met,hx2,humidity,1," + '"' + "x" * 200_000),
    ]
    df = spark.createDataFrame([("f.csv", n, l) for n, l in lines], "file_name string, line_no bigint, line string")
    parsed = parse_lines(df)
    good = {r.line_no: r for r in well_formed_readings(parsed).collect()}
    bad = {r.line_no: r.field_count for r in malformed_lines(parsed).collect()}
    assert sorted(good) == [2, 3]
    assert good[2].sensor == long_text and good[3].sensor == '"' * 100_000
    assert bad == {4: 100_001, 5: None}


def test_malformed_prefilter_keeps_every_malformed_line(spark):
    from citysense.plans.ingest import maybe_malformed

    lines = spark.createDataFrame([("f.csv", n, l) for n, l in LINES], "file_name string, line_no bigint, line string")
    full = {r.line_no for r in malformed_lines(parse_lines(lines)).collect()}
    narrowed = {r.line_no for r in malformed_lines(parse_lines(maybe_malformed(lines))).collect()}
    assert narrowed == full == {4, 5, 9, 10, 12}
    assert {r.line_no for r in maybe_malformed(lines).collect()} == {3, 4, 5, 7, 8, 9, 10, 11, 12}
