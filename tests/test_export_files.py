"""Loading a folder of CSV export files whose lines are made up for the test."""

from citysense import cli
from citysense.plans.ingest import HEADER


def test_every_line_is_loaded_set_aside_or_empty(spark, tmp_path):
    good = "2026/03/01 00:00:0{},n1,met,pr103j2,temperature,5,{}.5"
    files = {
        "a.csv": [HEADER, good.format(1, 1), "", good.format(2, 2) + "\r", "\r", "a,b", '"open,1,2,3,4,5,6', HEADER],
        "b.csv": [HEADER + "\r", '"x,y",n2,met,"s ""1""",p,1,2', " "],
        "deep/c.csv": [good.format(3, 3)],
        "deep/only_header.csv": [HEADER],
        "nothing.csv": [],
    }
    for name, lines in files.items():
        path = tmp_path / "exports" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(lines).encode())
    cli.main(["ingest", "--files", str(tmp_path / "exports"), "--out", str(tmp_path / "out")])

    account = {r["file_name"].split("/exports/")[1]: (r["loaded"], r["set_aside"], r["empty"])
               for r in spark.read.parquet(str(tmp_path / "out" / "files")).collect()}
    assert account == {"a.csv": (3, 2, 2), "b.csv": (1, 1, 0), "deep/c.csv": (1, 0, 0), "deep/only_header.csv": (0, 0, 0)}
    readings = spark.read.parquet(str(tmp_path / "out" / "readings")).collect()
    assert sorted((r["node_id"], r["sensor"], r["value_hrf"]) for r in readings if r["timestamp"]) == [
        ("n1", "pr103j2", 1.5), ("n1", "pr103j2", 2.5), ("n1", "pr103j2", 3.5)]
    assert sorted((r["node_id"], r["sensor"], r["value_hrf"] or 0) for r in readings if not r["timestamp"]) == [
        ("n2", 's "1"', 2.0), ("node_id", "sensor", 0)]
    aside = spark.read.parquet(str(tmp_path / "out" / "set_aside")).where("kind = 'malformed'").collect()
    assert sorted((r["line"], r["field_count"]) for r in aside) == [(" ", 1), ('"open,1,2,3,4,5,6', None), ("a,b", 2)]
