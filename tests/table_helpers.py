"""Comparison helpers: the data set's tables in DuckDB, and rows in a comparable order."""

import os

import duckdb

TABLES = ["sensor_readings", "sensor_catalog", "node_locations", "reading_lines", "feed_messages"]


def duckdb_over(folder):
    """A DuckDB connection with the data set's tables as views under their own names."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalized(rows):
    """Rows as sorted tuples, NaN read as NULL, for order-insensitive comparison."""
    out = []
    for r in rows:
        out.append(tuple(None if isinstance(v, float) and v != v else v for v in r))
    return sorted(out, key=repr)
