"""Reference results and comparable rows."""

import glob
import os

import duckdb


def duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
