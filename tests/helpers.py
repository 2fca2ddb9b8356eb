import math
import os

import duckdb

TABLES = ["authors", "books", "members", "loans", "loan_events", "member_updates"]


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def bag(rows):
    """Rows as a sorted list of tuples, for order-insensitive comparison."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
