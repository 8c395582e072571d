"""Helpers for comparing Spark results with DuckDB over the same Parquet tables."""

import os

import duckdb


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name)
            glob = f"{path}/**/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{glob}')")
    return con


def normalized(rows):
    """Rows as tuples with floats rounded, for comparing Spark and DuckDB output."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 6)
            elif v is not None and not isinstance(v, (int, str, bool)) and hasattr(v, "as_integer_ratio"):
                v = round(float(v), 6)
            vals.append(v)
        out.append(tuple(vals))
    return out


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)
