"""Order-insensitive comparison of Spark and DuckDB results."""

import datetime as dt
import math

import duckdb

TABLES = ("corpus_lines", "corpus_files", "count_records", "checked_records", "skip_patterns", "model_cells",
          "lookup_requests", "documents", "pages", "conversations", "benchmark")


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(spark_rows, duck_rows, limit=5):
    assert len(spark_rows) == len(duck_rows), f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}"
    if spark_rows != duck_rows:
        a, b = set(spark_rows), set(duck_rows)
        raise AssertionError(f"only in spark: {sorted(a - b, key=repr)[:limit]}; "
                             f"only in sql: {sorted(b - a, key=repr)[:limit]}")
