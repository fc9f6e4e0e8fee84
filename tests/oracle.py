"""Compare a Spark query with its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter

import duckdb

TABLES = (
    "post_archive",
    "post_labels",
    "labelled_posts",
    "scored_history",
    "search_requests",
    "reader_labels",
    "lemma_forms",
    "lexicon_entries",
    "stop_terms",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every table registered as a view; return column names and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # spill, if any, goes to a fresh private folder, never the working directory
    con.execute(f"SET temp_directory = '{tempfile.mkdtemp(prefix='duckdb-')}'")
    con.execute("SET memory_limit = '8GB'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(x) for x in r) for r in rows]


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the multisets of rows agree (floats to 1e-9); else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    a = Counter(_norm(r) for r in s_rows)
    b = Counter(_norm(r) for r in d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (
        f"rows differ: spark {sum(a.values())} duckdb {sum(b.values())}; "
        f"only in spark {only_s}; only in duckdb {only_d}"
    )
