"""Compare Spark results with reference SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW = ["song_files", "listen_events", "event_rows", "arrivals", "city_demographics", "airport_codes", "code_lines", "port_airports", "visa_codes"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(v) for v in r) for r in rows]


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    s_cols = spark_df.columns
    s_rows = norm_rows(spark_df.collect())
    d_cols, d_rows = duck_rows(tables_dir, sql)
    d_rows = norm_rows(d_rows)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    if ordered:
        assert s_rows == d_rows, _diff(s_rows, d_rows)
    else:
        cs, cd = Counter(s_rows), Counter(d_rows)
        assert cs == cd, _diff(s_rows, d_rows)
    return len(s_rows)


def _diff(a, b) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return f"spark rows {len(a)}, sql rows {len(b)}; only spark: {only_a}; only sql: {only_b}"
