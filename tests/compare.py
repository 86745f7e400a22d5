"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("rating_rows", "dump_lines", "film_titles", "rating_forms", "title_details",
          "provider_hits", "provider_answers", "title_searches")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 6) + 0.0)
    if isinstance(v, decimal.Decimal):
        return (1, round(float(v), 6) + 0.0)
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    return (5, str(v))


def rows_of(records) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in records)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets of rows (floats to 6 places), else a description."""
    got = rows_of(tuple(r) for r in spark_df.collect())
    want = rows_of(con.execute(sql).fetchall())
    if got == want:
        return None
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:limit]
    missing = [r for r in want if r not in gs][:limit]
    return (f"spark {len(got)} rows, sql {len(want)} rows; only in spark: {extra}; "
            f"only in sql: {missing}")
