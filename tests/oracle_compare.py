"""Compare a Spark job's result with its reference SQL run by DuckDB on the same exports."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SILVER = ["citas_silver", "cobros_silver", "facturas_silver", "pacientes_silver", "presupuestos_silver",
          "profesionales_silver", "tratamientos_silver"]


def duck_rows(sql: str, source: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SILVER:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, sql: str, source: str) -> list[str]:
    """Differences between the job's rows and the SQL's rows (empty when equal)."""
    problems = []
    s_cols = spark_df.columns
    d_cols, d_rows = duck_rows(sql, source)
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    s_rows = normalise([tuple(r) for r in spark_df.collect()])
    d_rows = normalise(d_rows)
    if len(s_rows) != len(d_rows):
        problems.append(f"row count {len(s_rows)} vs {len(d_rows)}")
    a, b = set(s_rows), set(d_rows)
    only_s = [r for r in s_rows if r not in b][:5]
    only_d = [r for r in d_rows if r not in a][:5]
    if only_s or only_d:
        problems.append(f"only in job: {only_s}")
        problems.append(f"only in SQL: {only_d}")
    elif s_rows != d_rows:
        problems.append("same rows, different multiplicities")
    return problems
