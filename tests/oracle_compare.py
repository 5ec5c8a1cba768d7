"""Run a Spark job and a DuckDB query over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RAW = ("agents", "agent_team_history", "customers", "tickets", "ticket_comments", "ticket_versions")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=cols)


SPARK_TO_DUCKDB = {
    "string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN", "date": "DATE",
    "timestamp_ntz": "TIMESTAMP", "int": "INTEGER",
}


def type_mismatches(folder: str, sql: str, spark_df) -> list[tuple]:
    """Columns whose Spark type differs from the DuckDB result type."""
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    duck = [row[1] for row in con.execute(f"describe {sql}").fetchall()]
    spark = [SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in spark_df.schema.fields]
    return [(f.name, a, b) for f, a, b in zip(spark_df.schema.fields, spark, duck) if a != b]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return "ts:" + pd.Timestamp(v).to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (x is pd.NaT or (not isinstance(x, (list, tuple)) and pd.isna(x)))
                               else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, duck_df: pd.DataFrame, float_tol: float = 1e-9) -> list[str]:
    """Differences between the two results (empty when they agree)."""
    problems = []
    scols = list(spark_df.columns)
    dcols = list(duck_df.columns)
    if scols != dcols:
        problems.append(f"columns differ: {scols} vs {dcols}")
        return problems
    s_rows = rows_of(spark_df.toPandas())
    d_rows = rows_of(duck_df)
    if len(s_rows) != len(d_rows):
        problems.append(f"row count {len(s_rows)} vs {len(d_rows)}")
        return problems
    for a, b in zip(s_rows, d_rows):
        for col, x, y in zip(scols, a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, float(y), rel_tol=float_tol, abs_tol=1e-12):
                    problems.append(f"{col}: {x} vs {y} in {a}")
            elif x != y and not (isinstance(x, (int, float)) and isinstance(y, (int, float)) and float(x) == float(y)):
                problems.append(f"{col}: {x!r} vs {y!r} in {a}")
        if len(problems) > 5:
            break
    return problems
