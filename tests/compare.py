"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

from tidemark.schemas import TABLES

JSON_COLUMNS = {"details", "payload_json", "raw"}


def duck_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (set(TABLES) - {"bronze_winners", "payload_rejects"}):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value, column: str):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 9) if math.isfinite(value) else value
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(json.loads(value, parse_float=decimal.Decimal), sort_keys=True,
                              default=str)
        except ValueError:
            return value
    return value


def _rows(rows, columns):
    out = []
    for r in rows:
        out.append(tuple(_norm(v, c) for v, c in zip(r, columns)))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def spark_rows(df):
    cols = df.columns
    return cols, _rows([tuple(r) for r in df.collect()], cols)


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, _rows(res.fetchall(), cols)


def assert_same(spark_df, con, sql, float_rel=1e-9):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        for c, x, y in zip(s_cols, a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=float_rel, abs_tol=1e-9), (c, a, b)
            else:
                assert x == y, f"column {c}: spark {x!r} vs duckdb {y!r}\nspark row {a}\nduck row {b}"
