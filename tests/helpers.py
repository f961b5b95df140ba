"""Shared test helpers: table loading for DuckDB and order-insensitive comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "ride_files", "rides_legacy", "rides_titled", "rides_current", "weather_payloads",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def linked_tables(tables_dir: str, folder, without: str = "") -> str:
    """A new folder that shows the tables of another one, but for one that the test writes itself."""
    os.makedirs(folder)
    for name in os.listdir(tables_dir):
        if name != f"{without}.parquet":
            os.symlink(os.path.join(tables_dir, name), os.path.join(folder, name))
    return str(folder)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalized_rows(con.execute(sql).fetchall())


def _rounded(con, relation: str) -> str:
    """SELECT over ``relation`` with doubles rounded to 6 places and columns renamed by position."""
    cols = con.execute(f"DESCRIBE {relation}").fetchall()
    exprs = []
    for i, (name, typ, *_rest) in enumerate(cols):
        q = '"' + name.replace('"', '""') + '"'
        if typ in ("DOUBLE", "FLOAT"):
            e = f"round({q}, 6) + 0.0"
        elif typ in ("DOUBLE[]", "FLOAT[]"):
            e = f"list_transform({q}, lambda v: round(v, 6) + 0.0)"
        elif typ.startswith("TIMESTAMP"):
            e = f"CAST({q} AS TIMESTAMP)"
        elif typ in ("HUGEINT", "INTEGER", "BIGINT", "SMALLINT", "UBIGINT"):
            e = f"CAST({q} AS BIGINT)"
        else:
            e = q
        exprs.append(f"{e} AS c{i}")
    return "SELECT " + ", ".join(exprs) + f" FROM {relation}"


def assert_same_rows(df, con, sql: str) -> None:
    """Order-insensitive multiset equality of a Spark result and a DuckDB query (doubles to 6 places)."""
    result = df.toArrow()
    con.register("spark_result", result)
    con.execute(f"CREATE OR REPLACE TEMP VIEW expected AS {sql}")
    got, want = _rounded(con, "spark_result"), _rounded(con, "expected")
    n_got = con.execute("SELECT count(*) FROM spark_result").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM expected").fetchone()[0]
    assert n_got == n_want, f"row count {n_got} != {n_want}"
    extra = con.execute(f"SELECT * FROM ({got} EXCEPT ALL {want}) LIMIT 3").fetchall()
    missing = con.execute(f"SELECT * FROM ({want} EXCEPT ALL {got}) LIMIT 3").fetchall()
    con.unregister("spark_result")
    assert not extra and not missing, f"spark only: {extra}; sql only: {missing}"
