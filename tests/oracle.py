"""Compare a Spark job's result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "report_row", "drop_file", "ticket_file", "stored_agent_day", "load_log", "imported_day",
)


def data_dir(name: str) -> str:
    """Folder ``name`` (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) of the test data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "isoformat"):
        if hasattr(v, "hour"):
            v = v.replace(tzinfo=None)
            if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
                return v.date().isoformat()
            return v.isoformat()[:19]
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            try:
                if v is not None and not isinstance(v, (list, tuple, dict, str, bytes)) and pd.isna(v):
                    v = None
            except (TypeError, ValueError):
                pass
            row.append(_norm(v))
        out.append(tuple(row))
    return sorted(out, key=repr)


def compare(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    """True when both results hold the same rows (as multisets) in the Spark
    columns; the message names the first differences otherwise."""
    got = spark_df.toPandas()
    want = duckdb_frame(folder, sql)
    columns = list(got.columns)
    missing = [c for c in columns if c not in want.columns]
    if missing:
        return False, f"SQL lacks columns {missing}"
    a, b = _rows(got, columns), _rows(want, columns)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, (
        f"spark {len(a)} rows, sql {len(b)} rows; columns {columns}\n"
        f"only spark: {only_a}\nonly sql: {only_b}"
    )
