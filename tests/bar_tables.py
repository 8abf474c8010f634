"""Where the test tables lie, and DuckDB views of them."""

from __future__ import annotations

import os

import duckdb

TABLES = ("minute_bars", "bar_feed", "kv_bars", "bar_docs", "price_history")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.01``, ``odd``, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con
