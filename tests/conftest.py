"""Shared fixtures: one local Spark session, DuckDB over the same tables, and
the folder of test tables named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [ROOT, os.environ.get("PYTHONPATH", "")] if p)

LOG_TABLES = ["order_log", "store_log", "greeting_log", "greeting_partner_log", "relay_log", "txn_log", "colour_lines", "text_lines", "word_log",
              "user_log", "purchase_log", "abbreviation_log", "description_log"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    from tidewell.session import build_session
    state = tempfile.mkdtemp(prefix="tidewell-test-")
    session = build_session("local[4]", app_name="tidewell-tests", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": state,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(path: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LOG_TABLES:
        f = os.path.join(path, f"{t}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}')")
    return con
