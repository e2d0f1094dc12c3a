"""Every table-folder report against its reference SQL, run by DuckDB on the same tables."""

import datetime
import decimal

import duckdb
import pytest

from accesslens.plans import table_sql, tables

SQL_NAME = {"parse_access_log": "PARSED_EVENTS_SQL"}
NAMES = sorted(
    n
    for n in dir(tables)
    if not n.startswith("_")
    and callable(getattr(tables, n))
    and getattr(getattr(tables, n), "__module__", "") == tables.__name__
    and hasattr(table_sql, SQL_NAME.get(n, n.upper() + "_SQL"))
)


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("access_log", "log_files", "edge_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def test_every_sql_has_a_report():
    assert len(NAMES) >= 55


@pytest.mark.parametrize("name", NAMES)
def test_report_equals_sql(spark, duck, small_dir, name):
    df = getattr(tables, name)(spark, small_dir)
    rel = duck.sql(getattr(table_sql, SQL_NAME.get(name, name.upper() + "_SQL")))
    assert list(df.columns) == list(rel.columns)
    assert _rows(df.collect()) == _rows(rel.fetchall())


ODD_CORE = (
    "parse_access_log",
    "malformed_lines",
    "top_hosts",
    "busiest_windows",
    "blocked_requests",
    "dedupe_edge_requests",
    "ingest_edge_requests",
    "render_edge_requests",
    "split_request",
    "late_edge_rows",
)


@pytest.fixture(scope="module")
def odd_duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("access_log", "log_files", "edge_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/odd/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", ODD_CORE)
def test_odd_tables_equal_sql(spark, odd_duck, data_root, name):
    df = getattr(tables, name)(spark, f"{data_root}/odd")
    rel = odd_duck.sql(getattr(table_sql, SQL_NAME.get(name, name.upper() + "_SQL")))
    assert _rows(df.collect()) == _rows(rel.fetchall())
