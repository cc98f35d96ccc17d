import math
import os
import struct
import sys
from pathlib import Path

import pytest
import xxhash

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from squall.session import build_session

TABLES = ("stations", "api_responses", "landed_objects", "curated_runs")


def data_dir(name: str) -> str:
    """A data folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="squall-tests", shuffle_partitions=8)
    yield session
    session.stop()


def spark_hash(as_bytes):
    """Spark's xxhash64 of one value and a seed, as a signed long."""
    def of(value, seed):
        found = xxhash.xxh64_intdigest(as_bytes(value), seed % 2**64)
        return found - 2**64 if found >= 2**63 else found
    return of


def duck_views(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for kind, sql_type, as_bytes in (("text", "VARCHAR", str.encode), ("int", "BIGINT", struct.Struct("<i").pack),
                                     ("long", "BIGINT", struct.Struct("<q").pack)):
        con.create_function(f"xxhash64_{kind}", spark_hash(as_bytes), [sql_type, "BIGINT"], "BIGINT")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    import datetime as dt
    import decimal
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_rows, other_rows, columns):
    """Order-insensitive multiset comparison with a float tolerance."""
    a = sorted(spark_rows, key=_key)
    b = sorted(other_rows, key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        ok = len(ra) == len(rb) and all(_close(x, y) for x, y in zip(ra, rb))
        assert ok, f"rows differ on {columns}:\n spark {ra}\n other {rb}"


def assert_matches_sql(spark_df, sql: str, root: str):
    con = duck_views(root)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    other = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert names == spark_df.columns, f"columns differ: {names} vs {spark_df.columns}"
    assert_same_rows(rows_of_spark(spark_df), other, names)
