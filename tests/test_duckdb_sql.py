"""Each job that has a DuckDB SQL file returns the same rows as DuckDB running that SQL."""

import math
from pathlib import Path

import duckdb
import pytest

from caskworks import jobs

SQL_DIR = Path(jobs.__file__).resolve().parent / "plans" / "sql"
TABLES = ["invoice_lines", "store_directory", "product_catalog", "category_groups", "extract_files", "county_population", "store_licences"]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(jobs, p.stem))


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql(spark, small, duck, name):
    df = getattr(jobs, name)(spark, small)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    res = duck.execute((SQL_DIR / f"{name}.sql").read_text())
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert df.columns == [d[0] for d in res.description]
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
