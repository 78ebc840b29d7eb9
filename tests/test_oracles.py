"""Jobs against independent DuckDB statements over the same source tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from armazem import jobs
from armazem.sql import statements

TABLES = ("clientes", "produtos", "vendas", "venda_produto", "vendas_loja", "reviews", "mudancas_distrito", "concelhos", "lexico", "palavras_vazias")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_statement(spark, duck, name):
    con, folder = duck
    df = getattr(jobs, name)(spark, folder)
    rel = con.execute(statements()[name])
    cols = [d[0] for d in rel.description]
    want = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())
    assert sum(got.values()) == sum(want.values())
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
