"""Sales loaded again after the shop corrected them, and customers who asked to be forgotten."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from armazem.plans.corrections import PERSONAL, erase_customers, reload_sales
from armazem.plans.cycle import load_cycle
from armazem.session import new_folder
from armazem.sources.tables import Sources
from armazem.sources.warehouse import Warehouse

FIRST, LAST = dt.date(2025, 3, 1), dt.date(2025, 3, 31)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reloaded_period_equals_a_first_load_of_the_corrected_sales(spark, small):
    src, online = Sources(spark, small), frozenset({"online"})
    month = src.vendas.where(F.col("data_venda").between(F.lit(FIRST), F.lit(LAST)))
    late = src.venda_produto.where("id % 3 = 0").join(month, "venda_id", "left_semi")
    gone = month.where("venda_id % 4 = 0").select("venda_id")
    before = Sources(spark, small, {"venda_produto": src.venda_produto.join(late.select("id"), "id", "left_anti")})
    after = Sources(spark, small, {n: src.table(n).join(gone, "venda_id", "left_anti") for n in ("vendas", "venda_produto")})
    root, other = new_folder(spark, "test-reload"), new_folder(spark, "test-first")
    load_cycle(spark, before, root, "2026-01-01", paths=online)
    load_cycle(spark, after, other, "2026-01-01", paths=online)
    wh, fresh = Warehouse(spark, root), Warehouse(spark, other)
    quantities = lambda: {(r["venda_id"], r["produto_id"]): r["quantidade"] for r in wh.read("tfvendas").collect()}
    old = quantities()
    changes = reload_sales(spark, after, root, FIRST, LAST)
    new = quantities()
    expected = {(*k, old.get(k, 0), new.get(k, 0)) for k in old.keys() | new.keys() if old.get(k, 0) != new.get(k, 0)}
    assert expected and {tuple(r) for r in changes.collect()} == expected
    assert _rows(wh.read("tfvendas")) == _rows(fresh.read("tfvendas"))
    rejects = lambda w: _rows(w.read_quarantine().where("entity = 'venda_online'").select("source_key", "reason"))
    assert rejects(wh) == rejects(fresh)
    assert reload_sales(spark, after, root, FIRST, LAST).count() == 0
    assert _rows(wh.read("tfvendas")) == _rows(fresh.read("tfvendas"))


@pytest.fixture(scope="module")
def forgotten(spark, small):
    """A warehouse before and after a third of the customers were erased."""
    src, root = Sources(spark, small), new_folder(spark, "test-erase")
    load_cycle(spark, src, root, "2026-01-01")
    wh = Warehouse(spark, root)
    was = {t: _rows(wh.read(t)) for t in ("dimcliente", "tfvendas", "tfreviews")}
    was["emails"] = {r["key_value"]: r["sk"] for r in wh.read_registry().where("key_type = 'email'").collect()}
    was["open"] = wh.read_quarantine().count()
    erase_customers(spark, src.clientes.where("cliente_id % 3 = 0"), root)
    ids = {r["sk"] for r in wh.read_crosswalk().where("source = 'online' and cast(source_id as bigint) % 3 = 0").collect()}
    return src, wh, was, ids


def test_erased_customers_keep_their_key_and_facts_only(forgotten):
    _, wh, was, ids = forgotten
    blank = ("n/a", "n/a", dt.date(1900, 1, 1), 0, "Desconhecido", "Desconhecido")
    assert _rows(wh.read("dimcliente")) == sorted(((r[0], *blank) if r[0] in ids else r for r in was["dimcliente"]), key=repr)
    assert all(_rows(wh.read(t)) == was[t] for t in ("tfvendas", "tfreviews"))
    assert not ids & {r["sk"] for r in wh.read_registry().collect() if r["key_type"] != "high_water"}


def test_quarantine_forgets_erased_customers(forgotten):
    _, wh, was, ids = forgotten
    assert wh.read_quarantine().count() == was["open"]
    blanked = 0
    for r in wh.read_quarantine().where("entity in ('cliente_online', 'review')").collect():
        assert not any(email in r["payload"].lower() for email, sk in was["emails"].items() if sk in ids)
        if r["entity"] == "cliente_online" and int(r["source_key"]) in ids:
            blanked += 1
            assert not any(f'"{name}"' in r["payload"] for name in PERSONAL)
    assert blanked


def test_the_next_cycle_does_not_restore_erased_customers(spark, forgotten):
    src, wh, _, ids = forgotten
    before = _rows(wh.read("dimcliente"))
    load_cycle(spark, src, wh.root, "2026-01-01")
    assert _rows(wh.read("dimcliente")) == before
    assert not ids & {r["sk"] for r in wh.read_registry().collect() if r["key_type"] != "high_water"}
