"""Laws of the load cycle: completeness, keys, reruns, incremental loads and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from armazem.plans import sales as V
from armazem.plans.cycle import Interrupted, load_cycle, plan_cycle
from armazem.plans.products import parse_list_cells
from armazem.session import new_folder
from armazem.sources.store_csv import read_store_csv
from armazem.sources.tables import Sources
from armazem.sources.warehouse import FOREIGN_KEYS, PRIMARY_KEYS, TABLES, Warehouse


@pytest.fixture(scope="module")
def src(spark, small):
    return Sources(spark, small)


@pytest.fixture(scope="module")
def loaded(spark, src):
    root = new_folder(spark, "test-warehouse")
    first = load_cycle(spark, src, root, "2026-01-01")
    return Warehouse(spark, root), first


def test_warehouse_is_complete_and_keyed(loaded):
    wh, first = loaded
    assert first.initial
    tables = {t: wh.read(t) for t in TABLES}
    for t, df in tables.items():
        nulls = df.where(F.greatest(*[F.col(c).isNull() for c in df.columns])).count()
        assert nulls == 0, t
        dup = df.groupBy(*PRIMARY_KEYS[t]).count().where("count > 1").count()
        assert dup == 0, t
    for fact, fks in FOREIGN_KEYS.items():
        for col, (dim, key) in fks.items():
            orphans = tables[fact].join(tables[dim].select(F.col(key).alias(col)), col, "left_anti").count()
            assert orphans == 0, (fact, col)
    assert tables["tfvendas"].where("fonte_id = 1").count() > 0
    assert tables["dimfeedback"].count() == tables["tfreviews"].count()


def test_every_reject_has_one_reason(loaded):
    wh, _ = loaded
    q = wh.read_quarantine()
    assert q.where(F.col("reason").isNull()).count() == 0
    assert q.groupBy("entity", "source_key").count().where("count > 1").count() == 0


def test_every_sale_line_is_loaded_or_rejected_once(src, loaded):
    wh, first = loaded
    q = wh.read_quarantine()
    assert q.where("reason = 'foreign_key'").count() == 0
    units = {r["fonte_id"]: r["n"] for r in wh.read("tfvendas").groupBy("fonte_id").agg(F.sum("quantidade").alias("n")).collect()}

    refused = q.where("entity = 'venda_online'").agg(F.sum(F.get_json_object("payload", "$.quantidade").cast("long"))).first()[0] or 0
    lines = src.venda_produto.join(src.vendas.where("data_venda < '2026-01-01'"), "venda_id", "left_semi").count()
    assert units[V.ONLINE] + refused == lines == dict(((e, m), n) for e, m, n in first.audit)["venda_online", "extracted"]

    rejects = q.where("entity = 'venda_loja'").select("source_key", "reason").collect()
    whole = {r["source_key"] for r in rejects if r["reason"] in (V.BAD_DATE, V.UNEQUAL_LISTS)}
    baskets = parse_list_cells(read_store_csv(src.vendas_loja)).select(F.concat_ws(":", "ficheiro", "linha").alias("key"), F.size("produtos_id").alias("n"))
    positions = sum(max(r["n"], 1) for r in baskets.collect() if r["key"] not in whole)
    assert units[V.STORE] + len(rejects) - len(whole) == positions


def test_review_rows_reconcile(loaded):
    wh, first = loaded
    audit = {(e, m): n for e, m, n in first.audit}
    assert audit[("review", "extracted")] == audit[("review", "rejected")] + audit[("review", "loaded")]


def test_rerun_appends_nothing(spark, src, loaded):
    wh, _ = loaded
    before = {t: wh.read(t).count() for t in TABLES}
    q_before = wh.read_quarantine().count()
    again = load_cycle(spark, src, wh.root, "2026-01-01")
    assert not again.initial
    assert all(v == 0 for v in again.added.values()), again.added
    assert {t: wh.read(t).count() for t in TABLES} == before
    assert wh.read_quarantine().count() == q_before


def test_incremental_keeps_stored_rows(spark, src):
    root = new_folder(spark, "test-incremental")
    load_cycle(spark, src, root, "2024-01-01")
    wh = Warehouse(spark, root)
    first = {t: wh.read(t).collect() for t in TABLES}
    max_fid = max((r["feedback_id"] for r in first["dimfeedback"]), default=0)
    second = load_cycle(spark, src, root, "2026-01-01")
    after = {t: wh.read(t) for t in TABLES}
    for t, rows in first.items():
        assert after[t].join(wh.spark.createDataFrame(rows, after[t].schema), list(after[t].columns), "left_semi").count() == len(rows), t
    fids = [r["feedback_id"] for r in after["dimfeedback"].collect() if r["feedback_id"] > max_fid]
    assert len(fids) == second.added["dimfeedback"]
    assert after["tfvendas"].groupBy("fonte_id", "venda_id", "produto_id", "cliente_id", "zona_id", "data").count().where("count > 1").count() == 0
    assert after["tfvendas"].where("fonte_id = 0").agg(F.min("data")).first()[0] is not None


def test_interrupted_cycle_leaves_nothing_visible(spark, src, loaded):
    wh_full, _ = loaded
    root = new_folder(spark, "test-resume")
    with pytest.raises(Interrupted):
        load_cycle(spark, src, root, "2026-01-01", stop_after="dimproduto")
    wh = Warehouse(spark, root)
    assert wh.published_runs() == []
    assert all(wh.read(t).count() == 0 for t in TABLES)
    load_cycle(spark, src, root, "2026-01-01")
    assert {t: wh.read(t).count() for t in TABLES} == {t: wh_full.read(t).count() for t in TABLES}


def test_district_history_updates_and_is_idempotent(spark, src, loaded):
    from armazem.plans.history import load_district_history

    wh, _ = loaded
    before = wh.read("dimcliente").count()
    registry_before = wh.read_registry().count()
    load_district_history(spark, src.mudancas_distrito, src.concelhos, wh.root)
    hist = wh.read("dimclientehistorico")
    assert wh.read("dimcliente").count() == before
    assert wh.read_registry().count() == registry_before
    assert hist.join(wh.read("dimcliente").select("cliente_id"), "cliente_id", "left_anti").count() == 0
    assert hist.where("data_fim <= data_inicio").count() == 0
    n = hist.count()
    load_district_history(spark, src.mudancas_distrito, src.concelhos, wh.root)
    assert wh.read("dimclientehistorico").count() == n


def test_odd_tables_load_cleanly(spark, data_dir):
    odd = Sources(spark, os.path.join(data_dir, "odd"))
    root = new_folder(spark, "test-odd")
    load_cycle(spark, odd, root, "2026-01-01")
    wh = Warehouse(spark, root)
    tables = {t: wh.read(t) for t in TABLES}
    for t, df in tables.items():
        assert df.where(F.greatest(*[F.col(c).isNull() for c in df.columns])).count() == 0, t
        assert df.groupBy(*PRIMARY_KEYS[t]).count().where("count > 1").count() == 0, t
    for fact, fks in FOREIGN_KEYS.items():
        for col, (dim, key) in fks.items():
            assert tables[fact].join(tables[dim].select(F.col(key).alias(col)), col, "left_anti").count() == 0, (fact, col)
    q = wh.read_quarantine()
    assert q.groupBy("entity", "source_key").count().where("count > 1").count() == 0


def test_created_tables_are_readable_and_kept(spark):
    wh = Warehouse(spark, new_folder(spark, "test-create"))
    wh.create()
    for name, schema in TABLES.items():
        stored = spark.read.parquet(f"{wh.root}/tables/{name}")
        assert stored.count() == 0 and stored.drop("run_id").columns == schema.fieldNames() == wh.read(name).columns
    wh.append("dimzona", spark.sql("select 1L zona_id, 'Faro' nome, 'Faro' distrito"), "r-zones")
    wh.publish("r-zones", None)
    wh.create()
    assert wh.read("dimzona").count() == 1


def test_interrupted_cycle_stops_before_later_sources(spark, small):
    class WithoutReviews(Sources):
        @property
        def reviews(self):
            raise AssertionError("read although the cycle stops before reviews")

    with pytest.raises(Interrupted):
        load_cycle(spark, WithoutReviews(spark, small), new_folder(spark, "test-early-stop"), stop_after="dimproduto")


def test_customers_are_resolved_once(spark, src):
    frames = plan_cycle(spark, src, Warehouse(spark, new_folder(spark, "test-once")), dt.date(2026, 1, 1))
    read_again = frames.quarantine.inputFiles() + frames.crosswalk.inputFiles() + frames.registry.inputFiles()
    assert not [f for f in read_again if "clientes" in f]
