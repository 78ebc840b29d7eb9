"""What happens after the first load: late entries, delayed changes, replays and deliveries as files."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from armazem.plans import sales as V
from armazem.plans.cycle import late_rows, load_cycle
from armazem.plans.history import load_district_history
from armazem.plans.replay import load_store_catalogue, replay_sales
from armazem.plans.stages import Stages
from armazem.session import new_folder
from armazem.sources.tables import SCHEMAS, Sources, delivered_sources
from armazem.sources.warehouse import TABLES, Warehouse

DISTRICTS = ["Porto", "Braga", "Faro"]


# -- district history --------------------------------------------------------------
@pytest.fixture(scope="module")
def gazetteer(spark):
    return spark.createDataFrame([(d, d, 1) for d in DISTRICTS], SCHEMAS["concelhos"])


def _customers(spark, ids):
    """A warehouse that holds only customers; source id n has key 100 + n."""
    wh = Warehouse(spark, new_folder(spark, "test-history"))
    born = dt.date(1980, 1, 1)
    wh.append("dimcliente", spark.createDataFrame([(100 + i, "n", "e", born, 1, "g", "Faro") for i in ids], TABLES["dimcliente"]), "r-0")
    registry = spark.createDataFrame([], "key_type string, key_value string, sk long")
    wh.save_identity(registry, 200, spark.createDataFrame([("online", str(i), 100 + i) for i in [*ids, 99]], "source string, source_id string, sk long"), "r-0")
    wh.publish("r-0", None)
    return wh


def _feed(spark, rows):
    """Change messages (number, customer, day of 2024, district); all of this is made up for the test."""
    start = dt.datetime(2024, 1, 1, 12)
    made = [(n, c, start + dt.timedelta(days=day, seconds=n), d, None, start) for n, c, day, d in rows]
    return spark.createDataFrame(made, SCHEMAS["mudancas_distrito"])


def test_a_late_change_splits_the_stored_interval(spark, gazetteer):
    wh = _customers(spark, [1])
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    first = load_district_history(spark, _feed(spark, [(1, 1, 0, "Porto"), (2, 1, 60, "Braga")]), gazetteer, wh.root)
    assert [tuple(r) for r in first.collect()] == [(101, day(0), day(60), "Porto", "added")]
    late = _feed(spark, [(3, 1, 31, "Faro")])
    changed = {tuple(r) for r in load_district_history(spark, late, gazetteer, wh.root).collect()}
    assert changed == {
        (101, day(0), day(60), "Porto", "withdrawn"), (101, day(0), day(31), "Porto", "added"), (101, day(31), day(60), "Faro", "added"),
    }
    assert {tuple(r) for r in wh.read("dimclientehistorico").collect()} == {(101, day(0), day(31), "Porto"), (101, day(31), day(60), "Faro")}
    assert load_district_history(spark, late, gazetteer, wh.root).count() == 0
    # A change on the first day itself withdraws the row without a successor on that day.
    load_district_history(spark, _feed(spark, [(4, 1, 0, "Faro"), (5, 1, 31, "Porto")]), gazetteer, wh.root)
    assert {tuple(r) for r in wh.read("dimclientehistorico").collect()} == {(101, day(0), day(31), "Faro"), (101, day(31), day(60), "Porto")}
    load_district_history(spark, _feed(spark, [(6, 1, 31, "Faro")]), gazetteer, wh.root)
    assert {tuple(r) for r in wh.read("dimclientehistorico").collect()} == {(101, day(0), day(60), "Faro")}


def test_feeds_give_the_same_history_in_any_order(spark, gazetteer):
    pick = random.Random(3)
    ids = range(1, 9)
    rows = [(n, pick.choice([*ids, 99]), pick.randrange(25), pick.choice([*DISTRICTS, "nowhere", None])) for n in range(160)]
    whole, parts = _customers(spark, ids), _customers(spark, ids)
    load_district_history(spark, _feed(spark, rows), gazetteer, whole.root)
    pick.shuffle(rows)
    for part in (rows[:70], rows[70:110], rows[100:]):
        load_district_history(spark, _feed(spark, part), gazetteer, parts.root)
    for table in ("dimclientehistorico", "dimcliente"):
        assert {tuple(r) for r in parts.read(table).collect()} == {tuple(r) for r in whole.read(table).collect()}
    stored = parts.read("dimclientehistorico")
    a, b = stored.alias("a"), stored.alias("b")
    overlap = F.expr("a.cliente_id = b.cliente_id and a.data_inicio < b.data_inicio and b.data_inicio < a.data_fim")
    assert stored.count() > 20 and a.join(b, overlap).count() == 0


# -- late entries --------------------------------------------------------------------
def test_late_entries_load_once(spark, small):
    src, root = Sources(spark, small), new_folder(spark, "test-late")
    late_sales = (F.col("venda_id") % 7 == 0) & (F.col("data_venda") < "2024-06-01")
    late_reviews = F.crc32("_id") % 5 == 0
    early = Sources(spark, small, {"vendas": src.vendas.where(~late_sales), "reviews": src.reviews.where(~late_reviews)})
    load_cycle(spark, early, root, "2024-06-01")
    wh = Warehouse(spark, root)
    before = {t: {tuple(r) for r in wh.read(t).collect()} for t in ("tfvendas", "tfreviews")}
    second = load_cycle(spark, src, root, "2025-01-01", look_back_days=200)
    late = late_rows(wh, second).collect()

    mark = second.marks["tfvendas"]
    in_reach = (F.col("data_venda") > F.lit(mark - dt.timedelta(days=200))) & (F.col("data_venda") <= F.lit(mark))
    missing = src.vendas.where(late_sales & in_reach).join(src.venda_produto, "venda_id")
    wanted = {f"{r['venda_id']}:{r['produto_id']}" for r in missing.collect()}
    refused = {r["source_key"] for r in wh.read_quarantine().where("entity = 'venda_online'").collect()}
    assert {r["source_key"] for r in late if r["fact_name"] == "tfvendas"} == wanted - refused
    assert any(r["fact_name"] == "tfreviews" for r in late)
    assert all(r["data"] <= second.marks[r["fact_name"]] for r in late)
    for fact, rows in before.items():
        after = [tuple(r) for r in wh.read(fact).collect()]
        assert rows <= set(after) and len(after) == len(set(after))
    again = load_cycle(spark, src, root, "2025-01-01", look_back_days=200)
    assert not any(again.added.values())


# -- replay ----------------------------------------------------------------------------
def test_replay_recovers_what_one_load_would_have_loaded(spark, small):
    src, root = Sources(spark, small), new_folder(spark, "test-replay")
    load_cycle(spark, src, root, "2026-01-01", paths=frozenset({"online"}))
    wh = Warehouse(spark, root)
    unknown = lambda: wh.read_quarantine().where(F.col("reason") == V.UNKNOWN_PRODUCT)
    units = lambda df: df.agg(F.sum(F.get_json_object("payload", "$.quantidade").cast("long"))).first()[0] or 0
    first, waiting = {tuple(r) for r in wh.read("tfvendas").collect()}, units(unknown())
    load_store_catalogue(spark, src, root)
    recovered = replay_sales(spark, src, root).collect()
    assert recovered and not first & {tuple(r) for r in recovered}

    st = Stages(spark, small)
    wanted = st.online_facts(st.catalogue).facts.join(wh.read("dimcliente").select("cliente_id"), "cliente_id", "left_semi")
    key = lambda df: {(r["venda_id"], r["produto_id"], r["quantidade"], r["precounitario"]) for r in df.collect()}
    assert key(wh.read("tfvendas")) == key(wanted)
    assert first <= {tuple(r) for r in wh.read("tfvendas").collect()}
    moved = wh.read_quarantine().where("entity = 'venda_online'")
    assert sum(r["quantidade"] for r in recovered) + units(unknown()) <= waiting
    assert moved.groupBy("source_key").count().where("count > 1").count() == 0
    left = wh.read_quarantine().count()
    assert replay_sales(spark, src, root).count() == 0 and wh.read_quarantine().count() == left


# -- files -------------------------------------------------------------------------------
def test_delivered_files_hold_the_same_rows(spark, tmp_path):
    shop = tmp_path / "shop"
    born, bought = dt.date(1990, 1, 2), dt.date(2024, 3, 4)
    tables = {
        "clientes": spark.createDataFrame([(1, "Ana", "12", "a@b", born, "F", None, None)], "id long, nome string, nif_cliente string, email string, data_nascimento date, genero string, concelho string, distrito string"),
        "produtos": spark.sql("select 5 id, 'x' nome, 'm' marca, 'c' categoria, 's' subcategoria, 2.50 preco"),
        "vendas": spark.createDataFrame([(7, bought, 1)], "vendas_id int, data date, cliente_id int").withColumn("valor_total", F.lit(2.5)),
        "venda_produto": spark.sql("select 1L id, 7L venda_id, 5L produto_id"),
    }
    for name, table in tables.items():
        table.write.parquet(str(shop / f"{name}.parquet"))
    exports, reviews = tmp_path / "exports", tmp_path / "reviews.json"
    exports.mkdir()
    lines = ["Vendas ID;Último Nome", '1;"Sá; ""Neto"""', "", "2;Gil"]
    (exports / "loja 1.csv").write_text("\n".join(lines), encoding="utf-8")
    (exports / "b.csv").write_bytes(b"id\r\n3\r\n")
    # Reviews made up for the test.
    texts = ['line one\nline "two"\t\\', "ok 🎉 çã", ""]
    reviews.write_text(json.dumps([{"_id": str(i), "review": t, "id_produto": i} for i, t in enumerate(texts)]), encoding="utf-8")

    src = delivered_sources(spark, str(shop), str(exports), str(reviews), str(tmp_path))
    for name in tables:
        assert src.table(name).schema.simpleString() == SCHEMAS[name].simpleString()
    assert src.clientes.first()["nif"] == "12" and src.vendas.first()["data_venda"] == bought and src.produtos.first()["produto_nome"] == "x"
    got = {(r["ficheiro"], r["linha"]): r["texto"] for r in src.vendas_loja.collect()}
    assert got == {("loja 1.csv", i + 1): t for i, t in enumerate(lines)} | {("b.csv", 1): "id", ("b.csv", 2): "3"}
    assert {r["_id"]: r["review"] for r in src.reviews.collect()} == {str(i): t for i, t in enumerate(texts)}
    for gone in ({"shop": "none"}, {"exports": "none"}, {"reviews": "none.json"}):
        paths = {"shop": str(shop), "exports": str(exports), "reviews": str(reviews)} | {k: str(tmp_path / v) for k, v in gone.items()}
        with pytest.raises(AnalysisException):
            delivered_sources(spark, **paths, reference=str(tmp_path))


def test_tables_can_be_queried_by_name(spark):
    wh = Warehouse(spark, new_folder(spark, "test-names"))
    wh.create()
    wh.register_views()
    assert all(spark.sql(f"select * from {t}").count() == 0 for t in TABLES)
    wh.append("dimzona", spark.sql("select 1L zona_id, 'Faro' nome, 'Faro' distrito"), "r-zones")
    wh.publish("r-zones", None)
    wh.register_views()
    assert spark.sql("select distrito from dimzona").first()[0] == "Faro"
