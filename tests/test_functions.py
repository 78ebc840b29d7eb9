"""Golden cases of the column functions and small operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from armazem.functions.dates import calendar_columns, parse_birth_date, parse_event_date
from armazem.functions.labels import emotion_label
from armazem.functions.lists import parse_list
from armazem.functions.numbers import coerce_whole, to_money
from armazem.functions.text import clean_text, compose_name, email_key, strip
from armazem.operators.lookups import repair_district
from armazem.operators.merge import keep_first, survivorship
from armazem.operators.quality import constraint_flags
from armazem.plans.sales import fact_sales_store
from armazem.session import save_rows
from armazem.sources.store_csv import normalize_name, normalize_name_column, split_fields
from armazem.sources.warehouse import Warehouse


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_header_names():
    assert normalize_name(" Último Nome ") == "ultimo_nome"
    assert normalize_name("Data-Nascimento") == "data_nascimento"
    assert normalize_name("N.I.F.") == "nif"
    assert normalize_name("Produtos Preço") == "produtos_preco"


def test_coerce_whole(spark):
    cases = {"4.7": 4, "x": 0, "-1": -1, " 4 ": 4, "cinco": 0, "4 estrelas": 0, "123456789.0": 123456789, None: 0, "": 0, "NaN": 0, "1e3": 1000, "4.9999999": 4, "-4.99999999999999999999": -4, ".9": 0}
    for raw, want in cases.items():
        assert _one(spark, coerce_whole, raw) == want, raw


def test_money_rounds_half_even(spark):
    assert _one(spark, to_money, "1.015") == Decimal("1.02")
    assert _one(spark, to_money, "1.025") == Decimal("1.02")
    assert _one(spark, to_money, "1.01499999999999") == Decimal("1.01")
    assert _one(spark, to_money, "9.9949999999999992") == Decimal("9.99")
    assert _one(spark, to_money, "1.01499999999999999999999") == Decimal("1.01")
    assert _one(spark, to_money, "abc") is None


def test_event_dates(spark):
    cases = {
        "2024-03-04": dt.date(2024, 3, 4), "04-03-2024": dt.date(2024, 3, 4), "4/3/2024": dt.date(2024, 3, 4),
        "2022-01-02T12:43:00": dt.date(2022, 1, 2), "2023-02-30": None, "31-02-2023": None, "ontem": None, "": None, None: None, "2024-03-04\n": None,
    }
    for raw, want in cases.items():
        assert _one(spark, parse_event_date, raw) == want, raw
    assert _one(spark, parse_birth_date, "1-2-2024") == dt.date(2024, 2, 1)
    assert _one(spark, parse_birth_date, "01/02/2024") is None


def test_calendar_attributes(spark):
    row = spark.createDataFrame([(dt.date(2021, 1, 1),)], "d date").select(*calendar_columns("d")).first()
    assert tuple(row) == ("Friday", 53, 1, 1, 2021)


def test_clean_text_and_email(spark):
    assert _one(spark, clean_text, "Ótimo! Wi-Fi 5G") == "ótimo wifi g"
    assert _one(spark, clean_text, None) == ""
    assert _one(spark, email_key, "  Ana@X.PT \n") == "ana@x.pt"
    assert _one(spark, email_key, " Sem Email ") is None


def test_compose_name(spark):
    df = spark.createDataFrame([(" Ana ", None), (None, None), ("A" * 50, "B")], "f string, l string")
    got = [r["n"] for r in df.select(compose_name("f", "l").alias("n")).collect()]
    assert got == ["Ana", None, "A" * 45]


def test_list_literals(spark):
    cases = {
        "['a', None]": ["a", None],
        "[1, 2": [],
        "[9.90, 7,]": ["9.9", "7"],
        "('x',)": ["x"],
        "(1)": [],
        "[\"it's\", 'b']": ["it's", "b"],
        None: [],
        "[]": [],
        r"['\u00e9', 'C:\\nova', 'a\rb', '\x41\q']": ["é", "C:\\nova", "a\rb", "A\\q"],
        "[12345678.5, 0.0005, 1.0, .5, 1e3]": ["12345678.5", "0.0005", "1.0", "0.5", "1000.0"],
        "[007]": [],
        "[0, 10]": ["0", "10"],
    }
    for raw, want in cases.items():
        assert _one(spark, parse_list, raw) == want, raw


def test_emotion_thresholds(spark):
    vals = [Decimal(x) for x in ("0.51", "0.5", "0", "-0.5", "-0.51")]
    df = spark.createDataFrame([(v,) for v in vals], "s decimal(8,2)")
    got = [r["l"] for r in df.select(emotion_label("s").alias("l")).collect()]
    assert got == ["Felicidade, Entusiasmo", "Satisfação", "Neutro", "Tristeza", "Raiva, Deceção"]


def test_repair_district(spark):
    gaz = spark.createDataFrame(
        [("Braga", "Braga", 1), ("Braga", "Sintra", 1), ("Lisboa", "Almada", 1), ("Setúbal", "Almada", 2), ("Viana do Castelo", "Viana do Castelo", 1)],
        "distrito string, concelho string, prioridade int",
    )
    rows = spark.createDataFrame(
        [(1, " braga ", "Sintra"), (2, None, "Almada"), (3, None, "sintra"), (4, "Viana Do Castelo", None), (5, "Desconhecido", None)],
        "id int, distrito string, concelho string",
    )
    online = {r["id"]: r["d"] for r in repair_district(rows, gaz, out="d").collect()}
    assert online == {1: "Braga", 2: "Setúbal", 3: "Desconhecido", 4: "Viana do Castelo", 5: "Desconhecido"}
    store = {r["id"]: r["d"] for r in repair_district(rows, gaz, out="d", fallback=None).collect()}
    assert store[3] is None and store[5] is None


def test_survivorship_and_keep_first(spark):
    df = spark.createDataFrame([(1, 1, None, 5), (1, 2, "Ana", 9), (1, 3, "Bia", 0), (2, 1, None, None)], "k int, o int, nome string, nif int")
    got = {r["k"]: (r["nome"], r["nif"]) for r in survivorship(df, "k", "o", ["nome"], ["nif"]).collect()}
    assert got == {1: ("Ana", 9), 2: (None, None)}
    first = {r["k"]: r["o"] for r in keep_first(df, "k", "o").collect()}
    assert first == {1: 1, 2: 1}


def test_review_documents_keep_text_ids(spark, tmp_path):
    from armazem.sources.tables import read_review_documents

    # Made-up review documents for the test.
    path = tmp_path / "reviews.json"
    path.write_text('[{"_id": {"$oid": "61d2efb75e00000000000000"}, "data": "2022-01-02", "email": "a@x.pt", "id_produto": 1, "rating": "5", "review": "bom"},'
                    ' {"_id": "61d2efb75e00000000000001", "data": null, "email": null, "id_produto": null, "rating": null, "review": null}]')
    rows = {r["_id"]: r for r in read_review_documents(spark, str(path)).collect()}
    assert set(rows) == {"61d2efb75e00000000000000", "61d2efb75e00000000000001"}
    assert rows["61d2efb75e00000000000000"]["review"] == "bom"


def test_basket_grain(spark):
    from armazem.plans.sales import fact_sales_online

    headers = spark.createDataFrame([(1, None, 9)], "venda_id long, data_venda date, cliente_id long")
    lines = spark.createDataFrame([(1, 1, 7), (2, 1, 7), (3, 1, 9)], "id long, venda_id long, produto_id long")
    keys = spark.createDataFrame([(9, 100)], "cliente_id long, sk long")
    prods = spark.createDataFrame([(7, 1), (9, 2)], "produto_id long, preco int")
    zones = spark.createDataFrame([(9, 3)], "cliente_id long, zona_id long")
    line = {(r["produto_id"], r["quantidade"]) for r in fact_sales_online(headers, lines, keys, prods, zones).facts.collect()}
    basket = {(r["produto_id"], r["quantidade"]) for r in fact_sales_online(headers, lines, keys, prods, zones, "basket").facts.collect()}
    assert line == {(7, 2), (9, 1)} and basket == {(7, 3)}


def test_long_cells_and_lists(spark):
    long_list = "[" + ", ".join(["'x'"] * 100_000) + "]"
    assert len(_one(spark, parse_list, long_list)) == 100_000
    assert _one(spark, parse_list, "['" + "y" * 100_000 + "']") == ["y" * 100_000]
    line = 'TV 32" LED;"' + 'a""b;' * 20_000 + '";;"";end'
    cells = spark.createDataFrame([(line,)], "v string").select(split_fields(F.col("v"), F.lit(";")).alias("r")).first()["r"]
    assert cells == ['TV 32" LED', 'a"b;' * 20_000, "", "", "end"]


def test_headers_with_ligatures(spark):
    for raw in (" Oﬁcina-Ⅷ ", "N.I.F.", "Último Nome"):
        assert _one(spark, normalize_name_column, raw) == normalize_name(raw)


def test_large_gazetteer(spark):
    filler = spark.range(100_001).select(F.concat(F.lit("d"), "id").alias("distrito"), F.concat(F.lit("c"), "id").alias("concelho"), F.lit(1).alias("prioridade"))
    rows = spark.createDataFrame([(1, "D7 ", None), (2, None, "c100000")], "i int, distrito string, concelho string")
    got = {r["i"]: r["distrito_reparado"] for r in repair_district(rows, filler).collect()}
    assert got == {1: "d7", 2: "d100000"}


def test_unreadable_warehouse_is_an_error(spark, tmp_path):
    assert Warehouse(spark, str(tmp_path)).latest_run() is None
    (tmp_path / "runs").mkdir()
    (tmp_path / "runs" / "part-0.parquet").write_text("made-up damaged file")
    with pytest.raises(Exception):
        Warehouse(spark, str(tmp_path)).latest_run()


def test_strip_removes_the_white_space_that_python_strips(spark):
    chars = [chr(c) for c in range(1, 0x10000) if not 0xD800 <= c <= 0xDFFF]
    texts = spark.createDataFrame([(f"{c}a{c}b{c}",) for c in chars], "v string")
    for r in texts.select("v", strip("v").alias("r")).collect():
        assert r["r"] == r["v"].strip()


def test_saved_rows_have_a_known_size(spark):
    # A join to few saved rows is a broadcast, however large the tables they came from seem.
    few = spark.range(100_000).crossJoin(spark.range(100_000).select(F.col("id").alias("b")).where("b < 1")).where("id < 3")
    saved = save_rows(few.select("id", F.array(F.lit("x"), F.lit(None)).alias("list"), F.struct("b").alias("_ord")))
    assert sorted((r["id"], r["list"], r["_ord"]["b"]) for r in saved.collect()) == [(i, ["x", None], 0) for i in range(3)]
    plan = spark.range(10**9).join(saved, "id")._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_review_text_keeps_the_same_characters_in_one_pass(spark):
    text = "".join(chr(c) for c in range(0x20, 0x3100) if not 0xD800 <= c < 0xE000)
    both = spark.createDataFrame([(text,)], "t string").select(
        clean_text("t").alias("got"),
        F.regexp_replace(F.regexp_replace(F.lower("t"), r"(?U)\p{Nd}", ""), r"(?U)[^\p{L}\p{N}_\s]", "").alias("want"),
    ).first()
    assert both["got"] == both["want"]


def test_constraints_join_rows_with_offending_keys_only(spark, tmp_path):
    spark.createDataFrame([(1,), (2,)], "id long").write.parquet(f"{tmp_path}/dimension")
    dimension = spark.read.parquet(f"{tmp_path}/dimension")
    rows = spark.createDataFrame([(1, 1), (2, 2), (2, 2), (3, 9), (4, None), (None, 1)], "k long, d long")
    flagged = constraint_flags(rows, ["k"], {"d": (dimension, "id")})
    got = sorted((r["k"] or 0, r["d"] or 0, r["_null"], r["_dup"], r["_orphan"]) for r in flagged.collect())
    assert got == [
        (0, 1, True, False, False), (1, 1, False, False, False), (2, 2, False, True, False), (2, 2, False, True, False),
        (3, 9, False, False, True), (4, 0, True, False, True),
    ]
    assert not [f for f in flagged.inputFiles() if "/dimension/" in f]


def test_store_sales_from_parsed_lists(spark):
    columns = "ficheiro string, linha long, vendas_id string, cliente_id string, distrito string, concelho string, data string"
    line = ("loja.csv", 2, "7", "5", "Norte", None, "2024-01-31")
    texts = spark.createDataFrame([(*line, "[1, 2]", "[9.99, 1.5]")], f"{columns}, produtos_id string, produtos_preco string")
    lists = spark.createDataFrame([(*line, ["1", "2"], ["9.99", "1.5"])], f"{columns}, produtos_id array<string>, produtos_preco array<string>")
    others = (
        spark.createDataFrame([("Norte", "Vila", 1)], "distrito string, concelho string, prioridade int"),
        spark.createDataFrame([("5", 50)], "source_id string, sk long"),
        spark.createDataFrame([(50,)], "cliente_id long"),
        spark.createDataFrame([(1, "Norte")], "zona_id long, distrito string"),
        spark.createDataFrame([(1,), (2,)], "produto_id long"),
    )
    found = [sorted(map(tuple, fact_sales_store(store, *others).facts.collect())) for store in (texts, lists)]
    assert found[0] == found[1] and len(found[0]) == 2
