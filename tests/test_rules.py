"""Each rule of the dimensions and of review checks on rows made up to break it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from armazem.operators.incremental import FLOOR_DATE, high_watermark
from armazem.operators.merge import distinct_values, priority_union
from armazem.operators.quality import first_failure
from armazem.plans import customers as C
from armazem.plans import reviews as R
from armazem.plans import sales as V
from armazem.plans.conformed import dim_calendar, dim_zone

BORN = dt.date(1980, 5, 6)
LINE = "sk long, nome string, email string, data_nascimento date, nif long, genero string, distrito string, source_id string, _ord struct<ficheiro: string, linha: long>"


@pytest.fixture(scope="module")
def lines(spark):
    """Store lines with keys; 10 is the last key of the online pass."""
    return spark.createDataFrame(
        [
            # First non-null value per column in line order, the highest tax number.
            (3, None, "b@x", None, 5, "F", "Faro", "c1", ("a", 9)),
            (3, "Ana", "a@x", BORN, 9, None, None, "c1", ("a", 10)),
            (3, "Bia", None, None, 0, "M", "Porto", "c2", ("b", 1)),
            (4, "Rui", None, BORN, 0, None, "Faro", "c3", ("b", 2)),  # incomplete, known online
            (11, "Eva", None, BORN, 0, "F", "Faro", "c4", ("b", 3)),  # complete and new
            (12, "Gil", "g@x", None, 0, "M", "Faro", "c5", ("b", 4)),  # incomplete and new
            (11, "Eva", None, BORN, 0, "F", "Faro", "c5", ("b", 5)),  # an id that two people used
            (11, "Eva", None, BORN, 0, "F", "Faro", None, ("b", 6)),
        ],
        LINE,
    )


def test_store_customers_are_kept_skipped_or_refused(lines):
    triage = C.triage_store_customers(lines, 10)
    got = {r["sk"]: tuple(r)[1:] for r in triage.collect()}
    assert got == {
        3: ("keep", "Ana", "b@x", BORN, 9, "F", "Faro"),
        4: ("skip_update", "Rui", None, BORN, 0, None, "Faro"),
        11: ("keep", "Eva", None, BORN, 0, "F", "Faro"),
        12: ("quarantine", "Gil", "g@x", None, 0, "M", "Faro"),
    }
    new, refused = C.dim_customer_store(triage, 10)
    assert [tuple(r) for r in new.collect()] == [(11, "Eva", "n/a", BORN, 0, "F", "Faro")]
    assert [(r["sk"], r["reason"]) for r in refused.collect()] == [(12, "CSV: Cliente NOVO incompleto")]


def test_crosswalk_takes_the_earliest_line_and_leaves_out_refused_customers(lines):
    got = {(r["source"], r["source_id"], r["sk"]) for r in C.store_crosswalk(lines, C.triage_store_customers(lines, 10)).collect()}
    assert got == {("loja", "c1", 3), ("loja", "c2", 3), ("loja", "c3", 4), ("loja", "c4", 11)}


def test_unknown_sale_customers_get_the_next_keys(spark):
    sales = spark.createDataFrame([(9,), (5,), (7,), (5,), (None,)], "cliente_id long")
    known = spark.createDataFrame([("online", "7", 1), ("loja", "5", 2)], "source string, source_id string, sk long")
    stubs = C.stub_unknown_customers(sales, known, 40)
    assert {tuple(r) for r in stubs.collect()} == {(5, 41), (9, 42)}
    assert {tuple(r) for r in V.customer_keys(known, stubs).collect()} == {(7, 1), (5, 41), (9, 42)}


def test_zones_are_numbered_as_seen(spark):
    online = spark.createDataFrame([("Porto", 2), ("Faro", 1), ("Desconhecido", 0), (None, 3), ("Faro", 9)], "distrito string, _order long")
    store = spark.createDataFrame([("Braga", ("b", 1)), ("Beja", ("a", 10)), ("Évora", ("a", 9)), ("Porto", ("a", 1))], "distrito string, _order struct<ficheiro: string, linha: long>")
    rows = [(1, "Faro"), (2, "Porto"), (3, "Évora"), (4, "Beja"), (5, "Braga")]
    assert sorted(tuple(r) for r in dim_zone([online, store]).collect()) == [(i, f"Zona {d}", d) for i, d in rows]
    stored = spark.createDataFrame([(7, "Zona Porto", "Porto"), (2, "Zona Beja", "Beja")], "zona_id long, nome string, distrito string")
    assert sorted((r["zona_id"], r["distrito"]) for r in dim_zone([online, store], stored).collect()) == [(8, "Faro"), (9, "Évora"), (10, "Braga")]


def test_reviews_fail_by_their_first_broken_rule(spark):
    day = dt.date(2024, 1, 1)
    cases = [
        # e-mail, date, rating, product -> reason
        ("a@x ", day, "5", 1, None), ("A@X", day, " 4 ", 1, None),
        ("no@x", None, "9", None, R.NO_ZONE), (None, day, "5", 1, R.NO_ZONE), ("lost@x", day, "5", 1, R.NO_ZONE), ("far@x", day, "5", 1, R.NO_ZONE),
        ("a@x", None, "9", None, R.BAD_DATE), ("a@x", day, "6", None, R.BAD_RATING), ("a@x", day, None, 1, R.BAD_RATING),
        ("a@x", day, "1", None, R.UNKNOWN_PRODUCT), ("a@x", day, "1", 2, R.UNKNOWN_PRODUCT),
    ]
    delta = spark.createDataFrame([(str(i), e, d, r, p) for i, (e, d, r, p, _) in enumerate(cases)], "_id string, email string, data_parsed date, rating string, id_produto long")
    registry = spark.createDataFrame([("email", "a@x", 1), ("email", "lost@x", 2), ("email", "far@x", 3), ("nif", "no@x", 1)], "key_type string, key_value string, sk long")
    people = spark.createDataFrame([(1, "Faro"), (2, "Desconhecido"), (3, "Atlantis")], "cliente_id long, distrito string")
    zones = spark.createDataFrame([(4, "Faro")], "zona_id long, distrito string")
    products = spark.createDataFrame([(1,)], "produto_id long")
    got = {r["_id"]: r["reason"] for r in R.validate_reviews(delta, registry, people, zones, products).collect()}
    assert got == {str(i): case[-1] for i, case in enumerate(cases)}


def test_online_lines_fail_by_their_first_broken_rule(spark):
    day = dt.date(2024, 1, 1)
    rows = [(i, p, day, c, 2) for i, (c, p) in enumerate([(1, 1), (9, 9), (2, 9), (2, 1)])]
    lines = spark.createDataFrame(rows, "venda_id long, produto_id long, data date, cliente_id long, quantidade int")
    keys = spark.createDataFrame([(1, 11), (2, 12)], "cliente_id long, sk long")
    products = spark.sql("select 1L produto_id, cast(2.5 as decimal(19,2)) preco")
    zones = spark.createDataFrame([(1, 3), (2, None)], "cliente_id long, zona_id long")
    judged = V.judge_online_lines(lines, keys, products, zones)
    assert [(r["venda_id"], r["cliente_id"], r["zona_id"], float(r["precounitario"])) for r in judged.facts.collect()] == [(0, 11, 3, 2.5)]
    assert {r["venda_id"]: r["reason"] for r in judged.rejects.collect()} == {1: V.NO_CUSTOMER_KEY, 2: V.UNKNOWN_PRODUCT, 3: V.NO_ZONE}


def test_set_operations_and_marks(spark):
    first = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
    assert {tuple(r) for r in priority_union([first, second], "k").collect()} == {(1, "a"), (2, None), (3, "c")}
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    one, two = (spark.createDataFrame([(d,) for d in part], "x date") for part in ([days[0], None], [days[0], days[2]]))
    seen = distinct_values([one, two], "data")
    assert {r[0] for r in seen.collect()} == {days[0], days[2]}
    stored = spark.createDataFrame([(days[0],), (days[1],)], "data date")
    assert [r["data"] for r in dim_calendar(seen, stored).collect()] == [days[2]]
    assert high_watermark(stored) == days[1] and high_watermark(None) == high_watermark(stored.limit(0)) == FLOOR_DATE
    assert high_watermark(stored, where=F.col("data") < F.lit(days[1])) == days[0]
    reason = first_failure([("one", F.col("k") == 2), ("two", F.col("k") >= 2)])
    assert {r["k"]: r["r"] for r in first.unionByName(second).select("k", reason.alias("r")).distinct().collect()} == {1: None, 2: "one", 3: "two"}
