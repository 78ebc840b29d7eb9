"""Reports and sketches over a warehouse loaded from the smallest tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from armazem import jobs
from armazem.plans import sales as V
from armazem.plans.summaries import active_customers, summarise_run
from armazem.session import new_folder
from armazem.sources.tables import Sources
from armazem.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, small):
    return jobs.initial_warehouse(spark, small)


def test_rollup_levels_add_up(spark, small, wh):
    r = jobs.report_calendar_rollup(spark, small)
    total = r.where("level = 'all'").first()
    facts = wh.read("tfvendas").agg(F.sum(F.col("quantidade") * F.col("precounitario")).alias("rev"), F.sum("quantidade").alias("u")).first()
    assert total["revenue"] == facts["rev"] and total["units"] == facts["u"]
    for level, parent in (("day", "month"), ("month", "quarter"), ("quarter", "year"), ("year", "all")):
        assert r.where(F.col("level") == level).agg(F.sum("units")).first()[0] == r.where(F.col("level") == parent).agg(F.sum("units")).first()[0]


def test_shares_and_channels(spark, small, wh):
    neg = jobs.report_negative_emotions(spark, small).collect()
    if neg:
        assert abs(sum(r["share"] for r in neg) - 1) < 1e-9
    ch = jobs.report_channel_comparison(spark, small).agg(F.sum("online_units"), F.sum("store_units")).first()
    f = {r["fonte_id"]: r["u"] for r in wh.read("tfvendas").groupBy("fonte_id").agg(F.sum("quantidade").alias("u")).collect()}
    assert (ch[0], ch[1]) == (f.get(0, 0), f.get(1, 0))


def test_drill_across_does_not_multiply(spark, small, wh):
    d = jobs.report_product_drill_across(spark, small).agg(F.sum("units"), F.sum("reviews")).first()
    assert d[0] == wh.read("tfvendas").agg(F.sum("quantidade")).first()[0]
    assert d[1] == wh.read("tfreviews").count()


def test_frequent_terms_ranked(spark, small):
    rows = jobs.report_frequent_terms(spark, small).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["reviews"], r["term"]) for r in rows]
    assert keys == sorted(keys)


def test_sketches_within_bounds(spark, small, wh):
    exact = {r["distrito"]: r["customers"] for r in jobs.report_geography(spark, small).collect()}
    approx = {r["distrito"]: r["customers"] for r in jobs.approx_customers_per_district(spark, small).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    sold = wh.read("tfvendas").join(wh.read("dimproduto").select("produto_id", "categoria"), "produto_id").collect()
    units = {}
    for r in sold:
        units.setdefault(r["categoria"], []).extend([float(r["precounitario"])] * r["quantidade"])
    for r in jobs.approx_price_quantiles(spark, small).collect():
        prices = sorted(units[r["categoria"]])
        assert r["units"] == len(prices)
        for p, q in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert q in prices
            lo, hi = prices.index(q), len(prices) - 1 - prices[::-1].index(q)
            target = p * len(prices)
            assert lo - 0.01 * len(prices) - 1 <= target <= hi + 0.01 * len(prices) + 1


def test_frequent_term_counts(spark, small):
    terms = jobs.top_terms(spark, small).collect()
    n = len(terms)
    true = Counter(t for r in terms for t in r["top3termos"].split(", ") if t != "n/a")
    got = {r["term"]: r["reviews"] for r in jobs.approx_frequent_terms(spark, small).collect()}
    for term, est in got.items():
        assert true[term] <= est <= true[term] + n / 1000
        assert true[term] >= n / 1000
    assert all(term in got for term, c in true.items() if c > n / 100)


def _totals(rows, name):
    """Revenue, units, sales and customers of the sale rows under each ``name(row)``."""
    groups = defaultdict(list)
    for r in rows:
        groups[name(r)].append(r)
    return {
        key: (
            sum(r["quantidade"] * r["precounitario"] for r in own), sum(r["quantidade"] for r in own),
            len({(r["fonte_id"], r["venda_id"]) for r in own}), len({r["cliente_id"] for r in own}),
        )
        for key, own in groups.items()
    }


def test_geography_and_age_bands(spark, small, wh):
    sales = wh.read("tfvendas").collect()
    district = {r["zona_id"]: r["distrito"] for r in wh.read("dimzona").collect()}
    got = {r["distrito"]: (r["revenue"], r["units"], r["sales"], r["customers"]) for r in jobs.report_geography(spark, small).collect()}
    assert got == _totals(sales, lambda r: district[r["zona_id"]])

    born = {r["cliente_id"]: r["data_nascimento"] for r in wh.read("dimcliente").collect()}

    def band(r):
        day, birth = r["data"], born[r["cliente_id"]]
        age = day.year - birth.year - ((day.month, day.day) < (birth.month, birth.day))
        edges = [25, 35, 45, 55, 65]
        place = sum(age >= edge for edge in edges)
        return ["<25", "25-34", "35-44", "45-54", "55-64", "65+"][place]

    got = {r["band"]: (r["revenue"], r["units"], r["sales"], r["customers"]) for r in jobs.report_age_bands(spark, small).collect()}
    assert got == _totals(sales, band)


def test_monthly_reports(spark, small, wh):
    sales = wh.read("tfvendas").collect()
    true = _totals(sales, lambda r: (f"{r['data']:%Y-%m}", r["fonte_id"]))
    rows = jobs.report_channel_comparison(spark, small).collect()
    got = {}
    for r in rows:
        for channel, name in ((V.ONLINE, "online"), (V.STORE, "store")):
            got[r["month"], channel] = (r[f"{name}_revenue"], r[f"{name}_units"], r[f"{name}_sales"])
    assert got == {key: true.get(key, (0, 0, 0, 0))[:3] for key in got} and set(true) <= set(got)

    months = defaultdict(list)
    for r in wh.read("tfreviews").collect():
        months[f"{r['data']:%Y-%m}"].append((float(r["polaridade"]), r["estrelas"]))
    got = {r["month"]: (r["reviews"], float(r["mean_polarity"]), r["mean_stars"]) for r in jobs.report_polarity_trend(spark, small).collect()}
    assert set(got) == set(months)
    for month, own in months.items():
        assert got[month] == pytest.approx((len(own), sum(p for p, _ in own) / len(own), sum(s for _, s in own) / len(own)), abs=1e-5)


def test_terms_and_negative_emotions(spark, small, wh):
    feedback = {r["feedback_id"]: r for r in wh.read("dimfeedback").collect()}
    terms = Counter(t for r in feedback.values() for t in r["top3termos"].split(", ") if t != "n/a")
    top = sorted(terms.items(), key=lambda x: (-x[1], x[0].encode()))[:10]
    assert [(r["term"], r["reviews"]) for r in jobs.report_frequent_terms(spark, small).orderBy("rank").collect()] == top
    labels = Counter(feedback[r["feedback_id"]]["top3emocoes"] for r in wh.read("tfreviews").where("polaridade < 0").collect())
    got = {r["label"]: (r["reviews"], r["share"]) for r in jobs.report_negative_emotions(spark, small).collect()}
    assert got == {label: (n, pytest.approx(n / labels.total())) for label, n in labels.items()}


def test_bought_together(spark, small, wh):
    baskets = defaultdict(set)
    for r in wh.read("tfvendas").collect():
        baskets[r["fonte_id"], r["venda_id"]].add(r["produto_id"])
    sales, pairs = Counter(), defaultdict(Counter)
    for items in baskets.values():
        sales.update(items)
        for a in items:
            pairs[a].update(items - {a})
    true = {}
    for a, others in pairs.items():
        for rank, b in enumerate(sorted(others, key=lambda b: (-others[b], sales[b], b))[:5], 1):
            true[a, rank] = (b, others[b], pytest.approx(others[b] * len(baskets) / (sales[a] * sales[b])))
    result = jobs.bought_together(spark, small)
    assert {(r["produto_id"], r["rank"]): (r["companion_id"], r["sales_together"], r["lift"]) for r in result.collect()} == true
    # Each task keeps only its own best companions before they meet.
    assert "WindowGroupLimit" in result._jdf.queryExecution().executedPlan().toString()


def test_shop_totals_reconcile(spark, small, wh):
    src = Sources(spark, small)
    lines = Counter(r["venda_id"] for r in src.venda_produto.collect())
    units, value = Counter(), Counter()
    for r in wh.read("tfvendas").where("fonte_id = 0").collect():
        units[r["venda_id"]] += r["quantidade"]
        value[r["venda_id"]] += r["quantidade"] * r["precounitario"]
    true = defaultdict(lambda: [0, 0, 0])
    for r in src.vendas.where("data_venda < '2026-01-01'").collect():
        v = r["venda_id"]
        rules = [("no_lines", not lines[v]), ("not_loaded", v not in units), ("partly_loaded", units[v] < lines[v]), ("equal", r["valor_total"] == value[v])]
        row = true[f"{r['data_venda']:%Y-%m}", next((name for name, fits in rules if fits), "different")]
        row[0], row[1], row[2] = row[0] + 1, row[1] + r["valor_total"], row[2] + value[v]
    got = {(r["month"], r["status"]): [r["sales"], r["shop_total"], r["loaded_total"]] for r in jobs.reconcile_sales_value(spark, small).collect()}
    assert got == dict(true)


def test_active_customers_from_summaries(spark):
    """Sales made up for the test: the second load adds a customer to a month of the first."""
    wh = Warehouse(spark, new_folder(spark, "test-summaries"))
    assert active_customers(wh).count() == 0
    wh.append("dimzona", spark.sql("select * from values (1L, 'x', 'Faro'), (2L, 'y', 'Beja') t(zona_id, nome, distrito)"), "r-1")
    sale = "select 1L venda_id, 1L produto_id, cast(c as bigint) cliente_id, date(d) data, cast(z as bigint) zona_id, 0 fonte_id, 1 quantidade, 1.0 precounitario from values"
    wh.append("tfvendas", spark.sql(f"{sale} (1, '2023-01-05', 1), (2, '2023-01-09', 1), (1, '2023-03-01', 1), (3, '2023-02-01', 2) t(c, d, z)"), "r-1")
    wh.publish("r-1", None)
    summarise_run(wh, "r-1")
    wh.append("tfvendas", spark.sql(f"{sale} (4, '2023-01-31', 1), (2, '2024-02-01', 1) t(c, d, z)"), "r-2")
    wh.publish("r-2", None)
    for _ in range(2):
        summarise_run(wh, "r-2")
    got = {(r["month"], r["distrito"]): r["customers"] for r in active_customers(wh).collect()}
    year = [f"2023-{m:02}" for m in range(1, 13)]
    faro = dict.fromkeys(year, 3) | {"2024-01": 1, "2024-02": 2}
    beja = dict.fromkeys([*year[1:], "2024-01"], 1)
    assert got == {(m, "Faro"): n for m, n in faro.items()} | {(m, "Beja"): n for m, n in beja.items()}


def test_repeat_rate(spark, small, wh):
    district = {r["zona_id"]: r["distrito"] for r in wh.read("dimzona").collect()}
    sales = defaultdict(dict)
    for r in wh.read("tfvendas").collect():
        day, zone = sales[r["fonte_id"], r["cliente_id"]].get(r["venda_id"], (r["data"], r["zona_id"]))
        sales[r["fonte_id"], r["cliente_id"]][r["venda_id"]] = (min(day, r["data"]), min(zone, r["zona_id"]))
    true = defaultdict(lambda: [0, 0])
    for (channel, _), own in sales.items():
        (day, _, zone), *others = sorted((d, v, z) for v, (d, z) in own.items())
        true[district[zone], channel][0] += 1
        true[district[zone], channel][1] += any((d - day).days <= 90 for d, _, _ in others)
    got = jobs.report_customer_repeat_rate(spark, small).collect()
    assert {(r["distrito"], r["fonte_id"]): [r["customers"], r["repeat_customers"]] for r in got} == dict(true)
    assert all(r["repeat_rate"] == r["repeat_customers"] / r["customers"] for r in got)


def test_review_coverage(spark, small, wh):
    category = {r["produto_id"]: r["categoria"] for r in wh.read("dimproduto").collect()}
    reviews = wh.read("tfreviews").collect()
    true = defaultdict(lambda: [0, 0])
    for r in wh.read("tfvendas").collect():
        later = any(v["cliente_id"] == r["cliente_id"] and v["produto_id"] == r["produto_id"] and v["data"] >= r["data"] for v in reviews)
        true[category[r["produto_id"]]][0] += r["quantidade"]
        true[category[r["produto_id"]]][1] += r["quantidade"] * later
    got = {r["categoria"]: [r["units"], r["reviewed_units"]] for r in jobs.report_review_coverage(spark, small).collect()}
    assert got == dict(true)


def test_customer_profile(spark, small, wh):
    category = {r["produto_id"]: r["categoria"] for r in wh.read("dimproduto").collect()}
    emotion = {r["feedback_id"]: r["top3emocoes"] for r in wh.read("dimfeedback").collect()}
    bought, wrote = defaultdict(list), defaultdict(list)
    for r in wh.read("tfvendas").collect():
        bought[r["cliente_id"]].append(r)
    for r in wh.read("tfreviews").collect():
        wrote[r["cliente_id"]].append(r)
    got = {r["cliente_id"]: r for r in jobs.customer_profile(spark, small).collect()}
    assert set(got) == {r["cliente_id"] for r in wh.read("dimcliente").collect()}
    for key, row in got.items():
        own, said = bought[key], wrote[key]
        units, felt = Counter(), Counter(emotion[r["feedback_id"]] for r in said)
        for r in own:
            units[category[r["produto_id"]]] += r["quantidade"]
        assert row["sales"] == len({(r["fonte_id"], r["venda_id"]) for r in own})
        assert row["revenue"] == sum(r["quantidade"] * r["precounitario"] for r in own)
        assert row["last_sale"] == max((r["data"] for r in own), default=None)
        assert row["top_category"] == min(units, key=lambda c: (-units[c], c), default=None)
        assert row["reviews"] == len(said)
        assert row["main_emotion"] == min(felt, key=lambda e: (-felt[e], e), default=None)


def test_past_districts_keep_all_revenue(spark, small, wh):
    got = jobs.report_sales_by_past_district(spark, small).agg(F.sum("revenue")).first()[0]
    assert got == wh.read("tfvendas").agg(F.sum(F.col("quantidade") * F.col("precounitario"))).first()[0]
