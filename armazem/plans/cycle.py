"""One load cycle of the warehouse: initial or incremental.

The cycle reads the published warehouse state (watermarks, stored keys,
identity registry and crosswalk), builds the new dimension and fact rows,
routes every rejected row to the quarantine with exactly one reason, checks
the candidates against the warehouse constraints, writes everything under
its own run id and publishes the run last.

Store history is loaded only while the sales fact is empty (the first
cycle); later cycles extract online sales and reviews strictly between each
fact's high-water date and the cutoff. With a look-back they begin so many
days earlier, for rows that were entered after later-dated ones had been
loaded; rows that are stored or quarantined already are skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.dates import parse_event_date
from armazem.operators.incremental import FLOOR_DATE, as_date, high_watermark, needs_backfill, reviews_delta, sales_delta
from armazem.operators.merge import new_rows
from armazem.operators.quality import constraint_flags
from armazem.plans import customers as C
from armazem.plans import products as P
from armazem.plans import reviews as R
from armazem.plans import sales as V
from armazem.plans.conformed import dim_calendar, dim_zone, observed_dates
from armazem.session import save_rows
from armazem.sources.store_csv import read_store_csv
from armazem.sources.tables import Sources
from armazem.sources.warehouse import FOREIGN_KEYS, PRIMARY_KEYS, TABLES, Warehouse, new_run_id, split_registry

ENTITIES = ("cliente_online", "cliente_loja", "produto_online", "produto_loja", "venda_online", "venda_loja", "review")


class Interrupted(RuntimeError):
    """Raised when a cycle is asked to stop after some tables (the run stays unpublished)."""


@dataclass
class CycleResult:
    run_id: str
    initial: bool
    cutoff: dt.date
    added: dict[str, int] = field(default_factory=dict)
    audit: list[tuple[str, str, int]] = field(default_factory=list)
    marks: dict[str, dt.date] = field(default_factory=dict)  # high-water date of each fact before the cycle


def _payload(df: DataFrame, exclude: tuple[str, ...] = ()) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns if c not in exclude]))


def reject_rows(df: DataFrame, entity: str, key: F.Column, reason: str = "reason") -> DataFrame:
    """Rejected rows as the quarantine takes them, all other columns as JSON payload."""
    return df.select(
        F.lit(entity).alias("entity"),
        key.cast("string").alias("source_key"),
        F.col(reason).alias("reason"),
        _payload(df, (reason,)).alias("payload"),
    )


def row_key(*cols: str) -> F.Column:
    """Source key of a reject: its key columns, joined by colons."""
    return F.concat_ws(":", *[F.col(c).cast("string") for c in cols])


@dataclass
class CycleFrames:
    """Everything a cycle would write, before writing (lazy frames)."""

    tables: dict[str, DataFrame]
    quarantine: DataFrame
    registry: DataFrame
    high_water: int
    crosswalk: DataFrame
    initial: bool
    extracted: dict[str, DataFrame | int]  # rows, or their number where it is known
    loaded: dict[str, DataFrame]
    marks: dict[str, dt.date]


ALL_PATHS = frozenset({"online", "store", "reviews"})


def plan_cycle(
    spark: SparkSession,
    src: Sources,
    wh: Warehouse,
    cutoff: dt.date,
    paths: frozenset[str] = ALL_PATHS,
    look_back_days: int = 0,
    ready: Callable[[str, DataFrame], None] = lambda table, rows: None,
) -> CycleFrames:
    """Build the rows one cycle appends, against the published warehouse state.

    ``paths`` selects the data paths: 'online' sales, 'store' history (only
    while the sales fact is empty) and 'reviews'. Customer, product, zone and
    calendar rows are built for whichever paths run. ``ready`` is called with
    each table's rows as soon as they are final, before later tables are built.
    """
    look_back = dt.timedelta(days=look_back_days)
    runs = wh.published_runs()
    stored = {t: wh.read(t, runs) for t in TABLES}
    stored_q = wh.read_quarantine(runs)
    snapshot = wh.read_registry()
    registry, hw0 = split_registry(snapshot)
    xwalk_stored = wh.read_crosswalk()
    gaz = src.concelhos

    tfvendas = stored["tfvendas"]
    initial = needs_backfill(tfvendas)
    with_store = initial and "store" in paths
    online_mark = high_watermark(tfvendas, "data", F.col("fonte_id") == V.ONLINE)
    review_mark = high_watermark(stored["tfreviews"], "data")
    marks = {"tfvendas": online_mark, "tfreviews": review_mark}
    online_from, reviews_from = (max(mark, FLOOR_DATE + look_back) - look_back for mark in marks.values())

    # Customers: stored online ids keep their SK; new ones are resolved.
    known = xwalk_stored.where(F.col("source") == "online")
    online = C.build_online_customers(
        src.clientes, gaz, registry, hw0, known if not known.isEmpty() else None
    )
    registry1, hw1 = online.resolution.registry, online.resolution.high_water
    wanted = online.dimension.join(wh.read_erased(), "cliente_id", "left_anti")
    dim_c_online = save_rows(new_rows(wanted, stored["dimcliente"], "cliente_id"))
    xwalk = C.online_crosswalk(online.rows).unionByName(xwalk_stored.where(F.col("source") != "online"))

    # Products from the catalogue, plus store baskets in the first cycle.
    prod_online, prod_online_bad = P.dim_product_online(src.produtos)
    rejects = [reject_rows(prod_online_bad, "produto_online", F.col("produto_id"))]
    rejects.append(reject_rows(online.rejects, "cliente_online", F.col("sk")))

    extracted: dict[str, DataFrame | int] = {"cliente_online": src.clientes, "produto_online": src.produtos}
    loaded: dict[str, DataFrame] = {}
    districts = [online.rows.select("distrito", F.col("_ord").alias("_order"))]
    store = None
    registry2, hw2 = registry1, hw1
    dim_c_store = None
    if with_store:
        store = save_rows(read_store_csv(src.vendas_loja))
        store_c = C.build_store_customers(store, gaz, registry1, hw1)
        registry2, hw2 = store_c.resolution.registry, store_c.resolution.high_water
        store_x = C.store_crosswalk(store_c.lines, store_c.triage)
        xwalk = C.online_crosswalk(online.rows).unionByName(store_x)
        # A complete store record also stands in for an online record that was rejected.
        dim_c_store = save_rows(
            new_rows(C.kept_store_customers(store_c.triage), stored["dimcliente"].unionByName(dim_c_online), "cliente_id")
        )
        rejects.append(reject_rows(store_c.rejects, "cliente_loja", F.col("sk")))
        districts.append(store_c.lines.select("distrito", F.col("_ord").alias("_order")))

        # Parsed once: products, sales, rejects and the audit all read the lists.
        sold = save_rows(P.parse_list_cells(store, "vendas_id", "cliente_id", "distrito", "concelho", "data"))
        exploded = P.explode_store_lines(sold.select("ficheiro", "linha", *P.LIST_COLUMNS))
        store_p = P.dim_product_store(exploded.positions)
        rejects.append(reject_rows(store_p.missing_id, "produto_loja", row_key("ficheiro", "linha", "pos")))
        rejects.append(reject_rows(store_p.incomplete, "produto_loja", F.col("produto_id")))
        catalogue = P.product_union(prod_online, store_p.dimension)
        extracted["cliente_loja"] = store
        extracted["produto_loja"] = exploded.positions
        loaded["produto_loja"] = store_p.dimension
    else:
        catalogue = prod_online

    dim_p = save_rows(new_rows(catalogue, stored["dimproduto"], "produto_id"))
    products_all = stored["dimproduto"].unionByName(dim_p)
    loaded["produto_online"] = dim_p.join(prod_online.select("produto_id"), "produto_id", "left_semi")
    if with_store:
        loaded["produto_loja"] = dim_p.join(prod_online.select("produto_id"), "produto_id", "left_anti")

    customers_all = stored["dimcliente"].unionByName(dim_c_online)
    if dim_c_store is not None:
        customers_all = customers_all.unionByName(dim_c_store)

    dim_c = dim_c_online if dim_c_store is None else dim_c_online.unionByName(dim_c_store)
    ready("dimcliente", dim_c)
    ready("dimproduto", dim_p)

    zones_new = dim_zone(districts, stored["dimzona"])
    ready("dimzona", zones_new)
    zones_all = stored["dimzona"].unionByName(zones_new)

    # Online sales in the window (an empty window when the path is off).
    headers = sales_delta(src.vendas, online_from, cutoff if "online" in paths else online_from)
    stubs = C.stub_unknown_customers(headers, xwalk, hw2)
    hw3 = hw2 + stubs.count()
    # Customers without a dimension row (nameless or unknown) count as having no key.
    keys = V.customer_keys(xwalk, stubs).join(customers_all.select(F.col("cliente_id").alias("sk")), "sk", "left_semi")
    cz = V.customer_zones(src.clientes, gaz, zones_all)
    online_f = V.fact_sales_online(headers, src.venda_produto, keys, products_all, cz, save=True)
    facts = [online_f.facts]
    rejects.append(reject_rows(online_f.rejects, "venda_online", row_key("venda_id", "produto_id")))
    # Every extracted line is one unit of a fact or of a reject.
    units = online_f.facts.select("quantidade").unionByName(online_f.rejects.select("quantidade"))
    extracted["venda_online"] = units.agg(F.sum("quantidade")).first()[0] or 0

    dates = [headers.select("data_venda")]
    if with_store:
        valid = online.dimension.select("cliente_id").unionByName(
            store_c.triage.where(F.col("action") == C.KEEP).select(F.col("sk").alias("cliente_id"))
        )
        store_f = V.fact_sales_store(sold, gaz, store_x, valid, zones_all, catalogue, save=True)
        facts.append(store_f.facts)
        # Unequal ids and prices reject the sale; another unequal list only keeps the
        # line out of the catalogue, and its sale can still load.
        unlisted = exploded.rejects.where(F.size("produtos_id") == F.size("produtos_preco"))
        rejects.append(reject_rows(unlisted, "produto_loja", row_key("ficheiro", "linha")))
        rejects.append(reject_rows(store_f.line_rejects, "venda_loja", row_key("ficheiro", "linha")))
        rejects.append(reject_rows(store_f.position_rejects, "venda_loja", row_key("ficheiro", "linha", "pos")))
        extracted["venda_loja"] = store
        dates.append(store.select("data").distinct().select(parse_event_date("data").alias("data")))

    # Reviews in the window, skipping those a published run already handled.
    delta = reviews_delta(src.reviews, reviews_from, cutoff)
    if "reviews" not in paths:
        delta = delta.where(F.lit(False))
    handled = stored["dimfeedback"].select("_id").unionByName(
        stored_q.where(F.col("entity") == "review").select(F.col("source_key").alias("_id"))
    )
    delta = delta.join(handled, "_id", "left_anti")
    validated = save_rows(R.validate_reviews(delta, registry2, customers_all, zones_all, products_all))
    extracted["review"] = validated
    dates.append(validated.select("data_parsed"))
    last_fid = stored["dimfeedback"].agg(F.max("feedback_id")).first()[0] or 0
    rev = R.build_reviews(validated, src.palavras_vazias, src.lexico, int(last_fid))
    rejects.append(reject_rows(rev.rejects, "review", F.col("_id")))

    cal_new = save_rows(dim_calendar(observed_dates(dates), stored["dimcalendario"]))
    ready("dimcalendario", cal_new)
    ready("dimfeedback", rev.feedback)

    fact_rows = facts[0] if len(facts) == 1 else facts[0].unionByName(facts[1])
    # A sale keeps its date, so only stored facts of the window can hold the same key.
    fact_rows = new_rows(fact_rows, tfvendas.where(F.col("data") > F.lit(online_from)), ["fonte_id", "venda_id", "produto_id"])

    tables = {
        "dimcliente": dim_c,
        "dimproduto": dim_p,
        "dimzona": zones_new,
        "dimcalendario": cal_new,
        "dimfeedback": rev.feedback,
        "tfvendas": fact_rows,
        "tfreviews": rev.facts,
    }
    tables, violations = enforce_constraints(tables, stored)
    rejects.extend(violations)
    for fact in ("tfvendas", "tfreviews"):
        ready(fact, tables[fact])

    quarantine = rejects[0]
    for r in rejects[1:]:
        quarantine = quarantine.unionByName(r)
    quarantine = quarantine.join(stored_q.select("entity", "source_key"), ["entity", "source_key"], "left_anti")

    loaded["cliente_online"] = tables["dimcliente"].join(dim_c_online.select("cliente_id"), "cliente_id", "left_semi")
    if dim_c_store is not None:
        loaded["cliente_loja"] = tables["dimcliente"].join(dim_c_store.select("cliente_id"), "cliente_id", "left_semi")
        loaded["venda_loja"] = tables["tfvendas"].where(F.col("fonte_id") == V.STORE)
    loaded["venda_online"] = tables["tfvendas"].where(F.col("fonte_id") == V.ONLINE)
    loaded["review"] = tables["tfreviews"]
    return CycleFrames(tables, quarantine, registry2, hw3, xwalk, initial, extracted, loaded, marks)


def enforce_constraints(
    tables: dict[str, DataFrame], stored: dict[str, DataFrame]
) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """Drop candidate fact rows that break not-null, key or foreign-key rules; return them as rejects."""
    out = dict(tables)
    rejected = []
    full = {t: stored[t].unionByName(tables[t]) if t in tables else stored[t] for t in stored}
    for t in ("tfvendas", "tfreviews"):
        fks = {c: (full[d], k) for c, (d, k) in FOREIGN_KEYS[t].items()}
        flagged = constraint_flags(tables[t], PRIMARY_KEYS[t], fks)
        reason = (
            F.when(F.col("_null"), F.lit("not_null"))
            .when(F.col("_dup"), F.lit("primary_key"))
            .when(F.col("_orphan"), F.lit("foreign_key"))
        )
        flagged = save_rows(flagged.withColumn("reason", reason))
        out[t] = flagged.where(F.col("reason").isNull()).select(*TABLES[t].fieldNames())
        bad = flagged.where(F.col("reason").isNotNull()).select(*TABLES[t].fieldNames(), "reason")
        if t == "tfvendas":
            # Attribute sale rows to their channel, keyed like the channel's other rejects.
            online = bad.where(F.col("fonte_id") == V.ONLINE)
            rejected.append(reject_rows(online, "venda_online", row_key("venda_id", "produto_id")))
            store = bad.where(F.col("fonte_id") == V.STORE)
            rejected.append(reject_rows(store, "venda_loja", row_key(*PRIMARY_KEYS[t])))
        else:
            rejected.append(reject_rows(bad, "review", row_key("feedback_id")))
    return out, rejected


def audit_rows(frames: CycleFrames, quarantine_counts: dict[str, int]) -> list[tuple[str, str, int]]:
    rows = []
    for e in ENTITIES:
        if e in frames.extracted:
            found = frames.extracted[e]
            rows.append((e, "extracted", found if isinstance(found, int) else found.count()))
        rows.append((e, "rejected", quarantine_counts.get(e, 0)))
        if e in frames.loaded:
            rows.append((e, "loaded", frames.loaded[e].count()))
    return rows


def load_cycle(
    spark: SparkSession,
    src: Sources,
    root: str,
    cutoff: str | dt.date = "2026-01-01",
    run_id: str | None = None,
    stop_after: str | None = None,
    paths: frozenset[str] = ALL_PATHS,
    look_back_days: int = 0,
) -> CycleResult:
    """Run one cycle into the warehouse at ``root`` and publish it.

    ``stop_after`` names a table after whose write the cycle stops without
    publishing (a controlled interruption; the next cycle starts over). Tables
    are written as soon as their rows are final: dimensions first, then facts;
    identity and audit come last, then the run is published.
    ``look_back_days`` also loads sales and reviews dated up to so many days
    before the stored high-water dates, where they were entered late.
    """
    cutoff_d = as_date(cutoff)
    run = run_id or new_run_id()
    wh = Warehouse(spark, root)
    wh.create()
    added = {}

    def write(table: str, rows: DataFrame) -> None:
        wh.append(table, rows, run)
        added[table] = wh.read(table, [run]).count()
        if stop_after == table:
            raise Interrupted(f"stopped after writing {table}; run {run} is not published")

    frames = plan_cycle(spark, src, wh, cutoff_d, paths, look_back_days, write)
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    added["dimclientehistorico"] = 0
    q = save_rows(frames.quarantine)
    wh.quarantine(q, run, at)
    counts = {r["entity"]: r["count"] for r in q.groupBy("entity").count().collect()}
    wh.save_identity(frames.registry, frames.high_water, frames.crosswalk, run)
    audit = audit_rows(frames, counts)
    wh.save_audit(audit, run)
    wh.publish(run, cutoff_d)
    return CycleResult(run, frames.initial, cutoff_d, added, audit, frames.marks)


def late_rows(wh: Warehouse, cycle: CycleResult) -> DataFrame:
    """Facts that a cycle appended although they are dated on or before the mark it started from.

    Returns ``fact_name``, ``source_key`` ('venda_id:produto_id', or the ``_id`` of the
    review) and ``data``.
    """
    before = lambda fact: wh.read(fact, [cycle.run_id]).where(F.col("data") <= F.lit(cycle.marks[fact]))
    sales = before("tfvendas").where(F.col("fonte_id") == V.ONLINE)
    reviews = before("tfreviews").join(wh.read("dimfeedback", [cycle.run_id]), "feedback_id")
    return sales.select(F.lit("tfvendas").alias("fact_name"), row_key("venda_id", "produto_id").alias("source_key"), "data").unionByName(
        reviews.select(F.lit("tfreviews").alias("fact_name"), F.col("_id").alias("source_key"), "data")
    )
