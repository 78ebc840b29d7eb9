"""Job entry points: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the source tables as Parquet datasets named after each
table. Jobs that need a loaded warehouse run a load cycle into a fresh
folder below the session's checkpoint directory (shared storage on a
cluster); within one Python process the warehouse of a given folder and
cutoff is loaded once and reused by later report jobs.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.dates import calendar_columns, parse_birth_date, parse_event_date
from armazem.functions.labels import emotion_label as label_of
from armazem.functions.numbers import coerce_whole
from armazem.functions.text import CUSTOMER_SENTINELS, clean_text, email_key, nullify, strip
from armazem.functions.text import compose_name as full_name
from armazem.functions.text import tokens as tokens_expr
from armazem.operators import incremental as I
from armazem.operators import rating as RT
from armazem.operators import similarity as SIM
from armazem.operators import sketches as SK
from armazem.operators.identity import identity_clusters as clusters_of
from armazem.operators.lookups import repair_district as repair
from armazem.operators.merge import new_rows
from armazem.operators.quality import constraint_flags
from armazem.operators.textmining import content_tokens as tokens_of
from armazem.operators.textmining import sentiment_polarity as polarity_of
from armazem.operators.textmining import sentiment_scores
from armazem.operators.textmining import top_terms as terms_of
from armazem.plans import customers as C
from armazem.plans import products as P
from armazem.plans import reports as REP
from armazem.plans import sales as V
from armazem.plans.conformed import calendar_rows
from armazem.plans.cycle import Interrupted, load_cycle
from armazem.plans.history import dedupe_changes, district_history, load_district_history
from armazem.plans import insights
from armazem.plans.replay import load_store_catalogue, replay_sales
from armazem.plans.stages import DEFAULT_CUTOFF, Stages
from armazem.plans.summaries import active_customers, summarise_run
from armazem.session import save_rows, new_folder
from armazem.sources import store_csv
from armazem.sources.tables import Sources
from armazem.sources.warehouse import FOREIGN_KEYS, PRIMARY_KEYS, TABLES, Warehouse

WAREHOUSE_TABLES = tuple(TABLES)
_LOADED: dict[tuple[int, str, str], str] = {}


# -- helpers -------------------------------------------------------------------
def initial_warehouse(spark: SparkSession, folder: str, cutoff: str | dt.date = DEFAULT_CUTOFF) -> Warehouse:
    """A warehouse after one initial cycle over ``folder`` (loaded once per process)."""
    key = (id(spark.sparkContext), folder, str(cutoff))
    root = _LOADED.get(key)
    if root is None:
        root = new_folder(spark, "warehouse")
        load_cycle(spark, Sources(spark, folder), root, cutoff)
        _LOADED[key] = root
    return Warehouse(spark, root)


def _table_counts(wh: Warehouse, name: str = "rows") -> DataFrame:
    runs = wh.published_runs()
    rows = [(t, wh.read(t, runs).count()) for t in WAREHOUSE_TABLES]
    return wh.spark.createDataFrame(rows, f"table_name string, {name} long")


# -- sources and parsing -------------------------------------------------------
def read_store_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Store export lines parsed into one all-text row per sale."""
    return store_csv.read_store_csv(Sources(spark, folder).vendas_loja)


def normalize_store_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and normalised header cells of every store export file."""
    return store_csv.normalize_store_headers(Sources(spark, folder).vendas_loja)


def parse_list_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The six list cells of each store sale as arrays of element texts."""
    return P.parse_list_cells(Stages(spark, folder).store)


def explode_store_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store baskets unnested by position (lines with unequal lists quarantined)."""
    return Stages(spark, folder).store_lines.positions


def round_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Store list prices read exactly and rounded half to even."""
    return P.round_prices(Stages(spark, folder).store_lines.positions)


def compose_name(spark: SparkSession, folder: str) -> DataFrame:
    """Store customers' full names cut to the warehouse width."""
    return Stages(spark, folder).store.select("ficheiro", "linha", full_name("primeiro_nome", "ultimo_nome").alias("nome"))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Review dates, store sale dates and store birth dates parsed with explicit formats."""
    src = Sources(spark, folder)
    store = Stages(spark, folder).store
    item = F.concat_ws(":", "ficheiro", F.col("linha").cast("string"))
    rev = src.reviews.select(F.lit("review_data").alias("source"), F.col("_id").alias("item"), F.col("data").alias("raw"), parse_event_date("data").alias("parsed"))
    sd = store.select(F.lit("store_data").alias("source"), item.alias("item"), F.col("data").alias("raw"), parse_event_date("data").alias("parsed"))
    sb = store.select(F.lit("store_birth").alias("source"), item.alias("item"), F.col("data_nascimento").alias("raw"), parse_birth_date("data_nascimento").alias("parsed"))
    return rev.unionByName(sd).unionByName(sb)


# -- column functions ----------------------------------------------------------
def nullify_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholder texts of online customers turned into nulls (whole cells, case-sensitive)."""
    c = Sources(spark, folder).clientes
    return c.select(
        "cliente_id",
        *[nullify(F.lower(strip("email")) if n == "email" else F.col(n), CUSTOMER_SENTINELS).alias(n) for n in ("nome", "email", "genero", "concelho", "distrito")],
    )


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue labels with the warehouse's defaults for missing brand and categories."""
    return P.fill_defaults(Sources(spark, folder).produtos)


def normalize_email(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail match keys of customers and reviews."""
    src = Sources(spark, folder)
    c = src.clientes.select(F.lit("clientes").alias("source"), F.col("cliente_id").cast("string").alias("item"), F.col("email").alias("raw"))
    r = src.reviews.select(F.lit("reviews").alias("source"), F.col("_id").alias("item"), F.col("email").alias("raw"))
    return c.unionByName(r).withColumn("email_key", email_key("raw"))


def coerce_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and tax numbers read as whole numbers, 0 when not a number."""
    src = Sources(spark, folder)
    r = src.reviews.select(F.lit("rating").alias("field"), F.col("_id").alias("item"), F.col("rating").alias("raw"))
    c = src.clientes.select(F.lit("nif").alias("field"), F.col("cliente_id").cast("string").alias("item"), F.col("nif").alias("raw"))
    return r.unionByName(c).withColumn("value", coerce_whole("raw"))


def repair_district(spark: SparkSession, folder: str) -> DataFrame:
    """Each online customer's district repaired from the gazetteer."""
    src = Sources(spark, folder)
    return repair(src.clientes, src.concelhos, out="_d").select("cliente_id", F.col("_d").alias("distrito"))


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday, ISO week, month, quarter and year of each online sale date."""
    d = Sources(spark, folder).vendas.select(F.col("data_venda").alias("data")).where(F.col("data").isNotNull()).distinct()
    return d.select("data", *calendar_columns("data"))


def clean_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Review text lower-cased with digits and punctuation deleted."""
    return Sources(spark, folder).reviews.select("_id", clean_text("review").alias("texto"))


def content_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Content words of each review with their positions."""
    src = Sources(spark, folder)
    return tokens_of(src.reviews, src.palavras_vazias)


def top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent content words of each review."""
    src = Sources(spark, folder)
    return terms_of(src.reviews, src.palavras_vazias)


def sentiment_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon sentiment of each review, rounded to two decimals."""
    src = Sources(spark, folder)
    return polarity_of(src.reviews, src.lexico)


def emotion_label(spark: SparkSession, folder: str) -> DataFrame:
    """Emotion label of each review from its unrounded score."""
    src = Sources(spark, folder)
    return sentiment_scores(src.reviews, src.lexico).select("_id", label_of("score").alias("top3emocoes"))


# -- online sales --------------------------------------------------------------
def line_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Units per online sale and product."""
    return V.line_quantities(Sources(spark, folder).venda_produto)


def collapse_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Basket grain: one row per online sale with its first product and line count."""
    src = Sources(spark, folder)
    lines = src.venda_produto.join(src.vendas.select("venda_id"), "venda_id", "left_semi")
    return V.collapse_basket(lines)


def join_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Online sale lines with their header's date and customer."""
    src = Sources(spark, folder)
    return V.join_sale_lines(src.vendas, src.venda_produto)


def online_sales_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Online sale headers strictly between 2023-06-30 and 2024-01-01."""
    return I.sales_delta(Sources(spark, folder).vendas, "2023-06-30", "2024-01-01")


def delta_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the online sale headers extracted for 2023-06-30 .. 2024-01-01."""
    src = Sources(spark, folder)
    return I.child_delta(src.venda_produto, I.sales_delta(src.vendas, "2023-06-30", "2024-01-01"))


def reviews_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews dated strictly between 2023-06-30 and 2024-01-01, plus unparsable dates."""
    return I.reviews_delta(Sources(spark, folder).reviews, "2023-06-30", "2024-01-01")


def late_online_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Online sales entered after a later-dated sale (missed by a strict window)."""
    v = Sources(spark, folder).vendas.select("venda_id", "data_venda").where(F.col("venda_id").isNotNull())
    return I.late_entries(v, "venda_id", "data_venda").select("venda_id", "data_venda", "prior_max", "lag_days")


def lookup_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each online sale line's customer SK through the crosswalk, else a stub key."""
    st = Stages(spark, folder)
    lines = V.join_sale_lines(st.src.vendas, st.src.venda_produto)
    keys = V.customer_keys(C.online_crosswalk(st.online.rows), st.stubs)
    return lines.join(keys, "cliente_id", "left").select("id", "cliente_id", "sk")


def lookup_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each online sale line's product checked against the online product dimension."""
    st = Stages(spark, folder)
    lines = V.join_sale_lines(st.src.vendas, st.src.venda_produto)
    prods = st.products_online.select("produto_id", "preco", F.lit(True).alias("_f"))
    return lines.join(prods, "produto_id", "left").select("id", "produto_id", F.coalesce("_f", F.lit(False)).alias("found"), "preco")


def lookup_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Each online sale line's zone from its source customer's repaired district."""
    st = Stages(spark, folder)
    lines = V.join_sale_lines(st.src.vendas, st.src.venda_produto)
    cz = V.customer_zones(st.src.clientes, st.src.concelhos, st.zones)
    return lines.join(cz, "cliente_id", "left").select("id", "distrito", "zona_id")


def stub_unknown_customers(spark: SparkSession, folder: str) -> DataFrame:
    """New SKs for online sale customers unknown to the crosswalk."""
    return Stages(spark, folder).stubs


def fact_sales_online(spark: SparkSession, folder: str) -> DataFrame:
    """Online sale facts at line grain for 1900-01-01 .. 2026-01-01."""
    return Stages(spark, folder).online_facts().facts


def new_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Online facts up to 2026-01-01 that are not in the facts stored up to 2024-07-01."""
    stored = Stages(spark, folder, cutoff="2024-07-01").online_facts().facts
    batch = Stages(spark, folder).online_facts().facts
    return new_rows(batch, stored, ["fonte_id", "venda_id", "produto_id"])


def append_new_facts(spark: SparkSession, folder: str) -> DataFrame:
    """A stored fact table (to 2024-07-01) after appending the 2026-01-01 batch's new keys."""
    wh = Warehouse(spark, new_folder(spark, "facts"))
    run = "r-stored"
    wh.append("tfvendas", Stages(spark, folder, cutoff="2024-07-01").online_facts().facts, run)
    wh.publish(run, dt.date(2024, 7, 1))
    stored = wh.read("tfvendas")
    batch = Stages(spark, folder).online_facts().facts
    added = save_rows(new_rows(batch, stored, ["fonte_id", "venda_id", "produto_id"]))
    wh.append("tfvendas", added, "r-batch")
    wh.publish("r-batch", dt.date(2026, 1, 1))
    return wh.read("tfvendas")


# -- customers -----------------------------------------------------------------
def resolve_online_identity(spark: SparkSession, folder: str) -> DataFrame:
    """SK of every online customer row (tax number first, then e-mail)."""
    return Stages(spark, folder).online.rows.select("cliente_id", "sk")


def customer_survivorship(spark: SparkSession, folder: str) -> DataFrame:
    """Golden record per online SK."""
    return Stages(spark, folder).online.golden.select("sk", "nome", "email", "data_nascimento", "nif", "genero", "distrito")


def dim_customer_online(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension rows from the online source."""
    return Stages(spark, folder).online.dimension


def resolve_store_identity(spark: SparkSession, folder: str) -> DataFrame:
    """SK of every store data line; only new customers register keys."""
    return Stages(spark, folder).store_customers.lines.select("ficheiro", "linha", "sk")


def triage_store_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Keep, skip_update or quarantine for each store customer SK."""
    return Stages(spark, folder).store_customers.triage


def dim_customer_store(spark: SparkSession, folder: str) -> DataFrame:
    """New complete customers derived from store sales."""
    return Stages(spark, folder).store_customers.dimension


def customer_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Source customer id of either channel to SK."""
    return Stages(spark, folder).crosswalk


def resolve_reviewer(spark: SparkSession, folder: str) -> DataFrame:
    """Review author's SK by e-mail only."""
    st = Stages(spark, folder)
    emails = st.registry.where(F.col("key_type") == "email").select(F.col("key_value").alias("email_key"), F.col("sk").alias("cliente_id"))
    return st.src.reviews.select("_id", email_key("email").alias("email_key")).join(emails, "email_key", "left").select("_id", "cliente_id")


def registry_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The identity registry after the online and store passes, written and read back."""
    st = Stages(spark, folder)
    res = st.store_customers.resolution
    wh = Warehouse(spark, new_folder(spark, "registry"))
    wh.save_identity(res.registry, res.high_water, st.crosswalk, "r-identity")
    wh.publish("r-identity", DEFAULT_CUTOFF)
    return wh.read_registry()


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Person clusters of online and store customer records sharing a tax number or e-mail."""
    st = Stages(spark, folder)
    online = st.online.rows.select(
        F.lit("online").alias("source"), F.col("cliente_id").cast("string").alias("source_id"), "nif_key", "email_key"
    )
    store = st.store_customers.lines.where(F.col("source_id").isNotNull()).select(
        F.lit("loja").alias("source"), "source_id", "nif_key", "email_key"
    )
    members = online.unionByName(store).withColumn("member", F.concat_ws(":", "source", "source_id"))
    cl = clusters_of(members.select("member", "nif_key", "email_key"))
    ids = members.select("member", "source", "source_id").distinct()
    return ids.join(cl, "member").select("source", "source_id", "cluster", "size")


def scd4_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Closed district intervals per customer, applied to a customer dimension from the change feed."""
    st = Stages(spark, folder)
    wh = Warehouse(spark, new_folder(spark, "history"))
    run = "r-customers"
    wh.append("dimcliente", st.online.dimension, run)
    wh.save_identity(st.online.resolution.registry, st.online.resolution.high_water, C.online_crosswalk(st.online.rows), run)
    wh.publish(run, DEFAULT_CUTOFF)
    return load_district_history(spark, st.src.mudancas_distrito, st.src.concelhos, wh.root).where("change = 'added'").drop("change")


def dedupe_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """District-change messages with redeliveries removed."""
    return dedupe_changes(Sources(spark, folder).mudancas_distrito)


# -- products, zones, calendar -------------------------------------------------
def dim_product_online(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension rows from the online catalogue."""
    return Stages(spark, folder).products_online


def dim_product_store(spark: SparkSession, folder: str) -> DataFrame:
    """Product catalogue rebuilt from store baskets."""
    return Stages(spark, folder).store_products.dimension


def priority_union(spark: SparkSession, folder: str) -> DataFrame:
    """Online and store product dimensions merged, online rows winning."""
    return Stages(spark, folder).catalogue


def new_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store-derived products whose id the online dimension does not hold."""
    st = Stages(spark, folder)
    return new_rows(st.store_products.dimension, st.products_online, "produto_id")


def dim_zone(spark: SparkSession, folder: str) -> DataFrame:
    """One zone per known district in first-seen order."""
    return Stages(spark, folder).zones


def observed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dates of online sales, store sales and reviews of a first cycle."""
    return Stages(spark, folder).observed


def missing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Observed dates absent from a calendar of online sale dates before 2024-01-01."""
    src = Sources(spark, folder)
    stored = src.vendas.where(F.col("data_venda") < F.lit(dt.date(2024, 1, 1))).select(F.col("data_venda").alias("data"))
    return Stages(spark, folder).observed.join(stored, "data", "left_anti")


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows for every observed date."""
    return calendar_rows(Stages(spark, folder).observed)


# -- store sales ---------------------------------------------------------------
def check_store_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Dated store lines flagged by whether their customer is a valid warehouse customer."""
    st = Stages(spark, folder)
    dated = st.store.where(parse_event_date("data").isNotNull())
    xw = st.crosswalk.where(F.col("source") == "loja")
    return V.store_membership(dated, xw, st.valid_customer_keys)


def fact_sales_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store sale facts from the CSV baskets."""
    return Stages(spark, folder).store_facts.facts


def initial_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Store data lines passed to the store path when the sales fact is empty or loaded."""
    st = Stages(spark, folder)
    lines = st.src.vendas_loja.where(F.col("linha") > 1).select("ficheiro", "linha").distinct().count()
    loaded = Stages(spark, folder, cutoff="2024-01-01").online_facts().facts
    rows = [
        ("empty", lines if I.needs_backfill(None) else 0),
        ("loaded", lines if I.needs_backfill(loaded) else 0),
    ]
    return spark.createDataFrame(rows, "state string, store_lines long")


# -- reviews -------------------------------------------------------------------
def validate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """First failing rule of each extracted review (null when accepted)."""
    return Stages(spark, folder).validated.select("_id", "reason")


def dim_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback rows of accepted reviews with key terms and emotion."""
    return Stages(spark, folder).review_load.feedback


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review facts of accepted reviews."""
    return Stages(spark, folder).review_load.facts


def attach_feedback_key(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback id of each extracted review (null when rejected)."""
    st = Stages(spark, folder)
    fb = st.review_load.feedback.select("_id", "feedback_id")
    return st.reviews_delta.select("_id").join(fb, "_id", "left")


# -- load cycles ---------------------------------------------------------------
def load_cycle_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every warehouse table after a first load to 2026-01-01."""
    return _table_counts(initial_warehouse(spark, folder))


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and row count of every warehouse table, read by name after a first load into created tables."""
    wh = initial_warehouse(spark, folder)
    wh.create()
    wh.register_views()
    rows = []
    for name in WAREHOUSE_TABLES:
        table = spark.table(name)
        rows.append((name, ", ".join(c for c in table.columns if c != "_id"), table.count()))
    return spark.createDataFrame(rows, "table_name string, column_names string, rows long")


def load_cycle_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a second cycle (to 2026-01-01) appends after a first one (to 2024-01-01)."""
    src = Sources(spark, folder)
    root = new_folder(spark, "warehouse")
    load_cycle(spark, src, root, "2024-01-01")
    second = load_cycle(spark, src, root, "2026-01-01")
    return spark.createDataFrame(sorted(second.added.items()), "table_name string, added long")


def rerun_cycle_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a repeated cycle with the same cutoff appends (none)."""
    src = Sources(spark, folder)
    root = new_folder(spark, "warehouse")
    load_cycle(spark, src, root, DEFAULT_CUTOFF)
    again = load_cycle(spark, src, root, DEFAULT_CUTOFF)
    return spark.createDataFrame(sorted(again.added.items()), "table_name string, added long")


def resume_interrupted_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Table row counts after a first cycle that stopped half-way and was run again."""
    src = Sources(spark, folder)
    root = new_folder(spark, "warehouse")
    try:
        load_cycle(spark, src, root, DEFAULT_CUTOFF, stop_after="dimproduto")
    except Interrupted:
        pass
    load_cycle(spark, src, root, DEFAULT_CUTOFF)
    return _table_counts(Warehouse(spark, root))


def _path_run(spark: SparkSession, folder: str, paths: frozenset[str]) -> Warehouse:
    root = new_folder(spark, "warehouse")
    load_cycle(spark, Sources(spark, folder), root, DEFAULT_CUTOFF, paths=paths)
    return Warehouse(spark, root)


def load_online_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Online sale facts appended by the online path of a first cycle."""
    return _path_run(spark, folder, frozenset({"online"})).read("tfvendas")


def load_store_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store sale facts appended by the store path of a first cycle."""
    return _path_run(spark, folder, frozenset({"store"})).read("tfvendas").where(F.col("fonte_id") == V.STORE)


def load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review facts appended by the review path of a first cycle."""
    return _path_run(spark, folder, frozenset({"store", "reviews"})).read("tfreviews")


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Sale facts recovered from the quarantine once the store catalogue has brought their products."""
    wh, src = _path_run(spark, folder, frozenset({"online"})), Sources(spark, folder)
    load_store_catalogue(spark, src, wh.root)
    return replay_sales(spark, src, wh.root)


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every row rejected by a first cycle, with entity and first failing rule."""
    q = initial_warehouse(spark, folder).read_quarantine()
    return q.select("entity", "source_key", "reason", "payload", "rejected_at")


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows extracted, rejected and loaded per entity in a first cycle."""
    wh = initial_warehouse(spark, folder)
    return wh.read_audit(wh.latest_run())


def sales_high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """High-water date per stored fact and channel (facts loaded to 2024-01-01)."""
    st = Stages(spark, folder, cutoff="2024-01-01")
    tfvendas = st.online_facts().facts.unionByName(st.store_facts.facts)
    tfreviews = st.review_load.facts
    rows = [
        ("tfvendas", 0, I.high_watermark(tfvendas, "data", F.col("fonte_id") == 0)),
        ("tfvendas", 1, I.high_watermark(tfvendas, "data", F.col("fonte_id") == 1)),
        ("tfreviews", None, I.high_watermark(tfreviews, "data")),
    ]
    return spark.createDataFrame(rows, "fact_name string, fonte_id int, mark date")


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null, primary-key and foreign-key violations of a first cycle's candidate rows."""
    st = Stages(spark, folder)
    online_f = st.online_facts(st.catalogue).facts
    cand = {
        "dimcliente": st.customers,
        "dimproduto": st.catalogue,
        "dimzona": st.zones,
        "dimcalendario": calendar_rows(st.observed),
        "dimfeedback": st.review_load.feedback.drop("_id"),
        "tfvendas": online_f.unionByName(st.store_facts.facts),
        "tfreviews": st.review_load.facts,
    }
    rows = []
    for t, df in cand.items():
        fks = {c: (cand[d], k) for c, (d, k) in FOREIGN_KEYS.get(t, {}).items() if d in cand}
        flags = constraint_flags(save_rows(df), PRIMARY_KEYS[t], fks)
        counts = flags.agg(
            F.sum(F.col("_null").cast("long")).alias("not_null"),
            F.sum(F.col("_dup").cast("long")).alias("primary_key"),
            F.sum(F.col("_orphan").cast("long")).alias("foreign_key"),
        ).first()
        for rule in ("not_null", "primary_key", "foreign_key"):
            if rule == "foreign_key" and not fks:
                continue
            rows.append((t, rule, int(counts[rule] or 0)))
    return spark.createDataFrame(rows, "table_name string, rule string, violations long")


# -- reports -------------------------------------------------------------------
def report_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, sales and customers per district."""
    wh = initial_warehouse(spark, folder)
    return REP.report_geography(wh.read("tfvendas"), wh.read("dimzona"))


def report_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Sales measures per customer age band at the date of sale."""
    wh = initial_warehouse(spark, folder)
    return REP.report_age_bands(wh.read("tfvendas"), wh.read("dimcliente"))


def report_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The ten terms listed by the most feedback rows."""
    return REP.report_frequent_terms(initial_warehouse(spark, folder).read("dimfeedback"), 10)


def report_negative_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each emotion among negative reviews."""
    wh = initial_warehouse(spark, folder)
    return REP.report_negative_emotions(wh.read("tfreviews"), wh.read("dimfeedback"))


def report_channel_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Store against online revenue, units and sales per month."""
    return REP.report_channel_comparison(initial_warehouse(spark, folder).read("tfvendas"))


def report_polarity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Review count, mean polarity and mean stars per month."""
    return REP.report_polarity_trend(initial_warehouse(spark, folder).read("tfreviews"))


def report_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales totals along day, month, quarter, year and overall."""
    wh = initial_warehouse(spark, folder)
    return REP.report_calendar_rollup(wh.read("tfvendas"), wh.read("dimcalendario"))


def report_product_drill_across(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, sales and review measures side by side."""
    wh = initial_warehouse(spark, folder)
    return REP.report_product_drill_across(wh.read("tfvendas"), wh.read("tfreviews"), wh.read("dimproduto"))


def report_customer_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers who buy again within 90 days of their first sale, per district and channel."""
    wh = initial_warehouse(spark, folder)
    return REP.report_customer_repeat_rate(wh.read("tfvendas"), wh.read("dimzona"))


def report_review_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per product category, the share of units whose buyer later reviewed the product."""
    wh = initial_warehouse(spark, folder)
    return REP.report_review_coverage(wh.read("tfvendas"), wh.read("tfreviews"), wh.read("dimproduto"))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What every customer buys and how their reviews feel."""
    wh = initial_warehouse(spark, folder)
    return REP.customer_profile(*[wh.read(t) for t in ("dimcliente", "tfvendas", "tfreviews", "dimproduto", "dimfeedback")])


def report_sales_by_past_district(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by customers' district at the time of sale against their district now."""
    wh, src = initial_warehouse(spark, folder), Sources(spark, folder)
    lived = district_history(src.mudancas_distrito, src.concelhos, wh.read_crosswalk())
    return REP.report_sales_by_past_district(wh.read("tfvendas"), wh.read("dimcliente"), lived)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products most often bought together with each product."""
    return REP.bought_together(initial_warehouse(spark, folder).read("tfvendas"))


def reconcile_sales_value(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's own sale totals against the loaded revenue, month by month."""
    src, wh = Sources(spark, folder), initial_warehouse(spark, folder)
    return REP.reconcile_sales_value(I.sales_delta(src.vendas, I.FLOOR_DATE, DEFAULT_CUTOFF), src.venda_produto, wh.read("tfvendas"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in five segments by how recently, how often and for how much they buy."""
    return insights.customer_segments(initial_warehouse(spark, folder).read("tfvendas"), DEFAULT_CUTOFF)


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Five products per customer that they have not bought yet, from what is bought together and their own stars."""
    wh = initial_warehouse(spark, folder)
    return insights.recommend_products(wh.read("tfvendas"), wh.read("tfreviews"))


def forecast_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast units per product and month of 2025, learned from the sales before that year."""
    sales, model = initial_warehouse(spark, folder).read("tfvendas"), new_folder(spark, "demand-model")
    insights.train_demand(sales, DEFAULT_CUTOFF.year - 1, model)
    return insights.forecast_demand(sales, model)


def active_customers_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Customers active in the past twelve months, from summaries that two load cycles left."""
    src, root = Sources(spark, folder), new_folder(spark, "warehouse")
    wh = Warehouse(spark, root)
    for cutoff in ("2024-01-01", "2026-01-01"):
        summarise_run(wh, load_cycle(spark, src, root, cutoff).run_id)
    return active_customers(wh)


# -- sketches, similarity and learning ------------------------------------------
def approx_customers_per_district(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per district over all loaded sales."""
    wh = initial_warehouse(spark, folder)
    sales = wh.read("tfvendas").join(wh.read("dimzona").select("zona_id", "distrito"), "zona_id")
    return SK.approx_distinct_per(sales, "distrito", "cliente_id")


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile unit price per category over sold units."""
    wh = initial_warehouse(spark, folder)
    sold = wh.read("tfvendas").join(wh.read("dimproduto").select("produto_id", "categoria"), "produto_id")
    return SK.weighted_quantiles(sold, "categoria", "precounitario", "quantidade")


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per key term for terms listed by at least one review in a thousand."""
    src = Sources(spark, folder)
    terms = terms_of(src.reviews, src.palavras_vazias)
    listed = terms.select(F.explode(F.split("top3termos", ", ")).alias("term")).where(F.col("term") != "n/a")
    total = src.reviews.count()
    return SK.frequent_items(listed, "term", total)


def near_duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of reviews whose token sets have Jaccard similarity of at least 0.8."""
    reviews = Sources(spark, folder).reviews
    return SIM.near_duplicates(reviews, "_id", tokens_expr(clean_text("review")))


def rating_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Star ratings of 2025 reviews predicted by a model trained on earlier reviews."""
    src = Sources(spark, folder)
    labelled = src.reviews.select(
        "_id", "review", parse_event_date("data").alias("data_parsed"), coerce_whole("rating").alias("label")
    ).where(F.col("label").between(1, 5) & F.col("data_parsed").isNotNull() & F.col("review").isNotNull())
    labelled = labelled.withColumn("label", F.col("label").cast("double"))
    train = labelled.where(F.col("data_parsed") < F.lit(dt.date(2025, 1, 1)))
    test = labelled.where(F.col("data_parsed").between(dt.date(2025, 1, 1), dt.date(2025, 12, 31)))
    model = RT.train_rating_model(train, src.lexico)
    RT.save_rating_model(model, spark, new_folder(spark, "rating-model"))
    return RT.predict_ratings(model, test, src.lexico)
