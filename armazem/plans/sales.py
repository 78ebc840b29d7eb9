"""Sales facts for both channels, with every rejected line given a reason.

Online lines are counted per (sale, product) before any lookup join, so
the customer, product and zone joins see one row per fact instead of one
per unit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from armazem.functions.dates import parse_event_date
from armazem.functions.lists import parse_list
from armazem.functions.numbers import to_money, to_whole
from armazem.functions.text import strip
from armazem.operators.lookups import repair_district
from armazem.operators.quality import first_failure
from armazem.session import save_rows

ONLINE, STORE = 0, 1

NO_CUSTOMER_KEY = "SQL: Cliente ID nao resolvido"
UNKNOWN_PRODUCT = "SQL: Produto inexistente na Dimensao"
NO_ZONE = "SQL: Zona inexistente"

BAD_DATE = "CSV: Data Nula ou Invalida (Pre-Explode)"
UNEQUAL_LISTS = "CSV: Listas de tamanho diferente"
NOT_MEMBER = "CSV: Cliente inexistente na Dimensao"
BAD_DISTRICT = "CSV: Distrito invalido"
STORE_UNKNOWN_PRODUCT = "CSV: Produto desconhecido"
NULL_PRICE_OR_SALE = "CSV: Preco ou venda nulos"

FACT_COLUMNS = ("venda_id", "produto_id", "cliente_id", "data", "zona_id", "fonte_id", "quantidade", "precounitario")


def join_sale_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line with its header's date and customer; sales without lines drop out."""
    return lines.join(headers.select("venda_id", "data_venda", "cliente_id"), "venda_id", "inner").select(
        "id", "venda_id", "produto_id", "data_venda", "cliente_id"
    )


def line_quantities(lines: DataFrame) -> DataFrame:
    """Units per (venda_id, produto_id): each line is one unit."""
    return lines.groupBy("venda_id", "produto_id").agg(F.count(F.lit(1)).cast("int").alias("quantidade"))


def collapse_basket(lines: DataFrame) -> DataFrame:
    """Basket grain: per sale, the product of its smallest line id and its count of products."""
    return lines.groupBy("venda_id").agg(
        F.min_by("produto_id", "id").alias("produto_id"),
        F.count("produto_id").cast("int").alias("quantidade"),
    )


def customer_keys(crosswalk: DataFrame, stubs: DataFrame | None = None) -> DataFrame:
    """Source customer id -> SK: the online crosswalk, then stub keys for unknown ids."""
    known = crosswalk.where(F.col("source") == "online").select(
        F.col("source_id").cast("bigint").alias("cliente_id"), F.col("sk").alias("_xsk")
    )
    if stubs is None:
        return known.withColumnRenamed("_xsk", "sk")
    keyed = known.join(stubs.select("cliente_id", F.col("sk").alias("_ssk")), "cliente_id", "full")
    return keyed.select("cliente_id", F.coalesce("_xsk", "_ssk").alias("sk"))


def customer_zones(clientes: DataFrame, gazetteer: DataFrame, zones: DataFrame) -> DataFrame:
    """Source customer id -> repaired district and its zone id (null for unknown districts)."""
    repaired = repair_district(clientes.select("cliente_id", "distrito", "concelho"), gazetteer, out="_d")
    z = zones.select(F.col("distrito").alias("_d"), "zona_id")
    return repaired.join(z, "_d", "left").select("cliente_id", F.col("_d").alias("distrito"), "zona_id")


@dataclass
class OnlineFacts:
    facts: DataFrame
    rejects: DataFrame  # per (venda_id, produto_id) with reason and quantidade


def fact_sales_online(
    headers: DataFrame,
    lines: DataFrame,
    keys: DataFrame,
    products: DataFrame,
    cust_zones: DataFrame,
    grain: str = "line",
    save: bool = False,
) -> OnlineFacts:
    """Online facts for the given (already windowed) sale headers.

    ``keys`` maps cliente_id to sk, ``products`` is the product dimension and
    ``cust_zones`` maps cliente_id to zona_id. ``grain='line'`` gives one row
    per (sale, product) with its units; ``grain='basket'`` gives one row per
    sale: its first product (smallest line id) with the basket's line count.
    ``save`` stores the judged rows once, for callers that read facts and rejects.
    """
    hdr = headers.select("venda_id", F.col("data_venda").alias("data"), "cliente_id")
    if grain == "basket":
        basket = collapse_basket(lines.join(headers.select("venda_id"), "venda_id", "left_semi"))
        facts = basket.join(hdr, "venda_id")
    elif grain == "line":
        # One join brings each line its header; the count per (sale, product)
        # then runs on the join's partitioning by sale, before the lookups.
        dated = lines.select("venda_id", "produto_id").join(hdr, "venda_id")
        facts = dated.groupBy("venda_id", "produto_id", "data", "cliente_id").agg(
            F.count(F.lit(1)).cast("int").alias("quantidade")
        )
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return judge_online_lines(facts, keys, products, cust_zones, save)


def judge_online_lines(
    lines: DataFrame, keys: DataFrame, products: DataFrame, cust_zones: DataFrame, save: bool = False
) -> OnlineFacts:
    """Turn counted lines ``(venda_id, produto_id, data, cliente_id, quantidade)`` into facts or rejects."""
    facts = lines.join(keys, "cliente_id", "left")
    prod = products.select("produto_id", F.col("preco").alias("precounitario"), F.lit(True).alias("_found"))
    facts = facts.join(prod, "produto_id", "left")
    facts = facts.join(cust_zones.select("cliente_id", "zona_id"), "cliente_id", "left")
    reason = first_failure(
        [
            (NO_CUSTOMER_KEY, F.col("sk").isNull()),
            (UNKNOWN_PRODUCT, F.col("_found").isNull()),
            (NO_ZONE, F.col("zona_id").isNull()),
        ]
    )
    tagged = facts.withColumn("reason", reason)
    if save:
        tagged = save_rows(tagged)
    ok = tagged.where(F.col("reason").isNull()).select(
        "venda_id",
        "produto_id",
        F.col("sk").alias("cliente_id"),
        "data",
        "zona_id",
        F.lit(ONLINE).alias("fonte_id"),
        "quantidade",
        "precounitario",
    )
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "venda_id", "produto_id", F.col("cliente_id").alias("cliente_origem"), "sk", "data", "quantidade", "reason"
    )
    return OnlineFacts(ok, bad)


@dataclass
class StoreFacts:
    facts: DataFrame
    line_rejects: DataFrame  # ficheiro, linha, reason
    position_rejects: DataFrame  # ficheiro, linha, pos, reason


def store_membership(store: DataFrame, store_xwalk: DataFrame, valid_keys: DataFrame) -> DataFrame:
    """(ficheiro, linha, sk, member) for store lines: the store id's SK and whether it is a valid customer."""
    ids = store.select("ficheiro", "linha", strip("cliente_id").alias("source_id"))
    xw = store_xwalk.select("source_id", "sk")
    valid = valid_keys.select(F.col("cliente_id").alias("sk")).distinct().withColumn("_valid", F.lit(True))
    keyed = ids.join(xw, "source_id", "left").join(valid, "sk", "left")
    return keyed.select("ficheiro", "linha", "sk", F.coalesce("_valid", F.lit(False)).alias("member"))


def fact_sales_store(
    store: DataFrame,
    gazetteer: DataFrame,
    store_xwalk: DataFrame,
    valid_keys: DataFrame,
    zones: DataFrame,
    products: DataFrame,
    save: bool = False,
) -> StoreFacts:
    """Store facts priced from each sale's own list, one reason per rejected line or position.

    The list cells of ``store`` may be texts or arrays that are parsed already. ``save`` stores
    the parsed lines, the judged positions and the facts once, for callers that read them again.
    """
    elements = lambda name: F.col(name) if isinstance(store.schema[name].dataType, ArrayType) else parse_list(name)
    lines = store.select(
        "ficheiro",
        "linha",
        "vendas_id",
        "cliente_id",
        "distrito",
        "concelho",
        parse_event_date("data").alias("data"),
        elements("produtos_id").alias("_ids"),
        elements("produtos_preco").alias("_prices"),
    )
    line_reason = first_failure(
        [(BAD_DATE, F.col("data").isNull()), (UNEQUAL_LISTS, F.size("_ids") != F.size("_prices"))]
    )
    lines = lines.withColumn("reason", line_reason)
    if save:
        lines = save_rows(lines)
    line_rejects = lines.where(F.col("reason").isNotNull()).select("ficheiro", "linha", "reason")
    ok_lines = lines.where(F.col("reason").isNull()).drop("reason")

    member = store_membership(store, store_xwalk, valid_keys)
    ok_lines = ok_lines.join(member, ["ficheiro", "linha"], "left")
    ok_lines = repair_district(ok_lines, gazetteer, out="_d", fallback=None)
    z = zones.select(F.col("distrito").alias("_d"), "zona_id")
    ok_lines = ok_lines.join(z, "_d", "left")

    pos = ok_lines.select(
        "ficheiro", "linha", "vendas_id", "sk", "member", "zona_id", "data",
        F.posexplode_outer(F.arrays_zip(F.col("_ids").alias("i"), F.col("_prices").alias("p"))).alias("pos", "_e"),
    )
    pos = pos.select(
        "ficheiro", "linha", F.col("pos").cast("int").alias("pos"), "sk", "member", "zona_id", "data",
        to_whole("vendas_id").alias("venda_id"),
        to_whole(F.col("_e")["i"]).alias("produto_id"),
        to_money(F.col("_e")["p"]).alias("precounitario"),
    )
    known = products.select("produto_id").distinct().withColumn("_found", F.lit(True))
    pos = pos.join(known, "produto_id", "left")
    reason = first_failure(
        [
            (NOT_MEMBER, ~F.col("member")),
            (BAD_DISTRICT, F.col("zona_id").isNull()),
            (STORE_UNKNOWN_PRODUCT, F.col("_found").isNull()),
            (NULL_PRICE_OR_SALE, F.col("precounitario").isNull() | F.col("venda_id").isNull()),
        ]
    )
    pos = pos.withColumn("reason", reason)
    if save:
        pos = save_rows(pos)
    position_rejects = pos.where(F.col("reason").isNotNull()).select("ficheiro", "linha", "pos", "produto_id", "reason")
    accepted = pos.where(F.col("reason").isNull())
    facts = accepted.groupBy(
        "venda_id", F.col("sk").alias("cliente_id"), "produto_id", "zona_id", "data", "precounitario"
    ).agg(F.count(F.lit(1)).cast("int").alias("quantidade"))
    facts = facts.select(
        "venda_id", "produto_id", "cliente_id", "data", "zona_id", F.lit(STORE).alias("fonte_id"), "quantidade", "precounitario"
    )
    return StoreFacts(save_rows(facts) if save else facts, line_rejects, position_rejects)
