"""Customer dimension: cleaning, identity, survivorship, triage and crosswalks.

Online customers come from a full snapshot of the shop database; store
customers are derived from the sale rows of the CSV exports. Both channels
share one identity registry, so a person known online keeps their key when
they buy in a store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.functions.dates import parse_birth_date
from armazem.functions.numbers import coerce_whole
from armazem.functions.text import (
    CUSTOMER_SENTINELS,
    PRODUCT_SENTINELS,
    SHORT_SENTINELS,
    compose_name,
    cut,
    email_key,
    email_value,
    nullify,
    strip,
)
from armazem.operators.identity import Resolution, resolve_online_identity, resolve_store_identity
from armazem.operators.keys import number_rows
from armazem.operators.lookups import UNKNOWN_DISTRICT, repair_district
from armazem.operators.merge import survivorship
from armazem.operators.quality import split_by_rules
from armazem.session import save_rows

NAMELESS = "Cliente SQL incompleto"
NEW_INCOMPLETE = "CSV: Cliente NOVO incompleto"
DEFAULT_EMAIL = "n/a"
DEFAULT_GENDER = "Desconhecido"

KEEP, SKIP_UPDATE, QUARANTINE = "keep", "skip_update", "quarantine"

DIM_COLUMNS = ("cliente_id", "nome", "email", "data_nascimento", "nif", "genero", "distrito")
_GOLDEN = ("nome", "email", "data_nascimento", "genero", "distrito")


def nif_key(raw) -> F.Column:
    """Tax number as a match key: the coerced number when positive, else null."""
    n = coerce_whole(raw)
    return F.when(n > 0, n)


def online_customer_rows(clientes: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One cleaned row per online customer row, ordered by ``_ord`` = cliente_id."""
    rows = repair_district(clientes, gazetteer, out="_distrito", fallback=UNKNOWN_DISTRICT)
    return rows.select(
        F.col("cliente_id").alias("_ord"),
        "cliente_id",
        nif_key(F.col("nif")).alias("nif_key"),
        email_key("email").alias("email_key"),
        cut(nullify("nome", CUSTOMER_SENTINELS)).alias("nome"),
        email_value("email", CUSTOMER_SENTINELS).alias("email"),
        "data_nascimento",
        nullify("genero", CUSTOMER_SENTINELS).alias("genero"),
        F.col("_distrito").alias("distrito"),
    ).withColumn("nif", F.coalesce("nif_key", F.lit(0).cast("bigint")))


def store_customer_lines(store: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One cleaned customer row per store data line, ordered by ``_ord`` = (ficheiro, linha)."""
    rows = repair_district(store, gazetteer, out="_distrito", fallback=None)
    source = strip("cliente_id")
    return rows.select(
        "ficheiro",
        "linha",
        F.struct("ficheiro", "linha").alias("_ord"),
        F.when(source != "", source).alias("source_id"),
        nif_key(F.col("nif")).alias("nif_key"),
        email_key("email").alias("email_key"),
        compose_name("primeiro_nome", "ultimo_nome").alias("nome"),
        email_value("email", PRODUCT_SENTINELS).alias("email"),
        parse_birth_date("data_nascimento").alias("data_nascimento"),
        nullify("genero", SHORT_SENTINELS).alias("genero"),
        F.col("_distrito").alias("distrito"),
    ).withColumn("nif", F.coalesce("nif_key", F.lit(0).cast("bigint")))


@dataclass
class OnlineCustomers:
    rows: DataFrame  # cleaned rows with sk
    resolution: Resolution
    golden: DataFrame  # one record per sk
    dimension: DataFrame  # accepted dimension rows
    rejects: DataFrame  # nameless records with reason


def customer_survivorship(rows_with_sk: DataFrame, order: str = "_ord") -> DataFrame:
    """Golden record per sk: first non-null value per column in row order, highest NIF."""
    return survivorship(rows_with_sk, "sk", order, _GOLDEN, ["nif"])


def dim_customer_online(golden: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dimension rows, rejects): nameless records rejected, defaults filled."""
    ok, bad = split_by_rules(golden, [(NAMELESS, F.col("nome").isNull())])
    dim = ok.select(
        F.col("sk").alias("cliente_id"),
        "nome",
        F.coalesce("email", F.lit(DEFAULT_EMAIL)).alias("email"),
        "data_nascimento",
        "nif",
        F.coalesce("genero", F.lit(DEFAULT_GENDER)).alias("genero"),
        F.coalesce("distrito", F.lit(UNKNOWN_DISTRICT)).alias("distrito"),
    )
    return dim, bad


def build_online_customers(
    clientes: DataFrame,
    gazetteer: DataFrame,
    registry: DataFrame | None = None,
    high_water: int = 0,
    known: DataFrame | None = None,
) -> OnlineCustomers:
    """Resolve, merge and validate online customers.

    ``known`` is a stored crosswalk ``(source_id, sk)`` of online ids: those
    ids keep their SK and are not resolved again. Cleaned rows, keyed rows and
    golden records are each saved once, as many later steps read them.
    """
    rows = save_rows(online_customer_rows(clientes, gazetteer))
    if known is not None:
        known_ids = known.select(F.col("source_id").cast("bigint").alias("cliente_id"), F.col("sk").alias("_known_sk"))
        rows = rows.join(known_ids, "cliente_id", "left")
        fresh = rows.where(F.col("_known_sk").isNull()).drop("_known_sk")
        res = resolve_online_identity(fresh, registry, high_water)
        resolved = fresh.join(res.keys, "_ord")
        carried = rows.where(F.col("_known_sk").isNotNull()).withColumnRenamed("_known_sk", "sk")
        with_sk = resolved.unionByName(carried)
    else:
        res = resolve_online_identity(rows, registry, high_water)
        with_sk = rows.join(res.keys, "_ord")
    with_sk = save_rows(with_sk)
    golden = save_rows(customer_survivorship(with_sk))
    dim, rejects = dim_customer_online(golden)
    return OnlineCustomers(with_sk, res, golden, dim, rejects)


@dataclass
class StoreCustomers:
    lines: DataFrame  # cleaned lines with sk
    resolution: Resolution
    triage: DataFrame  # one record per sk with action
    dimension: DataFrame  # new complete customers
    rejects: DataFrame  # new incomplete customers with reason


def triage_store_customers(lines_with_sk: DataFrame, online_high_water: int) -> DataFrame:
    """Per store sk: golden record and action keep / skip_update / quarantine."""
    golden = survivorship(lines_with_sk, "sk", "_ord", _GOLDEN, ["nif"])
    complete = (
        F.col("nome").isNotNull() & F.col("distrito").isNotNull()
        & F.col("data_nascimento").isNotNull() & F.col("genero").isNotNull()
    )
    action = (
        F.when(complete, F.lit(KEEP))
        .when(F.col("sk") <= F.lit(online_high_water), F.lit(SKIP_UPDATE))
        .otherwise(F.lit(QUARANTINE))
    )
    return golden.select("sk", action.alias("action"), "nome", "email", "data_nascimento", "nif", "genero", "distrito")


def kept_store_customers(triage: DataFrame) -> DataFrame:
    """Every store customer with a complete record as a dimension row, known online or not."""
    return triage.where(F.col("action") == KEEP).select(
        F.col("sk").alias("cliente_id"),
        "nome",
        F.coalesce("email", F.lit(DEFAULT_EMAIL)).alias("email"),
        "data_nascimento",
        "nif",
        "genero",
        "distrito",
    )


def dim_customer_store(triage: DataFrame, online_high_water: int) -> tuple[DataFrame, DataFrame]:
    """(new complete customers as dimension rows, new incomplete customers with reason)."""
    dim = kept_store_customers(triage).where(F.col("cliente_id") > F.lit(online_high_water))
    rejects = triage.where(F.col("action") == QUARANTINE).withColumn("reason", F.lit(NEW_INCOMPLETE))
    return dim, rejects


def build_store_customers(store: DataFrame, gazetteer: DataFrame, registry: DataFrame, high_water: int) -> StoreCustomers:
    """Resolve store customers against the registry left by the online pass, then triage them.

    As for online customers, each result that later steps share is saved once.
    """
    lines = save_rows(store_customer_lines(store, gazetteer))
    res = resolve_store_identity(lines, registry, high_water)
    with_sk = save_rows(lines.join(res.keys, "_ord"))
    triage = save_rows(triage_store_customers(with_sk, high_water))
    dim, rejects = dim_customer_store(triage, high_water)
    return StoreCustomers(with_sk, res, triage, dim, rejects)


def online_crosswalk(rows_with_sk: DataFrame) -> DataFrame:
    """(source 'online', source_id, sk) for every online customer row."""
    return rows_with_sk.select(
        F.lit("online").alias("source"), F.col("cliente_id").cast("string").alias("source_id"), "sk"
    ).dropDuplicates(["source_id"])


def store_crosswalk(lines_with_sk: DataFrame, triage: DataFrame) -> DataFrame:
    """(source 'loja', source_id, sk of the id's earliest line), quarantined SKs left out."""
    per_id = (
        lines_with_sk.where(F.col("source_id").isNotNull())
        .groupBy("source_id")
        .agg(F.min_by("sk", "_ord").alias("sk"))
    )
    bad = triage.where(F.col("action") == QUARANTINE).select("sk")
    return per_id.join(bad, "sk", "left_anti").select(F.lit("loja").alias("source"), "source_id", "sk")


def stub_unknown_customers(vendas: DataFrame, crosswalk: DataFrame, high_water: int) -> DataFrame:
    """New SKs, in ascending id order after ``high_water``, for sale customers the crosswalk lacks."""
    known = crosswalk.where(F.col("source") == "online").select(F.col("source_id").cast("bigint").alias("cliente_id"))
    unknown = vendas.where(F.col("cliente_id").isNotNull()).select("cliente_id").distinct().join(known, "cliente_id", "left_anti")
    return number_rows(unknown, ["cliente_id"], "sk", high_water).select("cliente_id", "sk")
