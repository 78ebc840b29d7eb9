"""Corrections of a loaded warehouse: sales that the shop has changed, and customers to be forgotten.

Both work as one run that readers see whole or not at all. Stored files are never changed, so
files of earlier runs still hold what was replaced or erased until their owner removes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.text import email_key
from armazem.operators.incremental import high_watermark, sales_delta
from armazem.operators.lookups import UNKNOWN_DISTRICT
from armazem.operators.merge import new_rows
from armazem.plans import customers as C
from armazem.plans import sales as V
from armazem.plans.conformed import dim_calendar, observed_dates
from armazem.plans.cycle import reject_rows, row_key
from armazem.session import save_rows
from armazem.sources.tables import Sources
from armazem.sources.warehouse import WITHDRAWN, Warehouse, new_run_id, split_registry

ONLINE_SALE = "venda_online"
#: Fields of quarantined rows that tell who a customer is.
PERSONAL = ("nome", "primeiro_nome", "ultimo_nome", "email", "nif", "data_nascimento", "genero", "distrito", "concelho")
ERASED_BIRTH = dt.date(1900, 1, 1)


def reload_sales(
    spark: SparkSession, src: Sources, root: str, first: dt.date, last: dt.date, run_id: str | None = None
) -> DataFrame:
    """Load the online sales from ``first`` to ``last`` again, in place of the stored ones.

    Returns ``venda_id, produto_id, quantity_before, quantity_after`` for every line whose
    stored quantity changes; 0 stands for no fact. Rejects of the period are judged anew too.
    Customers, products and zones keep their keys. Days after the last loaded sale are left
    to the next load. Summaries of earlier runs keep counting customers of deleted sales.
    """
    wh, run = Warehouse(spark, root), run_id or new_run_id()
    stored = wh.read("tfvendas")
    last = min(last, high_watermark(stored, "data", F.col("fonte_id") == V.ONLINE))
    day = dt.timedelta(days=1)
    headers = sales_delta(src.vendas, first - day, last + day)
    keys = V.customer_keys(wh.read_crosswalk()).join(wh.read("dimcliente").select(F.col("cliente_id").alias("sk")), "sk", "left_semi")
    zones = V.customer_zones(src.clientes, src.concelhos, wh.read("dimzona"))
    judged = V.fact_sales_online(headers, src.venda_produto, keys, wh.read("dimproduto"), zones, save=True)

    in_period = lambda column: column.between(F.lit(first), F.lit(last))
    line = ["venda_id", "produto_id"]
    before = stored.where((F.col("fonte_id") == V.ONLINE) & in_period(F.col("data"))).select(*line, F.col("quantidade").alias("_before"))
    both = before.join(judged.facts.select(*line, F.col("quantidade").alias("_after")), line, "full")
    quantity = lambda column: F.coalesce(column, F.lit(0))
    changes = save_rows(
        both.select(*line, quantity("_before").alias("quantity_before"), quantity("_after").alias("quantity_after"))
        .where("quantity_before != quantity_after")
    )

    rejected_on = F.get_json_object("payload", "$.data").cast("date")
    old = save_rows(wh.read_quarantine().where((F.col("entity") == ONLINE_SALE) & in_period(rejected_on)))
    wh.append("dimcalendario", dim_calendar(observed_dates([headers.select("data_venda")]), wh.read("dimcalendario")), run)
    wh.append("tfvendas", judged.facts, run)
    wh.replace_sales(V.ONLINE, first, last, run)
    wh.close_rejects(old, run)
    wh.quarantine(reject_rows(judged.rejects, ONLINE_SALE, row_key(*line)), run, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    wh.publish(run, None)
    return changes


def erase_customers(spark: SparkSession, requests: DataFrame, root: str, run_id: str | None = None) -> DataFrame:
    """Erase the personal data of the online customers in ``requests`` (``cliente_id`` of the shop).

    Their dimension rows keep the key, so facts and totals stay; everything else becomes a
    placeholder, and past districts are withdrawn. The identity registry forgets them, and
    quarantined rows about them lose all personal fields. Later loads neither restore the data
    nor give the customer a new key. Unknown ids are ignored. Returns the customer dimension.
    """
    wh, run = Warehouse(spark, root), run_id or new_run_id()
    crosswalk = wh.read_crosswalk()
    asked = requests.select(F.col("cliente_id").cast("string").alias("source_id"))
    keys = crosswalk.where("source = 'online'").join(asked, "source_id", "left_semi")
    erased = save_rows(keys.select(F.col("sk").alias("cliente_id")).distinct())
    registry, high_water = split_registry(wh.read_registry())
    by_sk = erased.withColumnRenamed("cliente_id", "sk")

    # Rejected customers are quarantined under their key, reviews with their author's address.
    rejects = wh.read_quarantine()
    customers = F.col("entity").isin("cliente_online", "cliente_loja")
    about = rejects.where(customers).join(erased.select(F.col("cliente_id").cast("string").alias("source_key")), "source_key", "left_semi")
    addresses = registry.where("key_type = 'email'").join(by_sk, "sk", "left_semi").select(F.col("key_value").alias("_email")).distinct()
    written = rejects.where(~customers).withColumn("_email", email_key(F.get_json_object("payload", "$.email")))
    about = save_rows(about.unionByName(written.join(addresses, "_email", "left_semi").drop("_email"), allowMissingColumns=True))
    fields = F.map_filter(F.from_json("payload", "map<string,string>"), lambda name, _: ~name.isin(*PERSONAL))

    rows = wh.read("dimcliente").join(erased, "cliente_id", "left_semi")
    blank = rows.select(
        "cliente_id", F.lit(C.DEFAULT_EMAIL).alias("nome"), F.lit(C.DEFAULT_EMAIL).alias("email"), F.lit(ERASED_BIRTH).alias("data_nascimento"),
        F.lit(0).alias("nif"), F.lit(C.DEFAULT_GENDER).alias("genero"), F.lit(UNKNOWN_DISTRICT).alias("distrito"),
    )
    wh.append("dimcliente", save_rows(blank), run)
    past = wh.read("dimclientehistorico").join(erased, "cliente_id", "left_semi")
    wh.append("dimclientehistorico", save_rows(past.withColumn(WITHDRAWN, F.lit(True))), run)
    wh.save_identity(registry.join(by_sk, "sk", "left_anti"), high_water, crosswalk, run)
    wh.close_rejects(about, run)
    wh.quarantine(about.withColumn("payload", F.to_json(fields)), run, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    wh.save_erased(new_rows(erased, wh.read_erased(), "cliente_id"), run)
    wh.publish(run, None)
    return wh.read("dimcliente")
