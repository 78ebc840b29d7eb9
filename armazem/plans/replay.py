"""Second chances for quarantined sales whose product was unknown at the time.

A reject stays open until a replay settles it. The payload holds all that the rules need,
so a replay reads the quarantine and not the sales. A line that passes becomes a fact and
its reject is closed; one that now fails another rule is closed and quarantined again under
that rule; one that fails as before is left alone. A second replay finds nothing to do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.operators.merge import new_rows
from armazem.plans import products as P
from armazem.plans import sales as V
from armazem.session import save_rows
from armazem.sources.store_csv import read_store_csv
from armazem.sources.tables import Sources
from armazem.sources.warehouse import Warehouse, new_run_id

ENTITY = "venda_online"
PAYLOAD = "venda_id long, produto_id long, cliente_origem long, data date, quantidade int"


def load_store_catalogue(spark: SparkSession, src: Sources, root: str, run_id: str | None = None) -> None:
    """Add the products that only store sales know to the product dimension."""
    wh, run = Warehouse(spark, root), run_id or new_run_id()
    lines = P.explode_store_lines(P.parse_list_cells(save_rows(read_store_csv(src.vendas_loja))))
    found = P.dim_product_store(lines.positions).dimension
    wh.append("dimproduto", new_rows(found, wh.read("dimproduto"), "produto_id"), run)
    wh.publish(run, None)


def replay_sales(spark: SparkSession, src: Sources, root: str, run_id: str | None = None) -> DataFrame:
    """Judge the online sale lines quarantined for an unknown product again; returns the facts appended."""
    wh, run = Warehouse(spark, root), run_id or new_run_id()
    rejects = wh.read_quarantine().where((F.col("entity") == ENTITY) & (F.col("reason") == V.UNKNOWN_PRODUCT))
    lines = save_rows(rejects.select("entity", "source_key", "run_id", "payload", F.from_json("payload", PAYLOAD).alias("line")))
    counted = lines.select("line.*").withColumnRenamed("cliente_origem", "cliente_id")
    keys = V.customer_keys(wh.read_crosswalk()).join(wh.read("dimcliente").select(F.col("cliente_id").alias("sk")), "sk", "left_semi")
    zones = V.customer_zones(src.clientes, src.concelhos, wh.read("dimzona"))
    judged = V.judge_online_lines(counted, keys, wh.read("dimproduto"), zones, save=True)

    facts = save_rows(new_rows(judged.facts, wh.read("tfvendas"), ["fonte_id", "venda_id", "produto_id"]))
    failed = judged.rejects.where(F.col("reason") != V.UNKNOWN_PRODUCT)
    line_key = F.concat_ws(":", F.col("venda_id").cast("string"), F.col("produto_id").cast("string"))
    again = failed.select(line_key.alias("source_key"), "reason")
    settled = judged.facts.select(line_key.alias("source_key")).unionByName(again.select("source_key"))
    wh.append("tfvendas", facts, run)
    wh.close_rejects(lines.join(settled, "source_key", "left_semi"), run)
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    wh.quarantine(lines.select("entity", "source_key", "payload").join(again, "source_key"), run, at)
    wh.publish(run, None)
    return facts
