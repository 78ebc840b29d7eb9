"""Stored summaries of the facts, so that dashboards do not read the facts again.

After a load, the facts that it added are reduced to one distinct-count sketch per month and
district. Sketches of several loads merge without counting a customer twice, so a load only
summarises its own facts, also where these belong to earlier months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.sources.warehouse import Warehouse

#: Size of a sketch as a power of two; estimates are off by less than 1 % in two cases of three.
SKETCH_BITS = 14


def summarise_run(wh: Warehouse, run_id: str) -> None:
    """Store the summary of the sales that a published run added. Summarising a run again changes nothing."""
    facts = wh.read("tfvendas", [run_id]).join(wh.read("dimzona").select("zona_id", "distrito"), "zona_id")
    sketch = F.hll_sketch_agg("cliente_id", SKETCH_BITS).alias("customers")
    wh.save_customer_sketches(facts.groupBy(F.trunc("data", "month").alias("month"), "distrito").agg(sketch), run_id)


def active_customers(wh: Warehouse, months: int = 12) -> DataFrame:
    """Estimated customers with a sale in the ``months`` months that end with each month, per district.

    Answered from the stored summaries alone. Only months and districts with such a sale are
    listed, up to the last month with any sale.
    """
    stored = wh.read_customer_sketches()
    last = stored.agg(F.max("month")).first()[0]
    counts = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("_later")
    spread = stored.select("month", "distrito", "customers", counts).withColumn("month", F.add_months("month", F.col("_later")))
    return spread.where(F.col("month") <= F.lit(last)).groupBy(F.date_format("month", "yyyy-MM").alias("month"), "distrito").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers")
    )
