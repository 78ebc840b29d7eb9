"""The intermediate results of a first load over one source folder, built lazily.

Each stage is computed at most once per :class:`Stages` object and reused by
the stages after it, mirroring the order of an initial cycle: online
customers, store customers, products, zones, sales, then reviews. Job
entry points use it to expose any intermediate result on its own.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.dates import parse_event_date
from armazem.operators.incremental import FLOOR_DATE, as_date, reviews_delta, sales_delta
from armazem.plans import customers as C
from armazem.plans import products as P
from armazem.plans import reviews as R
from armazem.plans import sales as V
from armazem.plans.conformed import dim_zone, observed_dates
from armazem.session import save_rows
from armazem.sources.store_csv import read_store_csv
from armazem.sources.tables import Sources

DEFAULT_CUTOFF = dt.date(2026, 1, 1)


class Stages:
    """Lazy intermediate frames of a first load from ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, mark: str | dt.date = FLOOR_DATE, cutoff: str | dt.date = DEFAULT_CUTOFF):
        self.spark = spark
        self.src = Sources(spark, folder)
        self.mark = as_date(mark)
        self.cutoff = as_date(cutoff)

    # -- customers -----------------------------------------------------------
    @cached_property
    def online(self) -> C.OnlineCustomers:
        return C.build_online_customers(self.src.clientes, self.src.concelhos)

    @cached_property
    def store(self) -> DataFrame:
        return save_rows(read_store_csv(self.src.vendas_loja))

    @cached_property
    def store_customers(self) -> C.StoreCustomers:
        r = self.online.resolution
        return C.build_store_customers(self.store, self.src.concelhos, r.registry, r.high_water)

    @cached_property
    def crosswalk(self) -> DataFrame:
        online = C.online_crosswalk(self.online.rows)
        sc = self.store_customers
        return online.unionByName(C.store_crosswalk(sc.lines, sc.triage))

    @cached_property
    def customers(self) -> DataFrame:
        """Merged customer dimension: online rows plus new store rows."""
        return self.online.dimension.unionByName(self.store_customers.dimension)

    @cached_property
    def valid_customer_keys(self) -> DataFrame:
        keep = self.store_customers.triage.where(F.col("action") == C.KEEP).select(F.col("sk").alias("cliente_id"))
        return self.online.dimension.select("cliente_id").unionByName(keep)

    # -- products ------------------------------------------------------------
    @cached_property
    def products_online(self) -> DataFrame:
        return P.dim_product_online(self.src.produtos)[0]

    @cached_property
    def store_lines(self) -> P.StoreLines:
        return P.explode_store_lines(P.parse_list_cells(self.store))

    @cached_property
    def store_products(self) -> P.StoreProducts:
        return P.dim_product_store(self.store_lines.positions)

    @cached_property
    def catalogue(self) -> DataFrame:
        return save_rows(P.product_union(self.products_online, self.store_products.dimension))

    # -- zones and dates ---------------------------------------------------
    @cached_property
    def zones(self) -> DataFrame:
        districts = [
            self.online.rows.select("distrito", F.col("_ord").alias("_order")),
            self.store_customers.lines.select("distrito", F.col("_ord").alias("_order")),
        ]
        return dim_zone(districts)

    @cached_property
    def online_zones(self) -> DataFrame:
        return dim_zone([self.online.rows.select("distrito", F.col("_ord").alias("_order"))])

    @cached_property
    def headers(self) -> DataFrame:
        return sales_delta(self.src.vendas, self.mark, self.cutoff)

    @cached_property
    def reviews_delta(self) -> DataFrame:
        return reviews_delta(self.src.reviews, self.mark, self.cutoff)

    @cached_property
    def observed(self) -> DataFrame:
        return observed_dates(
            [
                self.headers.select("data_venda"),
                self.store.select(parse_event_date("data").alias("data")),
                self.reviews_delta.select("data_parsed"),
            ]
        )

    # -- sales -------------------------------------------------------------
    @cached_property
    def stubs(self) -> DataFrame:
        online_x = C.online_crosswalk(self.online.rows)
        return C.stub_unknown_customers(self.src.vendas, online_x, self.online.resolution.high_water)

    def online_facts(self, products: DataFrame | None = None) -> V.OnlineFacts:
        keys = V.customer_keys(C.online_crosswalk(self.online.rows), self.stubs)
        cz = V.customer_zones(self.src.clientes, self.src.concelhos, self.zones)
        prods = self.products_online if products is None else products
        return V.fact_sales_online(self.headers, self.src.venda_produto, keys, prods, cz)

    @cached_property
    def store_facts(self) -> V.StoreFacts:
        xw = self.crosswalk.where(F.col("source") == "loja")
        return V.fact_sales_store(self.store, self.src.concelhos, xw, self.valid_customer_keys, self.zones, self.catalogue)

    # -- reviews -----------------------------------------------------------
    @cached_property
    def registry(self) -> DataFrame:
        return self.store_customers.resolution.registry

    @cached_property
    def validated(self) -> DataFrame:
        return save_rows(R.validate_reviews(self.reviews_delta, self.registry, self.customers, self.zones, self.catalogue))

    @cached_property
    def review_load(self) -> R.ReviewLoad:
        return R.build_reviews(self.validated, self.src.palavras_vazias, self.src.lexico)
