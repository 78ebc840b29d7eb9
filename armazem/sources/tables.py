"""Raw source tables, read with explicit schemas.

The loader receives an online shop database (customers, products, sale
headers and sale lines), the store-sales CSV exports as text lines, review
documents, a district-change feed and three small fixed reference tables
(gazetteer, sentiment lexicon, stop words). Each lands as a Parquet dataset
named after its table; :class:`Sources` reads them lazily so that Catalyst
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armazem.operators.conform import conform_columns
from armazem.sources.store_csv import read_export_files

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
# Change-feed times are wall-clock values without a zone; reading them as
# timestamp_ntz keeps their calendar day independent of the session time zone.
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "clientes": _schema(
        ("cliente_id", L), ("nome", S), ("nif", S), ("email", S), ("data_nascimento", D),
        ("genero", S), ("concelho", S), ("distrito", S),
    ),
    "produtos": _schema(
        ("produto_id", L), ("produto_nome", S), ("marca", S), ("produto_categoria", S),
        ("produto_subcategoria", S), ("produto_preco", T.DecimalType(10, 2)),
    ),
    "vendas": _schema(("venda_id", L), ("data_venda", D), ("valor_total", T.DecimalType(10, 2)), ("cliente_id", L)),
    "venda_produto": _schema(("id", L), ("venda_id", L), ("produto_id", L)),
    "vendas_loja": _schema(("ficheiro", S), ("linha", L), ("texto", S)),
    "reviews": _schema(
        ("_id", S), ("data", S), ("email", S), ("id_produto", L), ("rating", S), ("review", S),
    ),
    "mudancas_distrito": _schema(
        ("mudanca_id", L), ("cliente_id", L), ("alterado_em", TS), ("distrito", S), ("concelho", S),
        ("recebido_em", TS),
    ),
    "concelhos": _schema(("distrito", S), ("concelho", S), ("prioridade", I)),
    "lexico": _schema(
        ("word", S), ("polarity", T.DecimalType(4, 3)), ("intensity", T.DecimalType(4, 3)), ("is_negator", B),
    ),
    "palavras_vazias": _schema(("word", S)),
}

def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table from ``folder/name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy handle on the source tables of one load.

    Tables given as DataFrames take the place of those in ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.given = given or {}

    def table(self, name: str) -> DataFrame:
        return self.given[name] if name in self.given else read_table(self.spark, self.folder, name)

    @cached_property
    def clientes(self) -> DataFrame:
        return self.table("clientes")

    @cached_property
    def produtos(self) -> DataFrame:
        return self.table("produtos")

    @cached_property
    def vendas(self) -> DataFrame:
        return self.table("vendas")

    @cached_property
    def venda_produto(self) -> DataFrame:
        return self.table("venda_produto")

    @cached_property
    def vendas_loja(self) -> DataFrame:
        return self.table("vendas_loja")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @cached_property
    def mudancas_distrito(self) -> DataFrame:
        return self.table("mudancas_distrito")

    @cached_property
    def concelhos(self) -> DataFrame:
        """Gazetteer."""
        return self.table("concelhos")

    @cached_property
    def lexico(self) -> DataFrame:
        """Sentiment lexicon."""
        return self.table("lexico")

    @cached_property
    def palavras_vazias(self) -> DataFrame:
        """Stop words."""
        return self.table("palavras_vazias")


def read_relational(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
) -> DataFrame:
    """A table of the shop database over JDBC, read in ``partitions`` ranges of ``partition_column``.

    Filters and column pruning on the result are pushed into the database query.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=properties
    )


def read_review_documents(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Review documents from JSON (an array per file when ``multiline``, else JSON Lines).

    The document id may arrive as ``{"$oid": ...}``; it is kept as its text.
    """
    raw_schema = T.StructType(
        [T.StructField("_id", T.StringType())] + [f for f in SCHEMAS["reviews"].fields if f.name != "_id"]
    )
    docs = spark.read.schema(raw_schema).option("multiLine", multiline).json(path)
    oid = F.get_json_object(F.col("_id"), "$.$oid")
    return docs.withColumn("_id", F.coalesce(oid, F.col("_id")))



#: Tables of the shop database, whose column names differ between deliveries.
SHOP_TABLES = ("clientes", "produtos", "vendas", "venda_produto")


def delivered_sources(spark: SparkSession, shop: str, exports: str, reviews: str, reference: str) -> Sources:
    """The sources of a load from the files that the systems deliver.

    ``shop`` holds one Parquet dataset per table of the shop database, under any of the
    column names in :data:`~armazem.operators.conform.ONLINE_ALIASES`; ``exports`` is the
    folder of the store CSV files, ``reviews`` a JSON file with an array of documents (or a
    folder of them), and ``reference`` the folder of the small reference tables. Anything
    missing is an error at once, never an empty source.
    """
    given = {
        "vendas_loja": read_export_files(spark, exports),
        "reviews": read_review_documents(spark, reviews),
    }
    for name in SHOP_TABLES:
        fields = SCHEMAS[name].fields
        table = conform_columns(spark.read.parquet(f"{shop.rstrip('/')}/{name}.parquet"), [f.name for f in fields])
        given[name] = table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    return Sources(spark, reference, given)
