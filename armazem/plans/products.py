"""Product dimension from the online catalogue and from store baskets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.functions.lists import parse_list
from armazem.functions.numbers import round_money, to_money, to_whole
from armazem.functions.text import PRODUCT_SENTINELS, SHORT_SENTINELS, cut, nullify
from armazem.operators.merge import keep_first, priority_union, survivorship
from armazem.operators.quality import split_by_rules
from armazem.session import save_rows

DEFAULT_BRAND = "Desconhecida"
DEFAULT_CATEGORY = "Sem Categoria"
DEFAULT_SUBCATEGORY = "Sem Subcategoria"

ONLINE_INCOMPLETE = "SQL: Produto incompleto"
NO_ID = "CSV: Produto sem ID"
STORE_INCOMPLETE = "CSV: Produto incompleto"
UNEQUAL_LISTS = "CSV: Listas de tamanho diferente"

DIM_COLUMNS = ("produto_id", "nome", "marca", "categoria", "subcategoria", "preco")

# Parallel list cells of a store sale and the attribute each one carries.
LIST_COLUMNS = {
    "produtos_id": "produto_id",
    "produtos_nome": "nome",
    "marca": "marca",
    "produto_categoria": "categoria",
    "produto_subcategoria": "subcategoria",
    "produtos_preco": "preco",
}


def _label(c: str, default: str) -> F.Column:
    v = nullify(cut(c), PRODUCT_SENTINELS)
    return F.coalesce(v, F.lit(default))


def fill_defaults(produtos: DataFrame) -> DataFrame:
    """(produto_id, marca, categoria, subcategoria) with the warehouse's default labels."""
    return produtos.select(
        "produto_id",
        _label("marca", DEFAULT_BRAND).alias("marca"),
        _label("produto_categoria", DEFAULT_CATEGORY).alias("categoria"),
        _label("produto_subcategoria", DEFAULT_SUBCATEGORY).alias("subcategoria"),
    )


def dim_product_online(produtos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dimension rows, rejects): cut text, default labels, prices rounded half to even."""
    rows = produtos.select(
        "produto_id",
        nullify(cut("produto_nome"), PRODUCT_SENTINELS).alias("nome"),
        _label("marca", DEFAULT_BRAND).alias("marca"),
        _label("produto_categoria", DEFAULT_CATEGORY).alias("categoria"),
        _label("produto_subcategoria", DEFAULT_SUBCATEGORY).alias("subcategoria"),
        round_money("produto_preco").alias("preco"),
    ).where(F.col("produto_id").isNotNull())
    rows = keep_first(rows, "produto_id", F.struct("produto_id", "nome", "preco"))
    ok, bad = split_by_rules(rows, [(ONLINE_INCOMPLETE, F.col("nome").isNull())])
    return ok.select(*DIM_COLUMNS), bad


def parse_list_cells(store: DataFrame, *others: str) -> DataFrame:
    """ficheiro, linha, any ``others`` and the six list cells of each store data line as arrays."""
    return store.select("ficheiro", "linha", *others, *[parse_list(c).alias(c) for c in LIST_COLUMNS])


def _equal_lengths(cols) -> F.Column:
    first = F.size(cols[0])
    cond = F.lit(True)
    for c in cols[1:]:
        cond = cond & (F.size(c) == first)
    return cond


@dataclass
class StoreLines:
    positions: DataFrame  # ficheiro, linha, pos and one text element per list
    rejects: DataFrame  # lines whose lists differ in length


def explode_store_lines(lists: DataFrame) -> StoreLines:
    """Unnest the six parallel lists by position; lines with unequal lengths are rejected.

    An empty basket gives one row with a null position and null elements.
    """
    cols = list(LIST_COLUMNS)
    equal = _equal_lengths([F.col(c) for c in cols])
    tagged = lists.withColumn("reason", F.when(~equal, F.lit(UNEQUAL_LISTS)))
    rejects = tagged.where(F.col("reason").isNotNull())
    ok = tagged.where(F.col("reason").isNull()).drop("reason")
    zipped = ok.select("ficheiro", "linha", F.arrays_zip(*[F.col(c) for c in cols]).alias("_z"))
    exploded = zipped.select("ficheiro", "linha", F.posexplode_outer("_z").alias("pos", "_e"))
    positions = exploded.select(
        "ficheiro",
        "linha",
        F.col("pos").cast("int").alias("pos"),
        *[F.col("_e")[c].alias(LIST_COLUMNS[c]) for c in cols],
    )
    return StoreLines(positions, rejects)


def round_prices(positions: DataFrame) -> DataFrame:
    """(ficheiro, linha, pos, raw, preco) with prices read exactly and rounded half to even."""
    return positions.select("ficheiro", "linha", "pos", F.col("preco").alias("raw"), to_money("preco").alias("preco"))


@dataclass
class StoreProducts:
    dimension: DataFrame
    missing_id: DataFrame  # positions without a numeric id
    incomplete: DataFrame  # ids without a name or price


def dim_product_store(positions: DataFrame) -> StoreProducts:
    """Rebuild a catalogue from basket positions: first non-null value per attribute and id."""
    typed = positions.select(
        "ficheiro",
        "linha",
        "pos",
        F.col("produto_id").alias("raw_id"),
        to_whole("produto_id").alias("produto_id"),
        *[nullify(cut(c), SHORT_SENTINELS).alias(c) for c in ("nome", "marca", "categoria", "subcategoria")],
        to_money("preco").alias("preco"),
    )
    missing = typed.where(F.col("produto_id").isNull()).withColumn("reason", F.lit(NO_ID))
    ided = typed.where(F.col("produto_id").isNotNull())
    order = F.struct("ficheiro", "linha", "pos")
    golden = survivorship(ided, "produto_id", order, ["nome", "marca", "categoria", "subcategoria", "preco"])
    golden = save_rows(golden)  # read for the dimension, the sales and the rejects
    ok, bad = split_by_rules(golden, [(STORE_INCOMPLETE, F.col("nome").isNull() | F.col("preco").isNull())])
    dim = ok.select(
        "produto_id",
        "nome",
        F.coalesce("marca", F.lit(DEFAULT_BRAND)).alias("marca"),
        F.coalesce("categoria", F.lit(DEFAULT_CATEGORY)).alias("categoria"),
        F.coalesce("subcategoria", F.lit(DEFAULT_SUBCATEGORY)).alias("subcategoria"),
        "preco",
    )
    return StoreProducts(dim, missing, bad)


def product_union(online: DataFrame, store: DataFrame) -> DataFrame:
    """Online rows win on a shared id; values are never mixed between the two rows."""
    return priority_union([online.select(*DIM_COLUMNS), store.select(*DIM_COLUMNS)], "produto_id")
