"""Exact duplicates: texts that are the same once white space is taken out.

Texts are grouped by a 128-bit hash of their normal form and by the normal form itself.
Spark so compares the bytes inside each hash group, and a collision cannot join two
texts. Copies meet in the map-side aggregate, so a text that fills a third of the table
is shuffled once per task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.session import cut_lineage

#: Ids span this many values, so ``length * ID_SPAN - id`` orders by length, then by smaller id.
ID_SPAN = Decimal(1 << 64)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Name the row to keep of each group of equal texts: the longest original, then the smallest id.

    Texts are equal when they are identical after ASCII white space is deleted. Null counts
    as empty, and all empty texts are equal. Ids are integers.

    Returns one row per input row: the id column, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normal form, in lower-case hex).

    A row with a null id is counted but never chosen; a group of such rows alone has a null
    ``keep_id`` and keeps them all. Rows that repeat an id count as one document, so they are
    kept or dropped together. Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.length(text).alias("length"),
        F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("plain"),
    ).select("*", F.md5("plain").alias("hash"), F.sha2("plain", 256).alias("text_sha256"))
    length = F.when(F.col("id").isNotNull(), F.col("length"))
    rank = length.cast("decimal(12,0)") * F.lit(ID_SPAN) - F.col("id")
    groups = rows.groupBy("hash", "text_sha256", "plain").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(rank).alias("rank"), F.max(length).alias("longest")
    )
    keep = (F.col("longest").cast("decimal(12,0)") * F.lit(ID_SPAN) - F.col("rank")).cast("bigint")
    keepers = cut_lineage(groups.select("hash", "text_sha256", "group_size", keep.alias("keep_id")))
    return rows.select("id", "hash", "text_sha256").join(keepers, ["hash", "text_sha256"], "left").select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )
