"""Prepare a document corpus for training: filter, clean, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which ``run`` writes
as Parquet and reads again as the next stage's documents. ``folder`` holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.decontamination import find_benchmark_items
from armazem.llm.line_templates import drop_recurring_lines
from armazem.llm.near_duplicates import near_duplicates
from armazem.llm.pieces import encode_pieces
from armazem.llm.quality import judge_quality
from armazem.llm.queries import quality_model, read_piece_model
from armazem.session import cut_lineage, new_folder

#: Lists of ids up to this length are broadcast; longer ones are joined by shuffle.
BROADCAST_IDS = 100_000


def _chosen(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = cut_lineage(ids.distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    rows = docs.select(F.struct("*").alias("document"), "text", "source", "lang")
    return judge_quality(rows, quality_model(spark, folder)).where("accepted").select("document.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take recurring lines out of the texts."""
    cleaned = drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _chosen(docs, near_duplicates(docs).where("not kept").select("doc_id"), "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _chosen(docs, leaks.select("doc_id"), "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts into subword pieces; ``decoded`` is what they decode to."""
    return encode_pieces(docs, read_piece_model())


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; every stage's rows go to the shared work folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
