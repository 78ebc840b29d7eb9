"""Corpus jobs: each reads whole tables from a folder and applies one operator.

Every function takes ``(spark, folder)``, where ``folder`` holds one Parquet dataset
per table, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.decontamination import find_benchmark_items
from armazem.llm.exact_duplicates import exact_duplicates
from armazem.llm.importance import resample_to_target
from armazem.llm.language import identify_language
from armazem.llm.licenses import scan_licenses
from armazem.llm.line_templates import drop_recurring_lines
from armazem.llm.near_duplicates import near_duplicates
from armazem.llm.pieces import encode_pieces
from armazem.llm.quality import fit_quality, judge_quality
from armazem.llm.repeated_passages import remove_repeated_passages
from armazem.llm.toxicity import fit_toxicity, score_toxicity
from armazem.llm.url_filter import filter_urls

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_piece_model(name: str = "piece_bpe_32k.model") -> bytes:
    """A SentencePiece model file from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def quality_model(spark: SparkSession, folder: str) -> bytes:
    """Classifier fitted on the labelled documents: good means high quality and not toxic."""
    labels = _table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return fit_quality(_table(spark, folder, "documents"), labels)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with its family."""
    return scan_licenses(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with up to 15 % of its words edited."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    return drop_recurring_lines(_table(spark, folder, "documents")).select("doc_id", "text", "n_lines_dropped")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Subword pieces of every document, and whether decoding them gives the text back."""
    docs = _table(spark, folder, "documents")
    coded = encode_pieces(docs, read_piece_model())
    return coded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed per document because an earlier one holds the same 13-word window."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2, similarity=0.8)


def _held_out():
    """A quarter of the documents, by a hash of the id, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    docs = _table(spark, folder, "documents")
    found = identify_language(docs, docs.where(~_held_out()))
    return found.select("doc_id", _held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "reliable")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return filter_urls(_table(spark, folder, "pages"), URL_RULES)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document and whether it is accepted."""
    return judge_quality(_table(spark, folder, "documents"), quality_model(spark, folder)).select("doc_id", "quality", "accepted")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document toward the benchmark texts, and the twentieth drawn by it."""
    drawn = resample_to_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with its offending sentences; a quarter of the ids is held out from learning."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs, _table(spark, folder, "labels").where(~_held_out()))
    scored = score_toxicity(docs, model, least=0.3)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "offending")
