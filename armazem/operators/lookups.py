"""Gazetteer and dimension lookups.

The gazetteer (district, municipality, priority) is a reference table of any
size: Spark picks the join from what it measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.functions.text import strip

UNKNOWN_DISTRICT = "Desconhecido"


def gazetteer_districts(gazetteer: DataFrame) -> DataFrame:
    """Case-insensitive district names: (_dkey lower-case, _dname gazetteer spelling)."""
    names = gazetteer.select(F.lower("distrito").alias("_dkey"), F.col("distrito").alias("_dname"))
    return names.groupBy("_dkey").agg(F.min("_dname").alias("_dname"))


def gazetteer_municipalities(gazetteer: DataFrame) -> DataFrame:
    """Municipality -> district; one listed under two districts takes the higher priority."""
    return gazetteer.groupBy(F.col("concelho").alias("_mkey")).agg(
        F.max_by("distrito", F.struct("prioridade", "distrito")).alias("_mname")
    )


def repair_district(
    df: DataFrame,
    gazetteer: DataFrame,
    district: str = "distrito",
    municipality: str = "concelho",
    out: str = "distrito_reparado",
    fallback: str | None = UNKNOWN_DISTRICT,
) -> DataFrame:
    """Add ``out``: the stripped district if the gazetteer knows it (any case), in its spelling;
    else the district of the exact municipality; else ``fallback`` (``None`` gives null)."""
    key = F.lower(strip(F.col(district)))
    with_d = df.withColumn("_dkey", key).join(gazetteer_districts(gazetteer), "_dkey", "left")
    with_m = with_d.withColumn("_mkey", F.col(municipality)).join(gazetteer_municipalities(gazetteer), "_mkey", "left")
    fb: Column = F.lit(fallback).cast("string")
    return with_m.withColumn(out, F.coalesce("_dname", "_mname", fb)).drop("_dkey", "_dname", "_mkey", "_mname")
