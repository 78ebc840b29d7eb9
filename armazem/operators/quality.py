"""Data-quality rules: ordered rejection reasons and warehouse constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.session import save_rows

Rule = tuple[str, Column]  # (reason text, condition that fails the row)


def first_failure(rules: Sequence[Rule]) -> Column:
    """Reason of the first failing rule, or null when every rule passes.

    A condition that evaluates to null counts as passing, so rules should be
    written to be explicit about missing values.
    """
    expr: Column = F.lit(None).cast("string")
    for reason, failed in reversed(list(rules)):
        expr = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def split_by_rules(df: DataFrame, rules: Sequence[Rule], reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``; each rejected row carries the first failing reason."""
    tagged = df.withColumn(reason, first_failure(rules))
    return tagged.where(F.col(reason).isNull()).drop(reason), tagged.where(F.col(reason).isNotNull())


def null_violations(df: DataFrame) -> Column:
    """True when any column of the row is null."""
    return F.greatest(*[F.col(c).isNull() for c in df.columns]) if len(df.columns) > 1 else F.col(df.columns[0]).isNull()


def constraint_flags(
    df: DataFrame,
    key: Sequence[str],
    foreign: Mapping[str, tuple[DataFrame, str]] | None = None,
) -> DataFrame:
    """Flag each row: ``_null`` (any null), ``_dup`` (shares its key), ``_orphan`` (missing parent).

    ``foreign`` maps a column to ``(dimension, dimension key column)``. The
    offending keys, usually few, are found first from the key columns alone and
    saved, so the rows themselves are joined with those and not with whole
    dimensions. ``df`` is read several times.
    """
    repeated = save_rows(df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    flagged = df.withColumn("_null", null_violations(df)).join(repeated, list(key), "left")
    flagged = flagged.withColumn("_dup", F.col("_n").isNotNull()).drop("_n")
    orphan: Column = F.lit(False)
    missing = None
    for col, (dim, dim_key) in (foreign or {}).items():
        absent = df.select(F.col(col).alias("_key")).distinct().join(dim.select(F.col(dim_key).alias("_key")), "_key", "left_anti")
        part = absent.where(F.col("_key").isNotNull()).select(F.lit(col).alias("_column"), F.col("_key").cast("string").alias("_key"))
        missing = part if missing is None else missing.unionByName(part)
    if missing is not None:
        missing = save_rows(missing)
    for i, col in enumerate(foreign or {}):
        keys = missing.where(F.col("_column") == col).select(F.col("_key").alias(f"_fk{i}"))
        flagged = flagged.join(keys, F.col(col).cast("string") == F.col(f"_fk{i}"), "left")
        orphan = orphan | F.col(col).isNull() | F.col(f"_fk{i}").isNotNull()
    flagged = flagged.withColumn("_orphan", orphan)
    return flagged.drop(*[f"_fk{i}" for i in range(len(foreign or {}))])
