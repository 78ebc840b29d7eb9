"""De-duplication, survivorship and set operations with explicit row order.

"First" always means smallest in an explicit order column. Survivors are
chosen with ``min_by`` aggregates rather than windows: the aggregate
combines partial results map-side, so a key holding a large share of the
rows is reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def survivorship(
    df: DataFrame,
    key: str | Sequence[str],
    order: str | Column,
    first_columns: Sequence[str],
    max_columns: Sequence[str] = (),
) -> DataFrame:
    """Golden record per key: first non-null value per column in ``order``; maxima for ``max_columns``.

    Columns are chosen independently, so one record may mix rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    o = _col(order)
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c) for c in first_columns]
    aggs += [F.max(F.col(c)).alias(c) for c in max_columns]
    return df.groupBy(*keys).agg(*aggs)


def keep_first(df: DataFrame, key: str | Sequence[str], order: str | Column) -> DataFrame:
    """The whole first row per key in ``order`` (a stable survivor, skew-safe)."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), _col(order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def priority_union(frames: Sequence[DataFrame], key: str | Sequence[str]) -> DataFrame:
    """Union of frames with the same columns; on a shared key the earlier frame's row wins."""
    ranked = None
    for rank, f in enumerate(frames):
        part = f.withColumn("_rank", F.lit(rank))
        ranked = part if ranked is None else ranked.unionByName(part)
    return keep_first(ranked, key, "_rank").drop("_rank")


def new_rows(df: DataFrame, stored: DataFrame | None, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``stored``; stored rows are never updated."""
    if stored is None:
        return df
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(stored.select(*keys).distinct(), keys, "left_anti").select(*df.columns)


def distinct_values(frames: Sequence[DataFrame], name: str) -> DataFrame:
    """Non-null distinct values of one column across several frames (each already projected)."""
    out = None
    for f in frames:
        part = f.toDF(name)
        out = part if out is None else out.unionByName(part)
    return out.where(F.col(name).isNotNull()).distinct()
