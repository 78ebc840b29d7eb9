"""Approximate aggregates for dashboards at scale.

All of them are mergeable aggregate buffers (HyperLogLog++, Greenwald-Khanna
quantile summaries) that Spark combines map-side, so the shuffle carries one
small buffer per group and partition whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per(df: DataFrame, group: str, value: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(group, estimate of distinct values) with the given relative standard deviation."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("customers"))


def weighted_quantiles(
    df: DataFrame, group: str, value: str, weight: str, probs: tuple[float, ...] = (0.5, 0.9), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """(group, units, q...) where each row counts ``weight`` times.

    Rows are expanded to one entry per unit before a quantile summary that
    only returns observed values; ``units`` is the exact total weight.
    """
    units = df.select(group, value, F.explode(F.array_repeat(F.col(value), F.col(weight).cast("int"))).alias("_v"))
    q = F.percentile_approx("_v", list(probs), accuracy)
    out = units.groupBy(group).agg(F.count(F.lit(1)).alias("units"), q.alias("_q"))
    return out.select(group, "units", *[F.col("_q")[i].cast("double").alias(f"p{int(p * 100)}") for i, p in enumerate(probs)])


def frequent_items(df: DataFrame, item: str, total: int, min_share: float = 0.001) -> DataFrame:
    """(item, count) for items listed by at least ``min_share`` of ``total`` rows.

    Counts come from a hash aggregate with map-side combining, so they are
    exact and every item above the share is present; items below it are
    left out.
    """
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias("reviews"))
    return counts.where(F.col("reviews") >= F.lit(total * min_share))
