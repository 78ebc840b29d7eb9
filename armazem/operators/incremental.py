"""Incremental extraction: high-water marks, date windows and child deltas.

Window bounds are literals, so Catalyst pushes them into the Parquet scan.
The Spark driver only ever sees scalar marks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armazem.functions.dates import parse_event_date
from armazem.operators.keys import number_rows

FLOOR_DATE = dt.date(1900, 1, 1)
# Rows per bucket when computing running maxima in entry order.
_RUN_BUCKET = 1 << 16


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def high_watermark(fact: DataFrame | None, date_col: str = "data", where: Column | None = None) -> dt.date:
    """Latest ``date_col`` of the fact rows (optionally filtered), or 1900-01-01."""
    if fact is None:
        return FLOOR_DATE
    rows = fact if where is None else fact.where(where)
    value = rows.agg(F.max(date_col)).first()[0]
    return value if value is not None else FLOOR_DATE


def needs_backfill(fact: DataFrame | None) -> bool:
    """Store history is loaded only while the sales fact is missing or empty."""
    return fact is None or fact.isEmpty()


def in_window(c: Column, mark: str | dt.date, cutoff: str | dt.date) -> Column:
    """mark < c < cutoff, both bounds excluded."""
    return (c > F.lit(as_date(mark))) & (c < F.lit(as_date(cutoff)))


def sales_delta(vendas: DataFrame, mark: str | dt.date, cutoff: str | dt.date, date_col: str = "data_venda") -> DataFrame:
    """Sale headers strictly between the mark and the cutoff."""
    return vendas.where(in_window(F.col(date_col), mark, cutoff))


def reviews_delta(reviews: DataFrame, mark: str | dt.date, cutoff: str | dt.date) -> DataFrame:
    """Reviews dated strictly inside the window, plus those whose date does not parse."""
    d = parse_event_date("data")
    parsed = reviews.withColumn("data_parsed", d)
    return parsed.where(in_window(F.col("data_parsed"), mark, cutoff) | F.col("data_parsed").isNull())


def child_delta(lines: DataFrame, headers: DataFrame, key: str = "venda_id") -> DataFrame:
    """Child rows whose parent key is among the extracted headers."""
    return lines.join(headers.select(key), key, "left_semi").select(*lines.columns)


def late_entries(df: DataFrame, entry_order: str, date_col: str) -> DataFrame:
    """Rows dated before the latest date of any row entered earlier.

    Adds ``prior_max`` and ``lag_days``. Entry order is made dense first, and
    the running maximum is computed per bucket of entry positions plus a
    running maximum across buckets, so no window holds more than one bucket.
    """
    dense = number_rows(df, [entry_order], "_rank")
    dense = dense.withColumn("_bucket", F.floor((F.col("_rank") - 1) / _RUN_BUCKET))
    within = Window.partitionBy("_bucket").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    dense = dense.withColumn("_prior_in", F.max(date_col).over(within))
    buckets = dense.groupBy("_bucket").agg(F.max(date_col).alias("_bmax"))
    across = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("_bucket", F.max("_bmax").over(across).alias("_prior_buckets"))
    joined = dense.join(buckets, "_bucket", "left")
    prior = F.greatest("_prior_in", "_prior_buckets")
    out = joined.withColumn("prior_max", prior).where(F.col(date_col) < F.col("prior_max"))
    return out.withColumn("lag_days", F.datediff("prior_max", date_col).cast("int")).drop(
        "_rank", "_bucket", "_prior_in", "_prior_buckets"
    )
