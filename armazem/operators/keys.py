"""Surrogate keys: dense numbering in a given row order, without one-task windows.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order columns and sorted within
each partition; one small aggregate gives each partition's row count, and a
running sum over those counts (one row per partition) gives each partition's
offset. The numbered frame is checkpointed first, so both passes see the same
partitioning even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armazem.session import save_rows


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    offset: Column | int = 0,
) -> DataFrame:
    """Add ``name`` = offset + 1, offset + 2, ... following ``order`` (ties broken arbitrarily).

    ``offset`` may be a literal or a one-value column expression such as a
    stored maximum key; the result is a ``bigint``.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = save_rows(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_base"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", "_base", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    off = offset if isinstance(offset, Column) else F.lit(offset)
    numbered = tagged.join(F.broadcast(starts), "_part").withColumn(
        name, (off + F.col("_start") + (F.col("_mono") - F.col("_base")) + 1).cast("bigint")
    )
    return numbered.drop("_part", "_mono", "_base", "_start")
