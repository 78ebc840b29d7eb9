"""Session helpers: the shared work folder, saved results and lineage cuts.

Every job that materialises intermediate state (identity rounds, numbered
rows, warehouse runs) writes it below the session's checkpoint directory,
which on a cluster names shared storage. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder path below the work root (not yet created)."""
    return f"{work_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Used after iterative rounds and before numbering rows, so that a lost
    executor recomputes from stored data instead of a long or
    non-deterministic lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def save_rows(df: DataFrame) -> DataFrame:
    """Store ``df`` once as Parquet in the shared folder and return the stored rows.

    Used for results that several later steps read: each step reads only the
    columns it needs, and Spark knows the size of what it joins. Unlike
    :func:`cut_lineage`, rows may come back in other partitions.
    """
    path = new_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
