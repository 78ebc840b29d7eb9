"""Current district per customer from the district-change feed, as a stream.

The feed is read with Structured Streaming. Each message is repaired
against the broadcast gazetteer; unknown districts are ignored. A stateful
aggregation keeps, per customer, the message with the latest change time
(ties: larger message id), so a late message never overwrites a newer change
and a redelivered message changes nothing; the result does not depend on
arrival order or batch boundaries.

Changed customers of each micro-batch are upserted into the current-district
table: the batch writes its own ``batch_id`` partition (a retried batch
overwrites it), and readers take the latest value per customer. The query's
checkpoint records which input files each batch consumed, so a restart
neither loses nor repeats a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armazem.operators.lookups import UNKNOWN_DISTRICT, repair_district
from armazem.sources.tables import SCHEMAS

CURRENT = T.StructType(
    [
        T.StructField("cliente_id", T.LongType()),
        T.StructField("best", T.StructType([
            T.StructField("alterado_em", T.TimestampNTZType()),
            T.StructField("mudanca_id", T.LongType()),
            T.StructField("distrito", T.StringType()),
        ])),
        T.StructField("batch_id", T.LongType()),
    ]
)


def latest_district(changes: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per cliente_id, the struct (alterado_em, mudanca_id, distrito) of its winning message."""
    repaired = repair_district(changes, gazetteer, out="_d", fallback=UNKNOWN_DISTRICT)
    usable = repaired.where(F.col("_d") != UNKNOWN_DISTRICT)
    return usable.groupBy("cliente_id").agg(
        F.max(F.struct("alterado_em", "mudanca_id", F.col("_d").alias("distrito"))).alias("best")
    )


def run_current_district(
    spark: SparkSession,
    feed_path: str,
    gazetteer: DataFrame,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Consume every available feed file (Parquet, change-feed schema) and upsert the target table."""
    feed = (
        spark.readStream.schema(SCHEMAS["mudancas_distrito"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_path)
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("cliente_id", "best", F.lit(batch_id).cast("long").alias("batch_id"))
        out.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    query = (
        latest_district(feed, gazetteer)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_current_district(spark: SparkSession, target: str) -> DataFrame:
    """(cliente_id, distrito, alterado_em): the latest upserted value per customer."""
    log = spark.read.schema(CURRENT).parquet(target)
    best = log.groupBy("cliente_id").agg(F.max("best").alias("best"))
    return best.select("cliente_id", F.col("best.distrito").alias("distrito"), F.col("best.alterado_em").alias("alterado_em"))
