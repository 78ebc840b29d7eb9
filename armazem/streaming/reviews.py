"""Daily review sentiment from the review documents read as a stream.

A review's arrival time is its insertion time, encoded in the first eight hex
digits of its ``_id`` (Unix seconds, UTC); its event day is its parsed date.
Reviews with no event day are dropped, and so are late ones: arrival date
more than ``lateness_days`` after the event day. The rule is evaluated per
row, so the result does not depend on batch boundaries.

Kept reviews are aggregated per event day in an event-time window with a
watermark ``lateness_days + 1`` days behind the latest event seen, so a
day's row is emitted once no review that passes the rule can still arrive
for it. The watermark column never runs ahead of arrival time, hence it never
drops a row the rule keeps. Dropped late reviews are counted by a second
query. Both sinks write one ``batch_id`` partition per micro-batch.

Windows close in the micro-batch after the one that moved the watermark
past them; a bounded replay therefore ends with input that moves the
watermark (a later-dated review) followed by one more batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from armazem.functions.dates import parse_event_date
from armazem.operators.textmining import sentiment_expression
from armazem.sources.tables import SCHEMAS

SECONDS_PER_DAY = 86_400


def arrival_seconds(review_id: Column) -> Column:
    """Unix seconds of insertion: the first eight hex digits of the document id."""
    return F.conv(F.substring(review_id, 1, 8), 16, 10).cast("long")


def with_event_columns(reviews: DataFrame, lexicon: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Add day, arrival_day, late, polaridade and the watermark column ``_w`` (all UTC)."""
    secs = arrival_seconds(F.col("_id"))
    day = parse_event_date("data")
    arrival_day = F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))
    event_secs = F.unix_date(day).cast("long") * SECONDS_PER_DAY
    return reviews.select(
        "_id",
        day.alias("day"),
        arrival_day.alias("arrival_day"),
        F.timestamp_seconds(secs).alias("arrival"),
        F.timestamp_seconds(F.coalesce(F.least(event_secs, secs), secs)).alias("_w"),
        F.round(sentiment_expression(F.col("review"), lexicon), 2).cast("decimal(8,2)").alias("polaridade"),
    ).withColumn("late", F.datediff("arrival_day", "day") > lateness_days)


def daily_sentiment(events: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Windowed per-day count and polarity sum of kept reviews (append mode once watermarked)."""
    kept = events.where(F.col("day").isNotNull() & ~F.col("late"))
    return kept.groupBy("day", F.window("_w", "1 day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("polaridade").alias("polarity_sum")
    )


def late_counts(events: DataFrame) -> DataFrame:
    """Dropped late reviews counted per arrival day."""
    late = events.where(F.col("day").isNotNull() & F.col("late"))
    return late.groupBy(F.window("arrival", "1 day")).agg(F.count(F.lit(1)).alias("late_reviews"))


def _sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_daily_sentiment(
    spark: SparkSession,
    reviews_path: str,
    lexicon: DataFrame,
    target: str,
    checkpoint: str,
    lateness_days: int = 7,
    files_per_batch: int = 1,
) -> None:
    """Consume every available review file (Parquet, review schema) and emit closed days."""
    def source(name: str) -> DataFrame:
        raw = spark.readStream.schema(SCHEMAS["reviews"]).option("maxFilesPerTrigger", files_per_batch).parquet(reviews_path)
        delay = f"{lateness_days + 1} days"
        events = with_event_columns(raw, lexicon, lateness_days)
        return events.withWatermark("_w" if name == "daily" else "arrival", delay)

    daily = (
        daily_sentiment(source("daily"), lateness_days)
        .select("day", "reviews", "polarity_sum")
        .writeStream.outputMode("append")
        .foreachBatch(_sink(f"{target}/daily"))
        .option("checkpointLocation", f"{checkpoint}/daily")
        .trigger(availableNow=True)
        .start()
    )
    late = (
        late_counts(source("late"))
        .select(F.col("window.start").alias("arrival_start"), "late_reviews")
        .writeStream.outputMode("append")
        .foreachBatch(_sink(f"{target}/late"))
        .option("checkpointLocation", f"{checkpoint}/late")
        .trigger(availableNow=True)
        .start()
    )
    daily.awaitTermination()
    late.awaitTermination()


def read_daily_sentiment(spark: SparkSession, target: str) -> DataFrame:
    """(day, reviews, mean_polarity) of every emitted day."""
    rows = spark.read.parquet(f"{target}/daily")
    per_day = rows.groupBy("day").agg(F.sum("reviews").alias("reviews"), F.sum("polarity_sum").alias("_s"))
    return per_day.select("day", F.col("reviews").cast("long").alias("reviews"), (F.col("_s") / F.col("reviews")).cast("double").alias("mean_polarity"))


def read_late_count(spark: SparkSession, target: str) -> int:
    try:
        rows = spark.read.parquet(f"{target}/late")
    except AnalysisException:
        return 0
    return int(rows.agg(F.sum("late_reviews")).first()[0] or 0)
