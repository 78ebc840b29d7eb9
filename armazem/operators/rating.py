"""Star rating from review text: a Spark ML regression over hashed term features.

Features are the presence of cleaned review tokens (hashed, so the
vocabulary never passes through the Spark driver) plus the lexicon sentiment
score; a ridge penalty keeps the many sparse term weights small. A linear regression is trained on labelled reviews before a split
date; predictions are rounded and clipped to 1..5. The fitted pipeline is
saved together with the date range it was trained on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.text import clean_text, tokens
from armazem.operators.textmining import sentiment_expression

FEATURES = 1 << 18


@dataclass
class RatingModel:
    model: PipelineModel
    trained_from: dt.date
    trained_to: dt.date


def rating_features(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Reviews with ``words`` (cleaned tokens) and ``sentiment`` (lexicon score as double)."""
    return reviews.withColumn("words", tokens(clean_text("review"))).withColumn(
        "sentiment", sentiment_expression(F.col("review"), lexicon).cast("double")
    )


def train_rating_model(labelled: DataFrame, lexicon: DataFrame, date_col: str = "data_parsed") -> RatingModel:
    """Fit the pipeline on ``labelled`` reviews (columns review, label, ``date_col``)."""
    feats = rating_features(labelled, lexicon)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="tf", numFeatures=FEATURES, binary=True),
            VectorAssembler(inputCols=["tf", "sentiment"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=1.0, elasticNetParam=0.0, maxIter=50),
        ]
    )
    model = pipeline.fit(feats)
    span = labelled.agg(F.min(date_col), F.max(date_col)).first()
    return RatingModel(model, span[0], span[1])


def predict_ratings(model: RatingModel, reviews: DataFrame, lexicon: DataFrame, id_col: str = "_id") -> DataFrame:
    """(id, predicted): rounded, clipped 1..5."""
    scored = model.model.transform(rating_features(reviews, lexicon))
    pred = F.least(F.greatest(F.round("prediction"), F.lit(1.0)), F.lit(5.0)).cast("int")
    return scored.select(id_col, pred.alias("predicted"))


def save_rating_model(model: RatingModel, spark: SparkSession, path: str) -> None:
    """Save the fitted pipeline and, beside it, the date range it was trained on."""
    model.model.write().overwrite().save(f"{path}/pipeline")
    span = spark.createDataFrame([(model.trained_from, model.trained_to)], "trained_from date, trained_to date")
    span.write.mode("overwrite").parquet(f"{path}/training_range")


def load_rating_model(spark: SparkSession, path: str) -> RatingModel:
    span = spark.read.parquet(f"{path}/training_range").first()
    return RatingModel(PipelineModel.load(f"{path}/pipeline"), span["trained_from"], span["trained_to"])
