"""Churn model: trained on the churn features, suspension as the churn signal.

A logistic-regression pipeline (Spark ML) over the counts of the
``churn_features`` report.  The label is whether the customer record is
suspended, so ``suspended_status_count`` and the status itself are excluded
from the inputs.  Training and scoring are distributed Spark jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMERIC_FEATURES = ["avg_rating", "total_transactions", "total_devices_used", "days_active"]


def training_frame(features: DataFrame) -> DataFrame:
    """Feature rows with a numeric ``label`` (1.0 = suspended)."""
    return features.select(
        "customer_id", "tier",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        (F.col("system_status") == "Suspended").cast("double").alias("label"))


def churn_pipeline() -> Pipeline:
    imputer = Imputer(inputCols=NUMERIC_FEATURES, outputCols=[f"{c}_f" for c in NUMERIC_FEATURES],
                      strategy="median")
    tier_index = StringIndexer(inputCol="tier", outputCol="tier_index", handleInvalid="keep")
    tier_vector = OneHotEncoder(inputCols=["tier_index"], outputCols=["tier_vector"],
                                handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in NUMERIC_FEATURES] + ["tier_vector"],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[imputer, tier_index, tier_vector, assembler, model])


def train_churn_model(features: DataFrame, path: str | None = None) -> PipelineModel:
    """Fit the churn pipeline; save it to ``path`` when given."""
    model = churn_pipeline().fit(training_frame(features))
    if path:
        model.write().overwrite().save(path)
    return model


def score_customers(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(customer_id, tier, churn_probability)`` per feature row."""
    scored = model.transform(training_frame(features))
    return scored.select("customer_id", "tier",
                         vector_to_array("probability")[1].alias("churn_probability"))


def model_summary(model: PipelineModel, features: DataFrame, bins: int = 10000) -> DataFrame:
    """Fit summary of ``model`` on ``features``; see ``ranking_quality``."""
    return ranking_quality(model.transform(training_frame(features)).select(
        "label", vector_to_array("probability")[1].alias("churn_probability")), bins)


def ranking_quality(scored: DataFrame, bins: int = 10000) -> DataFrame:
    """Area under the ROC curve of ``churn_probability`` against ``label``, rows and churned rows.

    The AUC is computed from a histogram of predicted probabilities
    (``bins`` buckets, pairs within one bucket counted as ties), so only the
    bounded histogram - never the scored rows - is ordered in one place.
    """
    histogram = (scored.groupBy(F.least(F.floor(F.col("churn_probability") * bins), F.lit(bins - 1))
                                .alias("bucket"))
                 .agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")))
    below = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    pairs = histogram.select(
        "pos", "neg", F.coalesce(F.sum("neg").over(below), F.lit(0.0)).alias("neg_below"))
    return pairs.agg(
        F.try_divide(F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))),
                     F.sum("pos") * F.sum("neg")).alias("area_under_roc"),
        (F.sum("pos") + F.sum("neg")).cast("bigint").alias("rows"),
        F.sum("pos").cast("bigint").alias("churned"))
