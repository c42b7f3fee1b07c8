"""Churn risk: a classifier trained on per-user activity, labelled by cancellation events.

Features are one aggregation pass over the log per user (counts of plays, sessions, active days,
thumbs, playlist and friend actions, adverts, help and error pages, up- and downgrade visits,
share of paid activity, tenure). The cancellation pages themselves are left out of the features,
so the label does not leak into them. The model is a Spark ML pipeline (vector assembly,
standardisation, class-weighted logistic regression), trained with distributed aggregation over
the user rows; scoring is a plain projection and runs where the data is.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.time import utc_date
from starloom.session import cut_lineage

CANCEL_PAGES = ("Cancel", "Cancellation Confirmation")

# Pages whose per-user counts are features, as they are spelled in the log.
COUNTED_PAGES = {
    "thumbs_up": "Thumbs Up",
    "thumbs_down": "Thumbs Down",
    "playlist_adds": "Add to Playlist",
    "friend_adds": "Add Friend",
    "adverts": "Roll Advert",
    "help_visits": "Help",
    "errors": "Error",
    "upgrade_visits": "Upgrade",
    "downgrade_visits": "Downgrade",
    "settings_visits": "Settings",
}

FEATURES = ["events", "plays", "sessions", "active_days", "paid_share", "tenure_days",
            "plays_per_session", *COUNTED_PAGES]


def user_activity_features(log: DataFrame) -> DataFrame:
    """One row per user (non-empty userId, timestamp set) with the feature columns and
    ``churned`` (1.0 if the user ever confirmed a cancellation, else 0.0)."""
    rows = log.where(F.col("ts").isNotNull() & F.col("userId").isNotNull() & (F.col("userId") != ""))
    page = F.col("page")
    activity = rows.where(~page.isin(*CANCEL_PAGES))
    counts = [F.count(F.when(page == name, 1)).cast("double").alias(alias)
              for alias, name in COUNTED_PAGES.items()]
    features = (activity.groupBy(F.col("userId").alias("user_id"))
                .agg(F.count(F.lit(1)).cast("double").alias("events"),
                     F.count(F.when(page == "NextSong", 1)).cast("double").alias("plays"),
                     F.countDistinct("sessionId").cast("double").alias("sessions"),
                     F.countDistinct(utc_date("ts")).cast("double").alias("active_days"),
                     F.avg(F.when(F.col("level") == "paid", 1.0).otherwise(0.0)).alias("paid_share"),
                     ((F.max("ts") - F.min("registration")) / F.lit(86_400_000.0)).alias("tenure_days"),
                     *counts)
                .withColumn("plays_per_session", F.col("plays") / F.col("sessions"))
                .fillna(0.0, subset=["tenure_days", "plays_per_session"]))
    labels = (rows.groupBy(F.col("userId").alias("user_id"))
              .agg(F.max(F.when(page == "Cancellation Confirmation", 1.0).otherwise(0.0)).alias("churned")))
    return features.join(labels, "user_id")


def _with_class_weights(features: DataFrame) -> DataFrame:
    """Weight each class by the other's share, so rare churners count as much as the rest."""
    p = features.agg(F.avg("churned")).first()[0] or 0.0
    if p <= 0.0 or p >= 1.0:
        return features.withColumn("weight", F.lit(1.0))
    return features.withColumn("weight", F.when(F.col("churned") == 1.0, F.lit(1.0 - p)).otherwise(F.lit(p)))


def train_churn_model(features: DataFrame, reg_param: float = 0.01, max_iter: int = 100) -> PipelineModel:
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="churned", weightCol="weight",
                           regParam=reg_param, maxIter=max_iter),
    ])
    return pipeline.fit(_with_class_weights(features))


def churn_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``features`` with ``churn_risk``, the model's probability of cancelling."""
    scored = model.transform(features)
    return scored.withColumn("churn_risk", vector_to_array("probability")[1]).select(
        *features.columns, "churn_risk")


def held_out_auc(features: DataFrame, test_fraction: float = 0.3, seed: int = 7) -> float:
    """Area under the ROC curve on users held out of training (a random split)."""
    train, test = features.randomSplit([1 - test_fraction, test_fraction], seed)
    scored = train_churn_model(train).transform(test)
    return BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)


def score_churn_risk(log: DataFrame) -> DataFrame:
    """Train on every user and score the users who have not cancelled: user_id, a few activity
    figures and churn_risk."""
    # Training iterates over the user rows; materialise them once in the checkpoint folder.
    features = cut_lineage(user_activity_features(log))
    model = train_churn_model(features)
    active = features.where(F.col("churned") == 0.0)
    return churn_risk(model, active).select(
        "user_id", F.col("plays").cast("long").alias("plays"), F.col("sessions").cast("long").alias("sessions"),
        F.col("active_days").cast("long").alias("active_days"), "paid_share", "churn_risk")
