"""Learning which accounts behave like bots, to find bot-like accounts that are not flagged.

Features are per-user aggregates of their clean events and of the account
activity the events carry; the user id, name and bot flag are never features.
All aggregates are plain ``groupBy`` combinations (sketches for distinct
counts), so a single very active account is reduced map-side instead of
being ordered in one task. The model is an MLlib logistic regression, trained
only on users outside the held-out set.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "log_edit_count", "log_pages", "log_active_hours", "pages_per_hour",
    "domains_per_page", "night_share", "title_length", "title_words",
]


def is_held_out(user_id: Column) -> Column:
    """Users kept out of training so the score can be checked on them: id divisible by 5."""
    return F.pmod(user_id, F.lit(5)) == 0


def user_features(events: DataFrame) -> DataFrame:
    """One row per user: the label (ever flagged as a bot) and activity features.

    ``events`` are clean events with an ``edit_count`` column (the account's
    edit count as carried by each event).
    """
    hour = F.date_trunc("hour", "created_at")
    agg = events.groupBy("user_id").agg(
        F.max(F.col("user_is_bot").cast("int")).alias("bot"),
        F.count(F.lit(1)).alias("pages"),
        F.approx_count_distinct(hour, 0.02).alias("hours"),
        F.approx_count_distinct("domain", 0.02).alias("domains"),
        F.avg(F.when(F.hour("created_at") < 7, 1.0).otherwise(0.0)).alias("night_share"),
        F.avg(F.length("page_title")).alias("title_length"),
        F.avg(F.size(F.split("page_title", "_"))).alias("title_words"),
        F.max("edit_count").alias("edit_count"),
    )
    return agg.select(
        "user_id",
        (F.col("bot") == 1).alias("label"),
        F.log1p(F.greatest(F.coalesce("edit_count", F.lit(0)), F.lit(0))).alias("log_edit_count"),
        F.log1p("pages").alias("log_pages"),
        F.log1p("hours").alias("log_active_hours"),
        (F.col("pages") / F.greatest(F.col("hours"), F.lit(1))).alias("pages_per_hour"),
        (F.col("domains") / F.col("pages")).alias("domains_per_page"),
        "night_share",
        F.coalesce("title_length", F.lit(0.0)).alias("title_length"),
        F.coalesce("title_words", F.lit(0.0)).alias("title_words"),
    )


def score_users(features: DataFrame) -> DataFrame:
    """Fit on users not held out; score everyone. Returns user_id, holdout, label, bot_score."""
    data = features.withColumn("holdout", is_held_out(F.col("user_id"))).withColumn(
        "target", F.col("label").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="target", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(data.where(~F.col("holdout")))
    scored = model.transform(data)
    return scored.select("user_id", "holdout", "label",
                         vector_to_array("probability")[1].alias("bot_score"))
