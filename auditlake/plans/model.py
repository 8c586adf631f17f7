"""Predicting an issue's time to first closure from its state at creation."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.hierarchy import project_depths
from auditlake.operators.iterate import stored_frame
from auditlake.plans.export import rewound_issues
from auditlake.plans.timeline import issue_cycle_time
from auditlake.sources.tracker import TrackerSource

CATEGORICAL = ("tracker_id", "priority_id", "status_id", "root_project_id", "author_kind")
NUMERIC = ("has_assignee", "has_due_date", "hour", "dow", "month")


def creation_features(src: TrackerSource) -> DataFrame:
    """One row per issue: its creation-time state as model features, and the label.

    ``label`` is log1p of the seconds to first closure (NULL while open).
    Authors holding more than 1% of all issues are their own category, all
    others one shared category, so heavy automation accounts stand out.
    """
    state = rewound_issues(src)
    roots = project_depths(src.projects).select(F.col("id").alias("project_id"), F.col("root_id").alias("root_project_id"))
    authors = src.issues.groupBy("author_id").agg(F.count(F.lit(1)).alias("_n"))
    total = src.issues.count()
    # Each heavy author holds more than 1% of the issues, so there are fewer than 100: safe to broadcast.
    heavy = authors.filter(F.col("_n") > 0.01 * total).select("author_id", F.lit(True).alias("_heavy"))
    cycle = issue_cycle_time(src).select(F.col("issue_id").alias("id"), "seconds")
    return (state.join(roots, "project_id", "left").join(F.broadcast(heavy), "author_id", "left")
            .join(cycle, "id", "left")
            .select("id", "created_on", "seconds",
                    *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c)
                      for c in ("tracker_id", "priority_id", "status_id", "root_project_id")],
                    F.when(F.col("_heavy"), F.col("author_id").cast("string")).otherwise(F.lit("other")).alias("author_kind"),
                    F.col("assigned_to_id").isNotNull().cast("double").alias("has_assignee"),
                    F.col("due_date").isNotNull().cast("double").alias("has_due_date"),
                    F.hour("created_on").cast("double").alias("hour"),
                    F.dayofweek("created_on").cast("double").alias("dow"),
                    F.month("created_on").cast("double").alias("month"),
                    F.when(F.col("seconds") >= 0, F.log1p(F.col("seconds").cast("double"))).alias("label")))


def close_time_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    # Elastic-net regression on the log of the seconds: creation-time state
    # explains little of the variance, and a regularised linear model does
    # not overfit it the way deeper tree ensembles do (measured on held-out
    # issues).
    reg = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.5)
    return Pipeline(stages=[*idx, enc, vec, reg])


def train_close_time(features: DataFrame) -> PipelineModel:
    """Fit on issues that closed (non-negative time to close)."""
    return close_time_pipeline().fit(features.filter(F.col("label").isNotNull()))


def score_open_issues(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(issue_id, created_on, predicted_seconds, predicted_close_at) for issues never closed."""
    scored = model.transform(features.filter(F.col("seconds").isNull()))
    seconds = F.expm1(F.greatest(F.col("prediction"), F.lit(0.0)))
    return scored.select(F.col("id").alias("issue_id"), "created_on", seconds.alias("predicted_seconds"),
                         (F.col("created_on") + F.make_dt_interval(secs=F.round(seconds, 0))).alias("predicted_close_at"))


def time_to_close_model(src: TrackerSource) -> DataFrame:
    # Every encoder and the regression read the features again.
    features = stored_frame(creation_features(src))
    return score_open_issues(train_close_time(features), features)
