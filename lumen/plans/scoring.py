"""Flower-classifier scoring, monitoring and training jobs.

Jobs take ``(spark, base_dir)`` and read ``scoring_events``, ``model_coefs``
and ``flower_samples``.  ``*_SQL`` constants state the model-dependent results
in DuckDB SQL for the stored linear model; validation there is delegated to
DuckDB's own JSON reader, so the tests compare validation codes separately.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from lumen.operators import scoring as ops
from lumen.operators import training, tree_scoring
from lumen.session import output_dir
from lumen.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_MODEL = "v1"


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring events, one per ``event_id`` (redelivered events are identical rows)."""
    return read_table(spark, base_dir, "scoring_events").distinct()


def model(spark: SparkSession, base_dir: str, version: str = DEFAULT_MODEL) -> ops.LinearModel:
    """The stored linear model of ``version``, read once."""
    return ops.load_linear_model(read_table(spark, base_dir, "model_coefs"), version)


def scored_events(spark: SparkSession, base_dir: str, version: str = DEFAULT_MODEL):
    """Validated and scored events (with route and arrival time) and the model used."""
    m = model(spark, base_dir, version)
    return ops.score_requests(events(spark, base_dir), m,
                              keep=("event_id", "route", "received_at")), m


def score_requests(spark: SparkSession, base_dir: str, version: str = DEFAULT_MODEL) -> DataFrame:
    """One response per event: status 200 with the class ids, or 500 with an error code."""
    scored, _ = scored_events(spark, base_dir, version)
    return scored.select("event_id", "status_code", "content_type", "body", "error_code")


def scoring_responses(spark: SparkSession, base_dir: str, version: str = DEFAULT_MODEL) -> DataFrame:
    """Per event the response as an HTTP handler returns it: status, headers and JSON body."""
    scored, _ = scored_events(spark, base_dir, version)
    return scored.select("event_id", ops.response_envelope(scored).alias("response"))


def validate_scoring_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's first validation error (null when valid) and its feature-row count.

    One pass writes every event's code to a table partitioned by ``quarantined``;
    the quarantined part also keeps the rejected body.
    """
    checked = ops.with_validation(events(spark, base_dir).select("event_id", "route", "body"))
    bad = F.col("error_code").isNotNull()
    path = output_dir(spark, "scoring_validation")
    checked.select("event_id", "route", "error_code",
                   F.size("features").cast("int").alias("n_rows"),
                   F.when(bad, F.col("body")).alias("body"), bad.alias("quarantined")).write.mode(
        "errorifexists").partitionBy("quarantined").parquet(path)
    return spark.read.parquet(path).select("event_id", "route", "error_code", "n_rows")


def predict_classes(spark: SparkSession, base_dir: str, version: str = DEFAULT_MODEL) -> DataFrame:
    """One predicted class per feature row of every valid request."""
    scored, m = scored_events(spark, base_dir, version)
    return ops.predictions(scored, m)


def scoring_daily_mix(spark: SparkSession, base_dir: str, version: str = DEFAULT_MODEL) -> DataFrame:
    """Per UTC day and route: requests, failures by code and predicted class counts."""
    scored, m = scored_events(spark, base_dir, version)
    return ops.daily_mix(scored, m)


def flower_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled flower measurements cleaned for training and evaluation."""
    return ops.clean_flower_samples(read_table(spark, base_dir, "flower_samples"))


def train_flower_classifier(spark: SparkSession, base_dir: str, version: str = "trained") -> DataFrame:
    """Fit on four fifths of the labelled samples, report held-out accuracy, write the table.

    The coefficient table and a one-row accuracy report are written under the
    session's output folder; the returned DataFrame is the written table.
    """
    # Cleaned once and kept for the fit and both accuracy passes.
    rows = flower_training_rows(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, held_out = training.holdout_split(rows)
        coefs = training.fit_linear_classifier(train, version)
        path = output_dir(spark, "flower_model")
        coefs.write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path)
        report = spark.createDataFrame(
            [(version, training.accuracy(train, stored, version),
              training.accuracy(held_out, stored, version))],
            "model_version string, train_accuracy double, held_out_accuracy double")
        report.write.mode("errorifexists").parquet(path + "-accuracy")
    finally:
        rows.unpersist()
    log.info("model %s: %s", version, report.first().asDict())
    return stored.select("model_version", "class_id", "class_name", "weights", "bias")


def score_requests_tree_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses of a forest learned from the flower samples, stored, and loaded once for all events."""
    path = output_dir(spark, "flower_forest")
    tree_scoring.fit_forest(flower_training_rows(spark, base_dir)).save(path)
    scored = tree_scoring.score_requests(events(spark, base_dir), PipelineModel.load(path))
    return scored.select("event_id", "status_code", "content_type", "body", "error_code")


def candidate_model_replay(spark: SparkSession, base_dir: str, current: str = DEFAULT_MODEL,
                           candidate: str = "v2") -> DataFrame:
    """Where a candidate model version would answer the recorded requests differently."""
    table = read_table(spark, base_dir, "model_coefs")
    return ops.compare_models(events(spark, base_dir), ops.load_linear_model(table, current),
                              ops.load_linear_model(table, candidate))


def model_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of (label, predicted) for every stored model version."""
    return ops.confusion_matrix(flower_training_rows(spark, base_dir),
                                read_table(spark, base_dir, "model_coefs"))


MODEL_CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM flower_samples),
c AS (SELECT sample_id, lower(trim(species, ' ')) AS label,
             [sepal_length, sepal_width, petal_length, petal_width] AS x
      FROM s WHERE species IS NOT NULL AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
        AND petal_length IS NOT NULL AND petal_width IS NOT NULL),
sc AS (SELECT c.sample_id, c.label, m.model_version, m.class_id, m.class_name,
              m.bias + (m.weights[1] * c.x[1] + m.weights[2] * c.x[2] + m.weights[3] * c.x[3]
                        + m.weights[4] * c.x[4]) AS score
       FROM c, model_coefs m),
best AS (SELECT sample_id, label, model_version,
                arg_max(class_name, [score, -class_id]) AS predicted
         FROM sc GROUP BY ALL)
SELECT model_version, label, predicted, count(*)::BIGINT AS n FROM best GROUP BY ALL
"""
