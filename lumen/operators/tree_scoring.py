"""Scoring requests with a stored Spark ML model, here a forest of decision trees.

Any fitted ``PipelineModel`` that reads a vector column ``x`` and writes ``prediction`` (a class id)
can answer requests.  Validation, error codes and responses are those of
:mod:`lumen.operators.scoring`.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.operators.scoring import responses, with_validation
from lumen.operators.training import CLASSES, FEATURES


def fit_forest(samples: DataFrame, trees: int = 20, depth: int = 10) -> PipelineModel:
    """Trees that vote on the class, learned from rows whose ``label`` is among the known classes.

    Reruns on equal rows agree.  Raises ``ValueError`` without any such row.
    """
    classes = F.array(*(F.lit(c) for c in CLASSES))
    rows = samples.where(F.col("label").isin(*CLASSES)).select(
        (F.array_position(classes, F.col("label")) - 1).cast("double").alias("y"),
        array_to_vector(F.array(*(F.col(f).cast("double") for f in FEATURES))).alias("x"))
    if rows.isEmpty():
        raise ValueError("no labelled samples to learn from")
    forest = RandomForestClassifier(featuresCol="x", labelCol="y", numTrees=trees, maxDepth=depth,
                                    maxBins=128, seed=1)
    return Pipeline(stages=[forest]).fit(rows)


def score_requests(events: DataFrame, model: PipelineModel, n_features: int = len(FEATURES)) -> DataFrame:
    """One response per ``event_id`` of ``events`` (``event_id, body``), like the linear scorer's.

    Feature rows are scored one by one and put back in the order of their request.  An invalid
    request goes along as one row of zeros, whose class is not used, so that no join is needed.
    """
    checked = with_validation(events.select("event_id", "body"), n_features=n_features)
    rows = checked.select("event_id", "error_code", F.posexplode_outer("features").alias("place", "row"))
    zeros = F.array_repeat(F.lit(0.0), n_features)
    scored = model.transform(rows.withColumn("x", array_to_vector(F.coalesce("row", zeros))))
    answer = F.struct("place", F.col("prediction").cast("int").alias("class_id"))
    whole = scored.groupBy("event_id", "error_code").agg(F.array_sort(F.collect_list(answer)).alias("rows"))
    classes = F.when(F.col("error_code").isNull(), F.col("rows.class_id"))
    return responses(whole.select("event_id", "error_code", classes.alias("classes")), ["event_id"])
