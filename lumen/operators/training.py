"""Fitting the three-class linear flower classifier with Spark ML.

Training is multinomial logistic regression (``pyspark.ml``), which runs as
distributed gradient aggregation over the partitions of the sample table.  The
fitted model is stored in the same coefficient-table form the scoring jobs
read: one row per class with ``weights`` (feature order) and ``bias``.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumen.operators.scoring import class_of, load_linear_model

FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
# Class ids of the flower species, in the order the coefficient table uses.
CLASSES = ("alba", "rubra", "caerulea")

COEF_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType(), False),
    T.StructField("class_id", T.IntegerType(), False),
    T.StructField("class_name", T.StringType(), False),
    T.StructField("weights", T.ArrayType(T.DoubleType(), False), False),
    T.StructField("bias", T.DoubleType(), False),
])


def holdout_split(samples: DataFrame, fifth: int = 0) -> tuple[DataFrame, DataFrame]:
    """Deterministic 4/5 : 1/5 split on a hash of ``sample_id``."""
    bucket = F.pmod(F.xxhash64("sample_id"), F.lit(5))
    return samples.where(bucket != fifth), samples.where(bucket == fifth)


def fit_linear_classifier(samples: DataFrame, version: str, max_iter: int = 200,
                          reg: float = 0.0) -> DataFrame:
    """Fit on labelled rows (``label`` among :data:`CLASSES`); returns the coefficient table."""
    spark = samples.sparkSession
    index = F.create_map(*[x for i, c in enumerate(CLASSES) for x in (F.lit(c), F.lit(float(i)))])
    data = samples.where(F.col("label").isin(list(CLASSES))).withColumn(
        "y", F.element_at(index, F.col("label")))
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="x").transform(data)
    lr = LogisticRegression(featuresCol="x", labelCol="y", family="multinomial",
                            maxIter=max_iter, regParam=reg, standardization=True)
    fitted = lr.fit(vec)
    w = fitted.coefficientMatrix.toArray()
    b = fitted.interceptVector.toArray()
    rows = [(version, i, CLASSES[i], [float(v) for v in w[i]], float(b[i]))
            for i in range(len(CLASSES))]
    return spark.createDataFrame(rows, COEF_SCHEMA)


def accuracy(samples: DataFrame, coefs: DataFrame, version: str) -> float:
    """Share of labelled rows whose predicted class name equals the label."""
    model = load_linear_model(coefs, version)
    names = F.create_map(*[x for c, n in zip(model.class_ids, model.class_names)
                           for x in (F.lit(c), F.lit(n))])
    pred = F.element_at(names, class_of(F.array(*[F.col(f) for f in FEATURES]), model))
    row = samples.agg(F.avg((pred == F.col("label")).cast("double")).alias("a")).collect()[0]
    return float(row["a"]) if row["a"] is not None else float("nan")
