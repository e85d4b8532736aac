"""Scoring requests with a stored linear classifier, validation first.

A request body is JSON ``{"values": [[f1, f2, f3, f4], ...]}``.  Each request
is checked on its own (one bad request never fails the job), in this order:

* ``missing_body``      - the body is null;
* ``invalid_json``      - not strict JSON (single quotes, NaN, truncation, trailing text);
* ``missing_values``    - not an object, no ``values`` key, or ``values`` is null;
* ``invalid_features``  - ``values`` is not a non-empty list of lists of exactly
  ``n_features`` non-null JSON numbers.

Parsing uses Spark's ``try_parse_json`` (VARIANT) and the checks are array
higher-order functions, so everything stays inside generated JVM code.  The
model is a small coefficient table (a few rows per version), read once per job
and inlined as literals: the class of a row is the argmax over classes of
``bias + weights . features``, ties going to the lowest class id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
ERROR_CODES = ("missing_body", "invalid_json", "missing_values", "invalid_features")


@dataclass(frozen=True)
class LinearModel:
    version: str
    class_ids: tuple[int, ...]
    class_names: tuple[str, ...]
    weights: tuple[tuple[float, ...], ...]
    biases: tuple[float, ...]

    @property
    def n_features(self) -> int:
        return len(self.weights[0])


def load_linear_models(coefs: DataFrame) -> dict[str, LinearModel]:
    """Every model version of a coefficient table, read once."""
    versions: dict[str, list] = {}
    for row in coefs.select("model_version", "class_id", "class_name", "weights", "bias").collect():
        versions.setdefault(row["model_version"], []).append(row)
    return {version: _linear_model(version, rows) for version, rows in sorted(versions.items())}


def load_linear_model(coefs: DataFrame, version: str = "v1") -> LinearModel:
    """One model version of a coefficient table."""
    models = load_linear_models(coefs.where(F.col("model_version") == version))
    if version not in models:
        raise ValueError(f"no coefficients for model version {version!r}")
    return models[version]


def _linear_model(version: str, rows: list) -> LinearModel:
    rows = sorted(rows, key=lambda r: r["class_id"])
    if len({len(r["weights"]) for r in rows}) != 1:
        raise ValueError("all classes need the same number of weights")
    return LinearModel(version, tuple(int(r["class_id"]) for r in rows),
                       tuple(r["class_name"] for r in rows),
                       tuple(tuple(float(w) for w in r["weights"]) for r in rows),
                       tuple(float(r["bias"]) for r in rows))


def class_scores(features: Column, model: LinearModel) -> Column:
    """``bias + weights . features`` for every class, in class-id order, as an array."""
    scores = []
    for w, b in zip(model.weights, model.biases):
        dot = None
        for i, wi in enumerate(w):
            term = F.lit(wi) * features[i]
            dot = term if dot is None else dot + term
        scores.append(F.lit(b) + dot)
    return F.array(*scores)


def argmax_class(scores: Column, model: LinearModel) -> Column:
    """Class id of the highest score; the first (lowest id) wins ties."""
    ids = F.array(*[F.lit(c) for c in model.class_ids])
    return F.element_at(ids, F.array_position(scores, F.array_max(scores)).cast("int"))


def class_of(features: Column, model: LinearModel) -> Column:
    """Predicted class id of one feature array (argmax, ties to the lowest class id)."""
    return F.aggregate(F.array(class_scores(features, model)), F.lit(None).cast("int"),
                       lambda _, s: argmax_class(s, model))


def with_validation(events: DataFrame, body: str = "body", n_features: int = 4) -> DataFrame:
    """Adds ``error_code`` (null when valid) and ``features`` (ARRAY<ARRAY<DOUBLE>>, valid only).

    The body is parsed once into a VARIANT column in its own projection, and the
    checks read that column, so no expression re-parses the JSON.  The parser stops after the
    first value, so the body is parsed as the first item of a list that ends with the body's
    own digest: text behind the value breaks the list or adds an item.
    """
    text = F.col(body)
    closed = F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))
    items = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    whole = (F.size(items) == 2) & (F.try_variant_get(F.col("_v"), "$[1]", "string") == F.md5(text))
    parsed = events.withColumn("_v", F.try_parse_json(closed)).withColumn(
        "_v", F.when(whole, F.get(items, F.lit(0))))
    parts = parsed.withColumns({
        "_schema": F.schema_of_variant("_v"),
        "_vals": F.try_variant_get("_v", "$.values", "variant"),
        "_rows": F.try_variant_get("_v", "$.values", "array<array<variant>>"),
    })
    rows = F.col("_rows")
    is_object = F.col("_schema").startswith("OBJECT<")
    bad_row = F.exists(rows, lambda r: r.isNull() | (F.size(r) != n_features) | F.exists(
        r, lambda x: ~F.schema_of_variant(x).rlike(NUMERIC_TYPE)))
    error = (F.when(text.isNull(), F.lit("missing_body"))
             .when(F.col("_v").isNull(), F.lit("invalid_json"))
             .when(~is_object | F.col("_vals").isNull() | F.is_variant_null("_vals"),
                   F.lit("missing_values"))
             .when(rows.isNull() | (F.size(rows) == 0) | bad_row, F.lit("invalid_features")))
    checked = parts.withColumn("error_code", error)
    features = F.transform(rows, lambda r: F.transform(r, lambda x: x.cast("double")))
    return checked.withColumn("features", F.when(F.col("error_code").isNull(), features)).drop(
        "_v", "_schema", "_vals", "_rows")


def score_requests(events: DataFrame, model: LinearModel, body: str = "body",
                   keep: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Validated, scored requests: ``keep``, error_code, classes, n_rows, and the response."""
    staged = with_validation(events.select(*keep, body), body, model.n_features)
    scores = F.transform(F.col("features"), lambda x: class_scores(x, model))
    classes = F.transform(scores, lambda s: argmax_class(s, model))
    ok = F.col("error_code").isNull()
    scored = staged.select(*keep, "error_code", classes.alias("classes"),
                           F.when(ok, F.size("features").cast("int")).alias("n_rows"))
    return responses(scored, [*keep, "classes", "n_rows"])


def responses(scored: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep``, ``error_code`` and the HTTP answer to requests with ``error_code`` and ``classes``."""
    ok = F.col("error_code").isNull()
    return scored.select(
        *keep, "error_code",
        F.when(ok, F.lit(200)).otherwise(F.lit(500)).alias("status_code"),
        F.lit("application/json").alias("content_type"),
        F.when(ok, F.to_json("classes")).otherwise(
            F.to_json(F.struct(F.col("error_code").alias("error")))).alias("body"))


def response_envelope(scored: DataFrame) -> Column:
    """The response as ``STRUCT<statusCode, headers, body>``, as an HTTP handler returns it."""
    return F.struct(F.col("status_code").alias("statusCode"),
                    F.create_map(F.lit("Content-Type"), F.col("content_type")).alias("headers"),
                    F.col("body").alias("body"))


def predictions(scored: DataFrame, model: LinearModel) -> DataFrame:
    """One row per feature row of a valid request: event_id, row_index, class_id, class_name."""
    names = F.create_map(*[x for c, n in zip(model.class_ids, model.class_names)
                           for x in (F.lit(c), F.lit(n))])
    # Invalid requests have null classes.  The filter is on the generated column so
    # that it stays above the generator: a filter on the input would be pushed below
    # the JSON parse and repeat it.
    rows = scored.select("event_id", F.posexplode_outer("classes").alias("row_index", "class_id"))
    return rows.where(F.col("row_index").isNotNull()).select(
        "event_id", F.col("row_index").cast("int"), "class_id",
        F.element_at(names, F.col("class_id")).alias("class_name"))


def compare_models(events: DataFrame, current: LinearModel, candidate: LinearModel) -> DataFrame:
    """Per route and pair of classes: feature rows and requests that both models classify so.

    ``share`` is the part of the route's feature rows.  Invalid requests are left out.
    """
    checked = with_validation(events.select("event_id", "route", "body"), n_features=current.n_features)
    pairs = F.transform("features", lambda x: F.struct(
        argmax_class(class_scores(x, current), current).alias("current_class"),
        argmax_class(class_scores(x, candidate), candidate).alias("candidate_class")))
    rows = checked.select("event_id", "route", F.explode(pairs).alias("pair")).select(
        "event_id", "route", "pair.*")
    classes = ["route", "current_class", "candidate_class"]
    # Counted per request first, so that no task has to tell a route's requests apart.
    counts = rows.groupBy("event_id", *classes).agg(F.count("*").alias("n")).groupBy(*classes).agg(
        F.sum("n").alias("n"), F.count("*").alias("requests"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("route")))


def daily_mix(scored: DataFrame, model: LinearModel) -> DataFrame:
    """Requests, failures by code and predicted class counts per UTC day and route."""
    aggs = [F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status_code") == 200).alias("ok"),
            F.count_if(F.col("status_code") == 500).alias("failed")]
    aggs += [F.count_if(F.col("error_code") == c).alias(c) for c in ERROR_CODES]
    aggs.append(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("rows_scored"))
    for c in model.class_ids:
        aggs.append(F.coalesce(F.sum(F.size(F.filter("classes", lambda x: x == c))), F.lit(0))
                    .cast("bigint").alias(f"class_{c}"))
    day = F.to_date(F.to_utc_timestamp(F.col("received_at"), F.current_timezone()))
    return scored.groupBy(day.alias("day"), "route").agg(*aggs)


def confusion_matrix(samples: DataFrame, coefs: DataFrame,
                     features=("sepal_length", "sepal_width", "petal_length", "petal_width")) -> DataFrame:
    """Counts of (model_version, label, predicted) for every stored model version.

    The coefficient table is small and fixed, so each version is inlined and
    every sample is scored by all versions in one pass (no join).
    """
    x = F.array(*[F.col(f) for f in features])
    preds = []
    for m in load_linear_models(coefs).values():
        names = F.create_map(*[v for c, n in zip(m.class_ids, m.class_names)
                               for v in (F.lit(c), F.lit(n))])
        preds.append(F.struct(F.lit(m.version).alias("model_version"),
                              F.element_at(names, class_of(x, m)).alias("predicted")))
    long = samples.select("label", F.inline(F.array(*preds)))
    return long.groupBy("model_version", "label", "predicted").agg(F.count(F.lit(1)).alias("n"))


def clean_flower_samples(samples: DataFrame,
                         features=("sepal_length", "sepal_width", "petal_length", "petal_width")) -> DataFrame:
    """Labelled rows with all measurements: one copy per sample_id, label trimmed and lower-cased.

    Repeated samples are identical rows, so a whole-row ``distinct`` keeps one copy.
    """
    label = F.lower(F.trim(F.col("species")))
    ok = F.col("species").isNotNull()
    for f in features:
        ok = ok & F.col(f).isNotNull()
    return samples.distinct().where(ok).select(
        "sample_id", *features, label.alias("label"))
