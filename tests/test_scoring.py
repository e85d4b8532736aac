import json

import pytest
from pyspark.sql import functions as F

from lumen.operators import scoring as ops
from lumen.operators import training, tree_scoring
from lumen.plans import scoring as plans
from tests.oracle import assert_same, duck

# The small fixed model of the tests: zero biases, one weight row per class.
COEFS = [("t", 0, "alba", [1.0, 0.0, -1.0, 0.0], 0.0), ("t", 1, "rubra", [0.0, 1.0, 0.0, -1.0], 0.0),
         ("t", 2, "caerulea", [-1.0, 0.0, 1.0, 1.0], 0.0)]


def _expected(body, weights, biases):
    """Plain-Python statement of the validation and scoring rules, for the test."""
    if body is None:
        return "missing_body", None
    try:
        def no_const(_):
            raise ValueError("constant")
        doc = json.loads(body, parse_constant=no_const)
    except ValueError:
        return "invalid_json", None
    if not isinstance(doc, dict) or doc.get("values") is None:
        return "missing_values", None
    vals = doc["values"]
    ok = isinstance(vals, list) and len(vals) > 0 and all(
        isinstance(r, list) and len(r) == 4 and all(
            isinstance(x, (int, float)) and not isinstance(x, bool) for x in r) for r in vals)
    if not ok:
        return "invalid_features", None
    out = []
    for r in vals:
        s = [b + (w[0] * r[0] + w[1] * r[1] + w[2] * r[2] + w[3] * r[3]) for w, b in zip(weights, biases)]
        out.append(s.index(max(s)))
    return None, out


def test_small_cases(spark):
    coefs = spark.createDataFrame(COEFS, "model_version string, class_id int, class_name string, weights array<double>, bias double")
    m = ops.load_linear_model(coefs, "t")
    bodies = ['{"values": [[5.1,3.5,1.4,0.2]]}', '{"values": [[0.1,2,0.1,3],[0,1,0,0],[5.9,3.0,5.1,2.3]]}',
              '{"values": [[0,0,0,0]]}', None, "{bad", "{'values': [[1,2,3,4]]}", "NaN", '{"x": 1}',
              '{"values": [1,2,3,4]}', '{"values": []}', '{"values": [[1,2,3]]}', '{"values": [[1,null,3,4]]}',
              '{"values": [[1,2,3,4]]} trailing', '{"values": [[1,"2",3,4]]}', '[[1,2,3,4]]']
    df = spark.createDataFrame(list(enumerate(bodies)), "event_id long, body string")
    got = {r.event_id: r for r in ops.score_requests(df, m).collect()}
    want = [(200, [0]), (200, [2, 1, 2]), (200, [0]), "missing_body", "invalid_json", "invalid_json",
            "invalid_json", "missing_values", "invalid_features", "invalid_features", "invalid_features",
            "invalid_features", "invalid_json", "invalid_features", "missing_values"]
    for i, w in enumerate(want):
        r = got[i]
        if isinstance(w, tuple):
            assert (r.status_code, json.loads(r.body), r.error_code) == (w[0], w[1], None)
        else:
            assert (r.status_code, json.loads(r.body), r.error_code) == (500, {"error": w}, w)
        assert r.content_type == "application/json"


def test_scoring_matches_python_statement(spark, sf_dir):
    con = duck(sf_dir)
    ev = con.sql("SELECT DISTINCT ON (event_id) event_id, body, route FROM scoring_events").fetchall()
    coefs = con.sql("SELECT class_id, weights, bias FROM model_coefs WHERE model_version='v1' ORDER BY class_id").fetchall()
    weights, biases = [c[1] for c in coefs], [c[2] for c in coefs]
    got = {r.event_id: r for r in plans.score_requests(spark, sf_dir).collect()}
    val = {r.event_id: r for r in plans.validate_scoring_requests(spark, sf_dir).collect()}
    preds = plans.predict_classes(spark, sf_dir).collect()
    assert len(got) == len(ev)
    n_pred = 0
    for eid, body, _ in ev:
        code, classes = _expected(body, weights, biases)
        r = got[eid]
        assert r.error_code == code, (eid, body)
        assert val[eid].error_code == code
        if code is None:
            assert json.loads(r.body) == classes and val[eid].n_rows == len(classes)
            n_pred += len(classes)
        else:
            assert json.loads(r.body) == {"error": code} and val[eid].n_rows is None
    assert len(preds) == n_pred


def test_daily_mix_totals(spark, sf_dir):
    mix = plans.scoring_daily_mix(spark, sf_dir).agg(
        *[F.sum(c).alias(c) for c in ["requests", "ok", "failed", "missing_body", "invalid_json",
                                       "missing_values", "invalid_features", "rows_scored",
                                       "class_0", "class_1", "class_2"]]).first()
    assert mix.requests == mix.ok + mix.failed
    assert mix.failed == mix.missing_body + mix.invalid_json + mix.missing_values + mix.invalid_features
    assert mix.rows_scored == mix.class_0 + mix.class_1 + mix.class_2
    assert mix.rows_scored == plans.predict_classes(spark, sf_dir).count()


def test_confusion_matrix_matches_sql(spark, sf_dir):
    assert_same(plans.model_confusion_matrix(spark, sf_dir), duck(sf_dir), plans.MODEL_CONFUSION_MATRIX_SQL)


def test_trained_model_accuracy(spark, sf_dir):
    coefs = plans.train_flower_classifier(spark, sf_dir, version="t1")
    assert sorted((r.class_id, r.class_name) for r in coefs.collect()) == [
        (0, "alba"), (1, "rubra"), (2, "caerulea")]
    rows = plans.flower_training_rows(spark, sf_dir)
    train, held = training.holdout_split(rows)
    assert training.accuracy(train, coefs, "t1") >= 0.90
    assert training.accuracy(held, coefs, "t1") >= 0.88


def test_response_envelope(spark, sf_dir):
    env = {r.event_id: r.response for r in plans.scoring_responses(spark, sf_dir).collect()}
    flat = {r.event_id: r for r in plans.score_requests(spark, sf_dir).collect()}
    assert env.keys() == flat.keys()
    for k, r in flat.items():
        e = env[k]
        assert (e.statusCode, e.headers, e.body) == (r.status_code, {"Content-Type": "application/json"}, r.body)


@pytest.mark.parametrize("body", [
    '{"values": [[1,2,3,4]]}}', '{"values": [[1,2,3,4]]} {"values": [[1,2,3,4]]}',
    '[1,2] xyz', '12 34', '1,2', '', '{"values": [[1,2,3,4]]'])
def test_text_behind_the_json_value_is_invalid(spark, body):
    # made-up broken bodies
    df = spark.createDataFrame([(1, body)], "event_id long, body string")
    assert ops.with_validation(df).head()["error_code"] == "invalid_json"


def test_stored_forest_answers_requests(spark, sf_dir):
    got = plans.score_requests_tree_model(spark, sf_dir).withColumnRenamed("body", "answer").cache()
    linear = plans.score_requests(spark, sf_dir).select(
        "event_id", F.col("status_code").alias("s"), F.col("error_code").alias("e"), F.col("body").alias("b"))
    both = got.join(linear, "event_id", "full")
    assert both.where("not (status_code <=> s and error_code <=> e)").isEmpty()
    assert both.where("status_code = 500 and answer <> b").isEmpty()
    features = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    rows = ops.with_validation(plans.events(spark, sf_dir)).join(got, "event_id").where(
        "status_code = 200").select(F.inline(F.arrays_zip(
            F.col("features").alias("x"), F.from_json("answer", "array<int>").alias("class_id")))).select(
        "class_id", *(F.col("x")[i].alias(f) for i, f in enumerate(features)))
    assert rows.groupBy(*features).agg(F.countDistinct("class_id").alias("n")).where("n > 1").isEmpty()
    known = plans.flower_training_rows(spark, sf_dir).where(F.col("label").isin(*training.CLASSES)).groupBy(
        *features).agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other")
    names = F.array(*(F.lit(c) for c in training.CLASSES))
    n, right = rows.join(known, features).agg(
        F.count("*"), F.count_if(F.get(names, F.col("class_id")) == F.col("label"))).first()
    assert n >= 100 and right >= 0.9 * n


def test_forest_needs_samples(spark):
    none = spark.createDataFrame([], "label string, sepal_length double, sepal_width double, "
                                     "petal_length double, petal_width double")
    with pytest.raises(ValueError):
        tree_scoring.fit_forest(none)


def test_candidate_model_replay_adds_up(spark, sf_dir):
    got = plans.candidate_model_replay(spark, sf_dir)
    classes = {v: plans.predict_classes(spark, sf_dir, v).select(
        "event_id", "row_index", F.col("class_id").alias(name))
        for v, name in (("v1", "current_class"), ("v2", "candidate_class"))}
    routes = plans.events(spark, sf_dir).select("event_id", "route")
    rows = classes["v1"].join(classes["v2"], ["event_id", "row_index"]).join(routes, "event_id").toPandas()
    want = rows.groupby(["route", "current_class", "candidate_class"]).agg(
        n=("event_id", "size"), requests=("event_id", "nunique")).reset_index()
    want["share"] = want["n"] / want.groupby("route")["n"].transform("sum")
    assert sorted(map(tuple, got.collect())) == sorted(want.itertuples(index=False, name=None))
    same = plans.candidate_model_replay(spark, sf_dir, "v1", "v1")
    assert same.where("current_class <> candidate_class").isEmpty()
