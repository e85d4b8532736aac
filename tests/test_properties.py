"""Property checks: random inputs against direct Python/NumPy statements."""

import math
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from lumen.operators import latency as lat_ops
from lumen.operators import text as text_ops
from lumen.plans import latency, scoring

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

_WS = re.compile(r"[ \t\n\r\f\x0b]+")
line_text = st.text(alphabet=st.sampled_from(list("ab .\t \x0bé,")), max_size=12)


@SETTINGS
@given(st.lists(line_text, min_size=1, max_size=20))
def test_tokens_match_python_split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r.word: r["count"] for r in text_ops.word_count(df).collect()}
    want = {}
    for x in lines:
        for tok in _WS.split(x):
            want[tok] = want.get(tok, 0) + 1
    assert got == want


@SETTINGS
@given(st.lists(st.floats(0, 1000, allow_nan=False).map(lambda x: round(x, 2)),
                min_size=1, max_size=80))
def test_histogram_matches_numpy(spark, values):
    df = spark.createDataFrame([("g", v) for v in values], "g string, x double")
    got = [r.n for r in sorted(lat_ops.equal_width_histogram(df, ["g"], "x").collect(),
                                key=lambda r: r.bin)]
    lo, hi = min(values), max(values)
    rng = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
    want, _ = np.histogram(values, bins=30, range=rng)
    assert got == list(want) and sum(got) == len(values)


def test_phases_cover_samples_and_bins_sum(spark, sf_dir):
    labels = latency.phase_labels(spark, sf_dir)
    n = labels.count()
    summ = latency.phase_summary(spark, sf_dir).agg(F.sum("n")).first()[0]
    hist = latency.phase_histogram(spark, sf_dir).agg(F.sum("n")).first()[0]
    assert summ == n == hist


def test_one_response_per_event(spark, sf_dir):
    resp = scoring.score_requests(spark, sf_dir)
    events = spark.read.parquet(f"{sf_dir}/scoring_events.parquet").select("event_id").distinct()
    assert resp.count() == resp.select("event_id").distinct().count() == events.count()
