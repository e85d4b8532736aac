"""Column names that operators use themselves, repeated rows and missing labels."""

import os

import pytest

import corpus_pipeline
from lumen.llm import line_quality, mixing, near_duplicates, secrets

CLASHING = ["_row", "_id", "_hash", "_base", "_text", "_runs"]


@pytest.fixture(scope="module")
def docs(spark):
    # made-up credentials
    rows = [(i, f"text {i} " + " ".join(f"w{i}x{k}" for k in range(40)) + " password = hunter2x9", f"s{i % 2}")
            for i in range(20)]
    rows += [rows[3], rows[3], (21, None, None), (22, "", "s1")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", *(f"concat('{name}', doc_id) as {name}" for name in CLASHING))


@pytest.mark.parametrize("stage", [near_duplicates.keep_one_of_each_class, secrets.redact_secrets,
                                   mixing.mixed_documents])
def test_given_columns_keep_their_values(docs, stage):
    found = stage(docs)
    assert found.columns == docs.columns
    rows = found.collect()
    assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in CLASHING)


def test_quality_without_labels(docs):
    field = line_quality.train_line_field([], [])
    assert {r.score for r in line_quality.score_quality(docs, field).collect()} == {0.5}


def test_whole_pipeline(spark, sf_dir):
    small = os.path.join(os.path.dirname(sf_dir), "sf0.001")
    packed = corpus_pipeline.run(spark, small)
    ends = {}
    for r in packed.select("sequence_id", "offset", "length").orderBy("sequence_id", "offset").collect():
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert ends and max(ends.values()) <= 4096
