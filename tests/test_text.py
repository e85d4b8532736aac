from lumen.operators import text as ops
from lumen.plans import text as plans
from tests.oracle import assert_same, duck


def test_tokenisation_small_cases(spark):
    rows = [(" a  b ",), ("",), ("   ",), ("a b",), ("x\ty",)]
    df = spark.createDataFrame(rows, "value string")
    got = {r["word"]: r["count"] for r in ops.word_count(df).collect()}
    assert got == {"": 5, "a": 1, "b": 1, "a b": 1, "x": 1, "y": 1}


def test_document_lines_keep_empty_lines(spark):
    df = spark.createDataFrame([("a\n\nb",), (None,)], "text string")
    got = {r["word"]: r["count"] for r in ops.word_count(ops.document_lines(df)).collect()}
    assert got == {"a": 1, "": 1, "b": 1}


def test_word_count_files_matches_sql(spark, sf_dir):
    assert_same(plans.word_count_files(spark, sf_dir), duck(sf_dir), plans.WORD_COUNT_FILES_SQL)


def test_word_count_documents_matches_sql(spark, sf_dir):
    assert_same(plans.word_count_documents(spark, sf_dir), duck(sf_dir),
                plans.WORD_COUNT_DOCUMENTS_SQL)


def test_lookup_and_top_words(spark, sf_dir):
    con = duck(sf_dir)
    assert_same(plans.word_lookup(spark, sf_dir), con, plans.WORD_LOOKUP_SQL)
    assert_same(plans.top_words(spark, sf_dir), con, plans.TOP_WORDS_SQL)


def test_distinct_words_approx_within_five_percent(spark, sf_dir):
    con = duck(sf_dir)
    exact = dict(con.sql(
        "SELECT file_name, count(DISTINCT w) FROM (SELECT file_name, "
        "unnest(string_split_regex(value, '[ \\t\\n\\r\\f\\v]+')) AS w FROM corpus_lines) "
        "GROUP BY ROLLUP (file_name)").fetchall())
    got = {r["file_name"]: r["distinct_words"] for r in plans.distinct_words_approx(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    good = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert good >= 0.95 * len(exact)
