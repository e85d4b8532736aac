"""Word-count jobs over the corpus and document tables.

Each job takes ``(spark, base_dir)``, reads its tables by name from
``base_dir`` and returns a DataFrame.  ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the tables; the test suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumen.operators import text as ops
from lumen.session import output_dir
from lumen.sources.files import read_csv, write_csv
from lumen.sources.tables import read_table

WORD_COUNT_SCHEMA = "word STRING, count BIGINT"
DEFAULT_LOOKUP_WORDS = ("the", "to", "for", "called")

# Whitespace-run split that keeps empty leading/trailing tokens, in DuckDB.
_TOKENS_SQL = "unnest(string_split_regex({col}, '[ \\t\\n\\r\\f\\v]+'))"

WORD_COUNT_FILES_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT {_TOKENS_SQL.format(col='value')} AS word FROM corpus_lines WHERE value IS NOT NULL)
GROUP BY word
"""

WORD_COUNT_DOCUMENTS_SQL = f"""
WITH lines AS (
  SELECT unnest(string_split(text, chr(10))) AS value FROM documents WHERE text IS NOT NULL
)
SELECT word, count(*)::BIGINT AS count
FROM (SELECT {_TOKENS_SQL.format(col='value')} AS word FROM lines)
GROUP BY word
"""

WORD_LOOKUP_SQL = f"""
SELECT word, count FROM ({WORD_COUNT_FILES_SQL})
WHERE word IN ('the', 'to', 'for', 'called')
"""

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER AS position, word, count
FROM ({WORD_COUNT_FILES_SQL})
ORDER BY count DESC, word ASC
LIMIT 50
"""


def corpus_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace token counts over every corpus line."""
    return ops.word_count(read_table(spark, base_dir, "corpus_lines").select("value"))


def word_count_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count corpus tokens, write them as CSV with header ``word,count``, return the file."""
    path = output_dir(spark, "word_count_files")
    write_csv(corpus_word_counts(spark, base_dir), path)
    return read_csv(spark, path, WORD_COUNT_SCHEMA)


def word_count_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts over document texts, taken line by line."""
    docs = read_table(spark, base_dir, "documents").select("text")
    return ops.word_count(ops.document_lines(docs))


def word_lookup(spark: SparkSession, base_dir: str,
                words: tuple[str, ...] = DEFAULT_LOOKUP_WORDS) -> DataFrame:
    """Corpus counts of chosen words, as spot checks of a report."""
    return ops.lookup_words(corpus_word_counts(spark, base_dir), words)


def top_words(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent corpus tokens with their position."""
    return ops.top_words(corpus_word_counts(spark, base_dir), k)


def distinct_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct tokens per corpus file and overall (file_name null)."""
    lines = read_table(spark, base_dir, "corpus_lines").select("file_name", "value")
    return ops.distinct_words_approx(lines)
