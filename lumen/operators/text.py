"""Word counting over lines of text.

Tokens are whitespace-run splits of a line: case, punctuation and accents are
kept, and empty leading/trailing tokens count (see ``functions.text``).  The
count is a plain ``groupBy`` so Spark combines counts map-side before the
shuffle; a very frequent token costs one partial row per task, not one row per
occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumen.functions.text import text_lines, whitespace_tokens


def tokens(lines: DataFrame, column: str = "value", keep: Iterable[str] = ()) -> DataFrame:
    """One row per token of each non-null line: ``word`` plus the ``keep`` columns.

    A split never yields an empty array, so the outer explode equals the plain one;
    it avoids the inferred non-empty filter that would split every line twice.
    """
    return lines.where(F.col(column).isNotNull()).select(
        *keep, F.explode_outer(whitespace_tokens(column)).alias("word"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word STRING, count BIGINT`` over every line in ``column``."""
    return tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def document_lines(docs: DataFrame, column: str = "text") -> DataFrame:
    """Cut each non-null text into its line-feed separated lines, as ``value``."""
    return docs.where(F.col(column).isNotNull()).select(
        F.explode_outer(text_lines(column)).alias("value"))


def lookup_words(counts: DataFrame, words: Iterable[str]) -> DataFrame:
    """Rows of ``counts`` for the requested words; repeats and absent words add nothing."""
    wanted = sorted(set(words))
    return counts.where(F.col("word").isin(wanted))


def top_words(counts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent words, ties by code-point order, with ``position``.

    ``orderBy().limit()`` plans as a per-task top-k followed by one small merge,
    so no full sort of the vocabulary happens.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    pos = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(pos).cast("int").alias("position"),
                      "word", "count")


def distinct_words_approx(lines: DataFrame, group: str = "file_name",
                          column: str = "value", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-token estimate per ``group`` plus an overall row (group null)."""
    toks = tokens(lines, column, keep=[group])
    return toks.rollup(group).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))
