"""Rule-based document quality as a short-circuit cascade of native expressions.

Each rule rejects documents by one property of the text.  On a sample, every rule is timed
and the share that it rejects is measured; rules then run in the order of rejections per
second, and a rejected document skips the rest.  The order changes the cost and the name of
the first failing rule, never which documents are kept.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.common import let, stored, words
from lumen.sources.tables import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 2000


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Number of words inside ``window``-word runs that occur twice or more in ``tokens``."""
    def hashes(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(codes) - (window - 1)),
                           lambda i: F.xxhash64(F.slice(codes, i, window)))

    def repeated_starts(placed: Column) -> Column:
        """Positions in ``placed``, sorted by hash, whose hash a neighbour shares."""
        same = F.zip_with(placed, F.slice(placed, 2, F.size(placed)),
                          lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
        return let(same, lambda s: F.array_sort(F.transform(
            F.filter(placed, lambda x, k: F.get(s, k) | F.coalesce(F.get(s, k - 1), F.lit(False))),
            lambda x: x["i"])))

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.aggregate(
            let(placed, repeated_starts),
            F.struct(F.lit(0).alias("n"), F.lit(-window).alias("end")),
            lambda acc, i: F.struct(
                (acc["n"] + F.least(F.lit(window), i + window - acc["end"])).alias("n"),
                (i + window).alias("end")),
            lambda acc: acc["n"])

    codes = F.transform(tokens, lambda word: F.xxhash64(word))
    count = let(let(codes, hashes), lambda runs: F.when(
        F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0))
    return F.when(F.size(tokens) > window, count).otherwise(0).cast("long")


def stuttered_words(tokens: Column) -> Column:
    """Number of words that equal the word before them."""
    pairs = let(tokens, lambda t: F.zip_with(t, F.slice(t, 2, F.size(t)), lambda a, b: a == b))
    return F.size(F.filter(pairs, lambda same: same))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def symbol_count(text: Column) -> Column:
    """Number of characters of ``#*$%&|<>``."""
    return F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named reason to reject; ``rejects`` is never null."""

    name: str
    rejects: Column


def text_rules(tokens: Column, text: Column) -> list[Rule]:
    """Rules on the characters, neighbouring words and lines of a text (null text is empty)."""
    text = F.coalesce(text, F.lit(""))
    size = F.length(text)
    return [
        # Markup remains, tables without sentences, symbols behind every word.
        Rule("symbols", F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")) * 20 > size),
        Rule("shouting", F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) * 2 > size),
        Rule("exclamations", F.length(F.regexp_replace(text, r"[^!]+", "")) * 25 > size),
        Rule("stutter", stuttered_words(tokens) * 100 > F.size(tokens) * MAX_REPEATED_PERCENT),
        Rule("repeated_lines", repeated_lines(text) * 2 > F.size(F.split(text, "\n"))),
    ]


def repetition_rules(tokens: Column) -> list[Rule]:
    """Rules on the number of words and on repeated passages."""
    n = F.size(tokens)
    return [
        Rule("short", n < MIN_WORDS),
        Rule("repeated_words", repeated_words(tokens) * 100 > n * MAX_REPEATED_PERCENT),
    ]


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` by rejections per second of run time on ``sample``, best first.

    ``sample`` should be stored or cached, so that only the rule itself is timed.
    """
    total = sample.count()
    gains = []
    for rule in rules:
        count = sample.agg(F.count_if(rule.rejects).alias("n"))
        count.head()  # compiles the rule's code, which is not part of its cost
        began = time.perf_counter()
        rejected = count.head()["n"]
        gains.append((rejected + 1) / (total + 2) / (time.perf_counter() - began))
    return [rule for _, rule in sorted(zip(gains, rules, strict=True), key=lambda x: -x[0])]


def first_failure(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the row, null if none; later rules are skipped."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(rule.name)).otherwise(verdict)
    return verdict


def sampled(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``rows`` of ``docs``, chosen by a hash of the id, stored for repeated timing."""
    share = rows / max(rows, docs.count())
    chosen = F.xxhash64(F.lit("sample"), "doc_id").bitwiseAND(F.lit(2**40 - 1)) < int(share * 2**40)
    return stored(docs.where(chosen), "rule-sample")


def keep_good_documents(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns.

    Null and empty texts have no words and are rejected as too short.
    """
    tokens, text = words(F.col("text")), F.col("text")
    rules = text_rules(tokens, text) + repetition_rules(tokens)
    ordered = order_rules(sampled(docs.select("doc_id", "text"), sample_rows), rules)
    return docs.where(first_failure(ordered).isNull())


def rule_report(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether it is kept.

    ``base_failed`` holds for fewer than 20 words or more than 30 % repeated words;
    ``rejected_by`` names the first failing rule of the cascade over the other rules.
    """
    docs = docs.select("doc_id", "text")
    sample = sampled(docs, sample_rows).withColumn("tokens", words(F.col("text")))
    ordered = order_rules(sample, text_rules(F.col("tokens"), F.col("text")))
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", "text", words(F.col("text")).alias("tokens")).select(
        "doc_id", "text", "tokens",
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        symbol_count(text).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_words(F.col("tokens")).alias("n_repeat_words"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT))
    judged = counted.withColumn("base_failed", failed).withColumn(
        "rejected_by", F.when(F.col("base_failed"), F.lit("base")).otherwise(first_failure(ordered)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", F.col("rejected_by").isNull().alias("kept"), "rejected_by")


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality-rule report over the documents table."""
    return rule_report(read_table(spark, base_dir, "documents"))
