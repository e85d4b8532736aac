"""Licence scan by diagonal voting.

Every run of three words of every text is joined to the places where it stands in a known
licence notice.  A copied notice keeps its word order, so its hits share one offset between text
and notice: hits are counted by that offset (a diagonal).  Words put in or left out move the rest
of a notice to a neighbouring diagonal; those are merged.  A merged span counts as the notice if
it holds most of the notice's words.

Texts that name a licence in a phrase are labelled too, with or without its notice.  Everything
runs on native column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.license_notices import NOTICES
from lumen.sources.tables import read_table

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in lower-cased text; all else is part of a word
GRAM_WORDS = 3
MERGE_WORDS = 3  # diagonals this near each other belong to one copy
MIN_SHARE = 0.7  # of a notice's words
NAMED_SCORE = 0.5  # of a text that names a licence without its notice


def license_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters (null text: none)."""
    # Lower-casing letters beyond A-Z as well joins and splits no words.
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def word_grams(df: DataFrame, tokens: str, keep: list[str], size: int = GRAM_WORDS) -> DataFrame:
    """The columns ``keep``, and ``gram, place`` of every run of ``size`` words in ``tokens``."""
    shifted = [F.slice(tokens, i + 1, F.size(tokens)).alias(f"w{i}") for i in range(size)]
    placed = df.select(*keep, F.posexplode(F.arrays_zip(*shifted)).alias("place", "g"))
    return placed.where(F.col(f"g.w{size - 1}").isNotNull()).select(
        *keep, F.xxhash64(*(F.col(f"g.w{i}") for i in range(size))).alias("gram"), "place")


def notice_grams(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``notice, label, notice_words, gram, notice_place`` of the given notices."""
    rows = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)],
                                 "notice int, label string, text string")
    rows = rows.withColumn("tokens", license_words(F.col("text"))).withColumn(
        "notice_words", F.size("tokens"))
    return word_grams(rows, "tokens", ["notice", "label", "notice_words"]).withColumnRenamed(
        "place", "notice_place")


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                 min_share: float = MIN_SHARE) -> DataFrame:
    """``doc_id, text_hash, label, start, end, share`` of every notice found in ``docs``.

    ``start`` and ``end`` (exclusive) are word numbers, ``share`` the part of the notice's words
    that stand there.  Rows with equal ``doc_id`` and text give one set of spans; null and empty
    texts give none.  ``notices`` is a short list that every task holds.
    """
    row = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        license_words(F.col("text")).alias("tokens"))
    known = F.broadcast(notice_grams(docs.sparkSession, notices))
    copy = [*row, "notice", "label", "notice_words"]
    votes = word_grams(texts, "tokens", row).join(known, "gram").groupBy(
        *copy, (F.col("place") - F.col("notice_place")).alias("diagonal")).agg(
        F.collect_set("notice_place").alias("hits"), F.min("place").alias("start"),
        (F.max("place") + GRAM_WORDS).alias("end"))
    along = Window.partitionBy(*copy).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MERGE_WORDS, F.lit(True))
    merged = votes.withColumn("apart", apart.cast("int")).withColumn(
        "copy", F.sum("apart").over(along)).groupBy(*copy, "copy").agg(
        F.flatten(F.collect_list("hits")).alias("hits"), F.min("start").alias("start"),
        F.max("end").alias("end"))
    held = F.array_distinct(F.flatten(F.transform(
        "hits", lambda at: F.sequence(at, at + (GRAM_WORDS - 1)))))
    return merged.withColumn("share", F.size(held) / F.col("notice_words")).where(
        F.col("share") >= min_share).select(*row, "label", "start", "end", "share")


def named_licenses(tokens: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """Where the words of a phrase stand in a row: array of (place, label), by place."""
    def stands_at(phrase: str, place: Column) -> Column:
        same = F.lit(True)
        for i, word in enumerate(phrase.split()):
            same &= F.coalesce(F.get(tokens, place + i) == word, F.lit(False))
        return same

    def label_at(place: Column) -> Column:
        return F.coalesce(*(F.when(stands_at(phrase, place), label)
                            for phrase, label in phrases.items()))

    places = F.transform(F.sequence(F.lit(0), F.size(tokens) - 1), lambda i: F.struct(
        i.cast("long").alias("place"), label_at(i).alias("label")))
    any_phrase = f" ({'|'.join(phrases)}) "
    named = F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" ")).rlike(any_phrase)
    return F.when(named, F.filter(places, lambda x: x["label"].isNotNull())).otherwise(
        F.array().cast("array<struct<place:bigint,label:string>>"))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, named, notices, score``.

    ``named`` lists the places of licence phrases, ``notices`` the spans of
    :func:`find_notices`.  ``score`` is the largest share of a notice that was found, and at
    least one half where a licence is named.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        license_words(F.col("text")).alias("tokens"))
    named = texts.select("doc_id", "text_hash", F.size("tokens").cast("long").alias("n_words"),
                         named_licenses(F.col("tokens")).alias("named"))
    found = find_notices(docs, notices).groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "label", "share"))).alias("notices"))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("doc_id", "text_hash")]
    none = F.array().cast(found.schema["notices"].dataType)
    joined = named.alias("l").join(found.alias("r"), same, "left").select(
        "l.doc_id", "n_words", "named", F.coalesce("notices", none).alias("notices"))
    return joined.withColumn("score", F.greatest(
        F.when(F.size("named") > 0, NAMED_SCORE).otherwise(0.0),
        F.coalesce(F.array_max(F.col("notices.share")), F.lit(0.0))))


def license_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: words, phrase places, and labels by phrases and by notices."""
    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    places = F.col("named.place")
    return scan_licenses(docs).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        listed(F.col("named.label")).alias("base_labels"),
        listed(F.concat("named.label", "notices.label")).alias("labels"), "score", "notices")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or quoted in every row of the documents table."""
    return license_report(read_table(spark, base_dir, "documents"))
