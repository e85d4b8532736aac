"""Text scores from a probabilistic suffix tree over bytes.

A text is spelled as its lower-cased words, a blank behind each, and an end mark.  The tree
predicts every byte from up to five bytes before it.  A context becomes a state only if it is
frequent enough and its next-byte distribution diverges from that of the next shorter context;
distributions are smoothed with those of the shorter states, and a byte is scored in the state
of its longest retained suffix.

Word counts of the same training texts give a unigram score to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.common import fold_of, stored
from lumen.sources.tables import read_table

DEPTH = 5
MIN_COUNT = 2  # least occurrences of a context, whatever the corpus holds
DIVERGENCE = 3.0  # nats, summed over the context's occurrences
DISCOUNT = 0.5
FOLDS = 10
HEAD_WORDS = 65_536  # commonest words, whose counts every task holds
HEAD_GRAMS = 1 << 20  # as many of the commonest grams at most, whose chances every task holds
_COUNT_BYTES = 3 << 20  # text whose grams are counted at a time
_SCORE_BYTES = 1 << 19  # text scored at a time; a byte takes about 100 bytes of memory
_END = 10


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of one text and less than ``size`` bytes of further ones."""
    for batch in batches:
        length = np.asarray(pc.binary_length(pc.fill_null(batch.column("text"), ""))).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(length) // size)) + 1
        for start, stop in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if stop > start:
                yield batch.slice(start, stop - start)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(all lower-cased words, words of each text); null texts have none."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    offsets = np.asarray(split.offsets).astype(np.int64)
    return words.filter(real), np.diff(before[offsets - offsets[0]])


def _grams(words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(each byte behind the ``DEPTH`` bytes before it as one integer, bytes of each text)."""
    size = np.asarray(pc.binary_length(words)).astype(np.int64) + 1
    at = np.concatenate([[0], np.cumsum(counts)])
    length = np.diff(np.concatenate([[0], np.cumsum(size)])[at]) + 1
    spelled = pc.binary_join_element_wise(words, " ", "") if len(words) else pa.array([""])
    data = np.frombuffer(spelled.buffers()[2] or b"", np.uint8)[:int(size.sum())]
    ends = np.cumsum(length - 1)
    text = np.insert(data, ends, _END).astype(np.int64)
    place = np.arange(len(text)) - np.repeat(np.cumsum(length) - length, length)
    grams = text.copy()
    for i in range(1, DEPTH + 1):
        before = np.concatenate([np.full(min(i, len(text)), _END), text[:-i]])
        grams |= np.where(place >= i, before, _END) << (8 * i)
    return grams, length


def context_counts(training: DataFrame, docs: DataFrame, apart: bool = False) -> DataFrame:
    """``gram, n, times``: how often each byte follows the ``DEPTH`` bytes before it, in the
    texts of ``training`` and in those of ``docs``; every gram of either has a row.

    If ``docs`` stand ``apart``, they are the further texts: ``times`` then covers both."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, _COUNT_BYTES):
            grams, n = np.unique(_grams(*_words(part.column("text")))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    learnt, asked = (texts.select(F.col("text").cast("string")).mapInArrow(
        count, "gram long, n long") for texts in (training, docs))
    none = F.lit(0).cast("long")
    return learnt.withColumn("times", F.col("n") if apart else none).unionByName(
        asked.select("gram", none.alias("n"), F.col("n").alias("times"))).groupBy("gram").agg(
        F.sum("n").alias("n"), F.sum("times").alias("times"))


def _last_bytes(column: str, n: int) -> Column:
    return F.col(column).bitwiseAND(F.lit((1 << (8 * n)) - 1))


def tree_chances(counts: DataFrame, divergence: float = DIVERGENCE) -> DataFrame:
    """``gram, chance``: for every row of ``counts`` (``gram, n``), the probability of the
    gram's last byte after the bytes before it, in the tree that the counts ``n`` give.

    Each depth is a stored table of its contexts and next bytes, built from the next shorter
    one.  A context has at most 256 next bytes, so its rows always fit in one task.  Grams
    with ``n`` = 0 shape no state and get what the states leave for unseen bytes.
    """
    levels = [counts.select("gram", "n")]
    for size in range(DEPTH, 0, -1):
        levels.append(stored(levels[-1].groupBy(_last_bytes("gram", size).alias("gram")).agg(
            F.sum("n").alias("n")), "context-counts"))
    context = Window.partitionBy(F.shiftright("gram", 8))
    total = F.greatest(F.sum("n").over(context), F.lit(1))
    kinds = F.count_if(F.col("n") > 0).over(context)
    own = (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0))
           + DISCOUNT * kinds * F.col("shorter")) / total
    gain = F.when(F.col("n") > 0, F.col("n") * F.log(F.col("own") / F.col("shorter"))).otherwise(0.0)
    chances = None
    for depth, level in enumerate(reversed(levels)):
        if chances is None:
            level = level.withColumn("shorter", F.lit(1 / 256))
        else:
            level = level.withColumn("suffix", _last_bytes("gram", depth)).join(
                chances.select(F.col("gram").alias("suffix"), F.col("chance").alias("shorter")),
                "suffix")
        state = F.col("total") >= MIN_COUNT
        if depth:
            state &= F.sum(gain).over(context) >= divergence
        chances = stored(level.withColumns({"total": total, "own": own}).select(
            "gram", F.when(state, F.col("own")).otherwise(F.col("shorter")).alias("chance")),
            "context-chances")
    return chances


def commonest(counts: DataFrame, rows: int) -> DataFrame:
    """The rows of ``counts`` with the highest ``times``, at most ``rows``.

    Rows are chosen by classes of about equal ``times``, so none are sorted in one task.
    """
    height = F.floor(F.log2("times") * 16)
    classes = counts.where("times > 0").groupBy(height.alias("height")).count().collect()
    least, taken = float("inf"), 0
    for r in sorted(classes, key=lambda r: -r["height"]):
        taken += r["count"]
        if taken > rows:
            break
        least = r["height"]
    return counts.where((F.col("times") > 0) & (height >= F.lit(least)))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, c`` over all ``docs`` (``text``), lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(_words(batch.column("text"))[0])
            yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(
        count, "word string, n long").groupBy("word").agg(F.sum("n").alias("c"))


def score_texts(docs: DataFrame, training: DataFrame, held_out: DataFrame | None = None) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``) with models of ``training`` (``text``).

    Columns: ``doc_id, n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens, base_score`` (unigram) and ``score`` (suffix tree), both log10.  Null texts
    are empty; repeated rows are scored one by one.

    If ``training`` is a part of ``docs``, give the others as ``held_out``: the contexts of each
    text are then counted once, not for each purpose.
    """
    counts = stored(word_counts(training), "word-counts")
    ends = training.count()
    sums = counts.agg(F.sum("c").alias("n"), F.count("*").alias("v")).head()
    tokens, distinct = (sums["n"] or 0) + ends, sums["v"] + (ends > 0)
    spark = docs.sparkSession
    head = counts.orderBy(F.desc("c"), "word").limit(HEAD_WORDS).toArrow()
    counted = context_counts(training, docs) if held_out is None else context_counts(
        training, held_out, apart=True)
    grams = stored(counted, "gram-counts")
    chances = tree_chances(grams)
    hot = commonest(grams, HEAD_GRAMS).join(chances, "gram").select("gram", "chance").toArrow()
    order = np.argsort(hot["gram"].to_numpy())
    shared = spark.sparkContext.broadcast(
        (head["word"].combine_chunks(), head["c"].to_numpy(), hot["gram"].to_numpy()[order],
         np.log10(hot["chance"].to_numpy()[order])))
    names = ["row", "doc_id", "n_tokens", "known", "base", "score", "word", "gram", "times"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(),
             pa.string(), pa.int64(), pa.int64()]

    def rows(*columns: np.ndarray | pa.Array | None) -> pa.RecordBatch:
        n = next(len(c) for c in columns if c is not None)
        return pa.RecordBatch.from_arrays([
            pa.nulls(n, t) if c is None else c.cast(t) if isinstance(c, pa.Array) else pa.array(c, t)
            for c, t in zip(columns, types, strict=True)], names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, often, hot, gain = shared.value
        gains = np.log10(often + 0.1)
        first = TaskContext.get().partitionId() << 36
        for part in _slices(batches, _SCORE_BYTES):
            words, size = _words(part.column("text"))
            grams, length = _grams(words, size)
            kinds, which = np.unique(grams, return_inverse=True)
            spot = np.searchsorted(hot, kinds)
            held = np.append(hot, -1)[spot] == kinds
            value = np.add.reduceat(np.where(held, np.append(gain, 0)[spot], 0)[which],
                                    np.cumsum(length) - length)
            coded = words.dictionary_encode()
            place = pc.index_in(coded.dictionary, common).fill_null(-1).to_numpy(
                zero_copy_only=False)
            index = np.asarray(coded.indices).astype(np.int64)
            doc, at = np.repeat(np.arange(len(size)), size), place[index]
            known = np.bincount(doc[at >= 0], minlength=len(size)) + (ends > 0)
            base = np.bincount(doc[at >= 0], gains[at[at >= 0]], len(size)) + np.log10(ends + 0.1)
            row = first + np.arange(len(size))
            first += len(size)
            yield rows(row, part.column("doc_id"), size + 1, known, base, value, None, None, None)
            pair, times = np.unique(doc[at < 0] * max(1, len(place)) + index[at < 0],
                                    return_counts=True)
            rare = coded.dictionary.take(pa.array(pair % max(1, len(place))))
            yield rows(row[pair // max(1, len(place))], None, None, None, None, None, rare, None,
                       times)
            left = np.flatnonzero(~held[which])
            pair, times = np.unique(np.repeat(np.arange(len(size)), length)[left] * len(kinds)
                                    + which[left], return_counts=True)
            yield rows(row[pair // len(kinds)], None, None, None, None, None, None,
                       kinds[pair % len(kinds)], times)

    scored = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "row long, doc_id long, n_tokens long, known long, base double, score double, "
        "word string, gram long, times long"), "text-scores")
    rare = scored.where("word is not null").select("row", "word", "times").join(
        counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 0.1)).alias("rest"))
    seldom = scored.where("gram is not null").select("row", "gram", "times").join(
        chances, "gram").groupBy("row").agg(
        F.sum(F.col("times") * F.log10("chance")).alias("seldom"))
    per_token = F.log10(F.lit(tokens + 0.1 * (distinct + 1)))
    return scored.where("n_tokens is not null").join(rare, "row", "left").join(
        seldom, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * per_token
         ).alias("base_score"),
        (F.col("score") + F.coalesce("seldom", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model score of every document; fold 0 of ten is never learnt from."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    fold = fold_of(F.col("doc_id"), FOLDS)
    return score_texts(docs, docs.where(fold != 0), docs.where(fold == 0)).select(
        "doc_id", (fold == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
