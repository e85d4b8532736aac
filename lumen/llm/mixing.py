"""Mix text sources to target weights.

Each source's documents form one long run of words, cut into blocks of equal length.  The
mix is a row of output shards.  Every shard draws how many blocks it takes from each source
from a multinomial over what the sources still owe, so shards vary like random samples while
each source's total is met exactly.  A source's draws are its slots 0, 1, 2, ...; a
pseudorandom permutation of its block numbers maps slots to blocks, a new one for each pass
over the source, and the blocks are joined by number.

Shards are drawn in two levels: the totals are first divided over groups of shards, then
each group over its own shards, so no task draws for more than the square root of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.common import keeps_names, let, numbered, stored
from lumen.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MIX_PERCENT = 150
MAX_REPEATS = 2
BLOCK_WORDS = 128
SHARD_BLOCKS = 1024
_STREAM_PARTS = 64
SEED = 17


def source_targets(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS,
                   total: float | None = None, max_repeats: float = MAX_REPEATS) -> list[float]:
    """Words wanted from each source: ``total`` shared by weight (``weights`` repeats).

    No target exceeds ``max_repeats`` times its source's size; what is cut off is shared
    again by weight among the others until none is above.
    """
    total = sum(sizes) * MIX_PERCENT / 100 if total is None else total
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, open_ = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n}
    while open_:
        left = total - sum(t for i, t in enumerate(targets) if i not in open_)
        share = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if weight[i] * share > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else weight[i] * share
        open_ -= full or open_
    return targets


def draw_counts(owed: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Blocks per (row, source): row i takes ``rows[i]``, columns add up to ``owed``.

    ``rows`` must add up to the sum of ``owed``.  Each row is a multinomial draw with the
    sources' remaining shares; draws beyond what a source still owes are repeated.
    """
    owed, counts = owed.astype(np.int64).copy(), np.zeros((len(rows), len(owed)), np.int64)
    for i, wanted in enumerate(rows):
        while wanted:
            if wanted == owed.sum():
                drawn = owed.copy()
            else:
                drawn = np.minimum(rng.multinomial(wanted, owed / owed.sum()), owed)
            counts[i] += drawn
            owed -= drawn
            wanted -= drawn.sum()
    return counts


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation ``key`` of 0 .. ``size`` - 1 applied to ``index``.

    Four Feistel rounds on the smallest even number of bits that holds ``size``, repeated
    for values that land outside; nothing is stored, so any slot can be mapped anywhere.
    """
    half = np.uint64(max(1, math.ceil(max(1, (size - 1).bit_length()) / 2)))
    mask = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
            mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def word_streams(docs: DataFrame) -> DataFrame:
    """``_row, doc_id, source, size, start``: words of each document and before it in its source.

    Documents of a source follow in the order of a hash, numbered in two levels so that a
    source of any size spreads over tasks.  Repeated rows are separate documents.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(docs.select(
        "_row", "doc_id", F.col("source").cast("string"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(_STREAM_PARTS)).alias("part")), "mix-sizes")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("s"), F.col("part").alias("p"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("source", "part").orderBy("doc_id", "size", "_row").rowsBetween(
        Window.unboundedPreceding, -1)
    return sized.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))
                      ).select("_row", "doc_id", "source", "size", (
                          F.col("part_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
                      ).alias("start"))


def shard_slots(spark: SparkSession, blocks: Sequence[int], wanted: Sequence[int],
                shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> DataFrame:
    """``shard, slot, source_no, block``: the blocks of every output shard, in order.

    ``blocks`` is the number of blocks of each source, ``wanted`` how many the mix takes.
    """
    owed = np.array(wanted, dtype=np.int64)
    shards = max(1, -(-int(owed.sum()) // shard_blocks))
    per_group = math.isqrt(shards - 1) + 1
    group_sizes = np.diff(np.minimum(
        np.arange(0, shards + per_group, per_group) * shard_blocks, owed.sum()))
    by_group = draw_counts(owed, group_sizes, np.random.default_rng([seed, 0]))
    first = np.cumsum(by_group, axis=0) - by_group
    groups = spark.createDataFrame(
        [(g, by_group[g].tolist(), first[g].tolist()) for g in range(len(by_group))],
        "group long, counts array<long>, first array<long>").repartition(len(by_group))
    sizes = np.array(blocks, dtype=np.int64)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, counts, begin in batch.itertuples(index=False):
                owed, begin = np.array(counts), np.array(begin)
                ends = np.minimum(np.arange(1, per_group + 1) * shard_blocks, owed.sum())
                rows = np.diff(ends, prepend=0)
                table = draw_counts(owed, rows, np.random.default_rng([seed, 1, group]))
                for i, taken in enumerate(table):
                    source = np.repeat(np.arange(len(taken)), taken)
                    slot = np.arange(len(source)) - np.repeat(np.cumsum(taken) - taken, taken)
                    slot += begin[source]
                    block = np.empty_like(slot)
                    for s in np.unique(source):
                        passes = slot // sizes[s]
                        for n in np.unique(passes[source == s]):
                            at = (source == s) & (passes == n)
                            block[at] = permuted(slot[at] % sizes[s], int(sizes[s]),
                                                 seed + 1000 * int(s) + int(n))
                    order = np.random.default_rng([seed, 2, group, i]).permutation(len(source))
                    begin = begin + taken
                    yield pd.DataFrame({"shard": group * per_group + i, "slot": np.arange(len(order)),
                                        "source_no": source[order], "block": block[order]})

    return groups.mapInPandas(draw, "shard long, slot long, source_no int, block long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                block_words: int = BLOCK_WORDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The mix as (documents, passages).

    ``docs`` has a number of its own for every row in ``_row``, by which passages belong to it.
    Documents: ``_row, doc_id, source, size, start, source_size, target, source_no``, every row
    of ``docs`` (null texts have size 0).  Passages, the content of the mix: ``shard, slot,
    _row, first_word, n_words``, a stretch of a document for each block that touches it.
    """
    streams = stored(word_streams(docs), "mix-streams")
    totals = sorted(((r["source"], r["n"]) for r in
                     streams.groupBy("source").agg(F.sum("size").alias("n")).collect()),
                    key=lambda x: (x[0] is None, x[0] or ""))
    targets = source_targets([n for _, n in totals], weights)
    blocks = [-(-n // block_words) for _, n in totals]
    wanted = [min(round(t / n * b), MAX_REPEATS * b) if n else 0
              for (_, n), t, b in zip(totals, targets, blocks, strict=True)]
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(i, name, n, t) for i, ((name, n), t) in enumerate(zip(totals, targets, strict=True))],
        "source_no int, name string, source_size long, target double")
    documents = streams.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    if not sum(wanted):
        slots = spark.createDataFrame([], "shard long, slot long, source_no int, block long")
    else:
        slots = shard_slots(spark, blocks, wanted, seed=seed)
    end = F.col("start") + F.col("size")
    parts = documents.where("size > 0").select(
        "_row", "source_no", "start", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("start") / block_words),
                             F.floor((end - 1) / block_words))).alias("block"))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    passages = parts.join(slots.hint("merge"), ["source_no", "block"]).select(
        "shard", "slot", "_row", (begin - F.col("start")).alias("first_word"),
        (F.least(F.col("end"), (F.col("block") + 1) * block_words) - begin).alias("n_words"))
    return documents, passages


@keeps_names
def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    Each run of adjacent words that the mix takes of a document is a row, so that no text goes
    on across a gap; words taken again are in further rows.  White space behind a word stays
    with it.
    """
    rows = numbered(docs)
    _, passages = mix_sources(rows)
    taken = passages.groupBy("_row", "first_word", "n_words").count()
    turns = taken.select("_row", "first_word", "n_words", F.explode(
        F.sequence(F.lit(1), F.col("count").cast("int"))).alias("turn"))
    order = Window.partitionBy("_row", "turn").orderBy("first_word")
    gap = F.col("first_word") != F.lag(F.col("first_word") + F.col("n_words"), 1, -1).over(order)
    runs = turns.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(order)).groupBy(
        "_row", "turn", "run").agg(F.min("first_word").alias("first_word"),
                                   F.sum("n_words").alias("n_words"))
    runs = runs.groupBy("_row").agg(F.collect_list(F.struct("first_word", "n_words")).alias("_runs"))
    chunks = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    texts = let(chunks, lambda words: F.transform("_runs", lambda s: F.array_join(F.slice(
        words, (s["first_word"] + 1).cast("int"), s["n_words"].cast("int")), "")))
    kept = [c for c in docs.columns if c != "text"]
    mixed = rows.join(runs, "_row").select(*kept, F.explode(texts).alias("text"))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def mixture(docs: DataFrame) -> DataFrame:
    """Per document: ``size, source_size, target`` of its source, and ``taken``: its words in
    the mix, repeats counted.  Rows that share an id each show their own words."""
    documents, passages = mix_sources(docs.withColumn("_row", F.monotonically_increasing_id()))
    taken = passages.groupBy("_row").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "_row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each row of the documents table a weighted mix of its sources takes."""
    return mixture(read_table(spark, base_dir, "documents"))
