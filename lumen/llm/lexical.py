"""Ranked lexical search over a length-stratified index.

A document's score for a query sums, over the query's terms, the term's weight times an impact
that depends on how often the document holds the term (tf) and on the document's length.  Length
enters as a whole number m only, so documents of equal m form a stratum: within it, the impact
of a term depends on tf alone and is computed once for all documents in a posting.

The index holds, per stratum, one posting for each term and tf.  Large strata are cut into
blocks of bounded size.  The highest tf of each term bounds the score of every document in a
block.  Each query first visits its most promising blocks; the scores found there set a
threshold, and of the others only blocks whose bound reaches it are visited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.common import stored
from lumen.sources.tables import read_table

TOP = 20
BLOCK_POSTINGS = 200_000  # about so many pairs of a document and a term make a block
TASK_POSTINGS = 500_000  # about so many of them are gathered by one task
BROADCAST_ROWS = 1_000_000  # query terms or strata: at most so many are held by every task
FIRST_VISITS = 2  # blocks that every query visits before there is a threshold
GROUP_QUERIES = 1000  # queries that visit a block together
_CELLS = 1 << 22  # impacts held at once in a task
_SLICE_BYTES = 2_000_000

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A-Z to lower case; every other ASCII character that is no digit or letter to a blank.
_TERM_BYTES = bytes(b + 32 if chr(b).isupper() and b < 128 else b if b > 127 or chr(b).isalnum()
                    else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``row, doc_id, n, term, tf`` for every term of every row of ``docs``.

    ``n`` is the number of terms in the text with repeats.  Texts without terms give no rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0))
            cuts = np.flatnonzero(np.diff(np.cumsum(size.astype(np.int64)) // _SLICE_BYTES)) + 1
            for low, high in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                yield counted(batch.slice(low, high - low))

    def counted(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column("text").cast(pa.binary()).to_pylist()
        lists = [(text or b"").translate(_TERM_BYTES).split() for text in texts]
        sizes = np.array([len(x) for x in lists], np.int64)
        terms = pa.array([t for x in lists for t in x], pa.binary()).dictionary_encode()
        width = len(terms.dictionary) + 1
        key = np.repeat(np.arange(len(lists)), sizes) * width + np.asarray(terms.indices)
        pairs, tf = np.unique(key, return_counts=True)
        doc = pa.array(pairs // width)
        return pa.RecordBatch.from_arrays(
            [part.column("row").take(doc), part.column("doc_id").take(doc),
             pa.array(sizes).take(doc), terms.dictionary.take(pa.array(pairs % width)).cast(pa.string()),
             pa.array(tf)], ["row", "doc_id", "n", "term", "tf"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        count, "row long, doc_id long, n long, term string, tf long")


def held_if_small(table: DataFrame) -> DataFrame:
    """``table``, given to every task in a join if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def term_weights(postings: DataFrame, docs: int) -> DataFrame:
    """``term, weight``: rare terms weigh more; ``docs`` is the number of all documents."""
    held = postings.groupBy("term").agg(F.count("*").alias("df"))
    ratio = F.lit(float(2 * docs + 2)) / (2 * F.col("df") + 1)
    return held.select("term", F.floor(1000 * F.log(ratio)).alias("weight"))


def stratified_index(postings: DataFrame, docs: int, terms: int) -> DataFrame:
    """``m, block, term, tf, docs``: documents by length, term and frequency.

    ``postings`` comes from :func:`term_counts`; ``docs`` and ``terms`` count all documents with
    terms and all their terms.  ``m`` is 100 for a text of mean length, and at least 75.
    """
    placed = postings.withColumn("m", 75 + F.expr(f"({25 * docs} * n) div {max(terms, 1)}"))
    blocks = stored(placed.groupBy("m").agg(
        F.ceil(F.count("*") / BLOCK_POSTINGS).alias("blocks")), "strata")
    blocked = placed.join(held_if_small(blocks), "m").select(
        "m", F.pmod(F.xxhash64("row"), F.col("blocks")).alias("block"), "term", "tf", "row", "doc_id")
    # Dealt by block first: gathering within file splits sorts whole splits and hardly shrinks them.
    return blocked.repartition(postings.count() // TASK_POSTINGS + 1, "m", "block").groupBy(
        "m", "block", "term", "tf").agg(F.collect_list(F.struct("row", "doc_id")).alias("docs"))


def block_bounds(index: DataFrame, asked: DataFrame) -> DataFrame:
    """``query, m, block, bound, turn``: blocks with a term of the query, best bound first."""
    most = index.groupBy("m", "block", "term").agg(F.max("tf").alias("tf"))
    reach = F.expr("weight * (1000000000 * tf div (1000 * tf + 12 * m))")
    bounds = most.join(asked.select("query", "term", "weight"), "term").groupBy(
        "query", "m", "block").agg(F.sum(reach).alias("bound"))
    by_query = Window.partitionBy("query").orderBy(F.desc("bound"), "m", "block")
    return bounds.withColumn("turn", F.row_number().over(by_query))


def _best_of_block(top: int):
    """Scores the documents of one block for the queries that visit it."""
    def visit(postings: pa.Table, asked: pa.Table) -> pa.Table:
        terms = pc.unique(postings["term"])
        known = pc.index_in(asked["term"], value_set=terms)
        asked = asked.append_column("no", known).filter(pc.is_valid(known))
        tf, m = (postings[c].to_numpy() for c in ("tf", "m"))
        impact = 1_000_000_000 * tf // (1000 * tf + 12 * m)  # once for all documents of a posting
        docs = postings["docs"].combine_chunks()
        size = np.diff(np.asarray(docs.offsets))
        term_no = np.repeat(pc.index_in(postings["term"], value_set=terms).to_numpy(), size)
        impact = np.repeat(impact, size)
        rows, first, doc = np.unique(docs.flatten().field("row").to_numpy(), return_index=True,
                                     return_inverse=True)
        doc_ids = docs.flatten().field("doc_id").take(pa.array(first)).to_numpy(zero_copy_only=False)

        asked = asked.sort_by("query")
        queries, begin = np.unique(asked["query"].to_numpy(), return_index=True)
        number, weight, least = (asked[c].to_numpy() for c in ("no", "weight", "least"))
        ends = np.append(begin[1:], len(number))
        found = []
        width = max(1, _CELLS // max(1, len(terms)))
        for low in range(0, len(rows), width):
            here = (doc >= low) & (doc < low + width)
            table = np.zeros((len(terms), min(width, len(rows) - low)), np.int64)
            table[term_no[here], doc[here] - low] = impact[here]
            for query, a, b in zip(queries, begin, ends, strict=True):
                score = weight[a:b] @ table[number[a:b]]
                at = np.flatnonzero(score >= max(1, least[a]))
                if len(at) > top:
                    at = at[score[at] >= np.partition(score[at], -top)[-top]]
                    at = at[np.lexsort((rows[low + at], doc_ids[low + at], -score[at]))[:top]]
                found.append(pd.DataFrame({"query": query, "row": rows[low + at],
                                           "doc_id": doc_ids[low + at], "score": score[at]}))
        return pa.Table.from_pandas(pd.concat(found) if found else pd.DataFrame(
            {c: np.zeros(0, np.int64) for c in ("query", "row", "doc_id", "score")}),
            preserve_index=False)

    return visit


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of every query: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``queries`` has ``item_id, text``.  Only scores above 0
    count; equal ones go by ascending ``doc_id``.  Texts that are null or hold no term are never
    found, and such queries find nothing.  Repeated rows are documents of their own.  A query
    given twice is answered once; different texts under one ``item_id`` are queries of their own.
    """
    queries = stored(term_counts(queries.select(F.col("item_id").alias("doc_id"), "text").distinct()),
                     "query-terms")
    wanted = held_if_small(stored(queries.select("term").distinct(), "wanted-terms"))
    size = F.coalesce(F.regexp_count("text", F.lit(TERM)), F.lit(0)).cast("long")
    total = docs.select(size.alias("n")).agg(
        F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).head()
    postings = stored(term_counts(docs).join(wanted, "term", "left_semi"), "postings")
    index = stored(stratified_index(postings, total["docs"], total["terms"]), "stratified-index")

    groups = queries.select("row").distinct().count() // GROUP_QUERIES + 1
    asked = stored(queries.join(term_weights(postings, total["docs"]), "term").select(
        F.col("row").alias("query"), F.col("doc_id").alias("item_id"), "term",
        (F.col("weight") * F.col("tf")).alias("weight"),
        F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group")), "weighted-queries")
    visits = stored(block_bounds(index, asked), "visits")
    place = ["m", "block", "group"]
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id", "row")

    def best(visits: DataFrame) -> DataFrame:
        visits = visits.select("query", "m", "block", "least").join(
            asked.drop("item_id"), "query")
        called = visits.select("m", "block", F.col("group").alias("of")).distinct()
        found = index.join(called, ["m", "block"]).groupBy("m", "block", "of").cogroup(visits.groupBy(*place)).applyInArrow(
            _best_of_block(top), "query long, row long, doc_id long, score long")
        return found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= top)

    early = stored(best(visits.where(F.col("turn") <= FIRST_VISITS).withColumn(
        "least", F.lit(0).cast("long"))), "first-visits")
    reached = early.where(F.col("rank") == top).select("query", F.col("score").alias("least"))
    late = visits.where(F.col("turn") > FIRST_VISITS).join(reached, "query", "left").withColumn(
        "least", F.coalesce("least", F.lit(0).cast("long"))).where("bound >= least")
    ranked = early.unionByName(best(late)).withColumn("rank", F.row_number().over(by_query))
    return ranked.where(F.col("rank") <= top).join(
        asked.select("query", "item_id").distinct(), "query").select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
