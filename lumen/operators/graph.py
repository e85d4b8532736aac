"""Edge-list parsing, graph summaries and unnormalised PageRank.

PageRank follows this definition: every source starts at rank 1; each round
computes ``r'(v) = (1 - d) + d * sum(r(u) / outdeg(u))`` over edge rows u->v
whose source u held a rank in the previous round.  Parallel edges and
self-loops count in both the degree and the sum, rank held by pages without
out-edges is lost, and there is no normalisation or convergence test.  A page
that receives nothing drops out (unless ``keep_unreached``), so a page survives
k rounds only if some walk of k edges ends at it.

Physical plan per round (``explain`` shows it):

* edges carry ``w = 1/outdeg(src)`` once, are hash-partitioned and sorted on
  the join key (``src``, or ``(src, salt)`` when some sources are salted) and
  cached, so rounds neither reshuffle nor re-sort them;
* sources whose out-degree exceeds one partition's share of the edges are
  split over several salt buckets; their rank row is replicated once per bucket
  through a broadcast of that hot-source table, which has at most
  ``partitions`` rows by construction;
* with as many edge partitions as shuffle partitions, a round's summed
  contributions come out partitioned on page id, which is exactly what the next
  round's join needs, so the rank vector moves only after a checkpoint;
* contributions ``(dst, r*w)`` are summed with map-side partial aggregation,
  so a page receiving a large share of all links costs one partial row per
  task before the shuffle;
* lineage is cut with reliable checkpoints every few rounds and at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from lumen.session import checkpoint_dir

_INT64 = r"^[+-]?[0-9]+$"


# ---------------------------------------------------------------- parsing

def parse_edge_lines(lines: DataFrame, line_col: str = "line",
                     keys: tuple[str, ...] = ("file_name", "line_no")) -> tuple[DataFrame, DataFrame]:
    """Split raw edge-list lines into string edges and quarantined lines.

    A line whose first character is ``#`` is a comment and gives nothing.  Any
    other line with a tab gives ``src`` = text before the first tab and ``dst``
    = text up to the second tab (or the end), both untrimmed.  Empty lines and
    lines without a tab go to quarantine with ``reason``.
    Returns ``(edges, quarantine)``; edges keep ``keys``.
    """
    line = F.col(line_col)
    body = lines.where(~line.startswith("#"))
    has_tab = F.instr(line, "\t") > 0
    fields = F.split(line, "\t", 3)
    edges = body.where(has_tab).select(
        *keys, fields.getItem(0).alias("src"), fields.getItem(1).alias("dst"))
    quarantine = body.where(~has_tab).select(
        *keys, line.alias("line"),
        F.when(line == "", F.lit("empty_line")).otherwise(F.lit("no_tab")).alias("reason"))
    return edges, quarantine


def parse_typed_edge_lines(lines: DataFrame, line_col: str = "line",
                           keys: tuple[str, ...] = ("file_name", "line_no")) -> tuple[DataFrame, DataFrame]:
    """Like :func:`parse_edge_lines` but ids are trimmed and parsed as 64-bit integers.

    Leading zeros are allowed (``01`` and ``1`` are one page).  Lines whose
    first two fields do not both parse are quarantined with ``reason``.
    """
    line = F.col(line_col)
    body = lines.where(~line.startswith("#"))
    fields = F.split(line, "\t", 3)
    src_txt = F.trim(fields.getItem(0))
    dst_txt = F.trim(F.get(fields, 1))
    src = F.when(src_txt.rlike(_INT64), src_txt.try_cast("bigint"))
    dst = F.when(dst_txt.rlike(_INT64), dst_txt.try_cast("bigint"))
    parsed = body.select(*keys, line.alias("_line"), src.alias("src"), dst.alias("dst"),
                         (F.instr(line, "\t") > 0).alias("_tab"))
    ok = F.col("src").isNotNull() & F.col("dst").isNotNull()
    edges = parsed.where(ok).select(*keys, "src", "dst")
    reason = (F.when(F.col("_line") == "", F.lit("empty_line"))
              .when(~F.col("_tab"), F.lit("no_tab"))
              .otherwise(F.lit("not_an_integer")))
    quarantine = parsed.where(~ok).select(*keys, F.col("_line").alias("line"),
                                          reason.alias("reason"))
    return edges, quarantine


# ---------------------------------------------------------------- summaries

def vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ids appearing as a source or a destination, as ``id``."""
    return (edges.select(F.col(src).alias("id"))
            .unionByName(edges.select(F.col(dst).alias("id")))
            .distinct())


def out_degrees(edges: DataFrame, src: str = "src") -> DataFrame:
    """``src, out_degree``: edge rows per source, parallel edges and self-loops included."""
    return edges.groupBy(F.col(src).alias("src")).agg(
        F.count(F.lit(1)).alias("out_degree"))


def adjacency(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``src, neighbors, out_degree`` with neighbours sorted ascending, repeats kept.

    One row holds a source's whole neighbourhood, so this is a reporting form;
    PageRank itself keeps edges flat.
    """
    return edges.groupBy(F.col(src).alias("src")).agg(
        F.sort_array(F.collect_list(F.col(dst))).alias("neighbors"),
        F.count(F.lit(1)).alias("out_degree"))


# ---------------------------------------------------------------- PageRank

def _partitions(edges: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class _SaltedEdges:
    """Cached edges partitioned on the join key; hot sources spread over several salts."""

    def __init__(self, edges: DataFrame, partitions: int):
        spark = edges.sparkSession
        # One row per source; reused for weights, the hot-source check and the seed.
        self.degrees = out_degrees(edges).persist(StorageLevel.MEMORY_AND_DISK)
        self.total = self.degrees.agg(F.sum("out_degree")).first()[0] or 0
        # A source with more edges than one partition's share gets ceil(deg/share) salts.
        share = max(1, math.ceil(self.total / partitions))
        hot = self.degrees.where(F.col("out_degree") > share).select(
            "src", F.least(F.lit(partitions), F.ceil(F.col("out_degree") / F.lit(share)))
            .cast("int").alias("n_salt"))
        hot_rows = hot.collect()  # at most `partitions` rows: sum(deg) <= total
        self.hot = spark.createDataFrame(hot_rows, hot.schema) if hot_rows else None
        self.partitions = partitions
        self.keys = ["src"] if self.hot is None else ["src", "salt"]
        if self.hot is not None:
            edges = edges.join(F.broadcast(self.hot), "src", "left").select(
                "src", "dst", F.when(F.col("n_salt").isNull(), F.lit(0)).otherwise(
                    F.pmod(F.xxhash64("dst"), F.col("n_salt"))).cast("int").alias("salt"))
        # Edges move once: hot sources are spread before they meet their degrees, and the
        # result is partitioned and sorted on exactly the keys that the rounds join on.
        degrees = self._per_salt(self.degrees).repartition(partitions, *self.keys)
        self.edges = (edges.repartition(partitions, *self.keys).join(degrees, self.keys)
                      .select(*self.keys, "dst", (F.lit(1.0) / F.col("out_degree")).alias("w"))
                      .sortWithinPartitions(*self.keys)
                      .persist(StorageLevel.MEMORY_AND_DISK))
        self.edges.count()

    def _per_salt(self, sources: DataFrame) -> DataFrame:
        """``sources`` with a row for every salt of a hot source."""
        if self.hot is None:
            return sources
        last = F.coalesce("n_salt", F.lit(1)) - 1
        return sources.join(F.broadcast(self.hot), "src", "left").withColumn(
            "salt", F.explode(F.sequence(F.lit(0), last))).drop("n_salt")

    def round(self, ranks: DataFrame, unranked: float | None = None) -> DataFrame:
        """Summed contributions ``id, total`` that every page receives from ``ranks``.

        Sources missing in ``ranks`` send nothing, or hold the rank ``unranked``.
        """
        r = self._per_salt(ranks.select(F.col("id").alias("src"), "rank"))
        # When the edges are partitioned like Spark's own shuffles (same count, key src),
        # the previous round's aggregate already left the ranks partitioned on id, and
        # the join reuses that.  Otherwise the ranks are moved to the edges' partitioning
        # explicitly, so that the cached edges are never the side that moves.
        shuffle_parts = int(ranks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if self.hot is not None or self.partitions != shuffle_parts:
            r = r.repartition(self.partitions, *self.keys)
        rank = F.col("rank") if unranked is None else F.coalesce("rank", F.lit(unranked))
        contrib = self.edges.join(r, self.keys, "inner" if unranked is None else "left").select(
            F.col("dst").alias("id"), (rank * F.col("w")).alias("c"))
        return contrib.groupBy("id").agg(F.sum("c").alias("total"))

    def release(self) -> None:
        self.edges.unpersist()
        self.degrees.unpersist()


def _pagerank_rounds(edges: DataFrame, iterations: int, damping: float, seed: str,
                     keep_unreached: bool, partitions: int | None, checkpoint_every: int,
                     src: str, dst: str):
    """Yield ``(round, ranks)`` after every round; checkpointed rounds are materialised.

    With ``keep_unreached``, pages that receive nothing always hold ``1 - damping``.  Rounds know
    that without rows for them, and only the last one's ranks list them.
    """
    if seed not in ("sources", "all"):
        raise ValueError("seed must be 'sources' or 'all'")
    checkpoint_dir(edges.sparkSession)
    n_parts = _partitions(edges, partitions)
    flat = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    salted = _SaltedEdges(flat, n_parts)
    if seed == "all":
        ranks = vertices(flat).select("id", F.lit(1.0).alias("rank"))
    else:
        ranks = salted.degrees.select(F.col("src").alias("id"), F.lit(1.0).alias("rank"))
    base = F.lit(1.0 - damping)
    try:
        for i in range(1, iterations + 1):
            totals = salted.round(ranks, 1.0 - damping if keep_unreached else None)
            ranks = totals.select("id", (base + F.lit(damping) * F.col("total")).alias("rank"))
            if keep_unreached and i == iterations:
                ranks = vertices(flat).join(ranks, "id", "left").select(
                    "id", F.coalesce("rank", base).alias("rank"))
            if i % checkpoint_every == 0 or i == iterations:
                ranks = ranks.checkpoint(eager=True)
            yield i, ranks
    finally:
        salted.release()


def pagerank(edges: DataFrame, iterations: int = 10, damping: float = 0.85,
             seed: str = "sources", keep_unreached: bool = False,
             partitions: int | None = None, checkpoint_every: int = 3,
             src: str = "src", dst: str = "dst") -> DataFrame:
    """Unnormalised PageRank as defined in the module docstring.

    ``seed='sources'`` starts every source at 1; ``seed='all'`` every vertex
    (the result is the same from round 1 on).  ``keep_unreached`` gives every
    vertex ``1 - damping`` when it receives nothing.  ``partitions`` fixes the
    edge partitioning; results do not depend on it.  Returns ``id, rank``,
    materialised in the session's checkpoint folder.
    """
    ranks = None
    for _, ranks in _pagerank_rounds(edges, iterations, damping, seed, keep_unreached,
                                     partitions, checkpoint_every, src, dst):
        pass
    return ranks


def pagerank_rounds(edges: DataFrame, iterations: int = 10, damping: float = 0.85,
                    partitions: int | None = None, src: str = "src",
                    dst: str = "dst") -> DataFrame:
    """Per round: how many pages still hold a rank, their total rank and the largest rank.

    Shows the cascade of pages that stop receiving rank.  Every round is
    checkpointed, and the summary is a union of aggregates over those files.
    """
    parts = []
    for i, ranks in _pagerank_rounds(edges, iterations, damping, "sources", False, partitions,
                                     1, src, dst):
        parts.append(ranks.agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum"),
                               F.max("rank").alias("max_rank")).select(
            F.lit(i).alias("round"), "pages", "rank_sum", "max_rank"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
