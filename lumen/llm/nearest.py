"""Exact top-k search by inner product.

Vectors are processed in blocks of descending length.  They are rotated so that the first
few coordinates hold most of the energy: a partial sum over those, plus the product of the
remaining lengths (Cauchy-Schwarz), bounds the full score from above.  Only vectors whose
bound reaches a query's k-th best score so far are scored in full, on exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.common import stored
from lumen.sources.tables import read_table

SCALE = 1024
TOP = 10
QUERY_STEP = 100
HEAD = 16  # rotated coordinates summed before pruning
SEEDS = 4096  # longest vectors: they give the rotation and the first thresholds
BLOCK_ROWS = 4096
_SLACK = 1e-6  # relative room for rounding in the rotated sums


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, v, norm`` with ``v`` = floor(scale * component); unusable rows are left out.

    A row is unusable if its vector is null or holds a null, NaN or infinite component.
    """
    component = F.col("embedding").cast("array<double>")
    usable = F.col("embedding").isNotNull() & F.forall(
        component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(usable).select(
        "vec_id", F.transform(component, lambda x: F.floor(x * scale).cast("double")).alias("v")
    ).withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    out = np.zeros((len(rows), width))
    for i, v in enumerate(rows):
        out[i, :len(v)] = v
    return out


def top_inner_products(vectors: DataFrame, is_query: str, top: int = TOP,
                       scale: int = SCALE) -> DataFrame:
    """The ``top`` highest-scoring other vectors of every row where ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``.  ``vectors``
    has ``vec_id`` and ``embedding``; scores are exact while they stay below 2^53.
    """
    whole = stored(whole_vectors(vectors.select("vec_id", "embedding"), scale), "vectors")
    width = whole.agg(F.max(F.size("v")).alias("n")).head()["n"] or 1
    seeds = whole.orderBy(F.desc("norm"), "vec_id").limit(SEEDS).toPandas()
    seed_ids, seed_rows = seeds["vec_id"].to_numpy(), _matrix(seeds["v"], width)
    _, _, axes = np.linalg.svd(seed_rows if len(seeds) else np.zeros((1, width)))
    head = axes[:HEAD].T

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch[start:start + BLOCK_ROWS]
                yield pd.DataFrame({
                    "slice": [task],
                    "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                    "rows": [_matrix(part["v"], width).astype(np.float64).tobytes()]})

    shape = "slice int, ids binary, rows binary"
    candidates = stored(
        whole.repartitionByRange(F.desc("norm"), F.col("vec_id")).sortWithinPartitions(
            F.desc("norm"), "vec_id").mapInPandas(blocks, shape), "vector-blocks")
    slices = (candidates.agg(F.max("slice").alias("n")).head()["n"] or 0) + 1
    # Each block of queries visits each slice of the vectors; blocks, not rows, are paired.
    visits = whole.where(is_query).mapInPandas(blocks, shape).select(
        F.col("ids").alias("query_ids"), F.col("rows").alias("query_rows"),
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))

    def best(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        order = np.lexsort((ids, -scores))
        return order[:top]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(row.ids, np.int64)
                v = np.frombuffer(row.rows).reshape(len(ids), width)
                query_ids = np.frombuffer(row.query_ids, np.int64)
                q = np.frombuffer(row.query_rows).reshape(len(query_ids), width)
                least = q @ seed_rows.T
                least[query_ids[:, None] == seed_ids[None, :]] = -np.inf
                least = (np.partition(least, -top, axis=1)[:, -top] if len(seed_ids) > top
                         else np.full(len(q), -np.inf))
                v_head, q_head = v @ head, q @ head
                rest = [np.sqrt(np.maximum(0, (m ** 2).sum(1) - (h ** 2).sum(1)))
                        for m, h in ((v, v_head), (q, q_head))]
                bound = q_head @ v_head.T + rest[1][:, None] * rest[0][None, :]
                slack = _SLACK * (1 + np.linalg.norm(q, axis=1) * np.linalg.norm(v, axis=1).max())
                open_ = bound >= (least - slack)[:, None]
                open_ &= query_ids[:, None] != ids[None, :]
                for i in range(len(q)):
                    at = np.flatnonzero(open_[i])
                    if len(at):
                        scores = v[at] @ q[i]
                        chosen = best(scores, ids[at])
                        yield pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[at][chosen],
                                            "score": scores[chosen].astype(np.int64)})

    found = visits.hint("merge").join(candidates, "slice").mapInPandas(
        search, "query_id long, vec_id long, score long")
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_query)).where(
        F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten highest inner products of every hundredth embedding against all others."""
    return top_inner_products(read_table(spark, base_dir, "embeddings"),
                              f"vec_id % {QUERY_STEP} = 0")
