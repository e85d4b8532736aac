"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe the line and both neighbours (share of
capitals, symbols, digits, exclamation marks, words said twice in a row, and so on), and the
chain adds a weight for each pair of labels in a row.  Forward-backward gives each line's
probability of being good; the mean over the document, weighted by line length, is its score.

The field is trained on a bounded sample of labelled documents, whose lines all take the
label of their document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.common import fold_of
from lumen.sources.tables import read_table

FOLDS = 4
HELD_OUT = 2
GOOD_SCORE = 0.7
SAMPLE_DOCS = 3000  # labelled documents that the field is trained on
STEPS = 150
_SLICE_DOCS = 1000

# Kinds of bytes whose share of a line is a feature; bytes of accented letters are letters.
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!", b",;:'\"()", b".?",
          b" \t\r\v\f"]


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes with a line break behind every text, line starts, lines of each text)."""
    closed = pc.binary_join_element_wise(pc.fill_null(texts, ""), "\n", "")
    offsets = np.frombuffer(closed.buffers()[1], np.int32)[closed.offset:][:len(closed) + 1]
    data = np.frombuffer(closed.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
    return data, starts, np.diff(np.searchsorted(starts, offsets - offsets[0]))


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of every line, its bytes, lines of each text); an empty text has one line."""
    data, starts, counts = _lines(texts)
    size = np.diff(np.append(starts, len(data)))
    shares = []
    for kind in _KINDS:
        table = np.zeros(256, np.uint8)
        table[list(kind)] = 1
        shares.append(np.add.reduceat(table[data], starts, dtype=np.int64) / size)
    # A word's signature is its length and the sum of one random number per byte.
    blank = np.zeros(256, bool)
    blank[[9, 10, 11, 12, 13, 32]] = True
    space = blank[data]
    begins = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    codes = np.random.default_rng(5).integers(1, 2**20, 256).astype(np.uint32)
    codes[blank] = 0
    twice = np.zeros(len(starts))
    words = np.zeros(len(starts))
    if len(begins):
        signature = np.add.reduceat(codes[data], begins, dtype=np.uint32)
        line = np.searchsorted(starts, begins, "right") - 1
        again = (signature[1:] == signature[:-1]) & (line[1:] == line[:-1])
        words = np.bincount(line, minlength=len(starts)).astype(float)
        twice = np.bincount(line[1:][again], minlength=len(starts)) / np.maximum(words, 1)
    own = np.column_stack([*shares, twice, np.log1p(words) / 5, words == 1,
                           np.minimum(size / np.maximum(words, 1), 20) / 20])
    own = np.sqrt(np.clip(own, 0, None))
    first = np.zeros(len(starts), bool)
    first[np.cumsum(counts) - counts] = True
    last = np.roll(first, -1)
    before = np.where(first[:, None], 0, np.roll(own, 1, axis=0))
    after = np.where(last[:, None], 0, np.roll(own, -1, axis=0))
    return np.column_stack([np.ones(len(own)), first, last, own, before, after]), size, counts


@dataclass(frozen=True)
class LineField:
    """Weights of the features for "good", and of each pair of labels in a row."""

    features: np.ndarray
    pairs: np.ndarray

    def marginals(self, features: np.ndarray, counts: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
        """(probability that each line is good, expected number of each pair of labels).

        All documents advance together, one line at a time.
        """
        good = np.exp(np.clip(features @ self.features, -30, 30))
        node = np.column_stack([np.ones(len(good)), good])
        step = np.exp(self.pairs)
        order = np.argsort(-counts, kind="stable")
        starts = (np.cumsum(counts) - counts)[order]
        active = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), "right")
        forward, backward = np.empty_like(node), np.ones_like(node)
        for t, k in enumerate(active):
            at = starts[:k] + t
            now = node[at] * (forward[at - 1] @ step if t else 1)
            forward[at] = now / now.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[:active[t]] + t
            ahead = node[at] * backward[at]
            pair = forward[at - 1][:, :, None] * step * ahead[:, None, :]
            expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            now = ahead @ step.T
            backward[at - 1] = now / now.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), expected


def train_line_field(texts: list[str | None], good: list[bool], steps: int = STEPS) -> LineField:
    """Fit the field by gradient ascent on the likelihood of the line labels (Adam steps).

    Without texts nothing is known, and every line is as likely good as bad.
    """
    if not texts:
        return LineField(np.zeros(line_features(pa.array([""]))[0].shape[1]), np.zeros((2, 2)))
    features, _, counts = line_features(pa.array(texts, pa.string()))
    label = np.repeat(np.array(good, dtype=float), counts)
    pairs = np.zeros((2, 2))
    for quality in (0, 1):
        pairs[quality, quality] = (counts[np.array(good) == bool(quality)] - 1).sum()
    weights = np.zeros(features.shape[1] + 4)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for i in range(1, steps + 1):
        field = LineField(weights[:-4], weights[-4:].reshape(2, 2))
        chance, expected = field.marginals(features, counts)
        gradient = np.concatenate([features.T @ (label - chance), (pairs - expected).ravel()])
        gradient = gradient / len(label) - 1e-4 * weights
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        weights = weights + 0.1 * (mean / (1 - 0.9 ** i)) / (
            np.sqrt(spread / (1 - 0.99 ** i)) + 1e-8)
    return LineField(weights[:-4], weights[-4:].reshape(2, 2))


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``; null text: empty)."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE_DOCS):
                part = batch.slice(start, _SLICE_DOCS)
                features, size, counts = line_features(part.column("text"))
                chance, _ = field.marginals(features, counts)
                first = np.cumsum(counts) - counts
                mean = np.add.reduceat(chance * size, first) / np.add.reduceat(size, first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.clip(mean, 0, 1))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")


def quality_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_DOCS) -> DataFrame:
    """About ``rows`` labelled documents (``text, quality``), chosen by a hash of their id."""
    labels = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.xxhash64(F.lit("quality"), "doc_id").bitwiseAND(
        F.lit(2**40 - 1)) < int(share * 2**40))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; fold 2 of four is never learnt from."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels")
    learnt = labels.where(fold_of(F.col("doc_id"), FOLDS) != HELD_OUT)
    sample = sorted(quality_sample(docs, learnt).collect(),
                    key=lambda r: (r["doc_id"], r["text"] or ""))
    field = train_line_field([r["text"] for r in sample], [r["quality"] == 1 for r in sample])
    return score_quality(docs, field).select(
        "doc_id", (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
