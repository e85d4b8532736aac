"""Best-fit packing of documents into fixed-length token sequences.

Every document becomes token ids closed by an end id; only documents longer than a
sequence are cut.  Sequences are then filled by minimum bin slack: the longest piece
left opens a sequence, and a subset-sum table over the lengths still available (one bit
per reachable sum) finds the combination that fills it furthest.

Pieces of one length are interchangeable, so the search runs over the *histogram* of
lengths (at most ``capacity`` rows, whatever the corpus holds): a combination found once
is used as often as the counts allow, which gives the same sequences as one search per
sequence.  Spark then numbers the pieces of each length and places them by number; no
piece, text or token passes through the driver.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lumen.functions.ordering import ordered_position
from lumen.llm.common import stored
from lumen.llm.tokens import encode_texts
from lumen.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
_NUMBERING_BLOCKS = 256

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                  end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Tokenize whole documents and cut those longer than ``capacity`` into pieces.

    Columns: ``doc_id, piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length, ids_crc32`` (of the ids as little-endian unsigned 32-bit), and with
    ``keep_ids`` also ``ids``.  Null and empty texts are one piece holding the end id.
    Repeated rows are separate documents.  ``tokenizer_path`` must exist on every worker.
    """
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
              ("length", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int64()))] * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = encode_texts(batch.column("text"), tokenizer_path)
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            at = at + np.arange(len(at))
            pieces = np.maximum(1, -(-np.diff(at) // capacity))
            row = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            first = at[row] + start
            last = np.minimum(first + capacity, at[row + 1])
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(first, last, strict=True)]
            columns = [batch.column("doc_id").take(pa.array(row)), piece.astype(np.int32),
                       start, last - first, np.array(crc, dtype=np.int64)]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(
                    np.append(first, at[-1]).astype(np.int32), ids.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(cut, PIECES + ", ids array<long>" * keep_ids)


def _subset_sums(lengths: list[int], counts: list[int], capacity: int,
                 sums: list[int], first: int) -> None:
    """Refresh ``sums[i + 1]``: bit s is set if the shortest i + 1 lengths can add up to s."""
    full = (1 << (capacity + 1)) - 1
    for i in range(first, len(lengths)):
        reach, left, step = sums[i], min(counts[i], capacity // lengths[i]), 1
        while left:
            step = min(step, left)
            reach |= (reach << (step * lengths[i])) & full
            left -= step
            step *= 2
        sums[i + 1] = reach


def fill_sequences(histogram: dict[int, int], capacity: int
                   ) -> list[tuple[int, list[tuple[int, int]]]]:
    """Minimum-bin-slack sequences for ``histogram`` (length -> pieces).

    Returns (times, [(length, pieces per sequence), ...]) for each combination, in the
    order in which they are used; together they use every piece exactly once.
    """
    lengths = sorted(n for n, count in histogram.items() if count)
    counts = [histogram[n] for n in lengths]
    sums = [1] + [0] * len(lengths)
    _subset_sums(lengths, counts, capacity, sums, 0)
    plan = []
    while lengths:
        room = capacity - lengths[-1]
        combination = {len(lengths) - 1: 1}
        counts[-1] -= 1
        _subset_sums(lengths, counts, capacity, sums, len(lengths) - 1)
        total = (sums[-1] & ((1 << (room + 1)) - 1)).bit_length() - 1
        for i in range(len(lengths) - 1, -1, -1):  # longest first; short ones fill later gaps
            if not total:
                break
            for times in range(min(counts[i], total // lengths[i]), -1, -1):
                if sums[i] >> (total - times * lengths[i]) & 1:
                    break
            if times:
                combination[i] = combination.get(i, 0) + times
                total -= times * lengths[i]
        counts[-1] += 1
        uses = min(counts[i] // n for i, n in combination.items())
        plan.append((uses, [(lengths[i], n) for i, n in combination.items()]))
        changed = len(lengths) - 1
        for i, n in combination.items():
            before = min(counts[i], capacity // lengths[i])
            counts[i] -= uses * n
            if min(counts[i], capacity // lengths[i]) != before:
                changed = min(changed, i)
        kept = [i for i in range(len(lengths)) if counts[i]]
        lengths, counts = [lengths[i] for i in kept], [counts[i] for i in kept]
        sums = sums[:changed + 1] + [0] * (len(lengths) - changed)
        _subset_sums(lengths, counts, capacity, sums, changed)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence and its place there (``sequence_id, offset``).

    ``pieces`` needs ``doc_id, piece, length`` with lengths from 1 to ``capacity``; it is
    read several times, so pass stored rows.  Every other column is kept.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    starts: dict[int, int] = {}
    rows, sequence = [], 0
    for uses, combination in fill_sequences(histogram, capacity):
        offset = 0
        for length, n in combination:
            rows.append((length, starts.get(length, 0), n, sequence, offset))
            starts[length] = starts.get(length, 0) + uses * n
            offset += length * n
        sequence += uses
    # One row for each length in each combination: (length, first piece number, pieces per
    # sequence, first sequence, offset).  Its size depends on the capacity alone.
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins = np.searchsorted(table[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length = np.asarray(batch.column("length"))
            number = np.asarray(batch.column("_number")).astype(np.int64) - 1
            at = np.empty(len(length), dtype=np.int64)
            order = np.argsort(length, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(group):
                    a, b = begins[length[group[0]]], begins[length[group[0]] + 1]
                    at[group] = a + np.searchsorted(table[a:b, 1], number[group], "right") - 1
            _, first, n, sequence_id, offset = table[at].T
            nth = number - first
            columns = [c for name, c in zip(batch.schema.names, batch.columns, strict=True)
                       if name != "_number"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence_id + nth // n), pa.array(offset + nth % n * length)],
                names=[*(x for x in batch.schema.names if x != "_number"),
                       "sequence_id", "offset"])

    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_NUMBERING_BLOCKS))
    numbered = ordered_position(pieces, ["length"], ["doc_id", "piece"], block, "_number")
    return numbered.select(*pieces.columns, "_number").mapInArrow(place, schema)


def tokenizer_file(name: str = VOCABULARY) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all ``docs`` into sequences of at most ``capacity`` tokens.

    One row per piece: the columns of :func:`cut_documents`, ``sequence_id`` and the gapless
    ``offset`` of the piece in its sequence.  An empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, tokenizer_path, capacity), "packing-pieces")
    return pack_pieces(pieces, capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout of the documents table as 4,096-token training sequences."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file())
