"""Exact near-duplicate classes by an n-gram Jaccard join.

Two documents link when their sets of five-word shingles have a Jaccard similarity of 0.75 or
more.  Shingles are put in one global order, rare ones first; then linked documents must share
one of the first shingles of both (a quarter of each set).  The join runs on those alone:

1. One pass counts all shingles in a table of fixed size and fingerprints every set, so that
   equal sets are linked without comparing them.
2. A second pass writes the first shingles of each set; those seen only once are dropped.
3. Every document is compared with the most typical document behind each of its shingles.
   Length, positional and suffix filters discard most pairs; the rest are verified once on whole
   texts.
4. Shingles whose documents still lie in several classes have the pairs across classes checked.
   Documents that hold too few of those shingles to link are left out before that join.  So no
   link is lost although groups of copies are never compared pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.common import keeps_names, numbered, stored
from lumen.llm.components import connected_components
from lumen.llm.shingles import shingle_sets
from lumen.sources.tables import read_table

PERCENT = 75
_BUCKET_BITS = 21  # the table of shingle counts has 2^21 places, whatever the corpus holds
_SLICE_BITS = 15  # counts are added up in slices of 2^15 places
_RANK_BITS = 6  # leading bits of a shingle's key: how much commoner than usual it is
_SPREAD = 64
_SLICE_DOCS = 1000
_BANDS = 64  # bands of set sizes to each doubling


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_DOCS):
            yield batch.slice(start, _SLICE_DOCS)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and fingerprint of each set; at the end of a task, its shingle counts."""
    names = ["doc_id", "n_shingles", "print_a", "print_b", "slice", "counts"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    counts = np.zeros(1 << _BUCKET_BITS, np.int32)
    for part in _slices(batches):
        sets = shingle_sets(part.column("text"))
        every = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        counts += np.bincount((every >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64),
                              minlength=len(counts)).astype(np.int32)
        n = np.array([len(s) for s in sets])
        prints = [np.array([np.add.reduce(s * (s | np.uint64(1)) if k else s) for s in sets],
                           np.uint64).view(np.int64) for k in (0, 1)]
        nothing = pa.nulls(len(sets))
        yield pa.RecordBatch.from_arrays([
            x.cast(t) if isinstance(x, pa.Array) else pa.array(x, t) for x, t in
            zip([part.column("doc_id"), n, *prints, nothing, nothing], types, strict=True)], names)
    for i, piece in enumerate(counts.reshape(-1, 1 << _SLICE_BITS)):
        if piece.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(
                    [None, None, None, None, i, piece.tobytes()], types, strict=True)], names)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, piece in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
            totals[i] = totals.get(i, 0) + np.frombuffer(piece.as_py(), np.int32).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int32()),
         pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["slice", "counts"])


def shingle_ranks(profile: DataFrame) -> np.ndarray:
    """For each place of the count table, how many times (log2) commoner than usual it is."""
    sums = profile.where("slice is not null").select("slice", "counts").repartition(
        "slice").mapInArrow(_add_counts, "slice int, counts binary").collect()
    counts = np.zeros((1 << (_BUCKET_BITS - _SLICE_BITS), 1 << _SLICE_BITS))
    for row in sums:
        counts[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    usual = counts.mean() + 3 * np.sqrt(counts.mean()) + 1
    return np.ceil(np.log2(np.maximum(1, counts.ravel() / usual))).astype(np.uint8)


def first_shingles(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``key, doc_id, n, place, own``: the first shingles of each set in the global order.

    ``own`` is the percentage of them that are not commoner than usual.  In a large group of near
    copies it grows with a document's edits, so the smallest marks the text that the others vary.
    Of equal sets within one task only the first is written.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, seen = shared.value.astype(np.uint64), set()
        for part in _slices(batches):
            keys, ids, sizes, owns = [], [], [], []
            for doc_id, s in zip(part.column("doc_id").to_pylist(),
                                 shingle_sets(part.column("text")), strict=True):
                mark = (len(s), int(np.add.reduce(s)), int(np.bitwise_xor.reduce(s * s)))
                if not len(s) or mark in seen:
                    continue
                seen.add(mark)
                size = len(s) - -(-PERCENT * len(s) // 100) + 1
                order = ((rank[(s >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)]
                          << np.uint64(64 - _RANK_BITS)) | (s >> np.uint64(_RANK_BITS)))
                if size < len(order):
                    order = np.partition(order, size - 1)[:size]
                keys.append(np.sort(order))
                ids.append(doc_id)
                sizes.append(len(s))
                owns.append(100 * int((order >> np.uint64(64 - _RANK_BITS) == 0).sum()) // len(order))
            count = np.array([len(k) for k in keys], np.int64)
            key = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
            place = np.arange(len(key)) - np.repeat(np.cumsum(count) - count, count)
            yield pa.RecordBatch.from_arrays([
                pa.array(key), pa.array(np.repeat(np.array(ids, np.int64), count)),
                pa.array(np.repeat(np.array(sizes, np.int32), count)),
                pa.array(place.astype(np.int32)),
                pa.array(np.repeat(np.array(owns, np.int32), count))],
                ["key", "doc_id", "n", "place", "own"])

    return docs.mapInArrow(emit, "key long, doc_id long, n int, place int, own int")


def _needed(n: Column, m: Column) -> Column:
    """Least overlap of linked sets of ``n`` and ``m`` shingles."""
    return F.ceil((n + m) * PERCENT / (100 + PERCENT) - 1e-9)


def _may_link(pairs: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that pass the length and positional filters.

    ``pairs`` has a row for each first shingle that two documents share.  Of the one whose
    first shingles end earlier, all others can only match behind them; so the shared ones and
    the rest of the smaller remainder bound the overlap.
    """
    def size(n: Column) -> Column:
        return n - F.ceil(n * PERCENT / 100) + 1

    rest = F.greatest(F.col("n") - size(F.col("n")), F.col("m") - size(F.col("m")))
    first = F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j"))
    return pairs.where((F.col("n") * 100 >= F.col("m") * PERCENT)
                       & (F.col("m") * 100 >= F.col("n") * PERCENT)).groupBy("a", "b").agg(
        F.first("n").alias("n"), F.first("m").alias("m"), F.min("i").alias("i"),
        F.min("j").alias("j"), F.count("*").alias("shared")).where(
        (first >= _needed(F.col("n"), F.col("m")))
        & (F.col("shared") + rest >= _needed(F.col("n"), F.col("m")))).select("a", "b")


def _least_shared(n: Column, m: Column) -> Column:
    """How many first shingles linked sets of ``n`` and ``m`` shingles share at least."""
    return _needed(n, m) + 1 - F.greatest(F.ceil(n * PERCENT / 100), F.ceil(m * PERCENT / 100))


def _pairs_across(left: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of documents of different classes that pass all filters.

    ``left`` has the first shingles whose documents lie in several classes.  Linked sets of
    similar size share many of them, and all of those come after the first shared one.  So a
    document only looks for others behind a shingle if enough of its own follow (``ahead``).
    Each key lists its documents' sizes in narrow bands, with the largest ``ahead`` of two
    classes in each; documents are joined to the bands where one of another class can link.
    In a large group of near copies most are thus ruled out before the join, not pair by pair.
    """
    after = Window.partitionBy("doc_id").orderBy(F.desc("key"))
    rows = stored(left.select(
        "key", "doc_id", "n", "place", "class", F.row_number().over(after).alias("ahead"),
        F.floor(F.log2("n") * _BANDS).cast("int").alias("band")), "held-shingles")
    tops = rows.groupBy("key", "band", "class").agg(
        F.max("ahead").alias("most"), F.min("n").alias("low"), F.max("n").alias("high"))
    best = tops.groupBy("key", "band").agg(
        F.max(F.struct("most", "class")).alias("best"), F.min("low").alias("low"),
        F.max("high").alias("high"))
    second = tops.join(best.select("key", "band", "best"), ["key", "band"]).where(
        "class <> best.class").groupBy("key", "band").agg(F.max("most").alias("second"))
    bands = best.join(second, ["key", "band"], "left").withColumnRenamed("band", "other")
    theirs = F.when(F.col("class") == F.col("best.class"), F.col("second")).otherwise(
        F.col("best.most"))
    # The closer a size is to n, the more must be shared: the ends of a band ask for the least.
    # Rounding can shift that by two.
    least = F.least(*(_least_shared(F.col("n"), F.col(end)) for end in ("low", "high"))) - 2
    met = stored(rows.join(bands, "key").where(
        (F.col("high") * 100 >= F.col("n") * PERCENT) & (F.col("n") * 100 >= F.col("low") * PERCENT)
        & (theirs >= least) & (F.col("ahead") >= least)).select(*rows.columns, "other"),
        "open-shingles")
    partner = met.select("key", F.col("band").alias("other"), F.col("other").alias("band"), *(
        F.col(c).alias(f"o_{c}") for c in ("doc_id", "n", "place", "class", "ahead")))
    n, m = F.col("n"), F.col("o_n")
    pairs = met.join(partner, ["key", "band", "other"]).where(
        (F.col("class") < F.col("o_class")) & (n * 100 >= m * PERCENT) & (m * 100 >= n * PERCENT)
        & (F.least("ahead", "o_ahead") >= _least_shared(n, m))
        & (F.least(n - F.col("place"), m - F.col("o_place")) >= _needed(n, m))).select(
        F.col("doc_id").alias("a"), F.col("o_doc_id").alias("b"), "n", m.alias("m")).distinct()
    held = rows.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    return pairs.join(held.select(F.col("doc_id").alias("a"), F.col("keys").alias("keys_a")), "a").join(
        held.select(F.col("doc_id").alias("b"), F.col("keys").alias("keys_b")), "b").where(
        F.size(F.array_intersect("keys_a", "keys_b")) >= _least_shared(n, F.col("m"))).select(
        "a", "b").distinct()


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets link; their parts between a few cuts bound the overlap first."""
    needed = -(-PERCENT * (len(a) + len(b)) // (100 + PERCENT))
    cuts = a[:: max(1, len(a) // 16)]
    parts = [np.diff(np.concatenate([[0], np.searchsorted(s, cuts), [len(s)]])) for s in (a, b)]
    if np.minimum(*parts).sum() < needed:
        return False
    return len(np.intersect1d(a, b, assume_unique=True)) >= needed


def verify_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of ``pairs`` whose whole texts link."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE_DOCS // 4):
                part = batch.slice(start, _SLICE_DOCS // 4)
                linked = [_linked(a, b) for a, b in zip(
                    shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b")),
                    strict=True)]
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    a = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        verify, "a long, b long")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Null and empty texts have no shingles and are classes of their own.  Rows without a
    ``doc_id`` link with nothing; rows that share one belong to one class.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profile = stored(docs.mapInArrow(
        _profile, "doc_id long, n_shingles long, print_a long, print_b long, slice int, "
        "counts binary"), "shingle-profile")
    sizes = profile.where("slice is null").select("doc_id", "n_shingles", "print_a", "print_b")
    known = sizes.where("doc_id is not null and n_shingles > 0")
    same = ["n_shingles", "print_a", "print_b"]
    copies = known.join(known.groupBy(*same).agg(F.min("doc_id").alias("b")), same).where(
        "doc_id <> b").select(F.col("doc_id").alias("a"), "b")

    texts = docs.where("doc_id is not null")
    postings = first_shingles(texts, shingle_ranks(profile))
    # Keys of common shingles are spread over several groups, and kept without counting.
    common = F.shiftrightunsigned("key", 64 - _RANK_BITS) > 0
    group = Window.partitionBy("key", F.when(common, F.pmod("doc_id", F.lit(_SPREAD))))
    postings = stored(postings.withColumn("times", F.count("*").over(group)).where(
        common | (F.col("times") > 1)).drop("times"), "first-shingles")

    firsts = postings.groupBy("key").agg(F.min(F.struct("own", "doc_id", "n", "place")).alias("f"))
    stars = stored(_may_link(postings.join(firsts, "key").where("doc_id <> f.doc_id").select(
        F.col("doc_id").alias("a"), F.col("f.doc_id").alias("b"), "n", F.col("f.n").alias("m"),
        F.col("place").alias("i"), F.col("f.place").alias("j"))), "star-pairs")
    links = stored(verify_pairs(texts, stars).unionByName(copies), "star-links")
    classes = connected_components(links)

    placed = postings.join(classes, postings["doc_id"] == classes["node"], "left").select(
        *postings.columns, F.coalesce("component", "doc_id").alias("class"))
    split = placed.groupBy("key").agg(F.min("class").alias("x"), F.max("class").alias("y")).where(
        "x <> y").select("key")
    left = stored(placed.join(split, "key"), "split-shingles")
    late = stored(_pairs_across(left), "late-pairs")
    more = stored(verify_pairs(texts, late), "late-links")
    if not more.isEmpty():
        classes = connected_components(links.unionByName(more))
    return sizes.join(classes, sizes["doc_id"] == classes["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


@keeps_names
def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with only one row of each near-duplicate class, that of the smallest ``doc_id``.

    Rows are compared by their texts, whether they share a ``doc_id``, have one or not.  Rows
    without words are copies if they share a ``doc_id``.  All columns are kept.
    """
    rows = numbered(docs)
    classes = near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "n_shingles", "component_id")
    by_id = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    kept = rows.select("_row", "doc_id").join(classes, "_row").groupBy(
        by_id.alias("by_id"), F.when(by_id, F.col("doc_id")).otherwise(F.col("component_id"))
    ).agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(*docs.columns)


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every row of the documents table."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents"))
