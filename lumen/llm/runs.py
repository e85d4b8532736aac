"""Periodic runs: stretches of words that repeat one passage again and again.

Every document gets an enhanced suffix array: its suffixes in order, their ranks, and the length
of the prefix that neighbours share.  Suffixes that share a prefix form an interval.  If two of
them lie exactly that prefix apart, the prefix stands twice in a row there and stops repeating
behind it.  Each such square is found from the suffix in the smaller branch of its interval, by
looking up the rank of the suffix one prefix further on or back.  Squares are then moved back
word by word as far as they keep repeating, and those that cover the same stretch are one run.

Many documents are worked on at once as long arrays, without any tree: words are numbered per
document, so no prefix is shared between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
_SLICE_BYTES = 4_000_000  # texts worked on at once; a longer text is a slice of its own
_PIECE = 1 << 22  # suffixes looked up at once


@dataclass(frozen=True)
class SuffixIndex:
    """Suffix array with ranks, shared prefixes and, per power of two, classes of substrings.

    ``order`` lists the suffixes, ``rank`` inverts it, and ``shared[r]`` is the number of words
    that the suffixes at ``r - 1`` and ``r`` have in common.  ``classes[k][i] == classes[k][j]``
    if the ``2**k`` words from ``i`` equal those from ``j``.
    """

    order: np.ndarray
    rank: np.ndarray
    shared: np.ndarray
    classes: list[np.ndarray]


def suffix_index(codes: np.ndarray) -> SuffixIndex:
    """Index of a word sequence; its last word must occur nowhere else."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    fresh = np.ones(n, bool)  # places where a suffix differs from the one before it
    fresh[1:] = codes[order[1:]] != codes[order[:-1]]
    split = np.zeros(n, np.int8)  # the doubling step that told the two apart
    head = np.maximum.accumulate(np.where(fresh, np.arange(n), 0)).astype(np.int32)
    rank = np.empty(n, np.int32)
    rank[order] = head
    classes = [rank]
    while True:
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        suffixes = order[places]
        key = rank[suffixes].astype(np.int64) * n + rank[suffixes + (1 << (len(classes) - 1))]
        by_key = np.argsort(key, kind="stable")
        suffixes, key = suffixes[by_key], key[by_key]
        order[places] = suffixes
        new = np.ones(len(places), bool)
        new[1:] = key[1:] != key[:-1]
        split[places[new & ~fresh[places]]] = len(classes)
        fresh[places] |= new
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(np.where(new, places, 0))
        classes.append(rank)
    shared = np.zeros(n, np.int32)
    for k in reversed(range(len(classes) - 1)):
        at = np.flatnonzero(split > k)
        same = classes[k][order[at - 1] + shared[at]] == classes[k][order[at] + shared[at]]
        shared[at[same]] += 1 << k
    return SuffixIndex(order, rank, shared, classes)


def _nearest_below(shared: np.ndarray, at: np.ndarray, step: int, equal: bool) -> np.ndarray:
    """For each place, the nearest one before (step -1) or behind it (1) that is lower, or equal.

    Minima over stretches of doubling length are skipped from the longest down.
    """
    values = shared if step > 0 else shared[::-1]
    start = at if step > 0 else len(shared) - 1 - at
    least = [np.append(values, np.int32(-1))]
    longest = int(np.diff(np.flatnonzero(np.append(shared, 0) == 0)).max(initial=1))
    while (1 << len(least)) <= longest:
        last, width = least[-1], 1 << (len(least) - 1)
        longer = last.copy()
        np.minimum(last[:-width], last[width:], out=longer[:-width])
        longer[-width:] = -1
        least.append(longer)
    limit = shared[at] if equal else shared[at] - 1
    found = start + 1
    for k in reversed(range(len(least))):
        found += np.where(least[k][np.minimum(found, len(values))] > limit, 1 << k, 0)
    return found if step > 0 else len(shared) - 1 - found


def branching_squares(index: SuffixIndex) -> tuple[np.ndarray, np.ndarray]:
    """``(start, period)`` of every square that stops repeating right behind its end."""
    shared = index.shared
    at = np.flatnonzero(shared > 0)
    depth = shared[at]
    first = _nearest_below(shared, at, -1, equal=False)  # the interval: first .. last - 1
    last = _nearest_below(shared, at, 1, equal=False)
    before = _nearest_below(shared, at, -1, equal=True)  # the branch that ends at the place
    behind = _nearest_below(shared, at, 1, equal=True)  # the branch that begins there
    leads = before == first
    branches = np.concatenate([
        np.stack([at, behind, first, last, depth]),
        np.stack([before, at, first, last, depth])[:, leads]], axis=1)
    small = (branches[1] - branches[0]) * 2 <= branches[3] - branches[2]
    branches = branches[:, small]
    sizes = branches[1] - branches[0]
    ends = np.cumsum(sizes)
    squares = []
    for piece in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(ends // _PIECE)) + 1):
        low, high, first, last, depth = (np.repeat(row, sizes[piece]) for row in branches[:, piece])
        offset = np.arange(len(low)) - np.repeat(np.cumsum(sizes[piece]) - sizes[piece], sizes[piece])
        suffix = index.order[low + offset]
        for start, other in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
            place = index.rank[np.maximum(other, 0)]
            hit = ((other >= 0) & (place >= first) & (place < last)
                   & ((place < low) | (place >= high)))
            squares.append(np.stack([start[hit], depth[hit]]))
    start, period = np.concatenate(squares, axis=1) if squares else np.zeros((2, 0), np.int64)
    return start, period


def find_runs(codes: np.ndarray) -> np.ndarray:
    """All runs of a word sequence as rows ``(start, length, period)``, by start, then period.

    A run repeats its period at least twice and cannot be extended.  The last word must occur
    nowhere else.
    """
    index = suffix_index(codes)
    start, period = branching_squares(index)
    end = start + 2 * period
    for k in reversed(range(len(index.classes))):
        back = start - (1 << k)
        same = (back >= 0) & (index.classes[k][np.maximum(back, 0)]
                              == index.classes[k][np.maximum(back + period, 0)])
        start = np.where(same, back, start)
    by_place = np.lexsort((period, end, start))
    start, end, period = start[by_place], end[by_place], period[by_place]
    new = np.ones(len(start), bool)  # of one stretch, the smallest period counts
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([start, end - start, period], axis=1)[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and the offsets of the texts in them."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    words, offsets = split.flatten(), np.asarray(split.offsets).astype(np.int64)
    real = np.asarray(pc.binary_length(words)) > 0
    before = np.concatenate([[0], np.cumsum(real)])
    return words.filter(pa.array(real)), before[offsets - offsets[0]]


def _collapse(texts: pa.Array, min_words: int, min_repeats: int) -> tuple[pa.Array, pa.Array]:
    """Runs of every text, and the texts without the repetitions."""
    words, at = _words(texts)
    sizes = np.diff(at)
    coded = words.dictionary_encode()
    # One more word ends every document; the numbers of two documents never meet.
    document = np.repeat(np.arange(len(sizes)), sizes)
    codes = np.arange(len(sizes)).repeat(sizes + 1) * (len(coded.dictionary) + 1)
    codes[np.arange(len(words)) + document] += 1 + np.asarray(coded.indices).astype(np.int64)
    first = at[:-1] + np.arange(len(sizes))
    runs = find_runs(codes)
    runs = runs[(runs[:, 1] >= min_words) & (runs[:, 1] >= min_repeats * runs[:, 2])]
    owner = np.searchsorted(first, runs[:, 0], side="right") - 1

    change = np.zeros(len(words) + 1, np.int64)
    begin = runs[:, 0] - owner  # without the end words
    np.add.at(change, begin + runs[:, 2], 1)
    np.add.at(change, begin + runs[:, 1], -1)
    keep = np.cumsum(change)[:-1] == 0
    kept_at = np.concatenate([[0], np.cumsum(keep)])[at]
    kept = pa.LargeListArray.from_arrays(pa.array(kept_at), words.filter(pa.array(keep)))
    spans = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
        ["start", "length", "period"])
    listed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32)), spans)
    return listed, pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``_SLICE_BYTES`` of text."""
    size = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(size) // _SLICE_BYTES)) + 1
    for low, high in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(low, high - low)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id, runs, collapsed`` per row of ``docs``.

    ``runs`` lists (start, length, period) in words, for runs of at least ``min_words`` words and
    ``min_repeats`` periods.  ``collapsed`` is the text with each run cut down to its first
    period, words joined by single blanks.  Null, empty and blank texts have no runs and an empty
    ``collapsed``; repeated rows are answered one by one.  One text is worked on by one task, in
    about 200 bytes a word.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                runs, collapsed = _collapse(part.column("text"), min_words, min_repeats)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, collapsed],
                                                 ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
                "collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs there are, the one repeated most often, and digests.

    ``runs_sha256`` covers every run as a line ``start,length,period``, ``collapsed_sha256`` the
    collapsed text.  The most repeated run has the greatest length for its period; of equal ones
    the first, then the one of smaller period.  It is null for texts without runs.
    """
    # Products compare two ratios exactly.
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda top, x: F.when(
        x["length"] * top["period"] > top["length"] * x["period"], x).otherwise(top))
    lines = F.transform("runs", lambda x: F.concat(
        F.concat_ws(",", x["start"].cast("string"), x["length"].cast("string"),
                    x["period"].cast("string")), F.lit("\n")))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
