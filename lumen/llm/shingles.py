"""Sets of word shingles as 64-bit hashes, computed for one Arrow batch at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every lower-cased word, offsets of the texts); null texts have no words."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten().dictionary_encode()
    names = words.dictionary.to_numpy(zero_copy_only=False)
    codes = (pd.util.hash_array(names, categorize=False) if len(names)
             else np.zeros(0, np.uint64))
    index = np.asarray(words.indices)
    real = np.asarray(pc.greater(pc.binary_length(words.dictionary), 0).cast(pa.int8()))[index] == 1
    offsets = np.asarray(split.offsets).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(real)])
    return codes[index][real], before[offsets - offsets[0]]


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text.

    A text with fewer than ``words`` words is one shingle; one without words has none.
    """
    codes, at = word_codes(texts)
    hashes = np.full(len(codes), np.uint64(words))
    end = np.repeat(at[1:], np.diff(at))
    place = np.arange(len(codes))
    for i in range(words):
        inside = place + i < end
        ahead = codes[np.minimum(place + i, len(codes) - 1)] if len(codes) else codes
        hashes = np.where(inside, _mix(hashes * np.uint64(0x9E3779B97F4A7C15) + ahead), hashes)
    return [np.unique(hashes[a:max(a + (b > a), b - words + 1)])
            for a, b in zip(at[:-1], at[1:], strict=True)]
