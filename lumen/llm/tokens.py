"""Token ids of whole texts, one Arrow batch at a time.

Encoding every distinct word once is several times faster than encoding every
text, because the tokenizer never joins pieces across white space.  Words made of
letters, with at most one point or comma behind them, are encoded together; anything
else (digits, apostrophes, symbols) goes through the tokenizer one word at a time, and
texts that may hold special-token strings go through it whole.
"""

from __future__ import annotations

import functools
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPECIAL_MARK = "<|"  # the strings of special tokens start with it
_JOINED_WORDS = 20_000  # words encoded in one call


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer stored at ``path``, loaded once per worker process."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@functools.lru_cache(maxsize=2)
def _closes_word(path: str) -> np.ndarray:
    """For each id, whether its piece is the last of a word."""
    vocab = load_tokenizer(path).get_vocab()
    closes = np.zeros(max(vocab.values()) + 1, dtype=bool)
    closes[[i for piece, i in vocab.items() if piece.endswith("</w>")]] = True
    return closes


@functools.lru_cache(maxsize=2)
def _ignores_case(path: str) -> bool:
    """Whether the tokenizer makes letters small before anything else sees them."""
    normalizer = load_tokenizer(path).normalizer
    return normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase


def ragged_take(values: np.ndarray, offsets: np.ndarray, index: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``index`` of a ragged array given as (values, offsets)."""
    sizes = np.diff(offsets)[index]
    out = np.zeros(len(index) + 1, dtype=np.int64)
    np.cumsum(sizes, out=out[1:])
    places = np.arange(out[-1]) + np.repeat(offsets[index] - out[:-1], sizes)
    return values[places], out


def _encode_each(strings: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    encoded = [e.ids for e in load_tokenizer(path).encode_batch_fast(
        strings, add_special_tokens=False)]
    offsets = np.zeros(len(strings) + 1, dtype=np.int64)
    np.cumsum([len(ids) for ids in encoded], out=offsets[1:])
    return np.fromiter((i for ids in encoded for i in ids), np.uint32, int(offsets[-1])), offsets


def _encode_letters(words: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words made of letters only; each closes with exactly one closing piece."""
    tokenizer, parts = load_tokenizer(path), [np.zeros(0, dtype=np.uint32)]
    for start in range(0, len(words), _JOINED_WORDS):
        text = " ".join(words[start:start + _JOINED_WORDS].to_pylist())
        encoded, = tokenizer.encode_batch_fast([text], add_special_tokens=False)  # ids without text positions
        parts.append(np.array(encoded.ids, np.uint32))
    flat = np.concatenate(parts)
    ends = np.flatnonzero(_closes_word(path)[flat]) + 1
    if len(ends) != len(words):  # the tokenizer's tables class some letter differently
        return _encode_each(words.to_pylist(), path)
    return flat, np.concatenate([[0], ends]).astype(np.int64)


def _encode_words(words: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each of the distinct ``words``."""
    stems = pc.ascii_rtrim(words, characters=".,")
    tails = np.asarray(pc.subtract(pc.binary_length(words), pc.binary_length(stems)))
    letters = pc.match_substring_regex(stems, r"^\p{L}+$").to_numpy(zero_copy_only=False)
    plain = letters & (tails <= 1)
    coded = stems.filter(pa.array(plain)).dictionary_encode()
    stem_ids, stem_at = _encode_letters(coded.dictionary, path)
    other_ids, other_at = _encode_each(words.filter(pa.array(~plain)).to_pylist(), path)
    mark_ids, mark_at = _encode_each([".", ","], path)
    # One table of pieces: stems, then other words, then the two marks and nothing.
    values = np.concatenate([stem_ids, other_ids, mark_ids])
    table = np.concatenate([stem_at, stem_at[-1] + other_at[1:],
                            stem_at[-1] + other_at[-1] + mark_at[1:], [len(values)]])
    n_stems, n_other = len(stem_at) - 1, len(other_at) - 1
    nothing = n_stems + n_other + 2
    first, second = np.empty(len(words), np.int64), np.full(len(words), nothing)
    first[plain] = np.asarray(coded.indices)
    first[~plain] = n_stems + np.arange(n_other)
    comma = pc.ends_with(words, ",").to_numpy(zero_copy_only=False)
    marked = plain & (tails == 1)
    second[marked] = n_stems + n_other + comma[marked]
    flat, at = ragged_take(values, table, np.stack([first, second], axis=1).ravel())
    return flat, at[::2]


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every text (null: empty), equal to encoding each text on its own.

    Returns (ids, offsets): text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``.
    """
    texts = pc.fill_null(texts, "")
    special = pc.match_substring(texts, SPECIAL_MARK).to_numpy(zero_copy_only=False)
    plain = pc.if_else(pa.array(special), "", texts)
    if _ignores_case(path):  # fewer distinct words; texts that go through the tokenizer whole keep their case
        plain = pc.ascii_lower(plain)
    split = pc.ascii_split_whitespace(plain)
    words, starts = split.flatten(), np.asarray(split.offsets) - split.offsets[0].as_py()
    coded = pc.if_else(pc.equal(pc.binary_length(words), 0), "", words).dictionary_encode()
    del plain, split, words  # large, and not needed while words are encoded
    word_ids, word_at = _encode_words(coded.dictionary, path)
    flat, at = ragged_take(word_ids, word_at, np.asarray(coded.indices))
    offsets = at[starts]
    if not special.any():
        return flat, offsets
    whole_ids, whole_at = _encode_each(texts.filter(pa.array(special)).to_pylist(), path)
    row = np.where(special, len(texts) + np.cumsum(special) - 1, np.arange(len(texts)))
    return ragged_take(np.concatenate([flat, whole_ids]),
                       np.concatenate([offsets, offsets[-1] + whole_at[1:]]), row)
