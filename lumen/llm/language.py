"""Language identification by compression.

Every language gets a dictionary of sample text.  A text is compressed with each of them,
and the language whose dictionary makes it smallest is chosen: its words and endings are
already in that dictionary.  Where the runner-up comes close, the choice is marked as not
``accepted``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.common import fold_of
from lumen.sources.tables import read_table

FOLDS = 5
SAMPLE_DOCS = 300  # labelled documents sampled for each language
DICTIONARY_BYTES = 110_000
LEVEL = 6
MIN_MARGIN = 0.02  # share by which the runner-up must be larger for a choice to be accepted
UNKNOWN = "und"


def language_dictionaries(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS,
                          size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Sample text of each language in ``labelled`` (``doc_id, text, lang``).

    About ``sample_docs`` documents of each language are chosen by a hash of their id, so the
    sample stays the same size however many there are; their whole texts are joined in lower
    case, and the last ``size`` bytes become the dictionary.  The commonest language is first.  Rows without text or language are left out.
    """
    labelled = labelled.where("lang is not null and text is not null")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not totals:
        return {}
    spread = 2**40
    number = F.xxhash64(F.lit("language"), "doc_id").bitwiseAND(F.lit(spread - 1))
    limit = F.lit(0)
    for lang, n in totals.items():
        limit = F.when(F.col("lang") == lang, F.lit(int(min(1.0, sample_docs / n) * spread))
                       ).otherwise(limit)
    rows = labelled.where(number < limit).select("lang", "text", number.alias("n")).collect()
    texts: dict[str, list[str]] = {lang: [] for lang in totals}
    for row in sorted(rows, key=lambda r: (r["lang"], r["n"], r["text"])):
        texts[row["lang"]].append(row["text"])
    return {lang: "\n".join(texts[lang]).lower().encode()[-size:]
            for lang in sorted(texts, key=lambda x: (-totals[x], x))}


@functools.lru_cache(maxsize=64)
def _compressor(sample: bytes, level: int):
    import zstandard

    content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=content)


def classify_language(docs: DataFrame, dictionaries: dict[str, bytes], level: int = LEVEL,
                      min_margin: float = MIN_MARGIN) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``docs`` (``doc_id, text``).

    Texts that are null or have no letter are ``und`` with score 0.  Equal sizes go to the
    language that comes first in ``dictionaries``.  ``score`` falls from 1 towards 1 / languages as the other
    dictionaries come closer.
    """
    names = list(dictionaries)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()),
                        ("score", pa.float64()), ("accepted", pa.bool_())])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [_compressor(dictionaries[name], level) for name in names]
        for batch in batches:
            text = pc.fill_null(batch.column("text"), "")
            letters = pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False)
            text = pc.utf8_lower(text)
            sizes = np.ones((len(text), max(1, len(names))))
            if names:
                for i in np.flatnonzero(letters):
                    data = text[int(i)].as_py().encode()
                    sizes[i] = [len(c.compress(data)) for c in compressors]
            best = sizes.argmin(axis=1)
            ratio = sizes / sizes.min(axis=1, keepdims=True)
            score = 1 / np.exp(-20 * (ratio - 1)).sum(axis=1)
            known = letters & bool(names)
            next_best = np.sort(ratio, axis=1)[:, 1] if len(names) > 1 else np.full(len(text), 2.0)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]),
                pa.array(np.where(known, score, 0.0)),
                pa.array(known & (next_best >= 1 + min_margin))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        classify, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; fold 0 of five is never learnt from."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    fold = fold_of(F.col("doc_id"), FOLDS)
    dictionaries = language_dictionaries(docs.where(fold != 0))
    return classify_language(docs, dictionaries).select(
        "doc_id", (fold == 0).alias("held_out"), "lang_pred", "score", "accepted")
