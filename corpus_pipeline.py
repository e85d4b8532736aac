"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame; :func:`run` writes every
stage's result as Parquet and gives the stored rows to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumen.llm.common import stored
from lumen.llm.mixing import mixed_documents
from lumen.llm.near_duplicates import keep_one_of_each_class
from lumen.llm.packing import pack_documents, tokenizer_file
from lumen.llm.quality_rules import keep_good_documents
from lumen.llm.secrets import redact_secrets
from lumen.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return keep_one_of_each_class(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace live credentials in the texts; every document stays."""
    return redact_secrets(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each source's share of the mix, repeating or leaving out passages."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Lay the documents out in training sequences of fixed length."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed layout."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline-{name}")
    return docs
