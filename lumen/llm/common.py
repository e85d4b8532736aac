"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.session import output_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder that the whole cluster shares, and read back.

    Later steps then read the stored rows instead of computing them again, also after
    an executor is lost.  The folder stays: the returned rows are read from it.
    """
    spark: SparkSession = df.sparkSession
    path = output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keeps_names(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets ``work``, which adds columns named ``_...`` for its own use, take any documents.

    Given columns of such names have others while it runs.
    """
    @functools.wraps(work)
    def shielded(docs: DataFrame, *args, **kwargs) -> DataFrame:
        aside = {name: f"given {i}" for i, name in enumerate(docs.columns) if name.startswith("_")}
        back = {other: name for name, other in aside.items()}
        return work(docs.withColumnsRenamed(aside), *args, **kwargs).withColumnsRenamed(back)

    return shielded


def numbered(df: DataFrame) -> DataFrame:
    """``df``, stored, with a number of its own for every row in ``_row``.

    Rows that are equal or share an id can then be told apart.
    """
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")


def words(text: Column) -> Column:
    """The white-space separated words of a text, in order (null text: none)."""
    parts = F.split(F.coalesce(text, F.lit("")), WHITE_SPACE)
    return F.filter(parts, lambda word: word != "")


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold 0 .. ``folds`` - 1 of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A column used inside a lambda is otherwise computed again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
