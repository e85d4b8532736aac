"""Parquet table access by name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumen.session import output_dir


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_pattern(base_dir: str, name: str) -> str:
    """A path pattern matching only table ``name``.

    A stream source takes a folder or a pattern, not the path of a single file; the
    pattern serves tables stored as one file and as a folder of part files.
    """
    return f"{table_path(base_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Column selection and filters applied later are pushed into the scan by
    Catalyst, so callers should select only what they use.
    """
    return spark.read.parquet(table_path(base_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a new folder that the cluster shares, and read back.

    Loops use it between their rounds: the next round starts from stored rows, also after an
    executor is lost, and its plan stays as short as the first one's.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
