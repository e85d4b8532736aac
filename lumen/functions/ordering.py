"""Positions within ordered groups, computed without one task per group.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends a whole group
to one task, which does not scale when one run or file holds a large share of
all rows.  ``ordered_position`` numbers rows in two levels instead:

1. each row gets a *block* that is monotone with the order (for instance
   ``line_no div 1_000_000``), and rows are counted per (group, block);
2. those small counts are prefix-summed per group to give block offsets;
3. rows are numbered within (group, block) and the offset is added.

Tasks then hold at most one block, whatever the size of the group.  The offsets
table has one row per (group, block); adaptive execution broadcasts it when it
is small and shuffle-joins it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_pos_block"
_OFFSET = "_pos_offset"


def ordered_position(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                     block: Column, name: str = "seq") -> DataFrame:
    """Add ``name`` = 1-based position of each row within ``by`` in ``order``.

    ``block`` must be non-decreasing along ``order`` inside every group.
    Ties in ``order`` are broken arbitrarily, so ``order`` should be a key.
    """
    by = list(by)
    blocked = df.withColumn(_BLOCK, block)
    counts = blocked.groupBy(*by, _BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by, _BLOCK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    within = Window.partitionBy(*by, _BLOCK).orderBy(*order)
    return (
        blocked.join(offsets, by + [_BLOCK], "inner")
        .withColumn(name, F.col(_OFFSET) + F.row_number().over(within))
        .drop(_BLOCK, _OFFSET)
    )


def latest_marker(df: DataFrame, by: Sequence[str], order: str, is_marker: Column,
                  block: Column, name: str = "marker_at") -> DataFrame:
    """Add ``name`` = the ``order`` value of the latest marker row at or before each row.

    Rows before any marker get null.  As in :func:`ordered_position`, work is
    split by ``block`` (non-decreasing in ``order``): the latest marker inside a
    row's block comes from a window over that block, and otherwise from a small
    per-block table of the last marker of earlier blocks.
    """
    by = list(by)
    marked = df.withColumn(_BLOCK, block).withColumn("_is_marker", is_marker)
    mark_pos = F.when(F.col("_is_marker"), F.col(order))
    upto = Window.partitionBy(*by, _BLOCK).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = marked.withColumn("_in_block", F.max(mark_pos).over(upto))
    last_in_block = marked.groupBy(*by, _BLOCK).agg(F.max(mark_pos).alias("_last"))
    before = Window.partitionBy(*by).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_block.select(*by, _BLOCK, F.max("_last").over(before).alias("_carry"))
    return (inside.join(carry, by + [_BLOCK], "inner")
            .withColumn(name, F.coalesce("_in_block", "_carry"))
            .drop(_BLOCK, "_is_marker", "_in_block", "_carry"))


def running_count(df: DataFrame, by: Sequence[str], order: str, is_marker: Column,
                  block: Column, name: str) -> DataFrame:
    """Add ``name`` = how many marker rows lie at or before each row.

    Markers are counted within blocks, and the counts of earlier blocks are added.
    """
    by = list(by)
    marked = df.withColumn(_BLOCK, block).withColumn("_is_marker", is_marker.cast("int"))
    before = Window.partitionBy(*by).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = marked.groupBy(*by, _BLOCK).agg(F.sum("_is_marker").alias("_n")).select(
        *by, _BLOCK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    upto = Window.partitionBy(*by, _BLOCK).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (marked.withColumn("_inside", F.sum("_is_marker").over(upto))
            .join(offsets, by + [_BLOCK]).withColumn(name, F.col(_OFFSET) + F.col("_inside"))
            .drop(_BLOCK, _OFFSET, "_is_marker", "_inside"))
