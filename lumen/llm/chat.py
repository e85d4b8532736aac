"""Logged conversations collapsed to their longest form and rendered as chat text.

Chat services often log a conversation again after every turn, so the log holds many
snapshots that are prefixes of longer ones.  Every turn gets a rolling hash of all turns up
to it; a conversation whose last hash occurs inside a longer one is dropped by an anti-join,
and of equal conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.functions.ordering import ordered_position
from lumen.llm.common import stored
from lumen.sources.tables import read_table

BLOCK_TURNS = 256
_TURN = ["conv_id", "turn", "role", "text"]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` without exact repeats, with ``pos`` (from 1) and ``prefix``, a rolling hash.

    ``prefix`` is equal for two turns exactly if both conversations are the same up to there
    (up to 128-bit hash collisions).  It is the exclusive-or of one hash per position, role
    and text, so a conversation of any length can be hashed block by block.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-2**62)).cast("long")
    key = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    rows = turns.select(*_TURN).distinct().withColumn("conv", key).withColumn("part", block)
    placed = ordered_position(rows, ["conv"], ["turn", "role", "text"], F.col("part"), "pos")
    said = [F.col("pos"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    coded = stored(placed.withColumn("a", F.xxhash64(*said)).withColumn(
        "b", F.xxhash64(F.lit("second"), *said)), "chat-turns")
    before = Window.partitionBy("conv").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = coded.groupBy("conv", "part").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv", "part", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}0")
                          for c in "ab"))
    upto = Window.partitionBy("conv", "part").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return coded.join(parts, ["conv", "part"]).select(
        *_TURN, "conv", "part", "pos",
        F.struct(*(F.bit_xor(c).over(upto).bitwiseXOR(F.col(f"{c}0")).alias(c)
                   for c in "ab")).alias("prefix"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns (``conv_id, turn, role, text, conv, part, pos``) of conversations that are
    not a prefix of another.

    ``turns`` needs ``conv_id, turn, role, text``.  Turns are ordered by ``turn``, then role and
    text; null turns come first, null roles and texts count as empty.  Rows without a
    ``conv_id`` form one conversation.
    """
    prefixes = stored(turn_prefixes(turns), "chat-prefixes")
    sizes = prefixes.groupBy("conv").agg(
        F.max("pos").alias("pos"), F.max_by("prefix", "pos").alias("prefix"),
        F.min("conv_id").alias("conv_id"))
    # One row for each different conversation, and one for each different proper prefix: a
    # first turn that thousands share is a single row on either side of the join.
    whole = sizes.groupBy("pos", "prefix").agg(F.min_by("conv", "conv_id").alias("conv"),
                                               F.min("conv").alias("any"))
    proper = prefixes.join(sizes.select("conv", F.col("pos").alias("last")), "conv").where(
        "pos < last").select("pos", "prefix").distinct()
    kept = whole.join(proper, ["pos", "prefix"], "left_anti").select(
        F.coalesce("conv", "any").alias("conv"))
    return prefixes.drop("prefix").join(kept, "conv", "left_semi")


def render_chat(turns: DataFrame) -> DataFrame:
    """Maximal conversations as ``conv_id, part, n_turns, text``.

    Every turn reads ``<|role|>``, a line break, its text and ``<|end|>``.  Conversations of more
    than 256 turns continue over several rows, to be joined in the order of ``part``.
    """
    said = F.concat(F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"),
                    F.coalesce("text", F.lit("")), F.lit("<|end|>\n"))
    part = F.floor((F.col("pos") - 1) / BLOCK_TURNS).alias("part")
    lines = F.array_sort(F.collect_list(F.struct("pos", said.alias("said"))))
    return maximal_conversations(turns).groupBy("conv_id", part).agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.transform(lines, lambda x: x["said"]), "").alias("text"))


def rendered_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conversations table without snapshots of longer conversations, as chat text."""
    return render_chat(read_table(spark, base_dir, "conversations"))
