"""Chat formatting for multi-party dialogues: the same dialogue rendered from the side of every participant.

For each participant, their own turns become the assistant's and everybody else's become turns of a named user, so a
dialogue of three people gives three training examples. Loss spans mark the text the model should learn to produce: the
assistant's turns with their end marker. A dialogue of thousands of turns is cut into parts, so that no row grows without
bound; each part begins with the dialogue's first system turn. Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read_table

PART_TURNS = 4096
SYSTEM = "system"
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Turns without a number are dealt to this many parts of their own, which come after the numbered ones.
_UNNUMBERED_PARTS = 16
_LAST = 2**62


def _plain(text: Column) -> Column:
    """Text that can't be taken for a turn marker: ``<|`` is broken up by a space."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def participants(turns: DataFrame) -> DataFrame:
    """The speakers of each conversation, (conv_id, speaker): every role but the system's."""
    return turns.where((F.col("role") != SYSTEM) & F.col("conv_id").isNotNull()).select("conv_id", F.col("role").alias("speaker")).distinct()


def dialogue_parts(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Turns gathered in order: rows (conv_id, part, turns) of at most ``part_turns`` turn numbers each.

    A part that lacks the dialogue's first system turn gets it in front.
    """
    number = F.floor(F.col("turn") / part_turns)
    unnumbered = F.lit(_LAST) + F.pmod(F.xxhash64("role", "text"), F.lit(_UNNUMBERED_PARTS))
    turn = F.struct(F.coalesce("turn", F.lit(_LAST)).alias("turn"), "role", "text")
    parts = turns.where("conv_id IS NOT NULL").groupBy("conv_id", F.coalesce(number, unnumbered).alias("part"))
    gathered = parts.agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    system = turns.where(F.col("role") == SYSTEM).groupBy("conv_id").agg(F.min(turn).alias("system"))
    has_it = F.col("system").isNull() | F.array_contains("turns", F.col("system"))
    full = F.when(has_it, F.col("turns")).otherwise(F.concat(F.array("system"), F.col("turns")))
    return gathered.join(system, "conv_id", "left").select("conv_id", "part", full.alias("turns"))


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Dialogues as each participant's training examples.

    Returns conv_id, speaker, part, n_turns, text and loss_spans (start and end in code points, end exclusive). System
    turns stay system turns. A turn without a role is said by the user "unknown", who gets no perspective; a NULL text is
    an empty turn. Turns repeated exactly count once, turns that share a number are ordered by role and text, and turns
    without a number follow the numbered ones in parts of their own. Rows without a conv_id belong to no dialogue.
    Conversations that nobody but the system speaks in give no rows.
    """

    def header(turn: Column) -> Column:
        named = F.concat(F.lit("user name="), F.regexp_replace(F.coalesce(turn["role"], F.lit("unknown")), r"[\s<>|]+", "_"))
        role = F.when(turn["role"] == F.col("speaker"), "assistant").when(turn["role"] == SYSTEM, SYSTEM).otherwise(named)
        return F.concat(F.lit(TURN_START), role, F.lit("\n"))

    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            header(t).alias("header"),
            F.concat(_plain(t["text"]), F.lit(TURN_END)).alias("body"),
            F.coalesce(t["role"] == F.col("speaker"), F.lit(False)).alias("learn"),
        ),
    )

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["header"])
        end = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(piece["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))
    rendered = dialogue_parts(turns, part_turns).join(participants(turns), "conv_id").withColumn("pieces", pieces)
    return rendered.select(
        "conv_id",
        "speaker",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("pieces", start, step, lambda s: s["spans"]).alias("loss_spans"),
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from the side of each of its participants."""
    return perspectives(read_table(spark, folder, "conversations"))
