"""Format pairs of conversations for preference training.

The turns that a chosen and a rejected conversation share at their start are rendered once, as the
prompt. The rest of each becomes its completion, with the character ranges to learn from: what the
assistant says, not what others say or the role markers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
_TURNS = "array<struct<turn:bigint,role:string,text:string>>"


def _open(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rendered(turn: Column) -> Column:
    return F.concat(_open(turn), turn["text"], F.lit("\n"))


def _learned(turns: Column) -> Column:
    """``start, end`` of the learned texts in the rendered turns, in code points, ends exclusive."""
    span = "array<struct<start:int,end:int>>"
    first = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def step(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.char_length(_open(turn))
        own = F.struct(start.alias("start"), (start + F.char_length(turn["text"])).alias("end"))
        return F.struct((so_far["at"] + F.char_length(_rendered(turn))).alias("at"),
                        F.when(turn["role"] == LEARNED_ROLE, F.concat(so_far["spans"], F.array(own).cast(span)))
                        .otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(turns, first, step, lambda s: s["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pair_id, shared_turns, prompt, chosen, rejected, chosen_learned, rejected_learned``.

    ``pairs`` holds a row per turn: ``pair_id, chosen`` (boolean)``, turn, role, text``. Turns are
    put in order of ``turn``, equal ones by role and text; repeated rows count once. A null role or
    text is empty. A pair with one side only, or with equal sides, has nothing to prefer and is
    left out, as are rows without a pair or a side.
    """
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    side = lambda wanted: F.sort_array(F.collect_set(F.when(F.col("chosen") == F.lit(wanted), turn))).cast(_TURNS)
    sides = (pairs.where("pair_id is not null and chosen is not null").groupBy("pair_id")
             .agg(side(True).alias("a"), side(False).alias("b")).where("size(a) > 0 and size(b) > 0"))
    same = F.zip_with("a", "b", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    differing = F.array_position(same, F.lit(False))
    split = sides.withColumn("shared_turns", F.when(differing > 0, differing - 1).otherwise(F.size("a")).cast("int"))
    rest = lambda name: F.slice(name, F.col("shared_turns") + 1, F.greatest(F.size(name) - F.col("shared_turns"), F.lit(0)))
    text = lambda turns: F.array_join(F.transform(turns, _rendered), "")
    return (split.where("shared_turns < size(a) or shared_turns < size(b)")
            .withColumn("chosen_turns", rest("a")).withColumn("rejected_turns", rest("b"))
            .select("pair_id", "shared_turns", text(F.slice("a", 1, F.col("shared_turns"))).alias("prompt"),
                    text(F.col("chosen_turns")).alias("chosen"), text(F.col("rejected_turns")).alias("rejected"),
                    _learned(F.col("chosen_turns")).alias("chosen_learned"),
                    _learned(F.col("rejected_turns")).alias("rejected_learned")))
