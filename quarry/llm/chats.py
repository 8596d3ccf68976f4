"""Formats logged conversations as training text, without those that a longer log repeats.

Chat services often log the whole conversation after every turn. A rolling hash
over the turns gives each beginning of a conversation one value; a conversation
whose own value is that of another's beginning is dropped before rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import read_table

#: Turn numbers that are hashed in one task.
STRETCH = 1000


def _begun(turns: DataFrame) -> DataFrame:
    """For each of the ``turns``, a row (conv_id, no, a, b): its number from 1 and a hash of the conversation up to it.

    A long conversation is dealt out in stretches of turn numbers. Each of them
    is numbered and hashed by itself, then what comes before it is added.
    """
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-1 << 62)).alias("stretch")
    here = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    said = [F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))) for seed in (1, 2)]
    rows = turns.select("conv_id", stretch, "turn", "role", "text").select("conv_id", "stretch", F.row_number().over(here).alias("no"), *(h.alias(n) for h, n in zip(said, "ab")))

    def with_earlier(rows: DataFrame, **sums: Column) -> DataFrame:
        before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
        whole = rows.groupBy("conv_id", "stretch").agg(*(of.alias(n) for n, of in sums.items()))
        adds = {n: F.sum if n == "earlier" else F.bit_xor for n in sums}
        return rows.join(whole.select("conv_id", "stretch", *(F.coalesce(adds[n](n).over(before), F.lit(0)).alias(n) for n in sums)), ["conv_id", "stretch"])

    placed = with_earlier(rows, earlier=F.count("*")).withColumn("no", F.col("no") + F.col("earlier"))
    hashed = placed.select("conv_id", "stretch", "no", *(F.xxhash64("no", n).alias(n) for n in "ab"))
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("no")
    summed = with_earlier(hashed, a0=F.bit_xor("a"), b0=F.bit_xor("b"))
    return summed.select("conv_id", "no", *(F.bit_xor(n).over(so_far).bitwiseXOR(F.col(f"{n}0")).alias(n) for n in "ab"))


def maximal(turns: DataFrame) -> DataFrame:
    """Of ``turns`` (conv_id, turn, role, text): a row (conv_id, n_turns, n_copies) for each conversation that none continues.

    Equal conversations count as one, under the least id; ``n_copies`` says how
    many there were. Repeated rows count once. Turns with the same number are in
    the order of role and text, those without one come first. Turns without a
    conversation id belong to no conversation.
    """
    begun = _begun(turns)
    ends = begun.groupBy("conv_id").agg(F.max(F.struct("no", "a", "b")).alias("end")).select("conv_id", "end.*")
    whole = ends.groupBy("no", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    inner = begun.join(ends.select("conv_id", F.col("no").alias("last")), "conv_id").filter("no < last").select("no", "a", "b").distinct()
    return whole.join(inner, ["no", "a", "b"], "left_anti").select("conv_id", F.col("no").alias("n_turns"), "n_copies")


def rendered(turns: Column) -> Column:
    """An array of turns (role, text) as one text with a marked start and end for each turn; null counts as empty."""
    part = lambda t: F.concat(F.lit("<|im_start|>"), F.coalesce(t["role"], F.lit("")), F.lit("\n"), F.coalesce(t["text"], F.lit("")), F.lit("<|im_end|>\n"))
    return F.array_join(F.transform(turns, part), "")


def format_chats(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """A row (conv_id, n_turns, n_copies, text) for each conversation that :func:`maximal` keeps, its turns in order."""
    names = dict(zip((conv_id, turn, role, text), ("conv_id", "turn", "role", "text")))
    turns = conversations.select(*(F.col(a).alias(b) for a, b in names.items())).filter("conv_id is not null").distinct()
    whole = turns.join(maximal(turns), "conv_id").groupBy("conv_id", "n_turns", "n_copies")
    return whole.agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")).select("conv_id", "n_turns", "n_copies", rendered(F.col("turns")).alias("text"))


def chats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every conversation that isn't the beginning of another."""
    return format_chats(read_table(spark, tables_dir, "conversations"))
