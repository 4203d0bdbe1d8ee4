"""Chat transcripts for training, from a log that stores a conversation anew after every turn.

Such a log holds each conversation many times, as a row of ever longer
snapshots. Every prefix of a conversation has a hash that rolls on from turn
to turn; a conversation whose hash appears as a proper prefix of another one
is contained in it and left out. Only the longest ones are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import cut_lineage


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` in order, with the number of turns so far and two hashes of all turns so far.

    Turns are ordered by turn, then role and text. A row that repeats the one
    before it is one turn delivered twice and is dropped. The hashes are sums
    of hashes of (place, role, text), kept as exact decimals.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    content = F.struct("turn", "role", "text")
    roll = lambda seed: F.sum(F.xxhash64(F.lit(seed), "place", F.coalesce("role", F.lit("")),
                                         F.coalesce("text", F.lit(""))).cast("decimal(20,0)")).over(so_far)
    return (turns.select("conv_id", "turn", "role", "text")
            .withColumn("again", F.lag(content).over(order).eqNullSafe(content)).where("not again").drop("again")
            .withColumn("place", F.row_number().over(order))
            .withColumn("hash_a", roll(1)).withColumn("hash_b", roll(2)))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that no other one continues: conv_id, n_turns, n_snapshots.

    Of equal conversations the one with the smallest id stays; n_snapshots
    counts them. A null conv_id is a conversation of its own and comes last.
    """
    prefix = ["place", "hash_a", "hash_b"]
    rows = cut_lineage(turn_prefixes(turns).select("conv_id", *prefix))
    ends = rows.groupBy("conv_id").agg(F.max(F.struct(*prefix)).alias("end"))
    whole = (ends.select("conv_id", "end.*").groupBy(prefix)
             .agg(F.min(F.struct(F.col("conv_id").isNull().alias("none"), "conv_id")).alias("c"),
                  F.count("*").alias("n_snapshots")))
    # A prefix continues if more conversations hold it than end with it.
    continued = (rows.groupBy(prefix).agg(F.count("*").alias("n")).join(whole.select(*prefix, "n_snapshots"), prefix)
                 .where("n > n_snapshots").select(prefix))
    return (whole.join(continued, prefix, "left_anti")
            .select(F.col("c.conv_id").alias("conv_id"), F.col("place").alias("n_turns"), "n_snapshots"))


def render_chats(turns: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>") -> DataFrame:
    """One training text per maximal conversation: conv_id, n_turns, n_snapshots, text.

    ``turns`` has conv_id, turn, role and text; further columns are ignored.
    Each turn becomes the opening mark, its role, a line break, its text, the
    closing mark and a line break. A null role is written as ``user``, null
    text as none. A space is put behind the first character of every mark in
    a role or text, so that no turn can pretend to be several. Marks must not
    hold spaces.
    """
    if " " in opening + closing:
        raise ValueError("marks must not hold spaces")
    kept = cut_lineage(maximal_conversations(turns))
    broken = lambda c, mark: F.regexp_replace(c, rf"\Q{mark[0]}\E(?=\Q{mark[1:]}\E)", "$0 ")
    clean = lambda c: broken(broken(c, opening), closing)
    turn = F.concat(F.lit(opening), clean(F.coalesce("role", F.lit("user"))), F.lit("\n"),
                    clean(F.coalesce("text", F.lit(""))), F.lit(closing + "\n"))
    rows = turns.select("conv_id", "turn", "role", "text").alias("t").join(
        kept.alias("k"), F.col("t.conv_id").eqNullSafe(F.col("k.conv_id")))
    return (rows.groupBy("k.conv_id", "n_turns", "n_snapshots")
            .agg(F.array_sort(F.collect_set(F.struct("turn", F.coalesce("role", F.lit("")), F.coalesce("t.text", F.lit("")),
                                                     turn.alias("line")))).alias("lines"))
            .select("conv_id", "n_turns", "n_snapshots", F.array_join("lines.line", "").alias("text")))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts of all logged conversations, each conversation once in its longest form."""
    return render_chats(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
