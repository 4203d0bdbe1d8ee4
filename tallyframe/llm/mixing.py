"""Mix documents of several sources to target weights, in fixed-length blocks of words.

The words of each source are packed into blocks. The mix is a list of slots in
output shards; which source a slot takes from is drawn so that every shard's
counts are multinomial, given that each source fills exactly its share of all
slots. A slot's number within its source goes through a pseudorandom
permutation of the source's blocks, one permutation for each pass over the
source, and the blocks are joined by that index. Every step is a function of
the seed and the input, so a rerun makes the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import cut_lineage

WORDS = r"[^\x20\x09-\x0D]+"
#: Primes above any number of blocks; a multiple of one of them steps through all blocks of a source.
STEPS = (4611686018427387847, 4611686018427387817, 4611686018427387787, 4611686018427387761)


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """One row per source: source, source_no, source_size (words), target (words).

    Sources in code point order, null last, take the weights in turn and share
    the total of all sizes by them. No target exceeds ``max_repeats`` times
    its source's size; what is cut off goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "source_no")
    rows = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (F.col("source_no") % len(weights) + 1).cast("int")))
            .withColumn("room", F.col("source_size") * float(max_repeats) / F.col("weight")))
    everything = Window.partitionBy()
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    # The common level L makes the sum of least(cap, L * weight) the total: try it with the k tightest sources at their caps.
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum(F.col("source_size") * max_repeats).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (rows.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "source_no", "level")))
                        .over(everything)["level"])
            .select("source", "source_no", "source_size",
                    F.least(F.col("source_size") * float(max_repeats), F.col("level") * F.col("weight")).alias("target")))


def scrambled(number: Column, bits: int, seed: int) -> Column:
    """A pseudorandom permutation of the numbers below 2**bits (an even number of bits), as a column."""
    half = bits // 2
    mask = (1 << half) - 1
    left, right = F.shiftright(number, half), number.bitwiseAND(F.lit(mask))
    for turn in range(4):
        left, right = right, left.bitwiseXOR(F.xxhash64(F.lit(seed + turn), right).bitwiseAND(F.lit(mask)))
    return F.shiftleft(left, half).bitwiseOR(right)


def block_slots(spark: SparkSession, targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """One row per slot of the mix: shard, slot, source_no, pass_no and the block it takes."""
    blocks = F.ceil(F.col("source_size") / block_words)
    running = Window.orderBy("source_no")
    plan = cut_lineage(
        targets.where("source_size > 0").withColumn("blocks", blocks)
        .withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
        .withColumn("end", F.sum("slots").over(running)).withColumn("start", F.col("end") - F.col("slots")))
    total = plan.agg(F.max("end")).first()[0] or 0
    bits = 2 * math.ceil(max(total, 2).bit_length() / 2)
    slots = (spark.range(1 << bits).withColumn("position", scrambled(F.col("id"), bits, seed))
             .where(F.col("position") < total))
    nth = F.col("position") - F.col("start")
    step = F.element_at(F.array(*(F.lit(p) for p in STEPS)),
                        (F.pmod(F.xxhash64(F.lit(seed), "source_no", "pass_no"), F.lit(len(STEPS))) + 1).cast("int"))
    shift = F.pmod(F.xxhash64(F.lit(seed + 1), "source_no", "pass_no"), F.col("blocks"))
    wide = lambda c: c.cast("decimal(19,0)")
    # A slot finds its source by the stretch of positions it falls in, then by the exact bounds.
    stretch = total // 1024 + 1
    plan = plan.where("slots > 0").withColumn("stretch", F.explode(F.sequence(F.floor(F.col("start") / stretch),
                                                                               F.floor((F.col("end") - 1) / stretch))))
    return (slots.withColumn("stretch", F.floor(F.col("position") / stretch)).join(plan, "stretch")
            .where((F.col("position") >= F.col("start")) & (F.col("position") < F.col("end")))
            .withColumn("pass_no", F.floor(nth / F.col("blocks")))
            .withColumn("index", F.pmod(nth, F.col("blocks")))
            .withColumn("block", ((wide(F.pmod(step, F.col("blocks"))) * wide(F.col("index")) + wide(shift))
                                  % wide(F.col("blocks"))).cast("long"))
            .select(F.floor(F.col("id") / shard_slots).alias("shard"), F.col("id").alias("slot"),
                    "source_no", "pass_no", "block"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3,
                  block_words: int = 128, shard_slots: int = 4096, seed: int = 17) -> DataFrame:
    """How many words the mix takes of each document.

    ``docs`` has ``id`` (long), ``source`` and ``text``; further columns are
    ignored. A word is a run of characters other than spaces, tabs and line
    breaks. Null text has no words, and a text without words is never taken.
    Null is a source of its own.

    Returns one row per input row: id, size, source_size, target (words the
    mix wants of its source) and taken (words it takes of the document, each
    repeat counted; at most ``max_repeats`` times its size).
    """
    spark = docs.sparkSession
    sized = cut_lineage(docs.select("id", "source", F.monotonically_increasing_id().alias("row"),
                                    F.xxhash64("text").alias("text_hash"),
                                    F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")))
    targets = cut_lineage(source_targets(sized, weights, max_repeats))
    # Word offsets within a source: running sums within chunks, then over the chunks' totals. Id and text give the
    # order, so that a rerun takes the same words however the rows are divided.
    chunks = math.isqrt(sized.count()) + 1
    placed = (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
              .select("id", "row", "text_hash", "size", "source_no", "source_size", "target",
                      F.pmod(F.xxhash64("id", "text_hash"), F.lit(chunks)).alias("chunk")))
    inner = Window.partitionBy("source_no", "chunk").orderBy("id", "text_hash", "row")
    outer = Window.partitionBy("source_no").orderBy("chunk")
    starts = (placed.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
              .withColumn("base", F.sum("words").over(outer) - F.col("words")).drop("words"))
    placed = cut_lineage(
        placed.withColumn("start", F.sum("size").over(inner) - F.col("size")).join(starts, ["source_no", "chunk"])
        .withColumn("start", F.col("start") + F.col("base")).drop("base", "chunk"))

    end = F.col("start") + F.col("size")
    pieces = (placed.where("size > 0")
              .select("row", "source_no", "start", end.alias("end"),
                      F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                           F.floor((end - 1) / block_words))).alias("block"))
              .select("row", "source_no", "block",
                      (F.least("end", (F.col("block") + 1) * block_words)
                       - F.greatest("start", F.col("block") * block_words)).alias("words")))
    times = (block_slots(spark, targets, block_words, shard_slots, seed)
             .groupBy("source_no", "block").agg(F.count("*").alias("times")))
    taken = (pieces.join(times, ["source_no", "block"])
             .groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken")))
    return (placed.join(taken, "row", "left")
            .select("id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents in which sources weigh 5, 2 and 1 in turn and repeat three times at most."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return (mix_documents(docs.select(F.col("doc_id").alias("id"), "source", "text"))
            .withColumnRenamed("id", "doc_id"))
