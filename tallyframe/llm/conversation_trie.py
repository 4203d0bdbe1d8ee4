"""The tree of shared beginnings of conversations that are stored in pieces.

A log may store a conversation as the first turns of another one (its base)
followed by turns of its own. The texts are never put together. All turns lie
in one numbered log, and a running sum over it gives any stretch a fingerprint
(value, length): value is the sum of turn hash times base to the power of the
place in the stretch, modulo a prime. Two stretches joined have the value
``first + base ** length(first) * second``, so the fingerprint of every rebuilt
beginning follows from a few sums.

Equal fingerprints make one node. Each member also names its last turn and
the node before, and both must agree within the node; turn hashes are compared
with the texts they stand for. So nodes are equal turn by turn. Should a
comparison fail, everything is done again with other hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.ordering import consecutive_index
from tallyframe.session import cut_lineage

PRIME = 2 ** 31 - 1
#: A base for each of the four sums that make up a fingerprint.
BASES = (1103515245, 1284865837, 1597334677, 1181783497)
LANES = range(len(BASES))
#: Rows over which one running sum goes; sums of such stretches are added up apart.
STRETCH = 100_000
#: Ids that are written into one piece of text before hashing.
ID_RANGE = 1 << 16


def _power(exponent: Column, lane: int) -> Column:
    """The lane's base to any whole power, modulo PRIME, from the powers of each byte of the exponent."""
    rest, result = F.pmod(exponent, F.lit(PRIME - 1)), None
    for place in range(4):
        powers = ",".join(str(pow(BASES[lane], digit << 8 * place, PRIME)) for digit in range(256))
        table = F.split(F.lit(powers), ",").cast("array<bigint>")
        factor = table[F.shiftright(rest, 8 * place).bitwiseAND(F.lit(255)).cast("int")]
        result = factor if result is None else result * factor % PRIME
    return result


def _running_sums(rows: DataFrame, group: list[str], order: str, sums: dict[str, Column], modulo: int | None = None) -> DataFrame:
    """``rows`` with, for each of ``sums``, the total over the earlier rows of the group.

    ``order`` numbers the rows of a group. Sums run within stretches of it;
    the totals of whole stretches, one row each, are added up by themselves.
    """
    cut = lambda total: F.pmod(total, F.lit(modulo)) if modulo else total
    rows = rows.withColumn("stretch", F.floor(F.col(order) / F.lit(STRETCH)).cast("long"))
    before = Window.partitionBy(*group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*group, "stretch").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*group, "stretch").agg(*[cut(F.sum(c)).alias(name) for name, c in sums.items()])
    totals = totals.select(*group, "stretch", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_{name}") for name in sums])
    rows = rows.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(name) for name, c in sums.items()])
    return rows.join(totals, [*group, "stretch"]).select(
        *[c for c in rows.columns if c not in ("stretch", *sums)], *[cut(F.col(name) + F.col(f"_{name}")).alias(name) for name in sums])


def look_up(rows: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` joined with the one row that ``table`` has for their key; rows without one are dropped.

    Keys that hold over a thousandth of all rows are at most a thousand; their
    rows of ``table`` are broadcast, so that no task gets all rows of such a key.
    """
    frequent = rows.groupBy(*key).count().where(F.col("count") > rows.count() / 1000).select(*key)
    frequent = cut_lineage(frequent)
    return (rows.join(F.broadcast(table.join(F.broadcast(frequent), key)), key)
            .unionByName(rows.join(F.broadcast(frequent), key, "left_anti").join(table, key)))


def turn_log(turns: DataFrame, seed: int) -> DataFrame:
    """All turns in one order, numbered by ``at``, with a hash of each (turn_a, turn_b) and the sums before and after it.

    A conversation's turns are ordered by turn, null first, then role and text.
    """
    texts = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = lambda n: F.xxhash64(F.lit(2 * seed + n), "role", "text")
    numbered = consecutive_index(texts.withColumn("turn_a", hashed(0)).withColumn("turn_b", hashed(1)),
                                 ["conv_id", "turn", "role", "text"], name="at")
    if numbered.select("turn_a", "turn_b", "role", "text").distinct().groupBy("turn_a", "turn_b").count().where("count > 1").head(1):
        raise HashesMeet
    halves = [F.col("turn_a"), F.shiftright("turn_a", 32), F.col("turn_b"), F.shiftright("turn_b", 32)]
    terms = {f"sum_{k}": F.pmod(halves[k], F.lit(PRIME)) * _power(F.col("at"), k) % PRIME for k in LANES}
    rows = numbered.select("conv_id", "at", "turn_a", "turn_b", F.octet_length("text").alias("bytes"),
                           *[c.alias(f"term_{name}") for name, c in terms.items()])
    summed = _running_sums(rows, [], "at", {name: F.col(f"term_{name}") for name in terms}, PRIME)
    return summed.select("conv_id", "at", "turn_a", "turn_b", "bytes", *terms,
                         *[((F.col(name) + F.col(f"term_{name}")) % PRIME).alias(f"{name}_after") for name in terms])


class HashesMeet(Exception):
    """Two different turns or beginnings have the same hash."""


def _packed(values: list[Column], prefix: str) -> list[Column]:
    """Four numbers below 2**31 as two long columns."""
    return [(F.shiftleft(values[k], 31) + values[k + 1]).alias(f"{prefix}_{name}") for k, name in ((0, "a"), (2, "b"))]


def rebuilt_beginnings(turns: DataFrame, base: Column, head: Column, seed: int = 0) -> DataFrame:
    """One row per conversation and depth: the node it belongs to there (node_a, node_b), the node before, and its last turn.

    ``last`` marks the depth at which the conversation ends. Depth 0 is the empty beginning.
    """
    log = cut_lineage(turn_log(turns, seed))
    convs = log.groupBy("conv_id").agg(F.min("at").alias("first"), F.count("*").alias("own")).select(
        "*", base.alias("base"), head.cast("long").alias("head"))
    placed = cut_lineage(look_up(log, convs, ["conv_id"]).withColumn("place", F.col("at") - F.col("first") + 1))

    def value(until: str, since: list[Column], shift: Column, before: list[Column]) -> list[Column]:
        """Fingerprint of the stretch from ``since``, moved by ``shift`` places, behind what comes ``before``."""
        return [(before[k] + F.pmod(F.col(f"sum_{k}{until}") - since[k], F.lit(PRIME)) * _power(shift, k)) % PRIME for k in LANES]

    # The beginnings of bases, as far as any conversation takes them over.
    longest = convs.groupBy("base").agg(F.max("head").alias("taken"))
    starts = placed.where("place = 1").select("conv_id", *[F.col(f"sum_{k}").alias(f"start_{k}") for k in LANES])
    none = [F.lit(0).cast("long")] * len(BASES)
    start = [F.col(f"start_{k}") for k in LANES]
    bases = (placed.drop("base", "head").join(longest, F.col("conv_id") == F.col("base")).where("place <= taken").join(starts, "conv_id")
             .select("base", F.col("place").alias("depth"), "turn_a", "turn_b", "bytes",
                     *_packed(value("_after", start, -F.col("first"), none), "node"),
                     *_packed(value("", start, -F.col("first"), none), "before")))
    heads = bases.join(convs.select("conv_id", "base", "head", "own"), "base").where("depth <= head").drop("base")

    # What each conversation adds: the sums where its own part starts, behind the head that it takes over.
    taken = heads.groupBy("conv_id").agg(F.max(F.struct("depth", "node_a", "node_b")).alias("t")).select("conv_id", "t.*")
    whole = convs.join(taken, "conv_id", "left").select(
        "conv_id", F.coalesce("depth", F.lit(0)).alias("kept"), F.coalesce("node_a", F.lit(0)).alias("kept_a"),
        F.coalesce("node_b", F.lit(0)).alias("kept_b"), F.greatest(F.col("own") - F.col("head"), F.lit(0)).alias("added"))
    cuts = placed.where("place = head + 1").select("conv_id", *[F.col(f"sum_{k}").alias(f"cut_{k}") for k in LANES])
    parts = [part for name in ("kept_a", "kept_b") for part in (F.shiftright(name, 31), F.col(name).bitwiseAND(F.lit(2 ** 31 - 1)))]
    cut = [F.col(f"cut_{k}") for k in LANES]
    shift = F.col("kept") - F.col("first") - F.col("head")
    added = look_up(placed.where("place > head"), whole.join(cuts, "conv_id"), ["conv_id"]).select(
        "conv_id", (F.col("kept") + F.col("place") - F.col("head")).alias("depth"), "turn_a", "turn_b", "bytes",
        *_packed(value("_after", cut, shift, parts), "node"), *_packed(value("", cut, shift, parts), "before"),
        (F.col("place") == F.col("own")).alias("last"))
    zero = F.lit(0).cast("long")
    empty = whole.select("conv_id", zero.alias("depth"), *[zero.alias(c) for c in ("turn_a", "turn_b", "bytes", "node_a", "node_b")],
                         F.lit(-1).cast("long").alias("before_a"), F.lit(-1).cast("long").alias("before_b"),
                         (F.col("kept") + F.col("added") == 0).alias("last"))
    heads = heads.join(whole.select("conv_id", "kept", "added"), "conv_id").withColumn(
        "last", (F.col("depth") == F.col("kept")) & (F.col("added") == 0)).drop("head", "own", "kept", "added")
    return empty.unionByName(added).unionByName(heads)


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from pieces in order; a node may go on in the next batch."""
    names = ["depth", "node_a", "node_b"]
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*names, "ids"])):
            if key != node:
                if node is not None:
                    done.append([*node, digest.hexdigest()])
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([[*node, digest.hexdigest()]])


def _digest_rows(rows: list[list]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())],
                                      names=["depth", "node_a", "node_b", "ends_sha256"])


def prefix_trie(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """The tree of all beginnings that rebuilt conversations have, one row per node.

    ``turns`` has conv_id (long), turn, role and text; further columns are
    ignored. ``base`` and ``head``, expressions over conv_id, say that a
    conversation starts with the first ``head`` turns of the one named
    ``base`` (all, if fewer; none, if there is no such conversation) and goes
    on with its own turns after its first ``head``. Rows without conv_id are
    left out, null roles and texts count as empty, repeated rows are turns of
    their own. Without turns there are no nodes.

    A node is a distinct sequence of turns (role, text); its members are the
    conversations that start with it. Returned are conv_id (smallest member),
    depth (number of turns), parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (nodes without children at or below it),
    saved_tokens (what storing each turn once saves at and below it, in UTF-8
    bytes) and ends_sha256 (of the ids of members that end here, ascending and
    joined by commas).
    """
    node = ["depth", "node_a", "node_b"]
    same = ["turn_a", "turn_b", "before_a", "before_b"]
    for seed in count():
        try:
            rows = cut_lineage(rebuilt_beginnings(turns, base, head, seed))
        except HashesMeet:
            continue
        nodes = cut_lineage(rows.groupBy(*node).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
            *[F.min(c).alias(c) for c in same], F.max(F.struct(*same)).alias("most"), F.min(F.struct(*same)).alias("least")))
        if not nodes.where("most != least").head(1):
            break
    nodes = nodes.drop("most", "least", "turn_a", "turn_b")
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("before_a").alias("node_a"),
                             F.col("before_b").alias("node_b")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(nodes.join(children, node, "left").fillna(0, ["n_children"])
                        .withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")))

    # The nodes of which a conversation is the smallest member are the last ones on its way. Every node adds up what
    # its members have there; its smallest member only counts from the node on.
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("since"), F.sum("saved").alias("all_saved"),
                                         F.count_if(F.col("n_children") == 0).alias("leaves"))
    others = (look_up(rows.select("conv_id", *node), owned, ["conv_id"]).where("depth < since").groupBy(*node)
              .agg(F.sum("all_saved").alias("others_saved"), F.sum("leaves").alias("others_leaves")))
    above = _running_sums(nodes, ["conv_id"], "depth", {"above": F.col("saved")})
    totals = look_up(cut_lineage(above), owned.drop("since"), ["conv_id"]).join(others, node, "left").fillna(0, ["others_saved", "others_leaves"])

    parts = (rows.where("last").groupBy(*node, F.floor(F.col("conv_id") / F.lit(ID_RANGE)).alias("part"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = parts.repartition(*node).sortWithinPartitions(*node, "part").mapInArrow(
        _id_digests, "depth long, node_a long, node_b long, ends_sha256 string")
    found = cut_lineage(totals.join(ends, node, "left").select(
        "conv_id", *node, "before_a", "before_b", "n_convs", "n_children",
        (F.col("leaves") + F.col("others_leaves")).alias("n_leaves"),
        (F.col("all_saved") - F.col("above") + F.col("others_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
    parents = found.where("n_children > 0").select(F.col("conv_id").alias("parent_conv_id"), F.col("depth").alias("above"),
                                                   F.col("node_a").alias("before_a"), F.col("node_b").alias("before_b"))
    linked = look_up(found.where("depth > 0").withColumn("above", F.col("depth") - 1), parents, ["above", "before_a", "before_b"])
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return linked.select(result).unionByName(
        found.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(result))


def shared_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of all conversations, each opening with up to eight turns of the first one in its group of five ids."""
    turns = spark.read.parquet(f"{tables_dir}/conversations.parquet")
    conv = F.col("conv_id")
    return prefix_trie(turns, conv - conv % 5, F.crc32(conv.cast("string").cast("binary")) % 9)
