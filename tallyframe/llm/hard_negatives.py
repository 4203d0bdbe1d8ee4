"""Hard negatives for contrastive training: rows of another label that score close to a true match.

All vectors are sorted by label and along a Hilbert curve and stored as
Parquet blocks, one row each, with the smallest and largest value of every
component. Interval arithmetic on these bounds tells which scores an anchor
can reach in a block, so only blocks that can hold a wanted score are read.
Anchors are stored in blocks too, and each pair of blocks is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.topk_search import _products, whole_components
from tallyframe.session import cut_lineage

#: Components that the curve runs through (those that vary most) and bits of each; their product stays below 64.
CURVE_COMPONENTS, CURVE_BITS = 9, 7
#: Rows of a candidate block and of an anchor block.
BLOCK_ROWS, ANCHOR_ROWS = 4096, 512
#: Bounds of a window that takes any score.
LEAST, MOST = -2 ** 62, 2 ** 62

BLOCK = "label long, length int, ids binary, vectors binary, low array<long>, high array<long>"
FOUND = "anchor_id long, match_id long, id long, score long"


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of rows of whole numbers below ``2 ** bits``; neighbours on it differ by one in one column."""
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):  # undo the turns of each level, the coarsest first
        inner = (1 << bit) - 1
        for axis in axes:
            far = (axis >> bit) & 1 == 1
            swap = np.where(far, 0, (axes[0] ^ axis) & inner)
            axes[0] ^= np.where(far, inner, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes ^ flips:
            place = place << 1 | (axis >> bit) & 1
    return place


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def stored_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """``rows`` (id, label, vector) as blocks of one label and vector length, sorted along the curve, with a number each."""
    values = rows.select(F.posexplode("vector").alias("component", "value")).groupBy("component").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.var_pop("value").alias("spread"))
    curve = [(r.component, r.low, max(r.high - r.low, 1)) for r in values.orderBy(F.desc("spread"), "component").limit(CURVE_COMPONENTS).collect()]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.zeros(len(batch), np.int64)
            lengths = np.array(batch.column("length"))
            for length in np.unique(lengths):
                here = np.flatnonzero(lengths == length)
                vectors = _matrix(batch.column("vector").take(pa.array(here)))
                cells = [(vectors[:, c] - low) / span * (2 ** CURVE_BITS - 1) for c, low, span in curve if c < length]
                if cells:
                    place[here] = hilbert_places(np.stack(cells, axis=1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=[*batch.schema.names, "place"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks()
            group = np.stack([np.array(table["label"]), np.array(table["length"])])
            starts = [0, *(np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1), table.num_rows]
            cuts = sorted({c for a, b in zip(starts, starts[1:]) for c in range(a, b, block_rows)} | {table.num_rows})
            for a, b in zip(cuts[:-2], cuts[1:]):
                yield _block(table.slice(a, b - a))
            kept = table.slice(cuts[-2]).to_batches()[0] if table.num_rows else None
        if kept is not None:
            yield _block(pa.Table.from_batches([kept]))

    schema = "id long, label long, vector array<long>, length int"
    ordered = (rows.select("id", F.col("label").cast("long").alias("label"), "vector", F.size("vector").alias("length"))
               .mapInArrow(placed, f"{schema}, place long"))
    order = ["label", "length", "place", "id"]
    return cut_lineage(ordered.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(packed, BLOCK)
                       .withColumn("number", F.monotonically_increasing_id()))


def _block(rows: pa.Table) -> pa.RecordBatch:
    vectors = _matrix(rows["vector"].combine_chunks())
    bounds = [pa.array([edge.tolist()], pa.list_(pa.int64())) for edge in
              (vectors.min(axis=0, initial=MOST), vectors.max(axis=0, initial=LEAST))]
    small = vectors.astype(np.int16)
    stored = small if (small == vectors).all() else vectors
    return pa.RecordBatch.from_arrays(
        [rows["label"].combine_chunks()[:1], rows["length"].combine_chunks()[:1],
         pa.array([np.array(rows["id"], np.int64).tobytes()], pa.binary()), pa.array([stored.tobytes()], pa.binary()), *bounds],
        names=["label", "length", "ids", "vectors", "low", "high"])


def _reach(pick) -> Column:
    """The least or greatest inner product of any vector within one block's bounds with any within the other's."""
    edges = lambda k: [F.col(f"a_{p}")[k] * F.col(f"b_{q}")[k] for p in ("low", "high") for q in ("low", "high")]
    return F.aggregate(F.sequence(F.lit(0), F.col("length") - 1), F.lit(0).cast("long"), lambda total, k: total + pick(*edges(k)))


def block_pairs(anchors: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every anchor block with every candidate block: whether the label is the same, and the scores that can occur."""
    shares = blocks.count() // 1000 + 1
    left = anchors.select("length", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.col("number").alias("tile"),
                          F.col("label").alias("tile_label"), F.col("low").alias("a_low"), F.col("high").alias("a_high"))
    right = blocks.select("length", (F.pmod(F.xxhash64("number"), F.lit(shares))).cast("int").alias("share"), F.col("number").alias("block"),
                          "label", F.col("low").alias("b_low"), F.col("high").alias("b_high"))
    return cut_lineage(left.join(right, ["length", "share"]).where("length > 0").select(
        "tile", "block", (F.col("tile_label") == F.col("label")).alias("same"),
        _reach(F.least).alias("lowest"), _reach(F.greatest).alias("highest")))


def best_in_windows(scores: np.ndarray, low: np.ndarray, high: np.ndarray, barred: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the columns of the k highest scores from ``low`` to ``high``; ties to the earlier column. (row, column) pairs."""
    rows, columns = [], []
    n = scores.shape[1]
    for start in range(0, len(scores), 256):
        part = slice(start, start + 256)
        fits = (scores[part] >= low[part, None]) & (scores[part] <= high[part, None]) & ~barred[part]
        row, column = np.nonzero(fits)
        order = np.lexsort((column, -scores[part][row, column], row))
        row, column = row[order], column[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        rows.append(row[place < k] + start)
        columns.append(column[place < k])
    return (np.concatenate(rows), np.concatenate(columns)) if n and rows else (np.zeros(0, int), np.zeros(0, int))


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k best candidates of one block for each window of one anchor block, per row of the input."""
    for batch in batches:
        for row in range(len(batch)):
            get = lambda name: batch.column(name)[row]
            read = lambda name: np.frombuffer(get(name).as_py(), np.int64)
            anchor_ids, ids = read("anchor_ids"), read("ids")
            wanted = get("windows").values
            anchor, match, low, high = (wanted.field(c).to_numpy(zero_copy_only=False) for c in range(4))
            shape = lambda name, n: np.frombuffer(get(name).as_py(), np.int16 if len(get(name).as_py()) == 2 * n * get("length").as_py()
                                                  else np.int64).reshape(n, -1).astype(np.int64)
            anchors, vectors = shape("anchor_vectors", len(anchor_ids)), shape("vectors", len(ids))
            # The anchors that can reach a wanted score here, by the bounds of the block.
            edges = [np.array(get(name).as_py(), np.int64) for name in ("low", "high")]
            products = [anchors * edge for edge in edges]
            least, most = np.minimum(*products).sum(axis=1), np.maximum(*products).sum(axis=1)
            at = np.argsort(anchor_ids)[np.searchsorted(np.sort(anchor_ids), anchor)]
            can = (most[at] >= low) & (least[at] <= high)
            anchor, match, low, high, at = anchor[can], match[can], low[can], high[can], at[can]
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], vectors[order]
            for start in range(0, len(at), 512):
                part = slice(start, start + 512)
                used, which = np.unique(at[part], return_inverse=True)
                scores = _products(anchors[used], vectors)[which]
                w, c = best_in_windows(scores, low[part], high[part], anchor[part, None] == ids[None, :], k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor[part][w], match[part][w], ids[c], scores[w, c])],
                                                 names=["anchor_id", "match_id", "id", "score"])


def search_windows(pairs: DataFrame, windows: DataFrame, anchors: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Best candidates for ``windows`` (tile, anchor_id, match_id, low, high) among ``pairs``, reading only blocks that can hold any."""
    wanted = cut_lineage(windows.groupBy("tile").agg(
        F.collect_list(F.struct("anchor_id", "match_id", F.col("low").alias("least"), F.col("high").alias("most"))).alias("windows"),
        F.min("low").alias("least"), F.max("high").alias("most")))
    needed = pairs.join(wanted.drop("windows"), "tile").where("highest >= least AND lowest <= most").select("tile", "block")
    left = anchors.select(F.col("number").alias("tile"), F.col("ids").alias("anchor_ids"), F.col("vectors").alias("anchor_vectors"))
    right = blocks.select(F.col("number").alias("block"), "length", "ids", "vectors", "low", "high")
    return needed.join(left, "tile").join(wanted.select("tile", "windows"), "tile").join(right, "block").mapInArrow(
        lambda batches: _search(batches, k), FOUND)


def _first(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each window, with their rank; ties to the smaller id."""
    order = Window.partitionBy("anchor_id", "match_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, from_percent: int = 50,
                   to_percent: int = 95, block_rows: int = BLOCK_ROWS, anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """Rows of another label whose score lies between two shares of the score of a true match.

    ``rows`` has id (long), label and vector (array of long); further columns
    are ignored. Scores are inner products; higher ones come first, ties by
    smaller id. An anchor's positives are its first other rows of the same
    label. For each of them, the first rows of another label that score from
    ``from_percent`` to ``to_percent`` of it are its negatives.

    Rows with a null anywhere take no part, and vectors of different lengths
    are not compared. Rows with the anchor's own id are never its matches. Of
    anchors with the same id the smallest (label, vector) is asked; other
    repeated rows count one by one. Returned are anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score; anchors without
    positives or negatives have no rows.
    """
    rows = cut_lineage(rows.select("id", "label", "vector").where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())))
    asked = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
    blocks, anchors = stored_blocks(rows, block_rows), stored_blocks(asked, anchor_rows)
    pairs = block_pairs(anchors, blocks)
    alike, unlike = pairs.where("same"), pairs.where("NOT same")

    # Positives: the most promising block of each anchor block sets a score to beat, then all blocks that can beat it.
    members = cut_lineage(anchors.select(F.col("number").alias("tile"), "ids").mapInArrow(_anchor_ids, "tile long, anchor_id long"))
    window = lambda low, high: [F.col("anchor_id").alias("match_id"), low.cast("long").alias("low"), high.cast("long").alias("high")]
    first = alike.groupBy("tile").agg(F.max_by("block", F.struct("highest", "block")).alias("block"))
    any_score = members.select("*", *window(F.lit(LEAST), F.lit(MOST)))
    tried = cut_lineage(search_windows(alike.join(first, ["tile", "block"], "left_semi"), any_score, anchors, blocks, positives))
    to_beat = tried.groupBy("anchor_id").agg(F.min("score").alias("last"), F.count("*").alias("n")).where(F.col("n") == positives)
    better = members.join(to_beat, "anchor_id", "left").select("tile", "anchor_id", *window(F.coalesce("last", F.lit(LEAST)), F.lit(MOST)))
    others = search_windows(alike.join(first, ["tile", "block"], "left_anti"), better, anchors, blocks, positives)
    best = cut_lineage(_first(tried.unionByName(others), positives).select("anchor_id", F.col("id").alias("match_id"), F.col("score").alias("match_score")))

    share = lambda percent: F.col("match_score") * percent
    near = best.where("match_score >= 0").join(members, "anchor_id").select(
        "tile", "anchor_id", "match_id", F.ceil(share(from_percent) / F.lit(100).cast("decimal(20,0)")).cast("long").alias("low"),
        F.floor(share(to_percent) / F.lit(100).cast("decimal(20,0)")).cast("long").alias("high"))
    # A positive that is stored twice has one window.
    found = _first(search_windows(unlike, near.distinct(), anchors, blocks, negatives), negatives)
    return found.join(best.distinct(), ["anchor_id", "match_id"]).select(
        "anchor_id", F.col("match_id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("match_score").alias("positive_score"), F.col("score").alias("negative_score"))


def _anchor_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile, ids in zip(batch.column("tile").to_pylist(), batch.column("ids").to_pylist()):
            found = np.frombuffer(ids, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), tile)), pa.array(found)], names=["tile", "anchor_id"])


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three hard negatives for each of the five nearest matches of every embedding whose id is divisible by 50.

    Every seventh label counts as the next one, so that matches are not only near-identical vectors.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), moved.alias("label"), whole_components(F.col("embedding")).alias("vector"))
    return mine_negatives(rows, F.col("id") % 50 == 0)
