"""Removal of long passages that occur more than once, by a depth-limited radix sort of all suffixes.

Two passages repeat if they agree for ``width`` bytes, so suffixes need to be
sorted by their first ``width`` bytes only. Each pass groups the suffixes by
one more digit and drops those left alone in their group; what is still in a
group after the last pass is exactly the repeated windows. The first digit is
the window's anchor, the sequence of bytes in it with the smallest hash.
Neighbouring windows mostly share their anchor, so the first pass handles a run
of them as one row, and only runs whose anchor occurs again are looked at more
closely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text_arrays import BASE, BYTE_VALUES, RUN_BYTES, byte_runs, mix, powers, short_batches
from tallyframe.session import cut_lineage

#: Bytes in an anchor.
ANCHOR = 32
_PLACE = np.uint64((1 << 32) - 1)


@lru_cache(maxsize=2)
def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(n), powers(n, pow(int(BASE), -1, 1 << 64))


class Hashes:
    """Hashes of any stretch of a run of bytes, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _scales(1 << max(20, int(len(data)).bit_length()))
        self.sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start])


def stretch_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of ``length`` bytes from each of the sorted ``starts``, made over part of ``data`` at a time."""
    out = np.empty(len(starts), np.uint64)
    for low in range(0, len(data), RUN_BYTES):
        a, b = np.searchsorted(starts, (low, low + RUN_BYTES))
        if a < b:
            at = starts[a:b] - low
            out[a:b] = Hashes(data[low: low + RUN_BYTES + length]).of(at, at + length)
    return out


def anchored_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: row, first and last start, anchor hash and hash of the stretch."""
    empty = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    if len(data) < width:
        return empty
    hashes, span = Hashes(data), width - ANCHOR + 1
    at = np.arange(len(data) - ANCHOR + 1)
    anchor = hashes.of(at, at + ANCHOR)
    value = (anchor & ~_PLACE) | at.astype(np.uint64)
    # Smallest value of every window: from its start to a block's end, and from there to its own end.
    blocks = np.append(value, np.full(-len(value) % span, np.uint64(2 ** 64 - 1))).reshape(-1, span)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    starts = np.arange(len(data) - width + 1)
    place = (np.minimum(to_end[starts], from_start[starts + span - 1]) & _PLACE).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[starts]
    inside = starts + width <= offsets[row + 1]
    starts, place, row = starts[inside], place[inside], row[inside]
    if not len(starts):
        return empty
    first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])))
    last = np.append(first[1:], len(starts)) - 1
    return row[first], starts[first], starts[last], anchor[place[first]], hashes.of(starts[first], starts[last] + width)


def window_runs(texts: DataFrame, width: int) -> DataFrame:
    """First pass: one row for each run of windows with one anchor: id, check, first, last, anchor, stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            ids, checks = np.array(batch.column("id")), np.array(batch.column("check"))
            for at, data, offsets in byte_runs(batch.column("text")):
                row, first, last, anchor, stretch = anchored_runs(data, offsets, width)
                yield pa.RecordBatch.from_pydict(
                    {"id": ids[at + row], "check": checks[at + row], "first": first - offsets[row],
                     "last": last - offsets[row], "anchor": anchor.view(np.int64), "stretch": stretch.view(np.int64)})

    return texts.mapInArrow(run, "id long, check long, first long, last long, anchor long, stretch long")


def repeated_starts(data: np.ndarray, offsets: np.ndarray, width: int, digits: int = 8) -> np.ndarray:
    """Places in ``data`` whose next ``width`` bytes, within one stretch, also start at another place."""
    lengths = np.maximum(np.diff(offsets) - width + 1, 0)
    alive = np.arange(lengths.sum()) + np.repeat(offsets[:-1] - np.append(0, np.cumsum(lengths)[:-1]), lengths)
    group = np.zeros(len(alive), np.uint64)
    for digit in range(digits):
        start, stop = width * digit // digits, width * (digit + 1) // digits
        group = mix(group * BASE + stretch_hashes(data, alive + start, stop - start))
        order = np.argsort(group)
        equal = np.diff(group[order]) == 0
        several = np.zeros(len(group), bool)
        several[order[1:][equal]] = several[order[:-1][equal]] = True
        alive, group = alive[several], group[several]
    return alive


def _listed(spans: DataFrame, *columns: str) -> DataFrame:
    return spans.groupBy("id", "check").agg(F.collect_list(F.struct(*columns)).alias("spans"))


def repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """Stretches (id, check, start, stop) of bytes, which may overlap, that together hold every repeated window."""
    runs = cut_lineage(window_runs(texts, width))
    kinds = runs.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("id", "check", "first", "last")).alias("one"))
    kinds = cut_lineage(kinds)
    # A stretch that occurs again as a whole is done. Others whose anchor occurs again go through the further passes.
    whole = (runs.join(kinds.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"], "left_semi")
             .select("id", "check", F.col("first").alias("start"), (F.col("last") + width).alias("stop")))
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    open_runs = kinds.join(mixed, "anchor", "left_semi").select("one.*", "anchor", "n")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            rows = []
            for id_, check, text, spans in zip(*(batch.column(k).to_pylist() for k in ("id", "check", "text", "spans"))):
                data = text.encode()
                rows += [(id_, check, s["first"], s["anchor"], s["n"] > 1, data[s["first"]: s["last"] + width]) for s in spans]
            names = ("id", "check", "first", "anchor", "known", "bytes")
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))) if rows else {k: [] for k in names},
                                             schema=pa.schema(list(zip(names, [pa.int64()] * 4 + [pa.bool_(), pa.binary()]))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches come sorted by anchor; whole anchors are compared, many small ones at a time."""
        held: list[pa.RecordBatch] = []
        for batch in short_batches(batches, 1024):
            anchors = np.array(batch.column("anchor"))
            edge = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if edge or held and len(anchors) and held[-1].column("anchor")[-1].as_py() != anchors[0]:
                yield from search([*held, batch.slice(0, edge)])
                held = []
            held.append(batch.slice(edge))
        yield from search(held)

    def search(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks() if held else None
        if not rows:
            return
        parts = rows.column("bytes").to_pylist()
        offsets = np.append(0, np.cumsum([len(p) for p in parts]))
        starts = repeated_starts(np.frombuffer(b"".join(parts), np.uint8), offsets, width)
        owner = np.searchsorted(offsets, starts, "right") - 1
        new = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else owner
        # All windows of a stretch hold its anchor, so the first and the last repeated one cover all others.
        low, high, owner = starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts, owner[new]
        open_ = ~np.array(rows.column("known"))[owner]
        low, high, owner = low[open_], high[open_], owner[open_]
        first = np.array(rows.column("first"))[owner] - offsets[owner]
        yield pa.RecordBatch.from_pydict({"id": np.array(rows.column("id"))[owner], "check": np.array(rows.column("check"))[owner],
                                          "start": first + low, "stop": first + high + width})

    stretches = (texts.join(_listed(open_runs, "first", "last", "anchor", "n"), ["id", "check"])
                 .mapInArrow(cut, "id long, check long, first long, anchor long, known boolean, bytes binary"))
    partial = (stretches.repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(compare, "id long, check long, start long, stop long"))
    return whole.unionByName(partial)


def remove_repeats(docs: DataFrame, width: int = 400) -> DataFrame:
    """Remove from every text the bytes covered by a ``width``-byte string that also starts anywhere else.

    ``docs`` has ``id`` (long) and ``text``; further columns are ignored. Texts
    count as UTF-8 bytes, null as empty. A string that starts twice in one
    text is repeated as well, overlaps included, and all copies go: what is
    repeated is judged on the input. Texts shorter than ``width`` stay whole.

    Returns one row per input row: id, n_bytes, n_removed, n_spans (removed
    stretches that do not touch) and kept, the bytes that remain.
    """
    texts = docs.select(F.col("id").alias("given"), F.coalesce("id", F.lit(-1)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("check", F.xxhash64("text"))
    spans = _listed(repeated_spans(texts.select("id", "check", "text"), width), "start", "stop")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, kept, at, n_spans = text.encode(), [], 0, 0
                last_stop = -1
                for start, stop in sorted((s["start"], s["stop"]) for s in found or ()):
                    if start > last_stop:
                        n_spans += 1
                        kept.append(data[at:start])
                    at = last_stop = max(last_stop, stop)
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), n_spans, kept))
            n_bytes, n_removed, n_spans, kept = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_pydict(
                {"id": batch.column("given"), "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                 "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return (texts.join(spans, ["id", "check"], "left").select("given", "text", "spans")
            .mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes and more that occur more than once."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return (remove_repeats(docs.select(F.col("doc_id").alias("id"), "text"))
            .select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
