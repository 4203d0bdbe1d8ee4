"""Exact duplicates of texts, through an extendible-hash index kept in shared files.

Texts are compared without white space. The index maps the leading bits of a
text's hash to buckets; its directory doubles until no bucket is overfull.
Each bucket belongs to one task, which compares the bytes of texts that share
a hash value and chains those that differ. Copies within one input split are
recognised before anything is moved, so a text with any number of copies
reaches its bucket once a split at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text_arrays import short_batches
from tallyframe.session import cut_lineage

_SPACE = b" \t\n\x0b\x0c\r"
#: The directory never has more than 2**MAX_DEPTH entries, whatever the input.
MAX_DEPTH = 16


def _keyed(texts: pa.Array) -> Iterator[tuple[str, bytes, bytes]]:
    for text in texts.to_pylist():
        text = text or ""
        body = text.encode("utf-8", "surrogatepass").translate(None, _SPACE)
        yield text, body, hashlib.sha256(body).digest()


def _key(digest: bytes, bits: int) -> int:
    return int.from_bytes(digest[:8], "big", signed=True) >> 64 - bits << 64 - bits


def text_keys(texts: DataFrame, key_bits: int) -> DataFrame:
    """One row per text: id, row (unique), n_points, n_bytes without white space, key and digest."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            rows = [(len(t), len(b), _key(d, key_bits), d) for t, b, d in _keyed(batch.column("text"))]
            points, size, key, digest = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_pydict(
                {"id": batch.column("id"), "row": batch.column("row"), "n_points": pa.array(points, pa.int64()),
                 "n_bytes": pa.array(size, pa.int64()), "key": pa.array(key, pa.int64()),
                 "digest": pa.array(digest, pa.binary())})

    return (texts.select("id", F.monotonically_increasing_id().alias("row"), "text")
            .mapInArrow(keys, "id long, row long, n_points long, n_bytes long, key long, digest binary"))


def build_directory(slot_bytes: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket number of every slot, from the bytes that fall into each of 2**MAX_DEPTH slots.

    Starts from one bucket and doubles the directory while a bucket holds more
    than ``capacity``; only overfull buckets split, the others stay shared by
    several directory entries.
    """
    slots = len(slot_bytes)
    sums = np.append(0, np.cumsum(slot_bytes))
    starts = np.zeros(1, np.int64)
    width = slots
    while width > 1:
        ends = np.append(starts[1:], slots)
        overfull = (sums[ends] - sums[starts] > capacity) & (ends - starts == width)
        if not overfull.any():
            break
        width //= 2
        starts = np.sort(np.concatenate([starts, starts[overfull] + width]))
    return np.searchsorted(starts, np.arange(slots), "right") - 1


def build_index(texts: DataFrame, keys: DataFrame, bucket_bytes: int, key_bits: int) -> DataFrame:
    """The index as a written table: bucket, key, place in the key's chain and digest of every distinct text."""
    slot = F.shiftrightunsigned("key", 64 - MAX_DEPTH)
    slot_bytes = np.zeros(1 << MAX_DEPTH, np.int64)
    for row in (keys.groupBy(slot.alias("slot"), "key", "digest").agg(F.max("n_bytes").alias("n"))
                .groupBy("slot").agg(F.sum("n").alias("n")).toLocalIterator()):
        slot_bytes[row.slot] = row.n
    buckets = texts.sparkSession.sparkContext.broadcast(build_directory(slot_bytes, bucket_bytes))

    def first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in short_batches(batches):
            rows = []
            for _, body, digest in _keyed(batch.column("text")):
                if digest not in seen:
                    seen.add(digest)
                    key = _key(digest, key_bits)
                    rows.append((int(buckets.value[(key & (1 << 64) - 1) >> 64 - MAX_DEPTH]), key, digest, body))
            if rows:
                bucket, key, digest, body = zip(*rows)
                yield pa.RecordBatch.from_pydict(
                    {"bucket": pa.array(bucket, pa.int32()), "key": pa.array(key, pa.int64()),
                     "digest": pa.array(digest, pa.binary()), "body": pa.array(body, pa.binary())})

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, bodies = None, []
        for batch in short_batches(batches):
            rows = []
            for bucket, key, digest, body in zip(*(batch.column(k).to_pylist()
                                                   for k in ("bucket", "key", "digest", "body"))):
                if key != current:
                    current, bodies = key, []
                if body not in bodies:
                    bodies.append(body)
                    rows.append((bucket, key, len(bodies) - 1, digest))
            if rows:
                bucket, key, place, digest = zip(*rows)
                yield pa.RecordBatch.from_pydict(
                    {"bucket": pa.array(bucket, pa.int32()), "key": pa.array(key, pa.int64()),
                     "place": pa.array(place, pa.int32()), "digest": pa.array(digest, pa.binary())})

    n_buckets = int(buckets.value.max()) + 1
    owned = (texts.select("text").mapInArrow(first_copies, "bucket int, key long, digest binary, body binary")
             .repartition(n_buckets, "bucket").sortWithinPartitions("bucket", "key"))
    return cut_lineage(owned.mapInArrow(chain, "bucket int, key long, place int, digest binary"))


def exact_classes(texts: DataFrame, bucket_bytes: int = 8 << 20, key_bits: int = 64) -> DataFrame:
    """Group texts that are equal after deleting spaces, tabs and line breaks.

    ``texts`` has ``id`` (long) and ``text``; further columns are ignored, null
    text counts as empty, and all empty or blank texts are copies of each
    other. Of equal texts the one with the most code points stays, then the
    one with the smallest id (null last), then one of the repeated rows.

    Returns one row per input row: id, keep_id, group_size, kept, text_sha256.
    ``bucket_bytes`` is the size at which a bucket of the index splits, and
    ``key_bits`` the length of the hash values that it is built on; different
    texts that share a value are told apart by their bytes.
    """
    keys = cut_lineage(text_keys(texts, key_bits))
    index = build_index(texts, keys, bucket_bytes, key_bits)
    # Copies are counted before they meet; then the place in the chain, given by comparing bytes, says which belong together.
    found = cut_lineage(
        keys.groupBy("key", "digest")
        .agg(F.count("*").alias("n"),
             F.max(F.struct("n_points", (-F.col("id")).alias("order"), (-F.col("row")).alias("row"))).alias("best"))
        .join(index, ["key", "digest"]))
    groups = found.groupBy("key", "place").agg(F.sum("n").alias("group_size"), F.max("best").alias("best"))
    groups = (found.select("key", "digest", "place").join(groups, ["key", "place"])
              .select("key", "digest", "group_size", (-F.col("best.order")).alias("keep_id"),
                      (-F.col("best.row")).alias("keep_row")))
    return (keys.join(groups, ["key", "digest"])
            .select("id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents, white space aside, with the document that stays of each group."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return (exact_classes(docs.select(F.col("doc_id").alias("id"), "text"))
            .withColumnRenamed("id", "doc_id"))
