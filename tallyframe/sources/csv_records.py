"""Records of CSV files whose quoted fields may run over several lines, read in parallel.

Spark can divide a file only at line breaks, and a task that starts in the
middle can't see whether a line break there ends a record or belongs to a
quoted field. So each part of a file is read once for both cases:

1. Lines are stored in chunks. Each chunk notes whether quotes are open at its
   start if they were closed, and if they were open, at the start of its part.
2. What each part does to the quotes (leave, turn, open or close them) is one
   small row; a running combination of these rows gives the true case of all.
3. Every chunk is cut into records. The few that run over the end of a chunk
   are put together from their pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import cut_lineage

_REST = rb'[^"]*+(?:""[^"]*+)*+("|\Z)'
#: A quoted field: quotes open only where a field starts.
_QUOTED = re.compile(rb'(?:(?<=[,\r\n])|\A)"' + _REST)
#: The rest of a quoted field that started before.
_OPENED = re.compile(_REST)
_LF, _CR, _QUOTE, _COMMA = b'\n\r",'


def inside_quotes(data: bytes, opened: bool) -> tuple[np.ndarray, bool]:
    """For each byte, whether it belongs to a quoted field, and whether quotes are open at the end.

    ``data`` starts at the start of a line; ``opened`` says whether quotes are open there.
    """
    text = np.frombuffer(data, np.uint8)
    quotes = text == _QUOTE
    inside = (np.cumsum(quotes) + opened) % 2 == 1
    before = np.append(np.uint8(_LF), text[:-1])[quotes & inside]
    if np.isin(before, (_LF, _CR, _QUOTE, _COMMA)).all():
        return inside, bool(inside[-1]) if len(text) else opened
    # A quote within a field that isn't quoted stands for itself.
    inside, at, open_at_end = np.zeros(len(text), bool), 0, False
    found = _OPENED.match(data) if opened else _QUOTED.search(data)
    while found:
        inside[found.start(): found.end() - len(found[1])] = True
        open_at_end, at = not found[1], found.end()
        found = None if open_at_end else _QUOTED.search(data, at)
    return inside, open_at_end


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of lines of a part: its text, and the state of the quotes at its start and end in both cases."""
    part, number, states = None, 0, (False, True)
    for batch in batches:
        files, starts, lines = (batch.column(c).to_pylist() for c in ("file", "start", "value"))
        edges = [k for k in range(len(lines)) if not k or (files[k], starts[k]) != (files[k - 1], starts[k - 1])]
        for a, b in zip(edges, [*edges[1:], len(lines)]):
            if (files[a], starts[a]) != part:
                part, number, states = (files[a], starts[a]), 0, (False, True)
            data = "\n".join([*lines[a:b], ""]).encode()
            ends = {state: inside_quotes(data, state)[1] for state in set(states)}
            after = tuple(ends[state] for state in states)
            yield pa.RecordBatch.from_pylist([{"file": part[0], "start": part[1], "number": number, "data": data, "if_closed": states[0],
                                               "if_open": states[1], "then_closed": after[0], "then_open": after[1]}])
            number, states = number + 1, after


def _opened_parts(chunks: DataFrame) -> DataFrame:
    """Whether quotes are open where each part of a file starts; one small row per part."""
    ends = chunks.groupBy("file", "start").agg(F.max_by(F.struct("then_closed", "then_open"), "number").alias("e")).select("file", "start", "e.*")
    order = Window.partitionBy("file").orderBy("start")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = ends.withColumn("turns", F.count_if(F.col("then_closed") & ~F.col("then_open")).over(order))
    # Parts that end alike in both cases settle the state; later ones may turn it.
    settled = F.when(F.col("then_closed") == F.col("then_open"), F.struct(F.col("then_closed").cast("int").alias("open"), "turns"))
    known = turns.select("file", "start", F.last(settled, ignorenulls=True).over(earlier).alias("known"),
                         F.coalesce(F.lag("turns").over(order), F.lit(0)).alias("turned"))
    turned = F.coalesce("known.open", F.lit(0)) + F.col("turned") - F.coalesce("known.turns", F.lit(0))
    return known.select("file", "start", (turned % 2 == 1).alias("part_open"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records, or pieces of records, of each chunk; the first record of a file, its header, is marked."""
    for batch in batches:
        for chunk in batch.to_pylist():
            data, opened = chunk["data"], chunk["opened"]
            inside, open_at_end = inside_quotes(data, opened)
            text = np.frombuffer(data, np.uint8)
            ends = np.flatnonzero(((text == _LF) | (text == _CR)) & ~inside).tolist()
            pieces = [data[a:b].decode("utf-8", "replace") for a, b in zip([0, *[e + 1 for e in ends]], [*ends, len(data)])]
            kept = [k for k, piece in enumerate(pieces) if piece and not piece.isspace() or k == 0 and opened]
            place = np.array(kept, np.int64)
            every = lambda value, kind: pa.repeat(pa.scalar(value, kind), len(kept))
            headed = chunk["start"] == 0 and chunk["number"] == 0
            yield pa.RecordBatch.from_arrays([
                every(chunk["file"], pa.string()), every(chunk["start"], pa.int64()), every(chunk["number"], pa.int64()), pa.array(place),
                pa.array([pieces[k] for k in kept], pa.string()), pa.array((place == 0) & opened),
                pa.array((place == len(pieces) - 1) & open_at_end), pa.array((np.arange(len(kept)) == 0) & headed)], names=_CUT_NAMES)


_PLACE = "file string, start long, number long"
_CHUNK = f"{_PLACE}, data binary, if_closed boolean, if_open boolean, then_closed boolean, then_open boolean"
_RECORD = f"{_PLACE}, place long, record string, continues boolean, goes_on boolean, header boolean"
_CUT_NAMES = ["file", "start", "number", "place", "record", "continues", "goes_on", "header"]


def _stored_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a file or folder in chunks, stored once, with the true state of the quotes where each starts and ends."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    chunks = cut_lineage(lines.mapInArrow(_chunks, _CHUNK))
    # One row for each part of a file (128 MB by default), so this stays far smaller than what is read.
    parts = cut_lineage(_opened_parts(chunks))
    state = lambda closed, opened: F.when(F.col("part_open"), F.col(opened)).otherwise(F.col(closed))
    return chunks.join(F.broadcast(parts), ["file", "start"]).select(
        "file", "start", "number", "data", state("if_closed", "if_open").alias("opened"), state("then_closed", "then_open").alias("open_at_end"))


def _records(chunks: DataFrame) -> DataFrame:
    cut = lambda some: some.select("file", "start", "number", "data", "opened").mapInArrow(_cut, _RECORD)
    whole = cut(chunks).where("NOT continues AND NOT goes_on")
    pieces = cut(chunks.where("opened OR open_at_end")).where("continues OR goes_on")
    order = ["start", "number", "place"]
    begun = F.count_if(~F.col("continues")).over(Window.partitionBy("file").orderBy(*order))
    joined = pieces.withColumn("begun", begun).groupBy("file", "begun").agg(
        F.array_sort(F.collect_list(F.struct(*order, "record", "header"))).alias("p")).select(
        "file", *[F.col("p")[0][c].alias(c) for c in order], F.array_join("p.record", "").alias("record"), F.col("p")[0]["header"].alias("header"))
    # A field left open at the end of a file keeps no line break there.
    joined = joined.withColumn("record", F.regexp_replace("record", r"\n\z", ""))
    place = F.struct("file", "start", (F.shiftleft("number", 32) + F.col("place")).alias("pos")).alias("_row")
    return whole.select("file", *order, "record", "header").unionByName(joined).select(place, "record", "header")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file or folder: _row (their order: file, start, pos), record (text) and header.

    LF, CR or both end a record unless they stand in a quoted field, where they
    stay as written. Blank lines are skipped. A quote opens a field only at its
    start. ``header`` marks the first record of each file. A field whose quotes
    never close goes on to the end of its file. The lines are stored once in
    the shared folder; the result is the same however Spark divides the files.
    """
    return _records(_stored_chunks(spark, path))


def read_with_header(spark: SparkSession, path: str) -> tuple[str | None, DataFrame]:
    """The first file's header record, if there is one, and all records as :func:`read_records` gives them."""
    chunks = _stored_chunks(spark, path)
    # Headers stand in the first chunk of a file, so the others are cut for this only if a header goes on after it.
    heads = chunks.where("start = 0 AND number = 0")
    some = heads if heads.where("open_at_end").isEmpty() else chunks
    first = _records(some).where("header").orderBy("_row").select("record").first()
    return first and first["record"], _records(chunks)
