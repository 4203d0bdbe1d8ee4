"""SentencePiece encoding and decoding of text columns.

An Aho-Corasick automaton over all pieces reads a text once. At each position
its output links name every piece that ends there, and each of them may
improve the best segmentation up to that position. Models of the unigram kind
take the segmentation with the highest sum of scores. Models of the BPE kind
allow a piece only where merging would leave it and its left neighbour apart;
that leaves one segmentation, the one that merging makes. Both give the ids of
the SentencePiece library.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from tallyframe.llm.text_arrays import short_batches

SPACE = "▁"
#: Ranges of the letters after which a word may end at a punctuation mark.
LETTERS = "A-Za-z\u00c0-\u024f\u0370-\u1fff"
#: Segmentations of words that a task remembers at most.
REMEMBERED = 1 << 18


@dataclass
class PieceTable:
    """What a model file says: each piece's text, score and kind, and how the model segments."""

    pieces: list[str]
    scores: list[float]
    ordinary: list[bool]
    bytes_at: dict[int, int]
    unknown: int
    merges: bool
    dummy_space: bool

    def piece_bytes(self) -> list[bytes]:
        """The text of each piece, by id. Control pieces have none."""
        found = [p.replace(SPACE, " ").encode() if self.ordinary[k] else b"" for k, p in enumerate(self.pieces)]
        for byte, k in self.bytes_at.items():
            found[k] = bytes([byte])
        found[self.unknown] = " ⁇ ".encode()
        return found


def read_model(path: str) -> PieceTable:
    """Read a SentencePiece model file. Models that rewrite characters before segmenting are refused."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    return table_of(proto)


def table_of(proto: sentencepiece_model_pb2.ModelProto) -> PieceTable:
    """The table of a parsed model."""
    rules, kinds = proto.normalizer_spec, proto.SentencePiece
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("only models that keep all characters as they are can be used")
    table = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    return PieceTable(
        [p.piece for p in proto.pieces], [p.score for p in proto.pieces],
        [p.type in (kinds.NORMAL, kinds.USER_DEFINED) for p in proto.pieces],
        {int(p.piece[3:5], 16): k for k, p in enumerate(proto.pieces) if p.type == kinds.BYTE},
        table.unk_id(), proto.trainer_spec.model_type == 2, rules.add_dummy_prefix)


class Codec:
    """Encodes texts with one piece table, and remembers the words it has met."""

    def __init__(self, table: PieceTable) -> None:
        self.table = table
        self.ids = {p: k for k, p in enumerate(table.pieces) if table.ordinary[k]}
        self.automaton = ahocorasick.Automaton()
        for piece, k in self.ids.items():
            self.automaton.add_word(piece, (piece, table.scores[k]))
        self.automaton.make_automaton()
        self.unknown_score = min((table.scores[k] for k in self.ids.values()), default=0.0) - 10.0
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.made: dict[str, tuple[float, str, str]] = {}
        inside = [p for p in self.ids if len(p) > 1]
        # Words are cut only where no piece joins the characters on both sides, so each can be segmented by itself.
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in inside))
        ends = "".join(c for c in ".,;:!?" if not any(re.search(f"[{LETTERS}]{re.escape(c)}", p) for p in inside))
        splits = not any(SPACE in p.lstrip(SPACE) for p in inside)
        self.word = re.compile((f"{SPACE}*[{LETTERS}]+(?=[{ends}])|" if ends else "")
                               + f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone or SPACE}]" if splits else "(?s:.+)")

    def __reduce__(self) -> tuple:
        return Codec, (self.table,)

    def _merged(self, text: str, stop_at: int = 1) -> list[str]:
        """The pieces that merging the best pair again and again makes of a short text, or the last ``stop_at`` of them."""
        parts = list(text)
        while len(parts) > stop_at:
            options = [(-self.table.scores[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                       if a + b in self.ids]
            if not options:
                break
            k = min(options)[1]
            parts[k: k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _made_of(self, piece: str) -> tuple[float, str, str]:
        """When merging makes a piece (later is larger), and the two parts that its last merge joins."""
        known = self.made.get(piece)
        if known is None:
            parts, joined = self._merged(piece, stop_at=2), piece in self.ids and len(piece) > 1
            if joined and len(parts) == 2:
                known = max(-self.table.scores[self.ids[piece]], *(self._made_of(p)[0] for p in parts)), *parts
            else:
                known = -math.inf, piece, piece
            self.made[piece] = known
        return known

    def _apart(self, left: str, right: str) -> bool:
        """True if merging the text of both pieces, alone, makes just these two.

        Takes the merges next to the border back, latest first, and looks
        whether the parts that then meet there would have been joined before.
        """
        if not left:
            return len(right) == 1 or self._merged(right) == [right]
        if left[-1] == right[0]:  # repeated characters: the order of equal merges matters
            return self._merged(left + right) == [left, right]
        left_until = right_until = math.inf
        while True:
            joined = self.ids.get(left + right)
            if joined is not None and -self.table.scores[joined] < left_until and -self.table.scores[joined] <= right_until:
                return False
            (left_made, _, inner_left), (right_made, inner_right, _) = self._made_of(left), self._made_of(right)
            if left_made == right_made == -math.inf:
                return True
            if left_made > right_made:
                left, left_until = inner_left, left_made
            else:
                right, right_until = inner_right, right_made

    def segment(self, word: str) -> list[str]:
        """The pieces of one word by a single pass of the automaton."""
        n, merges, pairs = len(word), self.table.merges, self.pairs
        best = [0.0] + [-math.inf] * n
        last = [""] + [None] * n
        read = 0
        for end, (piece, score) in chain(self.automaton.iter(word), [(n, ("", 0.0))]):
            while read < end:  # everything that ends before this place is known
                if word[read] not in self.ids and last[read] is not None and (
                        last[read + 1] is None or not merges and best[read] + self.unknown_score > best[read + 1]):
                    last[read + 1], best[read + 1] = word[read], best[read] + self.unknown_score
                read += 1
            end += 1
            left = last[end - len(piece)] if piece else None
            if left is None:
                continue
            if merges:
                if last[end] is None:
                    apart = pairs.get((left, piece))
                    if apart is None:
                        if len(pairs) >= REMEMBERED:
                            _forget_half(pairs)
                        apart = pairs[left, piece] = self._apart(left, piece)
                    if apart:
                        last[end] = piece
            elif best[end - len(piece)] + score > best[end]:
                last[end], best[end] = piece, best[end - len(piece)] + score
        pieces = []
        while n:
            pieces.append(last[n])
            n -= len(last[n])
        return pieces[::-1]

    def _word_ids(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.segment(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.table.bytes_at:
                ids += [self.table.bytes_at[b] for b in piece.encode("utf-8", "replace")]
            elif not ids or ids[-1] != self.table.unknown:
                ids.append(self.table.unknown)
        if len(self.words) >= REMEMBERED:
            _forget_half(self.words)
        self.words[word] = found = np.array(ids, np.int32).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        text = (SPACE if self.table.dummy_space else "") + text.replace(" ", SPACE)
        known = self.words.get
        return np.frombuffer(b"".join([known(w) or self._word_ids(w) for w in self.word.findall(text)]), np.int32)


def _forget_half(known: dict) -> None:
    """Drop the entries that were made first."""
    for key in list(islice(known, len(known) // 2)):
        del known[key]


def joined_text(ids: np.ndarray, piece_bytes: list[bytes], dummy_space: bool) -> str:
    """The text of piece ids, without the space that encoding put in front."""
    text = b"".join(map(piece_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text[1:] if dummy_space and text[:1] == " " else text


def _ids(codec: Codec, texts: pa.Array) -> pa.ListArray:
    ids = [codec.encode(t or "") for t in texts.to_pylist()]
    offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.zeros(0, np.int32)]))


def _texts(table: PieceTable, piece_bytes: list[bytes], ids: pa.ListArray) -> pa.Array:
    return pa.array([joined_text(x.values.to_numpy(), piece_bytes, table.dummy_space) if x.is_valid else "" for x in ids], pa.string())


def _added(df: DataFrame, name: str, kind) -> tuple[DataFrame, StructType]:
    df = df.drop(name)
    return df, StructType([*df.schema.fields, StructField(name, kind)])


def encode(df: DataFrame, model: PieceTable, text: str = "text", to: str = "piece_ids") -> DataFrame:
    """``df`` with the piece ids of a text column; null text counts as empty. A column named ``to`` is replaced."""
    df, schema = _added(df, to, ArrayType(IntegerType()))
    # A worker process keeps a broadcast codec, with its words, for further tasks of the job and drops it at its next other task.
    shared = df.sparkSession.sparkContext.broadcast(Codec(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in short_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, _ids(codec, batch.column(text))], names=schema.names)

    return df.mapInArrow(run, schema)


def decode(df: DataFrame, model: PieceTable, ids: str = "piece_ids", to: str = "decoded") -> DataFrame:
    """``df`` with the text of a column of piece ids; null ids count as none. A column named ``to`` is replaced."""
    df, schema = _added(df, to, StringType())
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, of = shared.value, shared.value.piece_bytes()
        for batch in short_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, _texts(table, of, batch.column(ids))], names=schema.names)

    return df.mapInArrow(run, schema)


def round_trip(df: DataFrame, model: PieceTable, text: str = "text") -> DataFrame:
    """What :func:`encode` and then :func:`decode` add: ``piece_ids`` and ``decoded``.

    Both are done by the same worker process; one after the other they would keep two processes for each running task.
    """
    df = df.drop("piece_ids", "decoded")
    schema = StructType([*df.schema.fields, StructField("piece_ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    shared = df.sparkSession.sparkContext.broadcast(Codec(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        of = codec.table.piece_bytes()
        for batch in short_batches(batches):
            ids = _ids(codec, batch.column(text))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, _texts(codec.table, of, ids)], names=schema.names)

    return df.mapInArrow(run, schema)


def model_path(path: str | None = None) -> str:
    """The model file to use: ``path``, or the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding them gives the text back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    table = read_model(model_path(model))
    return (round_trip(docs, table)
            .select("doc_id", F.size("piece_ids").alias("n_pieces"), (F.col("decoded") == F.col("text")).alias("round_trip"),
                    "piece_ids"))
