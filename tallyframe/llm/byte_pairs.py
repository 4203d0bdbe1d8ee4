"""Byte-level BPE encoding and decoding of text columns, from a file of ranked tokens.

A rank file holds each token's bytes and its rank, which is also its id. The
tokenizers library works on characters, so every byte is written as one
character of its own; tokens, merges and texts all pass through that table.
Texts are cut into words, contractions, numbers, marks and white space before
merging. The ids are those of the tiktoken library for the same file.
"""

from __future__ import annotations

import base64
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyframe.llm.text_arrays import short_batches

#: How texts are cut before merging: contractions, letters, numbers and marks with a space before them, white space.
WORD = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it is visible, else one from 256 on, in order."""
    visible = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    hidden = iter(range(256, 512))
    return [chr(b if visible[b] else next(hidden)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a line for each, with its bytes in base 64 and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def build_tokenizer(ranks: dict[bytes, int]) -> str:
    """A tokenizer for these tokens, in the library's own JSON form.

    Any two neighbours that together are a token may be merged, the lowest rank
    first, so each token has a merge for every way to cut it into two tokens.
    """
    characters = byte_characters()
    written = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [(written[token[:k]], written[token[k:]]) for token in sorted(ranks, key=ranks.get)
              for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
    tokenizer = Tokenizer(models.BPE({written[token]: rank for token, rank in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False, use_regex=False)
    return tokenizer.to_str()


class WordTokens:
    """Token ids of texts, word by word; words met before are not sent to the library again.

    ``words`` is the most that it remembers. When they are full, the earliest half is forgotten.
    """

    def __init__(self, tokenizer: str, words: int = 1 << 17) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side, not the library
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.words = words
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Ids of the tokens of a text."""
        words, known = WORD.findall(text), self.known
        new = [w for w in dict.fromkeys(words) if w not in known]
        for k in range(0, len(new), 4096):
            for word, tokens in zip(new[k:], self.tokenizer.encode_batch_fast(new[k: k + 4096], add_special_tokens=False)):
                known[word] = array("i", tokens.ids).tobytes()
        ids = np.frombuffer(b"".join([known[w] for w in words]), np.int32)
        if len(known) > self.words:
            self.known = dict(islice(known.items(), len(known) // 2, None))
        return ids


@lru_cache(maxsize=1)
def _word_tokens(tokenizer: str) -> WordTokens:
    """The tokenizer of a worker process, kept for its next tasks."""
    return WordTokens(tokenizer)


@lru_cache(maxsize=1)
def _token_bytes(tokenizer: str) -> pa.Array:
    """The bytes of each token, by id; null where an id is not used."""
    byte_of = {character: b for b, character in enumerate(byte_characters())}
    ids = json.loads(tokenizer)["model"]["vocab"]
    found: list[bytes | None] = [None] * (max(ids.values(), default=-1) + 1)
    for token, k in ids.items():
        found[k] = bytes(map(byte_of.__getitem__, token))
    return pa.array(found, pa.binary())


def token_places(ids: np.ndarray, token_bytes: pa.Array) -> np.ndarray:
    """The place in the text, from 0, of each token's first character; parts of a split character share its place."""
    tokens = token_bytes.take(pa.array(ids))
    lengths = pc.binary_length(tokens).to_numpy()
    data = np.frombuffer(b"".join(tokens.to_pylist()), np.uint8)
    characters = np.cumsum((data & 0xC0) != 0x80)  # all bytes but those that carry a character on
    return (characters[np.cumsum(lengths) - lengths] - 1).astype(np.int32)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.append(0, np.cumsum([len(a) for a in arrays])).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*arrays, np.zeros(0, np.int32)]))


def _with_columns(df: DataFrame, added: dict[str, DataType]) -> tuple[DataFrame, StructType]:
    df = df.drop(*added)
    return df, StructType([*df.schema.fields, *[StructField(name, kind) for name, kind in added.items()]])


def encode(df: DataFrame, tokenizer: str, text: str = "text", to: str = "token_ids", places: str | None = None) -> DataFrame:
    """``df`` with the token ids of a text column.

    ``places``, if given, names a second new column: the place of each token's
    first character in the text, from 0. Where a character is split over
    several tokens, each of them names that character.

    Null text counts as empty and has no tokens. Columns of the new names are
    replaced, all others and repeated rows stay as they are.
    """
    names = [to, places] if places else [to]
    df, schema = _with_columns(df, dict.fromkeys(names, ArrayType(IntegerType())))
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(shared.value)
        for batch in short_batches(batches):
            ids = [words.encode(t.as_py() or "") for t in batch.column(text)]
            new = [_lists(ids)]
            if places:
                new.append(_lists([token_places(i, _token_bytes(shared.value)) for i in ids]))
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=schema.names)

    return df.mapInArrow(run, schema)


def decode(df: DataFrame, tokenizer: str, ids: str = "token_ids", to: str = "decoded", as_text: bool = True) -> DataFrame:
    """``df`` with the text, or the bytes, of a column of token ids.

    A character may be split over several tokens, so bytes are joined before
    they are read as text. Ids cut off inside a character leave a part of it,
    which is read as U+FFFD. Null lists count as empty, null ids as none; an id
    that the tokenizer lacks is an error. A column named ``to`` is replaced.
    """
    df, schema = _with_columns(df, {to: StringType() if as_text else BinaryType()})
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _token_bytes(shared.value)
        for batch in short_batches(batches):
            rows = batch.column(ids)
            tokens = of.take(rows.flatten())
            if tokens.null_count > rows.flatten().null_count:
                raise ValueError("a token id is not in the vocabulary")
            ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(rows), 0))).astype(np.int32)
            column = pc.binary_join(pa.ListArray.from_arrays(ends, pc.fill_null(tokens, b"")), b"")
            if as_text:
                column = pa.array([b.decode("utf-8", "replace") for b in column.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=schema.names)

    return df.mapInArrow(run, schema)


def ranks_path(path: str | None = None) -> str:
    """The rank file to use: ``path``, or the one for many languages in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    tokenizer = build_tokenizer(read_ranks(ranks_path(ranks)))
    tokens = decode(encode(docs, tokenizer).drop("text"), tokenizer, as_text=False)
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
