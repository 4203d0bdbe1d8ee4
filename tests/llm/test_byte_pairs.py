"""Byte-level BPE against the tiktoken library, and decoding as an exact round trip."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from tallyframe.llm import byte_pairs

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "the", "ing", "-", "==", " ", "  ", "\n", "\t", "'s", "'", "1", "2027", "é", "ß", "日本", "的", "ال", "к", "🙂", " ", "‍"]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(byte_pairs.ranks_path())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, and random runs of the parts above."""
    draw = random.Random(5)
    mixed = ["".join(draw.choice(PARTS) * draw.randint(1, 5) for _ in range(draw.randint(1, 40))) for _ in range(1500)]
    return [None, "", " ", "\n\n", "<|endoftext|>", "a" * 3000, "word " * 5000, "word " * 5000, *mixed]


def test_ids_match_the_library_and_decode_to_the_text(spark, ranks, library, texts):
    df = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "id long, text string, decoded string")
    tokenizer = byte_pairs.build_tokenizer(ranks)
    rows = byte_pairs.decode(byte_pairs.encode(df.repartition(3), tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "")


def test_places_name_the_characters_of_each_token(spark, ranks):
    tokenizer = byte_pairs.build_tokenizer(ranks)
    df = spark.createDataFrame([("so 🙂ὢ it is",)], "text string")
    row = byte_pairs.encode(df, tokenizer, places="starts").first()
    of = {rank: token for token, rank in ranks.items()}
    at, read = [], b""
    for k in row.token_ids:
        at.append(len(read.decode("utf-8", "ignore")))
        read += of[k]
    assert row.starts == at and len(set(at)) < len(at)  # some character is split


def test_forgetting_words_changes_nothing(ranks, library, texts):
    words = byte_pairs.WordTokens(byte_pairs.build_tokenizer(ranks), words=50)
    for text in texts:
        assert words.encode(text or "").tolist() == library.encode_ordinary(text or "")
    assert len(words.known) < 200


def test_every_character_is_cut_alike(ranks, library):
    words = byte_pairs.WordTokens(byte_pairs.build_tokenizer(ranks))
    for character in map(chr, [*range(0x3100), *range(0x1F000, 0x1FB00)]):
        text = f"a{character} {character}1{character}!{character}"
        assert words.encode(text).tolist() == library.encode_ordinary(text)


def test_ids_that_stop_inside_a_character(spark, ranks):
    tokenizer = byte_pairs.build_tokenizer(ranks)
    part = [ranks[bytes([b])] for b in "🙂".encode()[:2]]
    df = spark.createDataFrame([([ranks[b"a"], *part],), (None,), ([],), ([None, ranks[b"a"]],)], "token_ids array<int>")
    assert [r.decoded for r in byte_pairs.decode(df, tokenizer).collect()] == ["a�", "", "", "a"]
    assert bytes(byte_pairs.decode(df, tokenizer, as_text=False).first().decoded) == b"a" + "🙂".encode()[:2]
    with pytest.raises(Exception, match="out of bounds"):
        byte_pairs.decode(spark.createDataFrame([([len(ranks) + 9],)], "token_ids array<int>"), tokenizer).collect()


def test_document_tokens(spark, odd_dir, library, tmp_path):
    rows = byte_pairs.document_tokens(spark, odd_dir).collect()
    texts = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect())
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for k, text in texts:
        ids = library.encode_ordinary(text)
        want.append((k, len(ids), digest(",".join(map(str, ids)).encode()), digest(text.encode())))
    assert sorted(tuple(r) for r in rows) == sorted(want)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert byte_pairs.document_tokens(spark, str(tmp_path)).count() == 0


def test_byte_characters_are_distinct():
    assert len(set(byte_pairs.byte_characters())) == 256
    assert os.path.exists(byte_pairs.ranks_path())
