"""Every stage of the corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest
from tallyframe.llm import exact_dedup

#: Columns that documents may bring along, named as those that the stages use themselves.
EXTRA = ["toxicity", "others", "doc", "id", "group_id", "place", "text_sha256", "sha256", "row", "text_hash", "kept",
         "copies", "copy", "mixed_id", "n"]
SCHEMA = "doc_id long, source string, lang string, text string, " + ", ".join(f"{c} string" for c in EXTRA)


def documents(spark, rows):
    return spark.createDataFrame([(k, s, "en", t, *[f"{c} of {k}" for c in EXTRA]) for k, s, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labelled"))
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def rows():
    plain = lambda k: " ".join(f"word{(k * 31 + j * 7) % 977}" for j in range(30))
    return [(k, "ab"[k % 2], f"{plain(k)} you vile scumbag {plain(k + 1)}" if k % 4 == 0 else plain(k)) for k in range(200)]


def test_different_texts_under_one_hash_value_stay_apart(spark):
    texts = [f"text {k // 2}" for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(4)
    for bits in (1, 4):
        got = {r.id: (r.keep_id, r.group_size) for r in exact_dedup.exact_classes(docs, bucket_bytes=64, key_bits=bits).collect()}
        assert got == {k: (k // 2 * 2, 2) for k in range(60)}
