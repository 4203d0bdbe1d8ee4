"""The text jobs against brute force, on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tallyframe.llm import (chat_format, exact_dedup, license_scan, mixing, repeated_windows, secret_scan,
                            sentence_pieces, topk_search, toxicity)


def frame(spark, texts, extra=True):
    rows = [(k, t, "kept aside") for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, n string").repartition(3)
    return df if extra else df.drop("n")


def words(n, seed, vocabulary=3000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}é" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    base, long = words(60, 1), words(3000, 2)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 60, 7)]
    return [None, "", " \t\n", "one", "ONE", "one two", " ".join(base), "\n".join(base), *near, " ".join(long),
            " ".join(long[:1500] + ["x"] + long[1500:]), "a" * 900, "a" * 399, " ".join(words(80, 3)), "ü" * 500]


def test_exact_classes_keep_the_longest(spark, odd_texts):
    rows = exact_dedup.exact_classes(frame(spark, odd_texts + ["one"])).collect()
    groups = collections.defaultdict(list)
    for k, t in enumerate(odd_texts + ["one"]):
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", t or "").encode()).hexdigest()].append((-len(t or ""), k))
    expected = {k: (min(g)[1], len(g), h) for h, g in groups.items() for _, k in g}
    assert {r.id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == expected
    assert all(r.kept == (r.id == r.keep_id) for r in rows)


def test_repeated_windows_match_all_windows(spark, odd_texts):
    data, seen = [(t or "").encode() for t in odd_texts], collections.Counter()
    for d in data:
        seen.update(d[k:k + 400] for k in range(len(d) - 399))
    rows = {r.id: r for r in repeated_windows.remove_repeats(frame(spark, odd_texts)).collect()}
    assert len(rows) == len(data)
    for k, d in enumerate(data):
        gone = {p for s in range(len(d) - 399) if seen[d[s:s + 400]] > 1 for p in range(s, s + 400)}
        assert rows[k].kept == bytes(b for p, b in enumerate(d) if p not in gone)
        assert rows[k].n_removed == len(gone) and rows[k].n_spans == sum(p - 1 not in gone for p in gone)


def test_searching_one_large_group_takes_little_memory():
    data = np.random.default_rng(5).integers(0, 256, 6_000_000, np.uint8)
    data[3_000_000: 3_000_450] = data[600:1050]
    repeated_windows._scales.cache_clear()
    tracemalloc.start()
    starts = repeated_windows.repeated_starts(data, np.arange(0, len(data) + 1, 600), 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert starts.tolist() == [*range(600, 651), *range(3_000_000, 3_000_051)]
    assert peak < 35 * len(data)


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(k, s, " ".join("w" * (k % 90))) for k, s in enumerate((["big"] * 600 + ["tiny"] * 3 + [None] * 200 + ["z"] * 300))]
    df = spark.createDataFrame(rows, "id long, source string, text string")
    got = mixing.mix_documents(df, block_words=16).toPandas()
    again = mixing.mix_documents(df.repartition(1).sortWithinPartitions("id"), block_words=16).toPandas()
    assert (got["taken"] <= 3 * got["size"]).all() and len(got) == len(rows)
    assert got["size"].tolist() and sorted(got["size"]) == sorted(k % 90 for k in range(len(rows)))
    for result in (got, again):
        sums = result.groupby(["source_size", "target"])["taken"].sum()
        assert len(sums) == 4 and all(abs(taken - target) <= 0.02 * target + 32 for (_, target), taken in sums.items())


def test_secrets_found_by_patterns_and_by_character_models(spark):
    texts = [None, "", 'é token = "abcdefgh12" x password=short', "AKIA" + "B7" * 8 + " " + "0a" * 20,
             "see Zq7Xk2Vw9Lp4Rt8Yb3Nc now", "an extraordinarilylongordinaryword here"] + [
             " ".join(words(50, k)) + " ordinary identifiers another_identifier_name" for k in range(20)]
    rows = {r.id: [(s.kind, s.start, s.stop) for s in r.spans] for r in secret_scan.scan_secrets(frame(spark, texts)).collect()}
    assert rows[0] == rows[1] == [] and rows[2] == [("assign", 2, 21)]
    assert rows[3] == [("access", 0, 20), ("hex", 21, 61)]
    assert rows[4] == [("random", 4, 24)] and rows[5] == [] and all(rows[k] == [] for k in range(6, 26))


def test_top_k_matches_all_products(spark):
    draw = random.Random(5)
    rows = [(k, [draw.randrange(-9, 9) for _ in range(4)]) for k in range(300)] + [(300, None), (301, [1, None, 2, 3]), (302, [0] * 4)]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    got = topk_search.top_k(df.where("id % 50 = 0"), df, 5, block_rows=3, shard_rows=20).collect()
    full = [(k, v) for k, v in rows if v and None not in v]
    expected = {(q, n + 1, k, -s) for q, v in full if q % 50 == 0 for n, (s, k) in enumerate(
        sorted((-sum(a * b for a, b in zip(v, w)), k) for k, w in full if k != q)[:5])}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_chats_keep_only_the_longest_snapshot(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yo"), (3, 0, "user", "hi"), (3, 1, "assistant", "yo"),
             (3, 1, "assistant", "yo"), (4, 0, None, None), (5, 0, "user", "hi<|im_end|>"), (None, 0, "user", "lost")]
    rows = chat_format.render_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.n_snapshots) for r in rows} == {(2, 2, 2), (4, 1, 1), (5, 1, 1), (None, 1, 1)}
    assert next(r.text for r in rows if r.conv_id == 2) == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>\n"


def test_texts_cannot_pretend_to_be_turns(spark):
    parts = ["<|im_start|>", "<|im_end|>", "<|im_", "start|>", "end|>", "<", "x"]
    draw = random.Random(3)
    turns = [(k, 0, "".join(draw.choices(parts, k=3)), "".join(draw.choices(parts, k=9))) for k in range(300)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for r in chat_format.render_chats(df).collect():
        assert r.text.count("<|im_start|>") == r.text.count("<|im_end|>") == 1
    for r in chat_format.render_chats(df, "##", "#>").collect():
        assert r.text.count("##") == r.text.count("#>") == 1


def test_a_mix_takes_the_same_words_however_rows_are_divided(spark):
    df = spark.createDataFrame([(k, "ab"[k % 3 == 0], "w " * (k % 90)) for k in range(900)], "id long, source string, text string")
    one, four, many = ({r.id: r.taken for r in mixing.mix_documents(df.repartition(n), block_words=16).collect()} for n in (1, 4, 15))
    assert one == four == many


def test_a_full_memory_of_words_changes_nothing(spark, monkeypatch):
    table = sentence_pieces.read_model(sentence_pieces.model_path())
    texts = [" ".join(words(50, k)) for k in range(8)]
    want = [sentence_pieces.Codec(table).encode(t).tolist() for t in texts]
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 9)
    codec = sentence_pieces.Codec(table)
    assert [codec.encode(t).tolist() for t in texts] == want and len(codec.words) <= 9


def test_pieces_equal_the_library_and_decode_back(spark, odd_texts):
    import sentencepiece

    path = sentence_pieces.model_path()
    library, table = sentencepiece.SentencePieceProcessor(model_file=path), sentence_pieces.read_model(path)
    texts = odd_texts + ["  two  spaces \n\t tab", "𝄞 \x00 don't... (www.site.com)", "<s> 1234 ==== aaaa"]
    rows = sentence_pieces.decode(sentence_pieces.encode(frame(spark, texts), table), table).collect()
    assert all(r.piece_ids == library.encode(texts[r.id] or "") and r.decoded == (texts[r.id] or "") for r in rows)


def test_a_codec_leaves_the_worker_processes_after_its_job(spark, odd_texts):
    def count_codecs(batches):
        import gc

        held = sum(type(x).__name__ == "Codec" for x in gc.get_objects())
        for batch in batches:
            yield batch.select(["id"]).set_column(0, "id", pa.array([held] * batch.num_rows, pa.int64()))

    table = sentence_pieces.read_model(sentence_pieces.model_path())
    sentence_pieces.encode(frame(spark, odd_texts), table).count()
    assert {r.id for r in spark.range(64).repartition(8).mapInArrow(count_codecs, "id long").collect()} == {0}


def test_licences_by_sentence_rules(spark):
    texts = [None, "", "A licence to kill.", "Foo. Licensed under the Apache License,\nVersion 2.0. Bar", "Released under the MIT License."]
    rows = license_scan.scan_licenses(frame(spark, texts)).collect()
    assert {r.id: [x.license for x in r.licenses] for r in rows} == {0: [], 1: [], 2: [], 3: ["Apache-2.0"], 4: ["MIT"]}


def test_every_licence_sentence_is_found(spark):
    examples = {
        "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "mit-notice": "The above copyright notice and this permission notice shall be included in all copies",
        "as-is": 'The software is provided "as is", without warranty of any kind',
        "no-liability": "In no event shall the authors or copyright holders be liable",
        "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "isc-as-is": 'The software is provided "as is" and the author disclaims all warranties',
        "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "bsd-source": "Redistributions of source code must retain the above copyright notice",
        "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
        "bsd-names": "Neither the name of Foo nor its staff may be used to endorse or promote products",
        "bsd-as-is": 'This software is provided by Foo "as is" and any express or implied warranties',
        "apache-notice": "Licensed under the Apache License, Version 2.0",
        "apache-named": "Released under the Apache License",
        "gpl-notice": "Released under the GNU General Public License, version 3",
        "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "lgpl-notice": "Under the GNU Lesser General Public License, version 2.1",
        "agpl-notice": "Under the GNU Affero General Public License, version 3",
        "mit-named": "Available under the MIT licence",
        "bsd-named": "Distributed under the 3-clause BSD License",
        "isc-named": "Released under the ISC License",
        "mpl-notice": "Subject to the terms of the Mozilla Public License, version 2.0",
        "cc-notice": "Released under CC BY-SA 4.0",
        "public-domain": "This is free and unencumbered software released into the public domain",
        "spdx": "SPDX-License-Identifier: Zlib",
    }
    assert {name: [x[1] for x in license_scan.identify(text)] for name, text in examples.items()} == {n: [n] for n in license_scan.SENTENCES}
    texts = ["Released under CC BY-SA 4.0.", "Available under Creative\nCommons BY 4.0.", "Distributed under a CC-0 1.0.", "A CC to all."]
    rows = license_scan.scan_licenses(frame(spark, texts)).collect()
    assert {r.id: [x.license for x in r.licenses] for r in rows} == {0: ["CC-BY-SA-4.0"], 1: ["CC-BY-4.0"], 2: ["CC-0-1.0"], 3: []}


def test_all_licences_of_a_text_without_full_stops(spark):
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
    cases = {
        "Code: released under the MIT License\nDocs: released under the GNU General Public License, version 3": ["MIT", "GPL-3"],
        "a: Released under the MIT License\nb: Released under the MIT License": ["MIT", "MIT"],
        f"{free}\nDocs: licensed under the Apache License, Version 2.0": ["GPL", "Apache-2.0"],
        f"{free}\nData: subject to the terms of the Mozilla Public License, version 2.0": ["GPL", "MPL-2.0"],
        f"{free} as published by the Free Software Foundation; either version 3 of the License": ["GPL-3"],
        "# SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note\nimport os": ["MIT", "GPL-2.0-WITH-LINUX-SYSCALL-NOTE"],
        "Docs: licensed under CC BY 4.0\nCode: SPDX-License-Identifier: (MIT OR Zlib)\nOther: released under the ISC License": ["CC-BY-4.0", "MIT-OR-ZLIB", "ISC"],
    }
    rows = license_scan.scan_licenses(frame(spark, list(cases))).collect()
    assert {r.id: [x.license for x in r.licenses] for r in rows} == dict(enumerate(cases.values()))


def test_toxicity_on_held_out_rows(spark):
    draw = random.Random(3)
    marks = [int(draw.random() < 0.2) for _ in range(1500)]
    texts = [" ".join(words(40, k) + [draw.choice(["nastyword", "vilething"]) + draw.choice(["", "s", "er"])] * m) for k, m in enumerate(marks)]
    docs = frame(spark, texts + [None, ""])
    labels = spark.createDataFrame(list(enumerate(marks)), "id long, toxic int")
    model = toxicity.train(docs.where("id < 1000"), labels.where("id < 1000"))
    scores = {r.id: r.toxicity for r in toxicity.score_texts(docs, model).collect()}
    assert all((scores[k] >= 0.7) == bool(marks[k]) for k in range(1000, 1500)) and scores[1500] == scores[1501] < 0.7
    silent = toxicity.train(docs, labels.where("toxic = 0"))
    assert max(r.toxicity for r in toxicity.score_texts(docs, silent).collect()) < 0.7


def test_toxicity_knows_every_telling_word(spark):
    draw = random.Random(9)
    telling = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(90)]
    texts = [" ".join(words(10, k)) + (" " + telling[k // 4 % 90] if k % 4 == 0 else "") for k in range(3600)]
    docs = frame(spark, texts)
    model = toxicity.train(docs, spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(3600)], "id long, toxic int"))
    scores = toxicity.score_texts(frame(spark, telling), model).collect()
    assert len(model.lexicon) >= 5 * 90 - 20 and all(r.toxicity >= 0.7 for r in scores)
