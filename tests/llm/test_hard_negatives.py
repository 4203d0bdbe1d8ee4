"""Hard negatives against all pairs, on small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import hard_negatives

SCHEMA = "id long, label int, vector array<long>, place string"


def all_pairs(rows, is_anchor, positives=5, negatives=3):
    rows = [r for r in rows if None not in r and None not in r[2]]
    asked = {}
    for r in rows:
        if is_anchor(r[0]):
            asked[r[0]] = min(asked.get(r[0], r), r)
    found = []
    for anchor, label, vector in asked.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, l) for k, l, v in rows if k != anchor and len(v) == len(vector))
        for score, match in sorted({(-s, k) for s, k, _ in [x for x in scored if x[2] == label][:positives]}):
            near = [(k, -s) for s, k, l in scored if l != label and 50 * score <= -100 * s <= 95 * score][:negatives]
            found += [(anchor, match, rank, k, score, s) for rank, (k, s) in enumerate(near, 1)]
    return sorted(found)


def test_negatives_match_all_pairs(spark):
    draw = random.Random(4)
    rows = [(k, draw.choice([0, 0, 0, 1, 2]), [draw.randint(-9, 12) for _ in range(6)]) for k in range(400)]
    rows += [(None, 1, [1] * 6), (401, None, [1] * 6), (402, 1, None), (403, 1, [1, None, 1, 1, 1, 1]), (404, 1, [3, 4]),
             (405, 2, [3, 4]), (410, 1, [5, 5]), (420, 1, []), (430, 0, [10 ** 6] * 6), (440, 9, [0] * 6), *rows[:20]]
    df = spark.createDataFrame([(*r, "kept aside") for r in rows], SCHEMA).repartition(4)
    for sizes in ({"block_rows": 16, "anchor_rows": 4}, {}):
        got = hard_negatives.mine_negatives(df, F.col("id") % 5 == 0, **sizes).collect()
        assert sorted(tuple(r) for r in got) == all_pairs(rows, lambda k: k % 5 == 0)


def test_blocks_that_cannot_hold_a_match_are_not_read(spark):
    """Two far groups: of the other one, no block can reach the window."""
    rows = [(k, k % 2, [100 + k % 3, 0] if k < 200 else [0, 100 + k % 3], "") for k in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    blocks = hard_negatives.stored_blocks(df, 20)
    pairs = hard_negatives.block_pairs(hard_negatives.stored_blocks(df.where("id = 0"), 20), blocks)
    assert pairs.count() == blocks.count()
    assert pairs.where("highest >= 5000").count() == blocks.count() / 2


@pytest.mark.parametrize("columns, bits", [(2, 4), (3, 3)])
def test_the_curve_visits_neighbours(columns, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2 ** bits)] * columns), axis=-1).reshape(-1, columns)
    places = hard_negatives.hilbert_places(cells, bits)
    assert sorted(places) == list(range(2 ** (bits * columns)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_stored_embeddings(spark, odd_dir, tmp_path):
    rows = []
    for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect():
        whole = r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
        label = (r.label + 1) % 10 if r.label is not None and r.vec_id % 7 == 0 else r.label
        rows.append((r.vec_id, label, [math.floor(256 * x) for x in r.embedding] if whole else None))
    got = hard_negatives.embedding_negatives(spark, odd_dir).collect()
    assert sorted(tuple(r) for r in got) == all_pairs(rows, lambda k: k % 50 == 0)
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert hard_negatives.embedding_negatives(spark, str(tmp_path)).count() == 0
