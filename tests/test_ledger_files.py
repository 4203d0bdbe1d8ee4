"""Ledger snapshots that share files with the table they come from."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from tallyframe.sources import ledger_files
from tallyframe.sources.tables import EXPENSES_SCHEMA


def many_files(spark, folder, rows=2000, files=20):
    df = spark.range(rows).select(
        (F.col("id") * 3).alias("id"), F.lit("2024-05-01").cast("date").alias("date"), F.lit("Food").alias("category"),
        F.concat(F.lit("row "), "id").alias("description"), (F.col("id") % 90 + 1).cast("decimal(18,2)").alias("amount"))
    df.repartitionByRange(files, "id").write.parquet(folder)
    return df


def paths(spark, folder):
    return {r["path"] for r in ledger_files.list_files(spark, folder).collect()}


def asked(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "id bigint")


def test_only_files_that_hold_a_deleted_id_are_written_anew(spark, scratch_dir):
    source, first, second = (f"{scratch_dir}/{name}" for name in ("a ledger", "first", "second"))
    df = many_files(spark, source)
    before = paths(spark, source)
    gone = [3, 6, 9, 12, 15, 18, 3000, 3003, 3006, None, 10 ** 18, -7]
    left, removed = ledger_files.delete_ids(spark, source, asked(spark, gone), first)
    assert sorted(r["id"] for r in removed.collect()) == sorted(i for i in gone if i and 0 < i < 10 ** 17)
    assert sorted(left.collect()) == sorted(df.where(~F.col("id").isin([i for i in gone if i])).collect())
    assert len(before - paths(spark, first)) == 2 and len(before) == 20
    again, _ = ledger_files.delete_ids(spark, first, asked(spark, [3009]), second)
    assert again.count() == left.count() - 1
    assert len(paths(spark, first) - paths(spark, second)) == 1


def test_no_ids_and_all_ids(spark, scratch_dir):
    source = f"{scratch_dir}/ledger"
    df = many_files(spark, source, rows=30, files=3)
    left, removed = ledger_files.delete_ids(spark, source, asked(spark, []), f"{scratch_dir}/none")
    assert (left.count(), removed.count()) == (30, 0) and paths(spark, f"{scratch_dir}/none") == paths(spark, source)
    left, removed = ledger_files.delete_ids(spark, source, df, f"{scratch_dir}/all")
    assert (left.count(), removed.count()) == (0, 30) and left.schema == EXPENSES_SCHEMA


def test_ranges_with_any_ends(spark):
    draw = random.Random(2)
    ends = [-2 ** 63, -2 ** 63 + 1, -5, -1, 0, 1, 7, 8, 2 ** 40, 2 ** 62, 2 ** 63 - 1]
    files = [(f"f{k}", *sorted(draw.choices(ends, k=2)), 1) for k in range(60)] + [("empty", None, None, 0)]
    listed = spark.createDataFrame(files, ledger_files.FILES)
    for some in (ends[:1], ends[3:5], [2 ** 41], ends):
        got = collections.Counter(r["path"] for r in ledger_files.files_holding(listed, asked(spark, some)).collect())
        assert got == collections.Counter(f[0] for f in files[:-1] if any(f[1] <= i <= f[2] for i in some))
