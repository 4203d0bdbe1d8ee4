"""The cleaning run: configurations against DuckDB, the small worked example, export and audit."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import cleaning
from tallyframe.sources import csv_files

CONFIGS = [
    "clean_auto_label_minmax",
    "clean_auto_label_standard",
    "clean_mean_label_minmax",
    "clean_drop_label_standard",
]


def _small(spark):
    # Made-up staff rows for the test: row 1 becomes equal to row 5 once its gap is filled.
    rows = [
        (0, 20.0, "Sales", 10, 7),
        (1, None, "HR", 20, 7),
        (2, 30.0, None, 30, 7),
        (3, 20.0, "Sales", 10, 7),
        (4, 50.0, "HR", 50, 7),
        (5, 25.0, "HR", 20, 7),
    ]
    return spark.createDataFrame(rows, "_row long, age double, dept string, score long, flat long")


def test_worked_example_fill_before_dedupe(spark, scratch_dir):
    run = cleaning.clean_table(_small(spark), ["_row"], "auto", "label", "minmax",
                               export_parent=scratch_dir, source_stem="small",
                               run_ts=dt.datetime(2024, 1, 2, 3, 4, 5))
    got = {r["_row"]: (r["age"], r["dept"], r["score"], r["flat"]) for r in run.table.collect()}
    assert got == {
        0: (0.0, 0.0, 0.0, 0.0),
        1: (0.166667, 1.0, 0.25, 0.0),
        2: (0.333333, 1.0, 0.5, 0.0),
        4: (1.0, 1.0, 1.0, 0.0),
    }
    assert os.path.basename(run.export_path) == "small_cleaned_20240102_030405"
    audit = {(r["step"], r["column"], r["metric"]): (r["num_value"], r["text_value"]) for r in run.audit.collect()}
    assert audit[("missing", "age", "median")][0] == 25.0
    assert audit[("missing", "dept", "mode")][1] == "HR"
    assert audit[("duplicates", None, "removed")][0] == 2.0


def test_worked_example_standard(spark):
    run = cleaning.clean_table(_small(spark), ["_row"], "auto", "label", "standard")
    got = {r["_row"]: (r["age"], r["dept"], r["score"]) for r in run.table.collect()}
    assert got == {
        0: (-0.855528, -1.5, -1.024695),
        1: (-0.475293, 0.5, -0.439155),
        2: (-0.095059, 0.5, 0.146385),
        4: (1.42588, 0.5, 1.317465),
    }


def test_mean_and_drop_keep_the_expected_rows(spark):
    mean = cleaning.clean_table(_small(spark), ["_row"], "mean", "label", "minmax")
    assert sorted(r["_row"] for r in mean.table.collect()) == [0, 1, 2, 4, 5]
    drop = cleaning.clean_table(_small(spark), ["_row"], "drop", "label", "minmax")
    assert sorted(r["_row"] for r in drop.table.collect()) == [0, 4, 5]


def test_one_hot_columns_are_not_scaled(spark):
    run = cleaning.clean_table(_small(spark), ["_row"], "auto", "onehot", "minmax")
    assert run.table.columns == ["_row", "age", "score", "flat", "dept_HR", "dept_Sales"]
    assert dict(run.table.dtypes)["dept_HR"] == "boolean"


def test_unknown_option_raises(spark):
    with pytest.raises(ValueError):
        cleaning.clean_table(_small(spark), ["_row"], "median")


@pytest.mark.parametrize("missing", ["auto", "mean", "drop"])
@pytest.mark.parametrize("encode", ["label", "onehot"])
@pytest.mark.parametrize("scale", ["minmax", "standard"])
def test_every_configuration_runs(spark, odd_dir, missing, encode, scale):
    df = spark.read.parquet(f"{odd_dir}/staff_records.parquet")
    run = cleaning.clean_table(df, ["row_no"], missing, encode, scale)
    out = run.table
    assert out.select("row_no").distinct().count() == out.count()
    if scale == "minmax":
        for c in ["age", "salary", "score", "experience"]:
            assert out.where((F.col(c) < 0) | (F.col(c) > 1)).count() == 0


def test_exports_of_every_way_share_one_sort(spark, scratch_dir, monkeypatch):
    """Rows stored out of order come out in order, though no export shuffles the table again."""
    df = spark.range(400).select((F.col("id") * 7 % 400).alias("_row"), (F.col("id") * 7 % 400 / 4).alias("x"),
                                 F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("kind")).repartition(5)
    plans, write = [], csv_files.write_csv_folder
    monkeypatch.setattr(csv_files, "write_csv_folder", lambda rows, *args: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()) or write(rows, *args))
    runs = cleaning.clean_every_way(df, ["_row"], scratch_dir)
    assert len(runs) == 12 and not any("rangepartitioning" in p.split("InMemoryRelation")[0] for p in plans)
    for run in runs:
        lines = []
        for path in sorted(glob.glob(f"{run.export_path}/part-*.csv.gz")):
            with gzip.open(path, "rt", encoding="utf-8") as file:
                lines += file.read().splitlines()[1:]
        values = [float(line.split(",")[0]) for line in lines]
        assert len(values) == 400 and values == sorted(values)


def test_export_round_trip_keeps_text_and_refuses_overwrite(spark, odd_dir, scratch_dir):
    df = spark.read.parquet(f"{odd_dir}/staff_records.parquet")
    ts = dt.datetime(2025, 5, 6, 7, 8, 9)
    folder = csv_files.export_clean(df, ["row_no"], scratch_dir, "staff", ts)
    back = csv_files.read_csv_folder(spark, folder, df.drop("row_no").schema, missing_ok=False)
    norm = df.drop("row_no").select(
        *[F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c) for c, t in df.drop("row_no").dtypes]
    )
    assert back.exceptAll(norm).count() == 0 and norm.exceptAll(back).count() == 0
    with pytest.raises(FileExistsError):
        csv_files.export_clean(df, ["row_no"], scratch_dir, "staff", ts)
    first = sorted(p for p in os.listdir(folder) if p.startswith("part-"))[0]
    with open(os.path.join(folder, first), encoding="utf-8") as fh:
        assert fh.readline().strip() == "age,salary,department,education,score,experience"
