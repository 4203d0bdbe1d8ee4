"""CSV files read with inferred types, and the generated demo table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyframe.plans.cleaning import clean_table
from tallyframe.sources import raw_csv, synthetic
from tallyframe.operators import profile


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_read_raw_csv_types_tokens_and_order(spark, scratch_dir):
    # Made-up rows covering each inferred type, missing tokens, quotes and edge spaces.
    text = (
        "n,x,flag,label,mixed\n"
        "1, 2.5 ,True,\"Sales, North\",7\n"
        "2,NA,false, HR ,x\n"
        "-3,1e3,TRUE,\"R&D \"\"Core\"\"\",\n"
        "4,nan,False,#N/A,9\n"
    )
    path = _write(scratch_dir, "people.csv", text)
    df = raw_csv.read_raw_csv(spark, path)
    assert dict(df.dtypes[1:]) == {"n": "bigint", "x": "double", "flag": "boolean", "label": "string",
                                   "mixed": "string"}
    rows = [tuple(r)[1:] for r in df.orderBy("_row").collect()]
    assert rows == [
        (1, 2.5, True, "Sales, North", "7"),
        (2, None, False, " HR ", "x"),
        (-3, 1000.0, True, 'R&D "Core"', None),
        (4, None, False, None, "9"),
    ]


def test_read_raw_csv_missing_path_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        raw_csv.read_raw_csv(spark, os.path.join(scratch_dir, "absent.csv"))


def test_raw_csv_feeds_the_cleaning_run(spark, scratch_dir):
    text = "age,dept\n20,Sales\n,HR\n30,\n20,Sales\n"
    df = raw_csv.read_raw_csv(spark, _write(scratch_dir, "small.csv", text))
    run = clean_table(df, ["_row"])
    assert run.table.count() == 3


def test_generated_table_ranges_and_rates(spark):
    df = synthetic.generate_dirty_table(spark, 20000, seed=7)
    again = synthetic.generate_dirty_table(spark, 20000, seed=7, partitions=5)
    assert df.exceptAll(again).count() == 0
    r = df.agg(
        F.min("age"), F.max("age"), F.min("salary"), F.max("salary"), F.min("score"), F.max("score"),
        F.min("experience"), F.max("experience"),
        F.avg(F.col("department").isNull().cast("double")).alias("dept_gap"),
        F.avg((F.col("education") == "Bachelor").cast("double")).alias("bachelor"),
        F.count_if(F.col("age").isNull()).alias("age_gap"),
    ).first()
    assert (r[0], r[1]) == (18.0, 59.0) and 20000 <= r[2] and r[3] <= 99999
    assert 0 <= r[4] and r[5] < 100 and r[6] == 0 and r[7] == 19
    assert abs(r["dept_gap"] - 0.2) < 0.02 and abs(r["bachelor"] - 0.5) < 0.02
    assert 0 < r["age_gap"] < 20000 * 3 / 121


def test_demo_table_has_its_repeats(spark):
    demo = synthetic.demo_table(spark)
    assert demo.count() == 130
    assert profile.duplicate_count(demo, ["row_no"]).first()["duplicates"] >= 10


def test_long_quoted_field_is_parsed(spark):
    from tallyframe.sources import staff_csv

    name = 'a,""b' * 25_000  # made up for the test
    lines = spark.createDataFrame([(1, 0, staff_csv.STAFF_HEADER), (1, 1, f'30,1000,"{name}",PhD,5.5,3')],
                                  "file_no long, line_no long, line string")
    rows = [r for r in staff_csv.check_lines(lines).collect() if r.line_no == 1]
    assert rows[0].reason is None and rows[0].department == name.replace('""', '"')


def test_records_are_cut_once_for_types_and_values(spark, scratch_dir):
    df = raw_csv.read_raw_csv(spark, _write(scratch_dir, "small.csv", "age,dept\n20,Sales\n,HR\n"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" in plan and "MapInArrow" not in plan
