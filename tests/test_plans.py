"""Physical plans: pushed filters, per-task limits, no Python in report plans, no dependence on partitioning."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyframe.operators import prepare, profile, reports
from tallyframe.plans import ledger_reports
from tallyframe.plans.cleaning import clean_table
from tallyframe.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_scan(spark, small_dir):
    df = reports.filter_month(tables.expenses(spark, small_dir), dt.date(2024, 2, 15))
    text = plan_text(df)
    assert "GreaterThanOrEqual(date,2024-02-01)" in text and "LessThan(date,2024-03-01)" in text


def test_top_expenses_is_a_bounded_top_k(spark, small_dir):
    text = plan_text(reports.top_expenses(tables.expenses(spark, small_dir)))
    assert "TakeOrderedAndProject" in text


def test_top_per_month_limits_before_the_shuffle(spark, small_dir):
    df = reports.top_expenses_per_month(tables.expenses(spark, small_dir))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["monthly_summary", "monthly_summary_report", "budget_check_report",
                                  "spend_pivot", "month_to_date_spend", "yearly_summary"])
def test_report_plans_stay_in_the_jvm(spark, small_dir, name):
    text = plan_text(getattr(ledger_reports, name)(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_reports_do_not_depend_on_partitioning(spark, odd_dir):
    exp = tables.expenses(spark, odd_dir)
    one = reports.monthly_summary_report(exp.repartition(1)).collect()
    many = reports.monthly_summary_report(exp.repartition(7)).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def test_cleaning_does_not_depend_on_partitioning(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/staff_records.parquet")
    a = clean_table(df.repartition(1), ["row_no"]).table
    b = clean_table(df.repartition(7), ["row_no"]).table
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_label_dictionary_gives_every_value_a_code(spark):
    df = spark.range(120_000).selectExpr("id AS row_no", "concat('v', id % 100000) AS name")
    rows = prepare.label_dictionary(df, ["name"], ["row_no"]).orderBy("code").select("code", "value", "n_rows").collect()
    assert [tuple(r) for r in rows] == [(k, f"v{k}", 2 if k < 20_000 else 1) for k in range(100_000)]


def test_consecutive_index_keeps_every_row_whatever_the_partitions(spark):
    from tallyframe.operators.ordering import consecutive_index

    df = spark.range(200_000, numPartitions=7).selectExpr("id", "cast(id * 7919 % 200003 AS int) AS k", "repeat('x', 40) AS pad")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("8", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = consecutive_index(df, ["k"], start=5).orderBy("k").select("index", "id", "k", "pad").toPandas()
            assert rows["index"].tolist() == list(range(5, 200_005))
            assert (rows["k"] == rows["id"] * 7919 % 200003).all() and (rows["pad"] == "x" * 40).all()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
