"""Merging ledgers: against SQL, and merged twice."""

from __future__ import annotations

import pytest

from tallyframe.operators import merging
from tallyframe.plans import ledger_changes, reference_sql
from tests.oracle import assert_same_rows

SCHEMA = "id long, date date, category string, description string, amount decimal(18,2)"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_merge_matches_sql_and_is_stable(spark, request, which):
    d = request.getfixturevalue(which)
    merged = ledger_changes.merge_ledgers(spark, d)
    assert_same_rows(merged, d, reference_sql()["merge_ledgers"])
    assert merging.new_expenses(merged, spark.read.parquet(f"{d}/standing_expenses.parquet")).count() == 0


def test_as_many_rows_are_left_out_as_the_ledger_holds(spark):
    # Made-up expenses for the test.
    row = lambda i, text: (i, None, "Food", text, None)
    stored = spark.createDataFrame([row(4, "tea"), row(4, "tea"), row(9, "tea"), row(5, None)], SCHEMA)
    second = spark.createDataFrame([row(1, "tea"), row(1, "tea"), row(2, "tea"), row(3, "tea"), row(7, None), row(0, "new")], SCHEMA)
    got = sorted((r["id"], r["description"]) for r in merging.new_expenses(stored, second).collect())
    assert got == [(10, "new"), (11, "tea")]
    assert merging.new_expenses(stored, second.limit(0)).count() == 0
    assert [r["id"] for r in merging.new_expenses(stored.limit(0), second.where("id = 7")).collect()] == [1]


def test_stored_rows_are_matched_before_they_are_grouped(spark, monkeypatch):
    plans = []
    store = merging.cut_lineage
    monkeypatch.setattr(merging, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(df))
    one = spark.createDataFrame([(1, None, "Food", "tea", None)], SCHEMA)
    assert merging.new_expenses(one, one).count() == 0
    matched = [plan for plan in plans if "<=>" in plan]
    assert matched and all("Aggregate" not in plan[plan.index("Join"):] for plan in matched)
