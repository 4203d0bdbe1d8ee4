"""A small worked ledger: every report and change checked against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyframe.operators import ledger, reports
from tallyframe.sources.tables import BUDGETS_SCHEMA, EXPENSES_SCHEMA

D = Decimal


@pytest.fixture()
def expenses(spark):
    # Made-up ledger rows for the test.
    rows = [
        (1, dt.date(2024, 1, 5), "Food", "Lunch", D("12.50")),
        (2, dt.date(2024, 1, 20), "Food", "N/A", D("7.50")),
        (3, dt.date(2024, 1, 31), "Books", "Algebra, vol. 2", D("45.00")),
        (4, dt.date(2024, 2, 1), "Transport", "Bus pass", D("30.00")),
        (5, dt.date(2024, 2, 10), "Food", "Groceries", D("45.00")),
        (7, dt.date(2024, 2, 14), "Entertainment", "Cinema", D("12.50")),
        (9, dt.date(2024, 2, 29), "Food", "Dinner", D("20.25")),
    ]
    return spark.createDataFrame(rows, EXPENSES_SCHEMA)


@pytest.fixture()
def budgets(spark):
    return spark.createDataFrame([("Food", D("60.00")), ("Transport", D("30.00")), ("Books", D("50.00"))], BUDGETS_SCHEMA)


def test_next_id_and_total(expenses):
    assert reports.next_expense_id(expenses).first()["next_id"] == 10
    assert reports.total_spend(expenses).first()["total"] == D("172.75")


def test_monthly_summary_with_ranks_and_totals(expenses):
    rows = {(r["month"].isoformat(), r["category"]): (r["total"], r["rank"])
            for r in reports.monthly_summary_report(expenses).collect()}
    assert rows == {
        ("2024-01-01", "Books"): (D("45.00"), 1),
        ("2024-01-01", "Food"): (D("20.00"), 2),
        ("2024-01-01", None): (D("65.00"), None),
        ("2024-02-01", "Food"): (D("65.25"), 1),
        ("2024-02-01", "Transport"): (D("30.00"), 2),
        ("2024-02-01", "Entertainment"): (D("12.50"), 3),
        ("2024-02-01", None): (D("107.75"), None),
    }


def test_top_five_earlier_row_wins_ties(expenses):
    got = [(r["rank"], r["id"], r["amount"]) for r in reports.top_expenses(expenses).orderBy("rank").collect()]
    assert got == [(1, 3, "$45.00"), (2, 5, "$45.00"), (3, 4, "$30.00"), (4, 9, "$20.25"), (5, 1, "$12.50")]


def test_budget_check_zero_remaining_is_ok(expenses, budgets):
    got = {r["category"]: (r["spent"], r["remaining"], r["status"])
           for r in reports.budget_check(expenses, budgets, dt.date(2024, 2, 15)).collect()}
    assert got == {
        "Books": (D("0.00"), D("50.00"), "ok"),
        "Food": (D("65.25"), D("-5.25"), "over"),
        "Transport": (D("30.00"), D("0.00"), "ok"),
    }


def test_budget_edits_in_order(spark, budgets):
    edits = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 1, 9), "1", "70"), (2, dt.datetime(2024, 3, 1, 10), "6", "20"),
         (3, dt.datetime(2024, 3, 1, 11), "1", "80")],
        "change_id long, changed_at timestamp_ntz, category_no string, monthly_limit string",
    )
    new, invalid = ledger.set_budgets(budgets, edits)
    assert {r["category"]: r["monthly_limit"] for r in new.collect()} == {
        "Books": D("50.00"), "Food": D("80.00"), "Health": D("20.00"), "Transport": D("30.00")}
    assert invalid.count() == 0


def test_delete_keeps_other_ids_and_reports_unknown(spark, expenses):
    reqs = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 1), "9"), (2, dt.datetime(2024, 3, 1), " 6 ")],
        "request_id long, requested_at timestamp_ntz, expense_id string")
    left = ledger.delete_expenses(expenses, reqs)
    assert sorted(r["id"] for r in left.collect()) == [1, 2, 3, 4, 5, 7]
    assert reports.next_expense_id(left).first()["next_id"] == 8
    assert [(r["expense_id"], r["problem"]) for r in ledger.unmatched_deletes(expenses, reqs).collect()] == [(" 6 ", "not_found")]


def test_null_category_counts_in_total_not_in_summary(spark, expenses):
    extra = spark.createDataFrame([(10, dt.date(2024, 1, 2), None, "x", D("1.00"))], EXPENSES_SCHEMA)
    both = expenses.unionByName(extra)
    assert reports.total_spend(both).first()["total"] == D("173.75")
    assert reports.monthly_summary(both).where("category IS NULL").count() == 0


def test_empty_ledger(spark, budgets):
    empty = spark.createDataFrame([], EXPENSES_SCHEMA)
    assert reports.next_expense_id(empty).first()["next_id"] == 1
    got = {r["category"]: r["spent"] for r in reports.budget_check(empty, budgets, dt.date(2024, 2, 1)).collect()}
    assert got == {"Books": D("0.00"), "Food": D("0.00"), "Transport": D("0.00")}
