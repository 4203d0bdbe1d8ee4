"""Ledger changes against a row-by-row Python statement of the same rules."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyframe.operators import ledger
from tallyframe.plans import ledger_changes
from tallyframe.sources import tables
from tests import ledger_rules as rules

DIRS = ["small_dir", "odd_dir"]


def _rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _distinct_by(rows, key):
    seen = {}
    for r in rows:
        seen.setdefault(r[key], r)
    return list(seen.values())


@pytest.mark.parametrize("which", DIRS)
def test_validate_matches_rules(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["entry_id"]: (r["reason"], r["category"], r["description"], r["amount"], r["date"])
           for r in ledger_changes.validate_expenses(spark, d).collect()}
    want = {r["entry_id"]: rules.check_entry(r) for r in _distinct_by(_rows(d, "expense_entries"), "entry_id")}
    assert got == want


@pytest.mark.parametrize("which", DIRS)
def test_add_expenses_appends_accepted_in_entry_order(spark, request, which):
    d = request.getfixturevalue(which)
    stored = _rows(d, "expenses")
    top = max((r["id"] for r in stored), default=0)
    accepted = sorted(
        (r["entry_id"], rules.check_entry(r)) for r in _distinct_by(_rows(d, "expense_entries"), "entry_id")
    )
    appended = [
        (top + i + 1, chk[4], chk[1], chk[2], chk[3])
        for i, (_, chk) in enumerate((e, c) for e, c in accepted if c[0] is None)
    ]
    want = collections.Counter(tuple(r.values()) for r in stored) + collections.Counter(appended)
    got = collections.Counter(tuple(r) for r in ledger_changes.add_expenses(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("which", DIRS)
def test_delete_expenses_and_unmatched(spark, request, which):
    d = request.getfixturevalue(which)
    stored = _rows(d, "expenses")
    reqs = _distinct_by(_rows(d, "delete_requests"), "request_id")
    named = {rules.request_id(r["expense_id"]) for r in reqs} - {None}
    want = collections.Counter(tuple(r.values()) for r in stored if r["id"] not in named)
    got = collections.Counter(tuple(r) for r in ledger_changes.delete_expenses(spark, d).collect())
    assert got == want

    ids = {r["id"] for r in stored}
    problems = collections.defaultdict(set)
    kinds = {}
    for r in reqs:
        n = rules.whole(r["expense_id"])
        if n is None:
            kind = "not_a_number"
        elif not (-(2**63) <= n < 2**63):
            kind = "out_of_range"
        elif n not in ids:
            kind = "not_found"
        else:
            continue
        kinds[r["expense_id"]] = kind
        problems[r["expense_id"]].add(r["request_id"])
    want_u = {(t, kinds[t], len(v)) for t, v in problems.items()}
    got_u = {(r["expense_id"], r["problem"], r["n_requests"]) for r in ledger_changes.unmatched_deletes(spark, d).collect()}
    assert got_u == want_u


@pytest.mark.parametrize("which", DIRS)
def test_set_budgets_latest_valid_edit_wins(spark, request, which):
    d = request.getfixturevalue(which)
    budgets = {r["category"]: r["monthly_limit"] for r in _rows(d, "budgets")}
    best = {}
    for r in _rows(d, "budget_changes"):
        cat, lim = rules.category(r["category_no"]), rules.amount(r["monthly_limit"])
        if cat is None or lim is None:
            continue
        key = (r["changed_at"], r["change_id"])
        if cat not in best or key > best[cat][0]:
            best[cat] = (key, lim)
    want = dict(budgets)
    want.update({c: v for c, (_, v) in best.items()})
    got = {r["category"]: r["monthly_limit"] for r in ledger_changes.set_budgets(spark, d).collect()}
    assert got == want


def test_fixture_entries(spark):
    # Made-up submissions covering each rejection reason.
    rows = [
        (0, dt.datetime(2024, 3, 1, 9), "1", "   ", "4.5", ""),
        (1, dt.datetime(2024, 3, 1, 9), "0", "x", "-1", "2024-03-02"),
        (2, dt.datetime(2024, 3, 1, 9), "9", "x", "5", "2024-03-02"),
        (3, dt.datetime(2024, 3, 1, 9), "2", "x", "0", "2024-03-02"),
        (4, dt.datetime(2024, 3, 1, 9), "2", "x", "nan", "2024-03-02"),
        (5, dt.datetime(2024, 3, 1, 9), "2", "x", "5", "2024-02-30"),
        (6, dt.datetime(2024, 3, 1, 9), " ８ ", "Gift", "1e2", "2024-3-2"),
        (7, dt.datetime(2024, 3, 1, 9), "3", "x", "0.004", ""),
        (8, dt.datetime(2024, 3, 1, 9), "3", None, "0.005", None),
    ]
    entries = spark.createDataFrame(
        rows, "entry_id long, submitted_at timestamp_ntz, category_no string, description string, amount string, date string"
    )
    expenses = spark.createDataFrame([(9, dt.date(2024, 1, 1), "Food", "x", Decimal("1.00"))], tables.EXPENSES_SCHEMA)
    new_ledger, rejected = ledger.add_expenses(expenses, entries)
    added = {r["id"]: tuple(r)[1:] for r in new_ledger.where(F.col("id") > 9).collect()}
    assert added == {
        10: (dt.date(2024, 3, 1), "Food", "N/A", Decimal("4.50")),
        11: (dt.date(2024, 3, 2), "Other", "Gift", Decimal("100.00")),
        12: (dt.date(2024, 3, 1), "Books", "N/A", Decimal("0.01")),
    }
    reasons = {r["entry_id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {1: "category", 2: "category", 3: "amount", 4: "amount", 5: "date", 7: "amount"}


def test_invalid_ledger_rows_reasons(spark, odd_dir):
    bad = ledger_changes.invalid_ledger_rows(spark, odd_dir)
    want = []
    for r in _rows(odd_dir, "expenses"):
        if r["category"] not in rules.CATEGORIES:
            want.append("category")
        elif r["amount"] is None or r["amount"] <= 0:
            want.append("amount")
        elif r["date"] is None:
            want.append("date")
        elif r["description"] is None:
            want.append("description")
    assert collections.Counter(r["reason"] for r in bad.collect()) == collections.Counter(want)


@pytest.mark.parametrize("which", DIRS)
def test_round_trips_lose_nothing(spark, request, which):
    d = request.getfixturevalue(which)
    back = ledger_changes.ledger_round_trip(spark, d)
    stored = tables.expenses(spark, d)
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    b = ledger_changes.budgets_round_trip(spark, d)
    sb = tables.budgets(spark, d)
    assert b.exceptAll(sb).count() == 0 and sb.exceptAll(b).count() == 0


def test_missing_snapshot_reads_empty_and_typed(spark, scratch_dir):
    from tallyframe.sources import csv_files

    df = csv_files.read_expenses(spark, f"{scratch_dir}/absent")
    assert df.count() == 0 and df.schema == tables.EXPENSES_SCHEMA


def test_ledger_by_month_prunes(spark, odd_dir, scratch_dir):
    folder = f"{scratch_dir}/by_month"
    back = ledger_changes.write_ledger_by_month(spark, odd_dir, folder)
    stored = tables.expenses(spark, odd_dir)
    assert back.drop("month").exceptAll(stored).count() == 0 and stored.exceptAll(back.drop("month")).count() == 0
    one = spark.read.parquet(folder).where(F.col("month") == F.lit(dt.date(2023, 5, 1)))
    want = stored.where((F.col("date") >= "2023-05-01") & (F.col("date") < "2023-06-01"))
    assert one.drop("month").exceptAll(want).count() == 0 and want.exceptAll(one.drop("month")).count() == 0
    with pytest.raises(Exception):
        ledger_changes.write_ledger_by_month(spark, odd_dir, folder)
